"""Running totals and row numbers over a global order, without a task that holds a whole group.

A window sorts each of its groups in one task, which fails once one key, or the whole
table, is a single group. Here rows are dealt by ranges of the order, each range is
totalled on its own, and a group that goes on from one range into the next takes the
total so far with it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labormart.operators.reuse import checkpointed

RANGE = "_range"


def _merge(how: str, left: Column, right: Column) -> Column:
    return left + right if how == "sum" else left.bitwiseXOR(right)


def running(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], totals: dict[str, Column], how: str = "sum"
) -> DataFrame:
    """Add the ``totals`` of all rows from the first of the ``by`` group up to each row.

    ``totals`` names whole-number columns without nulls and ``how`` joins them: ``sum`` or
    ``bit_xor``. ``order`` need not be unique, but rows that are equal in all of ``by`` and
    ``order`` share a range. NULL is a key like any other. An empty table stays empty.
    """
    merge = getattr(F, how)
    own = {f"_own_{name}": value for name, value in totals.items()}
    ranged = df.withColumns(own).repartitionByRange(*by, *order).withColumn(RANGE, F.spark_partition_id())
    ranged = checkpointed(ranged)
    inside = Window.partitionBy(*by, RANGE).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)

    earlier = Window.partitionBy(*by).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy(*by, RANGE).agg(*[merge(f"_own_{n}").alias(n) for n in totals])
    before = parts.select(
        *[F.col(c).alias(f"_by_{i}") for i, c in enumerate(by)],
        F.col(RANGE).alias("_in"),
        *[merge(n).over(earlier).alias(f"_before_{n}") for n in totals],
    ).where(F.col(f"_before_{next(iter(totals))}").isNotNull())
    # Only the first group of a range can have begun earlier, so there is at most one row per range.
    same = F.col(RANGE) == F.col("_in")
    for i, c in enumerate(by):
        same = same & F.col(c).eqNullSafe(F.col(f"_by_{i}"))
    totalled = ranged.withColumns({f"_inside_{n}": merge(f"_own_{n}").over(inside) for n in totals})
    joined = totalled.join(F.broadcast(before), same, "left")
    return joined.select(
        *df.columns,
        *[_merge(how, F.coalesce(f"_before_{n}", F.lit(0)), F.col(f"_inside_{n}")).alias(n) for n in totals],
    )


def number_rows(df: DataFrame, order: Sequence[Column | str], name: str, by: Sequence[str] = ()) -> DataFrame:
    """Add the 1-based place of each row under ``order`` within its ``by`` group."""
    return running(df, by, order, {name: F.lit(1).cast("long")})
