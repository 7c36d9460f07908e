"""Set aside the rows that surely have none of some ids, without moving any."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labormart.operators.reuse import checkpointed

# Places of the bit set in `maybe_among`: 131,072 rows of 64 bits, about 2 MB, whatever the number of ids.
FILTER_BITS = 1 << 23


def _place(key: str) -> Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(FILTER_BITS))


def maybe_among(df: DataFrame, ids: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may occur in ``ids`` and rows whose key surely doesn't.

    Neither part is shuffled: a bit set of fixed size is broadcast. An exact join
    on the first part must follow; it then moves few of the wide rows. With far
    more ids than bits every row is in the first part, which stays right.
    """
    bits = (
        ids.select(_place(key).alias("_place"))
        .groupBy(F.shiftright("_place", 6).alias("_word"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(_place & 63 as int)))").alias("_bits"))
    )
    bits = checkpointed(bits)
    marked = df.withColumn("_place", _place(key)).withColumn("_word", F.shiftright("_place", 6))
    marked = marked.join(F.broadcast(bits), "_word", "left")
    found = F.expr("coalesce(shiftright(_bits, cast(_place & 63 as int)) & 1, 0) = 1")
    return marked.where(found).select(*df.columns), marked.where(~found).select(*df.columns)
