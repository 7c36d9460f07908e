"""Keep the latest version of each keyed record (a merge-by-key "upsert").

The rule keeps, for each key, every row carrying the key's largest version,
with exact copies collapsed. It is associative, commutative and idempotent, so
merging daily deliveries one at a time, in any order, or all at once gives the
same table, and merging a day twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_null_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(rows with a key, rows with a NULL key set aside)."""
    return df.where(F.col(key).isNotNull()), df.where(F.col(key).isNull())


def latest_per_key(df: DataFrame, key: str, version: str) -> DataFrame:
    """Rows whose ``version`` is the largest for their ``key``, exact copies collapsed.

    Exact copies are removed first, with a partial aggregate before the shuffle,
    so a posting delivered many times costs one row per task. The newest
    version per key is a second partial aggregate; joining it back on
    ``(key, version)`` keeps the winning rows, with adaptive skew handling for
    any key still large. NULL keys must be set aside first, or they would all
    meet in one task.
    """
    distinct_rows = df.dropDuplicates()
    newest = distinct_rows.groupBy(key).agg(F.max(version).alias("_newest"))
    kept = distinct_rows.join(
        newest.withColumnRenamed(key, "_key"),
        (F.col(key) == F.col("_key")) & (F.col(version) == F.col("_newest")),
        "left_semi",
    )
    return kept


def merge_latest(current: DataFrame, incoming: DataFrame, key: str, version: str) -> DataFrame:
    """Upsert ``incoming`` into ``current``: the newest version of each key wins."""
    return latest_per_key(current.unionByName(incoming), key, version)
