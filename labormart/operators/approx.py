"""Estimates with bounded error: distinct counts, medians and frequent items.

All three are single aggregates with map-side partial states (HyperLogLog++
sketches, quantile summaries, partial counts), so a hot group costs one small
state per task rather than shipping its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labormart.operators.analytics import global_top_k

# Relative standard deviation asked of the HyperLogLog++ sketch.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summary: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def distinct_per_group(df: DataFrame, key: str, value: str, name: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct non-NULL ``value`` per ``key`` (as double)."""
    return df.groupBy(key).agg(F.approx_count_distinct(value, rsd).cast("double").alias(name))


def median_per_group(
    df: DataFrame, key: str, value: str, name: str, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """An observed ``value`` near the median of each ``key``; keys with no value are left out.

    ``percentile_approx`` returns a member of the data whose rank is within
    ``n / accuracy`` of the requested rank.
    """
    present = df.where(F.col(value).isNotNull())
    return present.groupBy(key).agg(F.percentile_approx(value, 0.5, accuracy).cast("double").alias(name))


def top_k_frequent(df: DataFrame, key: str, k: int, key_name: str, count_name: str) -> DataFrame:
    """The ``k`` most frequent non-NULL ``key`` values with their counts.

    The key space here (job titles) is small, so per-key counts with partial
    aggregation are both exact and cheap; the top-k step keeps ``k`` rows per
    task before the final merge.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(key_name)).agg(
        F.count(F.lit(1)).cast("double").alias(count_name)
    )
    return global_top_k(counts, count_name, k, [key_name])
