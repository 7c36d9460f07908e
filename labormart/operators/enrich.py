"""Attach job-seeker statistics to postings by normalised country.

Two forms of the same join:

* :func:`enrich_postings` is the row-level left join. A posting whose key
  matches ``k`` statistics rows appears ``k`` times (no period matching), which
  is the documented behaviour of the enriched Silver table.
* :func:`stats_by_key` reduces the statistics to one row per key
  (``k``, ``k_num``, mean). Aggregates over the joined rows can then be computed
  from posting counts alone: a group of ``n`` postings becomes ``n * max(k, 1)``
  joined rows whose mean value is the key's mean. The ranked groups and the
  marts use this form, so the fan-out is never materialised for them.

The joins carry no hints: Spark broadcasts the statistics while their measured size
allows it, and beyond that adaptive execution splits the countries that hold most postings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labormart.functions.expressions import normalize_key, to_double_strict


def stats_values(valid_stats: DataFrame) -> DataFrame:
    """Valid statistics projected to the join: key, value as double, period, age band."""
    return valid_stats.select(
        normalize_key("champ").alias("join_country"),
        to_double_strict("nb_demandeurs").alias("nb_demandeurs"),
        F.col("date_periode"),
        F.col("tranche_age"),
    )


def enrich_postings(valid_postings: DataFrame, valid_stats: DataFrame) -> DataFrame:
    """Row-level left join of postings to statistics on the normalised country.

    Output: ``join_country``, every posting column, then ``nb_demandeurs``
    (double), ``date_periode`` and ``tranche_age``. Unmatched postings keep one
    row with NULL statistics; statistics matching no posting vanish.
    """
    left = valid_postings.withColumn("join_country", normalize_key("Country"))
    joined = left.join(stats_values(valid_stats), "join_country", "left")
    posting_cols = [c for c in valid_postings.columns]
    return joined.select("join_country", *posting_cols, "nb_demandeurs", "date_periode", "tranche_age")


def stats_by_key(valid_stats: DataFrame) -> DataFrame:
    """One row per normalised key: ``join_key, k, k_num, mean_demandeurs``.

    ``k`` counts valid rows (repeats included), ``k_num`` those whose value
    converts to a number, and the mean is over those numbers (NULL when none).
    """
    values = stats_values(valid_stats)
    return values.groupBy(F.col("join_country").alias("join_key")).agg(
        F.count(F.lit(1)).alias("k"),
        F.count("nb_demandeurs").alias("k_num"),
        F.avg("nb_demandeurs").alias("mean_demandeurs"),
    )


def postings_by_key(valid_postings: DataFrame) -> DataFrame:
    """Valid posting count per normalised country key: ``join_key, n_postings``."""
    return valid_postings.groupBy(normalize_key("Country").alias("join_key")).agg(
        F.count(F.lit(1)).alias("n_postings")
    )


def join_fanout_audit(valid_postings: DataFrame, valid_stats: DataFrame) -> DataFrame:
    """Per posting key: postings, matching statistics rows and joined row count.

    ``joined_rows = n_postings * max(k, 1)`` is exactly that key's row count in
    the enriched table, computed without building it.
    """
    stats = stats_by_key(valid_stats).select("join_key", "k", "k_num")
    out = postings_by_key(valid_postings).join(stats, "join_key", "left")
    k = F.coalesce(F.col("k"), F.lit(0)).cast("long")
    return out.select(
        "join_key",
        "n_postings",
        k.alias("k"),
        F.coalesce(F.col("k_num"), F.lit(0)).cast("long").alias("k_num"),
        (F.col("n_postings") * F.greatest(k, F.lit(1))).cast("long").alias("joined_rows"),
    )


def attach_key_stats(groups: DataFrame, key_stats: DataFrame, country_col: str = "Country") -> DataFrame:
    """Add ``join_key, k, k_num, mean_demandeurs`` of each group's country key.

    ``key_stats`` comes from :func:`stats_by_key`. ``groups`` is already aggregated, so both sides are small; keys without
    statistics get ``k = k_num = 0`` and a NULL mean.
    """
    keyed = groups.withColumn("join_key", normalize_key(country_col))
    joined = keyed.join(key_stats, "join_key", "left")
    return joined.withColumn("k", F.coalesce(F.col("k"), F.lit(0)).cast("long")).withColumn(
        "k_num", F.coalesce(F.col("k_num"), F.lit(0)).cast("long")
    )
