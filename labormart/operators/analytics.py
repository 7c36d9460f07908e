"""Counting, ranking and the three published marts.

Groups are counted before any join with the statistics (see
:mod:`labormart.operators.enrich`), so every shuffle here carries at most one
row per group and partition, whatever the number of postings. Ranks within a
country come from a histogram of counts (see :func:`rank_in_group`), so even a
country with very many groups is never sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labormart.functions.expressions import round_half_up, smoothed_ratio
from labormart.operators.enrich import attach_key_stats, postings_by_key, stats_by_key

GROUP_KEYS = ("Job_Title", "Country", "Work_Type")

# Publishing thresholds of the top-jobs mart: at least this many postings ...
TOP_JOBS_MIN_COUNT = 30
# ... and at most this rank within the country (ties share a rank).
TOP_JOBS_MAX_RANK = 20

RANKED_COLUMNS = ("Job_Title", "Country", "Work_Type", "nb_offres", "avg_demandeurs", "rank_in_country")


def rank_in_group(df: DataFrame, partition_cols: Sequence[str], order_col: str, name: str) -> DataFrame:
    """Add ``name`` = rank() within ``partition_cols`` by descending ``order_col``.

    Ties share a rank and leave gaps (9, 7, 7, 3 rank 1, 2, 2, 4). No
    tie-breaker is added on purpose: tied groups must share the rank.

    The rank is computed as 1 + the number of rows of the same partition with
    a larger value, from a histogram of ``(partition, value)`` counts. Only the
    histogram meets in one task per partition key; it holds one row per
    distinct value, far fewer than the rows when a partition (one country)
    holds a large share of them. The histogram is joined back on equality,
    NULL-safe, in the same job: adaptive execution measures the histogram
    once it is built and broadcasts it when small, otherwise the join shuffles
    with skewed partitions split. No separate job re-reads the input.
    """
    keys = [*partition_cols, order_col]
    hist = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    larger = Window.partitionBy(*partition_cols).orderBy(F.col(order_col).desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = hist.select(
        *[F.col(k).alias(f"_r_{k}") for k in keys],
        (F.coalesce(F.sum("_n").over(larger), F.lit(0)) + F.lit(1)).cast("int").alias(name),
    )
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return df.join(ranks, cond, "left").drop(*[f"_r_{k}" for k in keys])


def group_count_avg(enriched: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Direct form over joined rows: count and mean job seekers per group."""
    return enriched.groupBy(*extra_keys, *GROUP_KEYS).agg(
        F.count(F.lit(1)).alias("nb_offres"), F.avg("nb_demandeurs").alias("avg_demandeurs")
    )


def ranked_groups(
    valid_postings: DataFrame,
    valid_stats: DataFrame,
    fan_out: bool = True,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Count, average and rank title x raw country x work type groups.

    With ``fan_out`` (the default) a posting counts once per matching statistics
    row, exactly as counting the rows of the enriched table; without it each
    posting counts once. ``avg_demandeurs`` is the mean of the key's numeric
    statistics either way. ``extra_keys`` (for example ``batch_day``) give one
    independent ranking per value.
    """
    counts = valid_postings.groupBy(*extra_keys, *GROUP_KEYS).agg(F.count(F.lit(1)).alias("n"))
    return ranked_from_counts(counts, stats_by_key(valid_stats), fan_out, extra_keys)


def ranked_from_counts(
    counts: DataFrame,
    key_stats: DataFrame,
    fan_out: bool = True,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Ranked groups from valid-posting counts ``n`` per group and statistics per key (see :func:`ranked_groups`)."""
    with_stats = attach_key_stats(counts, key_stats)
    nb = F.col("n") * F.greatest(F.col("k"), F.lit(1)) if fan_out else F.col("n")
    groups = with_stats.select(
        *extra_keys,
        *GROUP_KEYS,
        nb.cast("long").alias("nb_offres"),
        F.col("mean_demandeurs").alias("avg_demandeurs"),
    )
    return rank_in_group(groups, [*extra_keys, "Country"], "nb_offres", "rank_in_country")


def rank_groups(grouped: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Rank already-counted groups within each country (and ``extra_keys``)."""
    return rank_in_group(grouped, [*extra_keys, "Country"], "nb_offres", "rank_in_country")


def top_groups(
    ranked: DataFrame, min_count: int = TOP_JOBS_MIN_COUNT, max_rank: int = TOP_JOBS_MAX_RANK
) -> DataFrame:
    """Keep groups with ``nb_offres >= min_count`` and ``rank_in_country <= max_rank``."""
    return ranked.where((F.col("nb_offres") >= min_count) & (F.col("rank_in_country") <= max_rank))


def mart_top_jobs(
    ranked: DataFrame,
    min_count: int = TOP_JOBS_MIN_COUNT,
    max_rank: int = TOP_JOBS_MAX_RANK,
    extra_cols: Sequence[Column] = (),
) -> DataFrame:
    """Leading groups per country with lower-case names, ordered by country and rank."""
    return (
        top_groups(ranked, min_count, max_rank)
        .select(
            F.col("Job_Title").alias("job_title"),
            F.col("Country").alias("country"),
            F.col("Work_Type").alias("work_type"),
            F.col("nb_offres"),
            round_half_up("avg_demandeurs", 2).alias("avg_demandeurs"),
            F.col("rank_in_country"),
            *extra_cols,
        )
        .orderBy("country", "rank_in_country", "job_title", "work_type")
    )


def supply_demand_from_enriched(enriched: DataFrame) -> DataFrame:
    """Supply-and-demand mart computed directly over the joined rows."""
    agg = (
        enriched.where(F.col("nb_demandeurs").isNotNull())
        .groupBy(F.col("join_country").alias("country"))
        .agg(
            F.count(F.lit(1)).alias("nb_offres_total"),
            round_half_up(F.avg("nb_demandeurs"), 2).alias("avg_demandeurs"),
        )
    )
    return _finish_supply_demand(agg)


def _finish_supply_demand(agg: DataFrame) -> DataFrame:
    return agg.select(
        "country",
        "nb_offres_total",
        "avg_demandeurs",
        smoothed_ratio("nb_offres_total", "avg_demandeurs", 4).alias("ratio_offres_demandeurs"),
    ).orderBy(F.col("nb_offres_total").desc(), F.col("country"))


def supply_demand_from_counts(posting_counts: DataFrame, key_stats: DataFrame, fan_out: bool = True) -> DataFrame:
    """Supply-and-demand mart from per-key posting counts and per-key statistics.

    ``posting_counts`` is ``(join_key, n_postings)``; ``key_stats`` comes from
    :func:`labormart.operators.enrich.stats_by_key`. With ``fan_out`` a posting
    counts once per numeric statistics row (``n * k_num``), as counting the
    non-NULL joined rows; without it once. Keys without numeric statistics or
    without postings do not appear.
    """
    stats = key_stats.where(F.col("k_num") > 0)
    joined = posting_counts.join(stats, "join_key")
    total = F.col("n_postings") * F.col("k_num") if fan_out else F.col("n_postings")
    agg = joined.select(
        F.col("join_key").alias("country"),
        total.cast("long").alias("nb_offres_total"),
        round_half_up("mean_demandeurs", 2).alias("avg_demandeurs"),
    )
    return _finish_supply_demand(agg)


def mart_supply_demand(valid_postings: DataFrame, valid_stats: DataFrame, fan_out: bool = True) -> DataFrame:
    """Per normalised country with numeric statistics: postings, mean job seekers, ratio."""
    return supply_demand_from_counts(postings_by_key(valid_postings), stats_by_key(valid_stats), fan_out)


def mart_contract_profile(ranked: DataFrame) -> DataFrame:
    """Per work type over all ranked groups: group count, mean count, mean rank."""
    return (
        ranked.groupBy(F.col("Work_Type").alias("work_type"))
        .agg(
            F.count(F.lit(1)).alias("nb_combinaisons"),
            round_half_up(F.avg("nb_offres"), 2).alias("avg_offres_par_metier"),
            round_half_up(F.avg("rank_in_country"), 2).alias("avg_rank"),
        )
        .orderBy(F.col("avg_offres_par_metier").desc(), F.col("work_type"))
    )


def group_sum(df: DataFrame, key: str, measure: str, alias: str) -> DataFrame:
    """Sum ``measure`` per ``key`` (partial aggregation before the shuffle)."""
    return df.groupBy(key).agg(F.sum(measure).cast("long").alias(alias))


def global_top_k(df: DataFrame, measure: str, k: int, tie_keys: Sequence[str]) -> DataFrame:
    """The ``k`` rows with the largest ``measure``, ties cut by ``tie_keys`` ascending.

    ``orderBy`` next to ``limit`` plans as ``TakeOrderedAndProject``: each task
    keeps only its own top ``k`` before the final merge.
    """
    return df.orderBy(F.col(measure).desc(), *[F.col(c).asc() for c in tie_keys]).limit(k)


def share_of_total(df: DataFrame, measure: str, name: str = "share_pct", scale: int = 1) -> DataFrame:
    """Add ``100 * measure / sum(measure)`` rounded half up to ``scale`` decimals.

    Meant for small aggregated inputs (one row per category): the total is an
    unpartitioned window, so all rows meet in one task.
    """
    total = F.sum(measure).over(Window.partitionBy())
    return df.withColumn(name, round_half_up(F.lit(100.0) * F.col(measure) / total, scale))


def top_per_group(ranked: DataFrame, max_rank: int) -> DataFrame:
    """Rows with rank at most ``max_rank``, ties included, ordered by country and rank."""
    return ranked.where(F.col("rank_in_country") <= max_rank).orderBy(
        "Country", "rank_in_country", "Job_Title", "Work_Type"
    )
