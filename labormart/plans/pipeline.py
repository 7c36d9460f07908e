"""The labour-market pipeline as pure DataFrame functions.

Silver validates postings and statistics, joins them by normalised country and
ranks title x country x work-type groups; Gold publishes three marts. Every
function is lazy and takes DataFrames, so the same code runs on the project
tables, on landed Bronze snapshots, on one day's deliveries or on a
micro-batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labormart.operators import analytics, enrich, quality
from labormart.operators.serving import TOP_JOBS_ORDER

RANKED_COLUMNS = analytics.RANKED_COLUMNS


def valid_postings(postings: DataFrame) -> DataFrame:
    """Postings passing the five rules, with the posting date parsed."""
    return quality.validate_postings(postings)


def valid_stats(stats: DataFrame) -> DataFrame:
    """Statistics rows for category A and both sexes carrying a value."""
    return quality.validate_stats(stats)


def enriched(postings: DataFrame, stats: DataFrame) -> DataFrame:
    """Valid postings joined to valid statistics (one row per matching pair)."""
    return enrich.enrich_postings(valid_postings(postings), valid_stats(stats))


def ranked(
    postings: DataFrame, stats: DataFrame, fan_out: bool = True, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Ranked groups, counted from per-group posting counts (no fan-out rows built)."""
    return analytics.ranked_groups(valid_postings(postings), valid_stats(stats), fan_out, extra_keys).select(
        *extra_keys, *RANKED_COLUMNS
    )


def ranked_from_enriched(joined: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Ranked groups counted directly over enriched rows (for stored Silver data)."""
    return analytics.rank_groups(analytics.group_count_avg(joined, extra_keys), extra_keys).select(
        *extra_keys, *RANKED_COLUMNS
    )


def top_jobs(ranked_groups: DataFrame) -> DataFrame:
    """Top-jobs mart: groups with at least 30 postings and rank at most 20 in their country."""
    return analytics.mart_top_jobs(ranked_groups)


def supply_demand(postings: DataFrame, stats: DataFrame, fan_out: bool = True) -> DataFrame:
    """Supply-and-demand mart from raw postings and statistics (validated here)."""
    return analytics.mart_supply_demand(valid_postings(postings), valid_stats(stats), fan_out)


def contract_profile(ranked_groups: DataFrame) -> DataFrame:
    """Contract-profile mart: per work type, group count, mean count and mean rank."""
    return analytics.mart_contract_profile(ranked_groups)


def top_titles_report(top_jobs_mart: DataFrame, k: int = 10) -> DataFrame:
    """Titles with the most postings summed over the (already cut) top-jobs mart."""
    sums = analytics.group_sum(top_jobs_mart, "job_title", "nb_offres", "total_offres")
    return analytics.global_top_k(sums, "total_offres", k, ["job_title"])


def top_countries_report(top_jobs_mart: DataFrame, k: int = 15) -> DataFrame:
    """Countries with the most postings summed over the top-jobs mart."""
    sums = analytics.group_sum(top_jobs_mart, "country", "nb_offres", "total_offres")
    return analytics.global_top_k(sums, "total_offres", k, ["country"])


def contract_mix_report(profile_mart: DataFrame) -> DataFrame:
    """Each work type's group count, share of all groups (%) and mean count."""
    base = profile_mart.select("work_type", "nb_combinaisons", "avg_offres_par_metier")
    return analytics.share_of_total(base, "nb_combinaisons", "share_pct", 1).orderBy(
        F.col("avg_offres_par_metier").desc(), F.col("work_type")
    )


def totals_by(ranked_groups: DataFrame, key: str) -> DataFrame:
    """Sum of ``nb_offres`` per ``key`` over all ranked groups, largest first."""
    return analytics.group_sum(ranked_groups, key, "nb_offres", "total_offres").orderBy(
        F.col("total_offres").desc(), F.col(key)
    )


__all__ = [
    "TOP_JOBS_ORDER",
    "contract_mix_report",
    "contract_profile",
    "enriched",
    "ranked",
    "ranked_from_enriched",
    "supply_demand",
    "top_countries_report",
    "top_jobs",
    "top_titles_report",
    "totals_by",
    "valid_postings",
    "valid_stats",
]
