"""Demand views that complement the published marts.

* :func:`title_share_by_country` counts each valid posting once and gives each
  title's share of its country's postings, so countries of very different
  size can be compared.
* :func:`supply_demand_latest_quarter` sets postings against one job-seeker
  figure per key, the latest seasonally adjusted count for all ages, instead
  of the mean over every period and age band that the fan-out join produces.

Both are aggregates with partial aggregation before the shuffle; the
statistics side is reduced to one row per key before it is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labormart.functions.expressions import normalize_key, round_half_up, to_double_strict
from labormart.operators.enrich import postings_by_key
from labormart.plans import pipeline
from labormart.plans.oracle_sql import VALID_POSTINGS_CTE, VALID_STATS_CTE, with_ctes

# The statistics slice used for the latest-quarter comparison: all ages, seasonally adjusted.
ALL_AGES = "Total"
ADJUSTED = "CVS-CJO"


def title_share_by_country(postings: DataFrame) -> DataFrame:
    """Per raw country and title: valid postings, share of the country (%), rank by count.

    Rank and country total both come from one histogram of
    ``(country, count)`` pairs (rank = 1 + titles with a larger count; total =
    sum of count x titles), joined back once, NULL-safe, in the same job. No
    country's titles are gathered into one task and postings are read once.
    """
    counts = (
        pipeline.valid_postings(postings).groupBy("Country", "Job_Title").agg(F.count(F.lit(1)).alias("n_postings"))
    )
    hist = counts.groupBy("Country", "n_postings").agg(F.count(F.lit(1)).alias("_titles"))
    per_country = Window.partitionBy("Country")
    larger = per_country.orderBy(F.col("n_postings").desc()).rowsBetween(Window.unboundedPreceding, -1)
    summary = hist.select(
        F.col("Country").alias("_r_country"),
        F.col("n_postings").alias("_r_n"),
        (F.coalesce(F.sum("_titles").over(larger), F.lit(0)) + F.lit(1)).cast("int").alias("rank_in_country"),
        F.sum(F.col("n_postings") * F.col("_titles")).over(per_country).alias("_country_total"),
    )
    joined = counts.join(
        summary,
        F.col("Country").eqNullSafe(F.col("_r_country")) & F.col("n_postings").eqNullSafe(F.col("_r_n")),
        "left",
    )
    return joined.select(
        "Country",
        "Job_Title",
        "n_postings",
        round_half_up(F.lit(100.0) * F.col("n_postings") / F.col("_country_total"), 2).alias("share_pct"),
        "rank_in_country",
    )


def latest_quarter_stats(stats: DataFrame) -> DataFrame:
    """Per normalised key: the latest period with a numeric all-ages adjusted value, and its mean value.

    Periods are ``YYYY-Tq`` text, which sorts in time order.
    """
    values = (
        pipeline.valid_stats(stats)
        .where((F.col("tranche_age") == ALL_AGES) & (F.col("correction") == ADJUSTED))
        .select(
            normalize_key("champ").alias("join_key"),
            "date_periode",
            to_double_strict("nb_demandeurs").alias("demandeurs"),
        )
        .where(F.col("demandeurs").isNotNull())
    )
    per_period = values.groupBy("join_key", "date_periode").agg(F.avg("demandeurs").alias("demandeurs"))
    latest = per_period.groupBy("join_key").agg(F.max("date_periode").alias("date_periode"))
    return per_period.join(latest, ["join_key", "date_periode"])


def supply_demand_latest_quarter(postings: DataFrame, stats: DataFrame) -> DataFrame:
    """Per key with statistics: valid postings (each once), latest job seekers, ratio."""
    joined = postings_by_key(pipeline.valid_postings(postings)).join(latest_quarter_stats(stats), "join_key")
    seekers = round_half_up("demandeurs", 2)
    per_thousand = F.try_divide(F.lit(1000.0) * F.col("n_postings"), seekers)
    return joined.select(
        F.col("join_key").alias("country"),
        "date_periode",
        F.col("n_postings").alias("nb_offres_total"),
        seekers.alias("nb_demandeurs"),
        round_half_up(per_thousand, 4).alias("offres_pour_1000_demandeurs"),
    ).orderBy(F.col("nb_offres_total").desc(), F.col("country"))


TITLE_SHARE_BY_COUNTRY_SQL = with_ctes(VALID_POSTINGS_CTE, """counts AS (
  SELECT Country, Job_Title, CAST(count(*) AS BIGINT) AS n_postings FROM valid_postings GROUP BY Country, Job_Title
)""") + """SELECT Country, Job_Title, n_postings,
       CAST(round(CAST(CAST(100.0 * n_postings / sum(n_postings) OVER (PARTITION BY Country) AS VARCHAR)
                  AS DECIMAL(38,20)), 2) AS DOUBLE) AS share_pct,
       CAST(rank() OVER (PARTITION BY Country ORDER BY n_postings DESC) AS INTEGER) AS rank_in_country
FROM counts"""

SUPPLY_DEMAND_LATEST_QUARTER_SQL = with_ctes(VALID_POSTINGS_CTE, VALID_STATS_CTE) + """, vals AS (
  SELECT upper(trim(champ, ' ')) AS join_key, date_periode,
         CASE WHEN regexp_full_match(trim(nb_demandeurs, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN try_cast(trim(nb_demandeurs, ' ') AS DOUBLE) END AS demandeurs
  FROM valid_stats WHERE tranche_age = 'Total' AND correction = 'CVS-CJO'
),
per_period AS (
  SELECT join_key, date_periode, avg(demandeurs) AS demandeurs FROM vals WHERE demandeurs IS NOT NULL
  GROUP BY join_key, date_periode
),
latest AS (SELECT join_key, max(date_periode) AS date_periode FROM per_period GROUP BY join_key),
posting_keys AS (
  SELECT upper(trim(Country, ' ')) AS join_key, CAST(count(*) AS BIGINT) AS n FROM valid_postings GROUP BY 1
),
joined AS (
  SELECT p.join_key, l.date_periode, p.n,
         CAST(round(CAST(CAST(pp.demandeurs AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS seekers
  FROM posting_keys p JOIN latest l USING (join_key) JOIN per_period pp USING (join_key, date_periode)
)
SELECT join_key AS country, date_periode, n AS nb_offres_total, seekers AS nb_demandeurs,
       CAST(round(CAST(CAST(CASE WHEN seekers <> 0 THEN 1000.0 * n / seekers END AS VARCHAR) AS DECIMAL(38,20)), 4)
            AS DOUBLE) AS offres_pour_1000_demandeurs
FROM joined ORDER BY nb_offres_total DESC, country"""
