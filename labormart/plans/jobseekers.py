"""How the number of job seekers changes from quarter to quarter, with the SQL that states it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labormart.functions.expressions import normalize_key, to_double_strict
from labormart.plans.oracle_sql import VALID_STATS_CTE, with_ctes
from labormart.plans.pipeline import valid_stats

ADJUSTED = "CVS-CJO"
# A quarter such as 2024-T2, nothing before or after it.
QUARTER = r"^([0-9]{4})-T([1-4])(?![\s\S])"


def jobseeker_trend_by_region(stats: DataFrame) -> DataFrame:
    """Per region, age band and quarter: job seekers, and the change in percent from a quarter and a year before.

    Only seasonally adjusted figures count. The latest revision of a quarter replaces older ones;
    where it gives several numbers, their mean counts. A quarter without a figure between two that
    have one stands with NULL, so that no change is taken over a gap.
    """
    year, of_year = (F.regexp_extract("date_periode", QUARTER, i).cast("int") for i in (1, 2))
    number = to_double_strict("nb_demandeurs")
    figures = valid_stats(stats).where((F.col("correction") == ADJUSTED) & F.col("date_periode").rlike(QUARTER) & number.isNotNull())
    figures = figures.select(normalize_key("champ").alias("region"), "tranche_age", (year * 4 + of_year - 1).alias("quarter"), "date_maj", number.alias("n"))
    revisions = figures.distinct().groupBy("region", "tranche_age", "quarter", "date_maj").agg(F.avg("n").alias("n"))
    latest = revisions.groupBy("region", "tranche_age", "quarter").agg(F.max(F.struct("date_maj", "n"))["n"].alias("n"))  # NULL is the smallest

    series = Window.partitionBy("region", "tranche_age").orderBy("quarter")
    until = F.coalesce(F.lead("quarter").over(series) - 1, F.col("quarter"))
    filled = latest.withColumn("until", until).select("region", "tranche_age", F.col("quarter").alias("known"), F.explode(F.sequence("quarter", "until")).alias("quarter"), "n")
    filled = filled.withColumn("n", F.when(F.col("quarter") == F.col("known"), F.col("n")))

    def change(quarters: int):
        earlier = F.lag("n", quarters).over(series)
        return F.try_divide(F.lit(100.0) * (F.col("n") - earlier), earlier)

    name = F.format_string("%04d-T%d", F.floor(F.col("quarter") / 4), F.col("quarter") % 4 + 1)
    return filled.select(
        "region",
        "tranche_age",
        name.alias("date_periode"),
        F.col("n").alias("nb_demandeurs"),
        change(1).alias("quarter_change_pct"),
        change(4).alias("year_change_pct"),
    )


JOBSEEKER_TREND_BY_REGION_SQL = with_ctes(VALID_STATS_CTE, """figures AS (
  SELECT upper(trim(champ, ' ')) AS region, tranche_age, CAST(left(date_periode, 4) AS INTEGER) * 4 + CAST(right(date_periode, 1) AS INTEGER) - 1 AS q,
         date_maj, try_cast(trim(nb_demandeurs, ' ') AS DOUBLE) AS n
  FROM valid_stats
  WHERE correction = 'CVS-CJO' AND regexp_full_match(date_periode, '[0-9]{4}-T[1-4]')
    AND regexp_full_match(trim(nb_demandeurs, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
),
newest AS (SELECT * FROM figures QUALIFY rank() OVER (PARTITION BY region, tranche_age, q ORDER BY date_maj DESC NULLS LAST) = 1),
vals AS (SELECT region, tranche_age, q, avg(DISTINCT n) AS n FROM newest GROUP BY ALL),
calendar AS (SELECT region, tranche_age, unnest(range(min(q), max(q) + 1)) AS q FROM vals GROUP BY region, tranche_age)""") + """
SELECT c.region, c.tranche_age, printf('%04d-T%d', c.q // 4, c.q % 4 + 1) AS date_periode, v.n AS nb_demandeurs,
       100 * (v.n - b.n) / nullif(b.n, 0) AS quarter_change_pct, 100 * (v.n - y.n) / nullif(y.n, 0) AS year_change_pct
FROM calendar c
LEFT JOIN vals v ON v.region = c.region AND v.tranche_age = c.tranche_age AND v.q = c.q
LEFT JOIN vals b ON b.region = c.region AND b.tranche_age = c.tranche_age AND b.q = c.q - 1
LEFT JOIN vals y ON y.region = c.region AND y.tranche_age = c.tranche_age AND y.q = c.q - 4"""
