"""What the valid postings say about demand: skills, months, salaries and sectors.

Each view counts every valid posting once and aggregates before it joins or ranks, so only
groups are shuffled. Postings are read once per view. Beside each view stands the SQL that
states its result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labormart.functions.expressions import is_non_blank, normalize_key, quarter_name, string_member
from labormart.operators.enrich import stats_values
from labormart.operators.reuse import checkpointed
from labormart.plans.oracle_sql import VALID_POSTINGS_CTE, VALID_STATS_CTE, with_ctes
from labormart.plans.pipeline import valid_postings, valid_stats

# A salary band such as $46K-$79K, nothing before or after it.
SALARY_BAND = r"^\$([0-9]+)K-\$([0-9]+)K(?![\s\S])"


def distinct_words(text: str) -> Column:
    """The distinct words of a text, parted by spaces, tabs and line breaks; none for NULL."""
    words = F.split(F.coalesce(text, F.lit("")), "[ \t\r\n]+")
    return F.array_distinct(F.filter(words, lambda word: word != ""))


def skill_demand_by_title(postings: DataFrame) -> DataFrame:
    """Per title and skill: postings that ask for it, their share of the title (%) and lift.

    Lift is that share over the skill's share of all postings: above 1 the skill marks the
    title. A NULL word in every posting counts the postings themselves in the same pass.
    """
    words = F.explode(F.array_append(distinct_words("skills"), F.lit(None))).alias("skill")
    counts = valid_postings(postings).select(F.col("Job_Title").alias("job_title"), words)
    counts = checkpointed(counts.groupBy("job_title", "skill").agg(F.count(F.lit(1)).alias("nb_offres")))
    asked = counts.where("skill is not null")
    titles = counts.where("skill is null").select("job_title", F.col("nb_offres").alias("of_title"))
    market = asked.groupBy("skill").agg(F.sum("nb_offres").alias("with_skill"))
    everything = titles.agg(F.sum("of_title")).first()[0] or 0
    share = F.lit(100.0) * F.col("nb_offres") / F.col("of_title")
    market_share = F.lit(100.0) * F.col("with_skill") / F.lit(everything)
    joined = asked.join(titles, "job_title").join(market, "skill")
    return joined.select("job_title", "skill", "nb_offres", share.alias("share_pct"), (share / market_share).alias("lift"))


def title_demand_trend(postings: DataFrame) -> DataFrame:
    """Per title and month: postings, their share of the month (%), the month before and growth.

    A title that drops out keeps a row with 0 for one month. Where no title has postings in
    the month before there is nothing to compare with, and the previous share is NULL.
    """
    month = F.trunc("Job_Posting_Date", "month")
    counts = valid_postings(postings).groupBy(F.col("Job_Title").alias("job_title"), month.alias("month"))
    counts = checkpointed(counts.agg(F.count(F.lit(1)).alias("n")))
    # Each count is its own month's, and the previous one of the month that follows.
    own, before = (F.struct(F.add_months("month", i).cast("date").alias("month"), *[F.when(F.lit(j == i), F.col("n")).otherwise(0).alias(c) for j, c in enumerate(("nb_offres", "previous"))]) for i in (0, 1))
    pairs = counts.select("job_title", F.inline(F.array(own, before)))
    pairs = pairs.groupBy("job_title", "month").agg(F.sum("nb_offres").alias("nb_offres"), F.sum("previous").alias("previous"))
    months = counts.groupBy("month").agg(F.sum("n").alias("of_month"))
    earlier = months.select(F.add_months("month", 1).alias("month"), F.col("of_month").alias("of_previous"))
    joined = pairs.join(months.join(earlier, "month", "left"), "month")
    share, previous = F.lit(100.0) * F.col("nb_offres") / F.col("of_month"), F.lit(100.0) * F.col("previous") / F.col("of_previous")
    return joined.select(
        "job_title",
        "month",
        "nb_offres",
        share.alias("share_pct"),
        previous.alias("previous_share_pct"),
        F.try_divide(share, previous).alias("growth"),
    )


def salary_band_by_title(postings: DataFrame) -> DataFrame:
    """Per title and country, as typed: postings with a salary band, and the exact medians of its bounds.

    The median of an even number of values is the mean of the two in the middle.
    """
    text = F.trim("Salary_Range")
    low, high = (F.regexp_extract(text, SALARY_BAND, i).cast("double") * 1000 for i in (1, 2))
    bands = valid_postings(postings).where(text.rlike(SALARY_BAND))
    bands = bands.select(F.col("Job_Title").alias("job_title"), F.col("Country").alias("country"), low.alias("low"), high.alias("high"))
    return bands.groupBy("job_title", "country").agg(
        F.count(F.lit(1)).alias("nb_offres"), F.median("low").alias("median_low"), F.median("high").alias("median_high")
    )


def text_member(json: str, name: str) -> Column:
    """A member of a JSON object as it is, when it is a string and not blank; else NULL."""
    text = string_member(F.try_parse_json(json), name)
    return F.when(is_non_blank(text), text)


def top_sectors_by_country(postings: DataFrame) -> DataFrame:
    """Per normalised country and employer sector: postings, share of the country (%) and rank.

    Postings whose profile names no sector make one row with NULL, which has a share but no rank.
    """
    counts = valid_postings(postings).groupBy(normalize_key("Country").alias("country"), text_member("Company_Profile", "Sector").alias("sector"))
    counts = counts.agg(F.count(F.lit(1)).alias("nb_offres"))
    country = Window.partitionBy("country")
    rank = F.rank().over(Window.partitionBy("country", F.col("sector").isNull()).orderBy(F.desc("nb_offres")))
    share = F.lit(100.0) * F.col("nb_offres") / F.sum("nb_offres").over(country)
    return counts.select("country", "sector", "nb_offres", share.alias("share_pct"), F.when(F.col("sector").isNotNull(), rank).alias("rank_in_country"))


def stats_period_matched(postings: DataFrame, stats: DataFrame) -> DataFrame:
    """Valid postings with the all-ages job-seeker count of their own country and quarter, one row each.

    Statistics are reduced to one row per place and quarter before the join, so it multiplies
    nothing. Where several are published their mean counts; where none is a number the quarter
    stands without a count, and where there is none at all it is NULL too.
    """
    own = valid_postings(postings)
    values = stats_values(valid_stats(stats)).where(F.col("tranche_age") == "Total")
    values = values.groupBy("join_country", "date_periode", "tranche_age").agg(F.avg("nb_demandeurs").alias("nb_demandeurs"))
    keyed = own.withColumns({"join_country": normalize_key("Country"), "_quarter": quarter_name("Job_Posting_Date")})
    joined = keyed.join(values.withColumnRenamed("join_country", "_place"), (F.col("join_country") == F.col("_place")) & (F.col("_quarter") == F.col("date_periode")), "left")
    return joined.select("join_country", *own.columns, "nb_demandeurs", "date_periode", "tranche_age")


SKILL_DEMAND_BY_TITLE_SQL = with_ctes(VALID_POSTINGS_CTE, r"""words AS (
  SELECT Job_Title, unnest(list_distinct(list_filter(regexp_split_to_array(coalesce(skills, ''), '[ \t\r\n]+'), lambda w: w <> ''))) AS skill
  FROM valid_postings
),
titles AS (SELECT Job_Title, count(*) AS n FROM valid_postings GROUP BY Job_Title),
market AS (SELECT skill, count(*) AS n FROM words GROUP BY skill),
asked AS (SELECT Job_Title, skill, CAST(count(*) AS BIGINT) AS n FROM words GROUP BY Job_Title, skill)""") + """
SELECT a.Job_Title AS job_title, a.skill, a.n AS nb_offres, 100.0 * a.n / t.n AS share_pct,
       (100.0 * a.n / t.n) / (100.0 * m.n / (SELECT count(*) FROM valid_postings)) AS lift
FROM asked a JOIN titles t ON a.Job_Title = t.Job_Title JOIN market m ON a.skill = m.skill"""

TITLE_DEMAND_TREND_SQL = with_ctes(VALID_POSTINGS_CTE, """counts AS (
  SELECT Job_Title AS job_title, CAST(date_trunc('month', Job_Posting_Date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS n
  FROM valid_postings GROUP BY ALL
),
months AS (SELECT month, CAST(month - INTERVAL 1 MONTH AS DATE) AS before, sum(n) AS n FROM counts GROUP BY month),
wanted AS (SELECT job_title, month FROM counts UNION SELECT job_title, CAST(month + INTERVAL 1 MONTH AS DATE) FROM counts),
shares AS (
  SELECT w.job_title, m.month, coalesce(c.n, 0) AS nb_offres, 100.0 * coalesce(c.n, 0) / m.n AS share_pct,
         100.0 * coalesce(pc.n, 0) / p.n AS previous_share_pct
  FROM wanted w JOIN months m ON w.month = m.month
  LEFT JOIN counts c ON c.job_title = w.job_title AND c.month = m.month
  LEFT JOIN months p ON p.month = m.before
  LEFT JOIN counts pc ON pc.job_title = w.job_title AND pc.month = m.before
)""") + """
SELECT *, CASE WHEN previous_share_pct > 0 THEN share_pct / previous_share_pct END AS growth FROM shares"""

SALARY_BAND_BY_TITLE_SQL = with_ctes(VALID_POSTINGS_CTE, r"""bands AS (
  SELECT Job_Title, Country, regexp_extract(trim(Salary_Range, ' '), '^\$([0-9]+)K-\$([0-9]+)K$', ['low', 'high']) AS band
  FROM valid_postings WHERE regexp_full_match(trim(Salary_Range, ' '), '\$[0-9]+K-\$[0-9]+K')
)""") + """
SELECT Job_Title AS job_title, Country AS country, CAST(count(*) AS BIGINT) AS nb_offres,
       median(CAST(band.low AS DOUBLE) * 1000) AS median_low, median(CAST(band.high AS DOUBLE) * 1000) AS median_high
FROM bands GROUP BY Job_Title, Country"""

TOP_SECTORS_BY_COUNTRY_SQL = with_ctes(VALID_POSTINGS_CTE, """sectors AS (
  SELECT upper(trim(Country, ' ')) AS country,
         CASE WHEN json_valid(Company_Profile) AND json_type(Company_Profile, '$.Sector') = 'VARCHAR'
                   AND trim(json_extract_string(Company_Profile, '$.Sector'), ' ') <> ''
              THEN json_extract_string(Company_Profile, '$.Sector') END AS sector
  FROM valid_postings
),
counts AS (SELECT country, sector, CAST(count(*) AS BIGINT) AS nb_offres FROM sectors GROUP BY country, sector)""") + """
SELECT country, sector, nb_offres, 100.0 * nb_offres / sum(nb_offres) OVER (PARTITION BY country) AS share_pct,
       CASE WHEN sector IS NOT NULL
            THEN CAST(rank() OVER (PARTITION BY country, sector IS NULL ORDER BY nb_offres DESC) AS INTEGER) END AS rank_in_country
FROM counts"""

STATS_PERIOD_MATCHED_SQL = with_ctes(VALID_POSTINGS_CTE, VALID_STATS_CTE) + """, vals AS (
  SELECT upper(trim(champ, ' ')) AS place, date_periode, tranche_age,
         avg(CASE WHEN regexp_full_match(trim(nb_demandeurs, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                  THEN try_cast(trim(nb_demandeurs, ' ') AS DOUBLE) END) AS nb_demandeurs
  FROM valid_stats WHERE tranche_age = 'Total' GROUP BY ALL
)
SELECT upper(trim(p.Country, ' ')) AS join_country, p.*, v.nb_demandeurs, v.date_periode, v.tranche_age
FROM valid_postings p LEFT JOIN vals v
  ON v.place = upper(trim(p.Country, ' '))
 AND v.date_periode = strftime(p.Job_Posting_Date, '%Y') || '-T' || quarter(p.Job_Posting_Date)"""
