"""Views of the labour market: who leads it, where it recruits, and which titles resemble each other.

Every view counts valid postings and aggregates before it ranks, so only groups are shuffled.
Beside each view stands the SQL that states its result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labormart.functions.expressions import is_non_blank, normalize_key, quarter_name
from labormart.operators.reuse import checkpointed
from labormart.plans.demand import distinct_words
from labormart.plans.oracle_sql import VALID_POSTINGS_CTE, with_ctes
from labormart.plans.pipeline import valid_postings

DEEPEST_ZOOM = 10

# Titles compared with as many others in one task, and skills held as dense columns at a time.
TITLES_IN_BLOCK = 1024
SKILLS_AT_ONCE = 2048


def employer_concentration(postings: DataFrame) -> DataFrame:
    """Per country, title and quarter: postings, employers, the concentration of their shares and the leader.

    An employer's postings are its distinct ids, so copies and later deliveries count once.
    ``hhi`` is the Herfindahl-Hirschman index, 10000 where one employer offers everything.
    """
    market = [
        normalize_key("Country").alias("country"),
        normalize_key("Job_Title").alias("job_title"),
        quarter_name("Job_Posting_Date").alias("date_periode"),
    ]
    known = valid_postings(postings).where(F.col("Job_Id").isNotNull() & is_non_blank("Company"))
    employers = known.groupBy(*market, normalize_key("Company").alias("employer")).agg(F.count_distinct("Job_Id").alias("n"))
    squares = F.sum(F.col("n").cast("double") * F.col("n"))
    leader = F.min(F.struct((-F.col("n")).alias("minus_n"), "employer"))
    totals = employers.groupBy("country", "job_title", "date_periode").agg(
        F.sum("n").alias("nb_offres"), F.count(F.lit(1)).alias("nb_employeurs"), squares.alias("squares"), leader.alias("leader")
    )
    total = F.col("nb_offres").cast("double")
    return totals.select(
        "country",
        "job_title",
        "date_periode",
        "nb_offres",
        "nb_employeurs",
        (F.lit(10000.0) * F.col("squares") / (total * total)).alias("hhi"),
        F.col("leader.employer").alias("top_employeur"),
        (F.lit(-100.0) * F.col("leader.minus_n") / total).alias("top_share_pct"),
    )


def _tile(deepest: int) -> tuple[Column, Column]:
    """Column and row of a posting's web map tile at zoom ``deepest``."""
    n, angle = F.lit(float(2**deepest)), F.radians("latitude")
    column = F.pmod(F.floor(n * (F.col("longitude") + 180) / 360), F.lit(2**deepest))
    row = F.floor(n * (1 - F.log(F.tan(angle) + 1 / F.cos(angle)) / F.pi()) / 2)
    return column.cast("int"), row.cast("int")


def recruiting_map_tiles(postings: DataFrame, deepest: int = DEEPEST_ZOOM) -> DataFrame:
    """Per zoom and web map tile: distinct postings, and the title with most of them.

    A posting delivered at several places counts once in every tile that holds any of them. Its
    places at the deepest zoom are put in quadrant order, in which the places of any tile follow
    each other. So a place adds to the tiles that the place before it doesn't share, and all
    zooms are sums of these additions: no posting is repeated for each zoom. Counts of all
    titles together are kept under a NULL title.
    """
    column, row = _tile(deepest)
    placed = valid_postings(postings).where(
        F.col("Job_Id").isNotNull() & F.col("latitude").between(-85, 85) & F.col("longitude").between(-360, 360)
    )
    titles = F.explode(F.array(normalize_key("Job_Title"), F.lit(None))).alias("title")
    places = placed.select("Job_Id", column.alias("x"), row.alias("y"), titles).distinct()

    def spread(c: str) -> Column:  # binary digits read as digits to base 4, which leaves room between them
        return F.conv(F.bin(c), 4, 10).cast("long")

    places = places.withColumn("quadrants", spread("x") + 2 * spread("y"))
    before = F.lag("quadrants").over(Window.partitionBy("Job_Id", "title").orderBy("quadrants"))
    differing = F.length(F.bin(F.col("quadrants").bitwiseXOR(before)))
    first_zoom = F.coalesce(deepest - F.floor((differing - 1) / 2), F.lit(0)).cast("int")
    added = places.select("title", "x", "y", first_zoom.alias("first_zoom")).groupBy("title", "x", "y", "first_zoom").agg(F.count(F.lit(1)).alias("n"))

    zooms = added.select("title", "x", "y", "n", F.explode(F.sequence("first_zoom", F.lit(deepest))).alias("zoom"))
    up = F.expr(f"cast(power(2, {deepest} - zoom) as int)")
    tile = ["zoom", F.floor(F.col("x") / up).cast("int").alias("x"), F.floor(F.col("y") / up).cast("int").alias("y")]
    counts = zooms.groupBy(*tile, "title").agg(F.sum("n").alias("n"))
    top = F.min(F.when(F.col("title").isNotNull(), F.struct((-F.col("n")).alias("minus_n"), "title")))
    tiles = counts.groupBy("zoom", "x", "y").agg(F.max(F.when(F.col("title").isNull(), F.col("n"))).alias("nb_offres"), top.alias("top"))
    return tiles.select("zoom", "x", "y", "nb_offres", F.col("top.title").alias("top_title"), (-F.col("top.minus_n")).alias("nb_top_title"))


def _most_similar(left: pd.DataFrame, right: pd.DataFrame, k: int) -> Iterator[pd.DataFrame]:
    """The ``k`` titles of ``right`` most similar to each of ``left``, from rows (title, skill, weight) of unit length."""
    (rows, titles), (columns, others) = (pd.factorize(side["title"], sort=True) for side in (left, right))
    skills = pd.Index(left["skill"].unique()).intersection(right["skill"].unique())
    similarity = np.zeros((len(titles), len(others)))
    at, other_at = skills.get_indexer(left["skill"]), skills.get_indexer(right["skill"])
    for start in range(0, len(skills), SKILLS_AT_ONCE):
        dense = []
        for side, place, index, n in ((left, at, rows, len(titles)), (right, other_at, columns, len(others))):
            inside = (place >= start) & (place < start + SKILLS_AT_ONCE)
            matrix = np.zeros((n, SKILLS_AT_ONCE))
            matrix[index[inside], place[inside] - start] = side["weight"].to_numpy()[inside]
            dense.append(matrix)
        similarity += dense[0] @ dense[1].T
    similarity = np.round(similarity, 6)
    for title, found in zip(titles, similarity):
        best = np.argsort(-found, kind="stable")  # titles are in order, so ties stay in order
        best = best[(found[best] > 0) & (others[best] != title)][:k]
        yield pd.DataFrame({"job_title": title, "related_title": others[best], "similarity": found[best]})


def related_titles_by_skills(postings: DataFrame, k: int = 10) -> DataFrame:
    """Per title the ``k`` other titles that ask for the most similar skills.

    A skill weighs by the share of the title's postings that ask for it and by how rare it is in
    the market. Titles are compared by the cosine of these weights, block by block: every task
    takes two blocks of titles and keeps the best of each, so no pair of titles becomes a row of
    its own. Neither a title's postings nor a common skill gathers in one task.
    """
    words = F.explode(F.array_append(distinct_words("skills"), F.lit(None))).alias("skill")
    counts = valid_postings(postings).select(normalize_key("Job_Title").alias("title"), words)
    counts = checkpointed(counts.groupBy("title", "skill").agg(F.count(F.lit(1)).alias("n")))
    titles = counts.where("skill is null").select("title", F.col("n").alias("nb_offres"))
    asked = counts.where("skill is not null")
    n_titles, everything = titles.agg(F.count(F.lit(1)), F.coalesce(F.sum("nb_offres"), F.lit(0))).first()
    market = asked.groupBy("skill").agg(F.log(F.lit(float(everything)) / F.sum("n")).alias("rarity")).where("rarity > 0")
    weights = asked.join(market, "skill").join(titles, "title").select("title", "skill", (F.col("n") / F.col("nb_offres") * F.col("rarity")).alias("weight"))
    lengths = weights.groupBy("title").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"))
    blocks = -(-n_titles // TITLES_IN_BLOCK) or 1
    unit = weights.join(lengths, "title").select(
        F.pmod(F.xxhash64("title"), F.lit(blocks)).alias("block"), "title", "skill", (F.col("weight") / F.col("length")).alias("weight")
    )
    unit = checkpointed(unit)
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    left = unit.withColumnRenamed("block", "a").withColumn("b", every).groupBy("a", "b")
    right = unit.withColumnRenamed("block", "b").withColumn("a", every).groupBy("a", "b")

    def compare(one: pd.DataFrame, other: pd.DataFrame) -> pd.DataFrame:
        found = list(_most_similar(one, other, k)) if len(one) and len(other) else []
        return pd.concat(found) if found else pd.DataFrame({"job_title": [], "related_title": [], "similarity": []})

    pairs = left.cogroup(right).applyInPandas(compare, "job_title string, related_title string, similarity double")
    rank = F.row_number().over(Window.partitionBy("job_title").orderBy(F.desc("similarity"), "related_title"))
    best = pairs.withColumn("rank", rank).where(F.col("rank") <= k)
    return best.join(titles.withColumnRenamed("title", "related_title"), "related_title").select("job_title", "related_title", "rank", "similarity", "nb_offres")


EMPLOYER_CONCENTRATION_SQL = with_ctes(VALID_POSTINGS_CTE, """employers AS (
  SELECT upper(trim(Country, ' ')) AS country, upper(trim(Job_Title, ' ')) AS job_title,
         strftime(Job_Posting_Date, '%Y') || '-T' || quarter(Job_Posting_Date) AS date_periode,
         upper(trim(Company, ' ')) AS employer, count(DISTINCT Job_Id) AS n
  FROM valid_postings WHERE Job_Id IS NOT NULL AND trim(Company, ' ') <> '' GROUP BY ALL
),
shares AS (SELECT *, n / sum(n) OVER (PARTITION BY country, job_title, date_periode) AS share FROM employers)""") + """
SELECT country, job_title, date_periode, CAST(sum(n) AS BIGINT) AS nb_offres, count(*) AS nb_employeurs,
       10000 * sum(share * share) AS hhi, first(employer ORDER BY n DESC, employer) AS top_employeur, 100 * max(share) AS top_share_pct
FROM shares GROUP BY country, job_title, date_periode"""

RECRUITING_MAP_TILES_SQL = with_ctes(VALID_POSTINGS_CTE, """placed AS (
  SELECT Job_Id, upper(trim(Job_Title, ' ')) AS title, zoom, power(2, zoom) AS n, longitude, radians(latitude) AS a
  FROM valid_postings, (SELECT unnest(range(11)) AS zoom)
  WHERE Job_Id IS NOT NULL AND latitude BETWEEN -85 AND 85 AND longitude BETWEEN -360 AND 360
),
tiles AS (
  SELECT Job_Id, title, CAST(zoom AS INTEGER) AS zoom,
         (CAST(floor(n * (longitude + 180) / 360) AS INTEGER) % CAST(n AS INTEGER) + CAST(n AS INTEGER)) % CAST(n AS INTEGER) AS x,
         CAST(floor(n * (1 - ln(tan(a) + 1 / cos(a)) / pi()) / 2) AS INTEGER) AS y
  FROM placed
),
titles AS (SELECT zoom, x, y, title, count(DISTINCT Job_Id) AS n FROM tiles GROUP BY ALL),
totals AS (SELECT zoom, x, y, count(DISTINCT Job_Id) AS nb_offres FROM tiles GROUP BY ALL)""") + """
SELECT zoom, x, y, any_value(nb_offres) AS nb_offres, first(title ORDER BY n DESC, title) AS top_title, max(n) AS nb_top_title
FROM titles JOIN totals USING (zoom, x, y) GROUP BY zoom, x, y"""

RELATED_TITLES_BY_SKILLS_SQL = with_ctes(VALID_POSTINGS_CTE, r"""words AS (
  SELECT upper(trim(Job_Title, ' ')) AS title,
         unnest(list_distinct(list_filter(regexp_split_to_array(coalesce(skills, ''), '[ \t\r\n]+'), lambda w: w <> ''))) AS skill
  FROM valid_postings
),
titles AS (SELECT upper(trim(Job_Title, ' ')) AS title, count(*) AS n FROM valid_postings GROUP BY ALL),
market AS (SELECT skill, ln((SELECT count(*) FROM valid_postings) / count(*)) AS rarity FROM words GROUP BY skill),
weights AS (
  SELECT w.title, w.skill, count(*) / any_value(t.n) * any_value(m.rarity) AS weight
  FROM words w JOIN titles t ON w.title = t.title JOIN market m ON w.skill = m.skill GROUP BY w.title, w.skill
),
lengths AS (SELECT title, sqrt(sum(weight * weight)) AS length FROM weights GROUP BY title),
pairs AS (
  SELECT a.title AS job_title, b.title AS related_title,
         round(sum(a.weight * b.weight) / any_value(la.length * lb.length), 6) AS similarity
  FROM weights a JOIN weights b ON a.skill = b.skill AND a.title <> b.title
  JOIN lengths la ON la.title = a.title JOIN lengths lb ON lb.title = b.title
  WHERE la.length > 0 AND lb.length > 0 GROUP BY a.title, b.title
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY job_title ORDER BY similarity DESC, related_title) AS INTEGER) AS rank
  FROM pairs WHERE similarity > 0
)""") + """
SELECT r.job_title, r.related_title, r.rank, r.similarity, t.n AS nb_offres
FROM ranked r JOIN titles t ON t.title = r.related_title WHERE r.rank <= 10"""
