"""Delivery monitoring: how clean and how timely each day's postings are.

Both jobs are aggregates over the raw postings with partial aggregation before
every shuffle; re-deliveries are found through per-key first-seen days joined
back on equality keys, never by pairing a posting's deliveries with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labormart.operators import approx
from labormart.plans import pipeline

# A posting is late when it is delivered more than this many days after its posting date.
LATE_AFTER_DAYS = 7


def delivery_quality_by_day(postings: DataFrame) -> DataFrame:
    """Per delivery day: rows, exact copies, re-delivered postings, changed salaries.

    ``n_exact_copies`` is rows minus distinct rows of that day.
    ``n_redelivered`` counts rows whose ``Job_Id`` was first delivered on an
    earlier day. ``n_salary_changed`` counts those re-delivered rows whose
    ``Salary_Range`` text (NULL included) had never been delivered for that
    ``Job_Id`` before this day.

    Rows and distinct rows per day come from one aggregate over all columns
    (the distinct rows with their number of copies; a partial aggregate, so
    copies collapse before the shuffle). Re-deliveries need only three
    columns: they come from a narrow aggregate per ``(Job_Id, day, salary)``
    that the first-seen days and the flags share.
    """
    distinct_rows = postings.groupBy(*postings.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_day = distinct_rows.groupBy("batch_day").agg(
        F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
    )
    salary_key = F.coalesce(F.col("Salary_Range"), F.lit("\u0000"))
    keyed = (
        postings.where(F.col("Job_Id").isNotNull())
        .groupBy("Job_Id", "batch_day", salary_key.alias("_salary"))
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    first_day = keyed.groupBy("Job_Id").agg(F.min("batch_day").alias("_first_day"))
    first_salary_day = keyed.groupBy("Job_Id", "_salary").agg(F.min("batch_day").alias("_salary_day"))
    redelivered = F.col("_first_day") < F.col("batch_day")
    changed = redelivered & (F.col("_salary_day") == F.col("batch_day"))
    flagged = (
        keyed.join(first_day, "Job_Id")
        .join(first_salary_day, ["Job_Id", "_salary"])
        .groupBy("batch_day")
        .agg(
            F.sum(F.when(redelivered, F.col("_copies")).otherwise(0)).alias("n_redelivered"),
            F.sum(F.when(changed, F.col("_copies")).otherwise(0)).alias("n_salary_changed"),
        )
    )
    return (
        per_day.join(flagged, "batch_day", "left")
        .select(
            "batch_day",
            "n_rows",
            (F.col("n_rows") - F.col("n_distinct")).alias("n_exact_copies"),
            F.coalesce(F.col("n_redelivered"), F.lit(0)).cast("long").alias("n_redelivered"),
            F.coalesce(F.col("n_salary_changed"), F.lit(0)).cast("long").alias("n_salary_changed"),
        )
        .orderBy("batch_day")
    )


def posting_delay_by_country(postings: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per raw country of valid postings: delivery delay counts and quantiles (days).

    ``delay_days`` is ``batch_day - Job_Posting_Date``. Returns ``n_valid``,
    ``n_late`` (delay above ``late_after_days``), ``n_before_posting`` (delivered
    before the posting date) and approximate median and 95th-percentile delays.
    """
    valid = pipeline.valid_postings(postings).select(
        "Country", F.datediff("batch_day", "Job_Posting_Date").alias("delay_days")
    )
    counts = valid.groupBy("Country").agg(
        F.count(F.lit(1)).alias("n_valid"),
        F.count_if(F.col("delay_days") > late_after_days).alias("n_late"),
        F.count_if(F.col("delay_days") < 0).alias("n_before_posting"),
        F.percentile_approx("delay_days", [0.5, 0.95], approx.QUANTILE_ACCURACY).alias("_q"),
    )
    return counts.select(
        "Country",
        "n_valid",
        "n_late",
        "n_before_posting",
        F.col("_q")[0].alias("median_delay_days"),
        F.col("_q")[1].alias("p95_delay_days"),
    )


DELIVERY_QUALITY_BY_DAY_SQL = """WITH keyed AS (
  SELECT *, coalesce(Salary_Range, chr(0)) AS _salary FROM job_postings WHERE Job_Id IS NOT NULL
),
first_day AS (SELECT Job_Id, min(batch_day) AS _first_day FROM keyed GROUP BY Job_Id),
first_salary_day AS (SELECT Job_Id, _salary, min(batch_day) AS _salary_day FROM keyed GROUP BY Job_Id, _salary),
flagged AS (
  SELECT k.batch_day,
         CAST(count_if(f._first_day < k.batch_day) AS BIGINT) AS n_redelivered,
         CAST(count_if(f._first_day < k.batch_day AND s._salary_day = k.batch_day) AS BIGINT) AS n_salary_changed
  FROM keyed k JOIN first_day f USING (Job_Id) JOIN first_salary_day s USING (Job_Id, _salary)
  GROUP BY k.batch_day
),
rows AS (SELECT batch_day, CAST(count(*) AS BIGINT) AS n_rows FROM job_postings GROUP BY batch_day),
distinct_rows AS (
  SELECT batch_day, CAST(count(*) AS BIGINT) AS n_distinct FROM (SELECT DISTINCT * FROM job_postings) GROUP BY batch_day
)
SELECT r.batch_day, r.n_rows, r.n_rows - d.n_distinct AS n_exact_copies,
       coalesce(f.n_redelivered, 0) AS n_redelivered, coalesce(f.n_salary_changed, 0) AS n_salary_changed
FROM rows r JOIN distinct_rows d USING (batch_day) LEFT JOIN flagged f USING (batch_day)
ORDER BY r.batch_day"""
