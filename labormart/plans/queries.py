"""Named jobs over a tables folder: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds ``job_postings.parquet``, ``jobseeker_stats.parquet`` and
``posting_files.parquet``. Jobs that write (landing, snapshots, quarantine) put
their output in a fresh run folder under the session's shared checkpoint
folder (``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labormart.functions.expressions import normalize_key, parse_lenient_date, to_double_strict
from labormart.operators import analytics, approx, enrich, history, quality, serving, upsert
from labormart.plans import demand, insights, jobseekers, layers, markets, monitoring, pipeline, publication
from labormart.session import new_run_dir, shared_dir
from labormart.sources.csv_files import header_collisions, header_fields
from labormart.sources.snapshots import PARTITION_COLUMNS, land_by_day, read_snapshots, stamp_run_date, write_dated_snapshot, write_whole_table
from labormart.sources.tables import read_posting_files, read_postings, read_stats

# The run date of jobs that write a dated snapshot of the whole tables folder.
RUN_DATE = "2024-07-01"

# --------------------------------------------------------------------------- Silver


def silver_valid_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings passing the five validation rules, posting date parsed."""
    return pipeline.valid_postings(read_postings(spark, tables_dir))


def silver_valid_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics rows for category A, both sexes, carrying a job-seeker value."""
    return pipeline.valid_stats(read_stats(spark, tables_dir))


def _stored_snapshot(df: DataFrame, folder: str) -> DataFrame:
    """``df`` written as the run date's snapshot in ``folder`` and read back."""
    write_dated_snapshot(df, folder, RUN_DATE)
    return read_snapshots(df.sparkSession, folder, RUN_DATE).drop(*PARTITION_COLUMNS)


def silver_enriched(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Valid postings with their country's statistics rows attached (left join), stored as a dated snapshot."""
    joined = pipeline.enriched(read_postings(spark, tables_dir), read_stats(spark, tables_dir))
    return _stored_snapshot(joined, f"{out_root or new_run_dir(spark, 'silver')}/{layers.SILVER_ENRICHED}")


def silver_ranked(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Title x raw country x work-type groups counted over joined rows and ranked, stored as a dated snapshot."""
    return _stored_snapshot(_ranked(spark, tables_dir), f"{out_root or new_run_dir(spark, 'silver')}/{layers.SILVER_RANKED}")


def _ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranked groups for jobs that need no snapshot of them."""
    return pipeline.ranked(read_postings(spark, tables_dir), read_stats(spark, tables_dir))


def silver_ranked_no_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranked groups with each posting counted once."""
    return pipeline.ranked(read_postings(spark, tables_dir), read_stats(spark, tables_dir), fan_out=False)


def silver_ranked_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One independent ranking per delivery day (``batch_day``)."""
    ranked = pipeline.ranked(read_postings(spark, tables_dir), read_stats(spark, tables_dir), extra_keys=["batch_day"])
    return ranked.select(*pipeline.RANKED_COLUMNS, "batch_day")


def top5_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups ranked 1 to 5 in every country, ties included."""
    return analytics.top_per_group(_ranked(spark, tables_dir), 5)


def stats_by_country_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid statistics reduced to one row per normalised key."""
    return enrich.stats_by_key(silver_valid_stats(spark, tables_dir))


def join_fanout_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per posting key: postings, matching statistics rows and joined rows."""
    return enrich.join_fanout_audit(silver_valid_postings(spark, tables_dir), silver_valid_stats(spark, tables_dir))


# --------------------------------------------------------------------------- Gold


def _published(spark: SparkSession, name: str, mart: DataFrame, order: Sequence[Column | str], out_root: str | None) -> DataFrame:
    """``mart`` stored whole as table ``name`` and read back in its order."""
    store = layers.ParquetMartStore(spark, out_root or new_run_dir(spark, "marts"))
    store.replace(name, mart)
    return store.read(name).orderBy(*order)


def mart_top_jobs(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Leading groups per country (count >= 30, rank <= 20), published as a table."""
    return _published(spark, layers.MART_TOP_JOBS, _top_jobs(spark, tables_dir), serving.TOP_JOBS_ORDER, out_root)


def mart_supply_demand(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Per normalised country with numeric statistics: joined postings, mean, ratio, published as a table."""
    return _published(spark, layers.MART_SUPPLY_DEMAND, _supply_demand(spark, tables_dir), _supply_demand_order(), out_root)


def mart_contract_profile(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Per work type over all ranked groups: group count, mean count, mean rank, published as a table."""
    return _published(spark, layers.MART_CONTRACT_PROFILE, _contract_profile(spark, tables_dir), _contract_profile_order(), out_root)


def _supply_demand_order() -> list[Column]:
    return [F.desc("nb_offres_total"), F.asc("country")]


def _contract_profile_order() -> list[Column]:
    return [F.desc("avg_offres_par_metier"), F.asc("work_type")]


def _top_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pipeline.top_jobs(_ranked(spark, tables_dir))


def _supply_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pipeline.supply_demand(read_postings(spark, tables_dir), read_stats(spark, tables_dir))


def _contract_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pipeline.contract_profile(_ranked(spark, tables_dir))


def mart_top_jobs_no_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leading groups per country when each posting counts once."""
    return pipeline.top_jobs(silver_ranked_no_fanout(spark, tables_dir))


def mart_supply_demand_no_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings against job seekers per normalised country, each posting counted once."""
    return pipeline.supply_demand(read_postings(spark, tables_dir), read_stats(spark, tables_dir), fan_out=False)


def mart_contract_profile_no_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work-type profile over the groups counted without fan-out."""
    return pipeline.contract_profile(silver_ranked_no_fanout(spark, tables_dir))


def top_jobs_all_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-jobs mart over every daily Silver snapshot, each row tagged with its day."""
    by_day = silver_ranked_by_day(spark, tables_dir)
    return analytics.mart_top_jobs(by_day, extra_cols=[F.col("batch_day").alias("snapshot_day")])


def contract_profile_all_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract-profile mart over the pooled rows of every daily Silver snapshot."""
    return pipeline.contract_profile(silver_ranked_by_day(spark, tables_dir))


def title_totals_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined postings per job title over all ranked groups (no top-jobs cut)."""
    return pipeline.totals_by(_ranked(spark, tables_dir), "Job_Title")


def country_totals_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined postings per raw country over all ranked groups (no top-jobs cut)."""
    return pipeline.totals_by(_ranked(spark, tables_dir), "Country")


# --------------------------------------------------------------------------- read paths


def serve_top_jobs(spark: SparkSession, tables_dir: str, page: int = 1, page_size: int = 20) -> DataFrame:
    """One page of the top-jobs mart for all countries, with totals."""
    return serving.page_of(_top_jobs(spark, tables_dir), serving.TOP_JOBS_ORDER, page, page_size)


def serve_top_jobs_country(
    spark: SparkSession, tables_dir: str, country: str | None = "France", page: int = 2, page_size: int = 5
) -> DataFrame:
    """One page of the top-jobs mart for one country matched exactly."""
    serving.check_page_args(page, page_size)
    postings = serving.filter_optional(read_postings(spark, tables_dir), "Country", country)  # ranks are per country
    mart = pipeline.top_jobs(pipeline.ranked(postings, read_stats(spark, tables_dir)))
    return serving.page_of(mart, serving.TOP_JOBS_ORDER, page, page_size)


def serve_top_jobs_country_loose(
    spark: SparkSession, tables_dir: str, country: str | None = "france", page: int = 1, page_size: int = 50
) -> DataFrame:
    """One page of the top-jobs mart for one country matched ignoring case and accents."""
    serving.check_page_args(page, page_size)
    postings = serving.filter_loose(read_postings(spark, tables_dir), "Country", country)
    mart = pipeline.top_jobs(pipeline.ranked(postings, read_stats(spark, tables_dir)))
    return serving.page_of(mart, serving.TOP_JOBS_ORDER, page, page_size)


def serve_supply_demand(spark: SparkSession, tables_dir: str, page: int = 1, page_size: int = 20) -> DataFrame:
    """One page of the supply-and-demand mart, largest posting count first."""
    return serving.page_of(_supply_demand(spark, tables_dir), _supply_demand_order(), page, page_size)


def serve_contract_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole contract-profile mart, highest mean count first."""
    return _contract_profile(spark, tables_dir).orderBy(*_contract_profile_order())


def page_totals_by_country(spark: SparkSession, tables_dir: str, page_size: int = 20) -> DataFrame:
    """Per country of the top-jobs mart: row count and page count."""
    return serving.page_totals(_top_jobs(spark, tables_dir), "country", page_size)


def top_jobs_all_pages(spark: SparkSession, tables_dir: str, page_size: int = 20) -> DataFrame:
    """The whole top-jobs mart with each row's page and position."""
    return serving.all_pages(_top_jobs(spark, tables_dir), serving.TOP_JOBS_ORDER, page_size)


def report_top_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten titles with the most postings summed over the top-jobs mart."""
    return pipeline.top_titles_report(_top_jobs(spark, tables_dir), 10)


def report_top_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fifteen countries with the most postings summed over the top-jobs mart."""
    return pipeline.top_countries_report(_top_jobs(spark, tables_dir), 15)


def report_contract_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work-type share of all groups and mean postings per group."""
    return pipeline.contract_mix_report(_contract_profile(spark, tables_dir))


# --------------------------------------------------------------------------- audits


def validation_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings surviving each rule applied in order, in one pass."""
    postings = read_postings(spark, tables_dir)
    return quality.validation_funnel(postings, quality.posting_rules(postings))


def stats_validation_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics rows surviving each statistics rule applied in order."""
    return quality.validation_funnel(read_stats(spark, tables_dir), quality.stats_rules())


def rule_failure_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows failing each posting rule on its own."""
    postings = read_postings(spark, tables_dir)
    return quality.rule_failure_counts(postings, quality.posting_rules(postings))


def parse_posting_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each distinct raw posting-date text parses."""
    postings = read_postings(spark, tables_dir).where(F.col("Job_Posting_Date").isNotNull())
    return postings.groupBy(F.col("Job_Posting_Date").alias("raw_date")).agg(
        F.count(F.lit(1)).alias("n_rows")
    ).select("raw_date", parse_lenient_date("raw_date").alias("posting_date"), "n_rows")


def normalize_country_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which raw country spellings share a normalised join key."""
    postings = read_postings(spark, tables_dir).where(F.col("Country").isNotNull())
    return postings.groupBy(F.col("Country").alias("country_raw")).agg(F.count(F.lit(1)).alias("n_rows")).select(
        "country_raw", normalize_key("country_raw").alias("join_key"), "n_rows"
    )


def jobseeker_count_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each distinct raw job-seeker text converts to a number."""
    stats = read_stats(spark, tables_dir).where(F.col("nb_demandeurs").isNotNull())
    return stats.groupBy(F.col("nb_demandeurs").alias("raw_value")).agg(F.count(F.lit(1)).alias("n_rows")).select(
        "raw_value", to_double_strict("raw_value").alias("demandeurs"), "n_rows"
    )


# --------------------------------------------------------------------------- estimates


def approx_distinct_titles_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct job titles per raw country among valid postings."""
    return approx.distinct_per_group(silver_valid_postings(spark, tables_dir), "Country", "Job_Title", "titles_est")


def approx_jobseeker_median_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median job-seeker count per normalised key of the valid statistics."""
    values = enrich.stats_values(silver_valid_stats(spark, tables_dir))
    return approx.median_per_group(values.withColumnRenamed("join_country", "join_key"), "join_key", "nb_demandeurs", "median_est")


def approx_top_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent job titles among valid postings, with their counts."""
    return approx.top_k_frequent(silver_valid_postings(spark, tables_dir), "Job_Title", 10, "job_title", "n_est")


# --------------------------------------------------------------------------- writes and layers


def _partition_strings(df: DataFrame) -> DataFrame:
    """Read-back partition columns as the zero-padded strings that were written."""
    return df.withColumns(
        {
            "year": F.lpad(F.col("year").cast("string"), 4, "0"),
            "month": F.lpad(F.col("month").cast("string"), 2, "0"),
            "day": F.lpad(F.col("day").cast("string"), 2, "0"),
        }
    )


def quarantine_invalid_postings(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Write valid and invalid postings to separate tables; return the invalid ones.

    Each invalid row keeps its raw columns and gets ``failed_rule``, the first
    rule it fails (salary, date, country, work_type, title).
    """
    root = out_root or new_run_dir(spark, "quarantine")
    postings = read_postings(spark, tables_dir)
    valid, rejected = quality.split_by_rules(postings, quality.posting_rules(postings))
    valid.write.mode("overwrite").parquet(f"{root}/valid_postings")
    rejected.write.mode("overwrite").parquet(f"{root}/quarantined_postings")
    return spark.read.parquet(f"{root}/quarantined_postings")


def _postings_history(spark: SparkSession, tables_dir: str, root: str) -> str:
    """Build the stored history of postings: the backlog in one merge, then the newest delivery day like a daily run.

    Rows without a ``Job_Id`` are set aside in their own table.
    """
    keyed, no_key = upsert.split_null_keys(read_postings(spark, tables_dir), "Job_Id")
    no_key.write.mode("overwrite").parquet(f"{root}/postings_without_id")
    newest = keyed.agg(F.max("batch_day")).first()[0]
    for part in (F.col("batch_day") < F.lit(newest), F.col("batch_day") == F.lit(newest)):
        history.merge_deliveries(keyed.where(part), f"{root}/postings_history", "Job_Id", "batch_day")
    return f"{root}/postings_history"


def current_postings_upsert(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Current postings keyed by ``Job_Id``, the latest delivery winning: the open rows of the stored history."""
    folder = _postings_history(spark, tables_dir, out_root or new_run_dir(spark, "current-postings"))
    return history.read_current(spark, folder, "Job_Id", "batch_day")


def posting_change_history(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Every content that a posting was delivered with, and from when until when."""
    folder = _postings_history(spark, tables_dir, out_root or new_run_dir(spark, "postings-history"))
    return history.read_history(spark, folder, "Job_Id")


def bronze_overwrite_snapshot(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Land all postings under 2024-07-01, then under 2024-07-02; only the second remains."""
    root = out_root or new_run_dir(spark, "bronze-overwrite")
    postings = read_postings(spark, tables_dir).drop("batch_day")
    for run_date in ("2024-07-01", "2024-07-02"):
        write_whole_table(stamp_run_date(postings, run_date), root)
    return read_snapshots(spark, root, "all")


def backfill_bronze_by_day(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Land each delivery day as its own partition, then re-land 2024-03-01..07.

    Returns the rows per landed partition, read back.
    """
    root = out_root or new_run_dir(spark, "bronze-by-day")
    postings = read_postings(spark, tables_dir)
    land_by_day(postings, root, "batch_day")
    first = dt.date(2024, 3, 1)
    land_by_day(postings, root, "batch_day", [first + dt.timedelta(days=i) for i in range(7)])
    landed = read_snapshots(spark, root, "all")
    return landed.groupBy("year", "month", "day").agg(F.count(F.lit(1)).alias("n_rows"))


def latest_snapshot_scan(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Land postings by delivery day, then read only the latest day's partition."""
    root = out_root or new_run_dir(spark, "bronze-latest")
    land_by_day(read_postings(spark, tables_dir), root, "batch_day")
    return read_snapshots(spark, root, "latest")


def sanitize_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw and cleaned header names of every delivered file; fails on a case-insensitive clash."""
    headers = header_fields(read_posting_files(spark, tables_dir))
    clashes = header_collisions(headers).take(5)
    if clashes:
        raise ValueError(f"cleaned header names collide ignoring case: {[r.asDict() for r in clashes]}")
    return headers


def bronze_stats(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Land the statistics table as Bronze under run date 2024-07-01; return it read back.

    In production the statistics come from the statistics database
    (:func:`labormart.sources.jdbc.read_table`); here the same rows are read
    from the tables folder.
    """
    root = out_root or new_run_dir(spark, "bronze-stats")
    layers.land_stats(read_stats(spark, tables_dir), root, RUN_DATE)
    return _partition_strings(read_snapshots(spark, f"{root}/{layers.BRONZE_STATS}", "all"))


def processor_run(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Refining layer for run date 2024-07-01 over the tables standing for Bronze."""
    root = out_root or new_run_dir(spark, "silver")
    return layers.processor_run(spark, read_postings(spark, tables_dir), read_stats(spark, tables_dir), root, RUN_DATE)


def datamart_run(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Refine one Silver snapshot, then publish the three marts to a mart store.

    The marts go to a Parquet mart store in the run folder; a
    :class:`labormart.plans.layers.JdbcMartStore` publishes to a database instead.
    """
    root = out_root or new_run_dir(spark, "gold")
    processor_run(spark, tables_dir, f"{root}/silver").collect()
    store = layers.ParquetMartStore(spark, f"{root}/marts")
    return layers.datamart_run(spark, f"{root}/silver", store)


# --------------------------------------------------------------------------- monitoring


def delivery_quality_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery day: rows, exact copies, re-delivered postings and changed salaries."""
    return monitoring.delivery_quality_by_day(read_postings(spark, tables_dir))


def posting_delay_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country of valid postings: late and early deliveries and delay quantiles."""
    return monitoring.posting_delay_by_country(read_postings(spark, tables_dir))


# --------------------------------------------------------------------------- insights


def title_share_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each title's share of its country's valid postings, each posting counted once."""
    return insights.title_share_by_country(read_postings(spark, tables_dir))


def supply_demand_latest_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid postings per key against the latest adjusted all-ages job-seeker count."""
    return insights.supply_demand_latest_quarter(read_postings(spark, tables_dir), read_stats(spark, tables_dir))


def skill_demand_by_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skills that each title asks for, and how much they set it apart from the market."""
    return demand.skill_demand_by_title(read_postings(spark, tables_dir))


def title_demand_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each title's share of the postings from month to month."""
    return demand.title_demand_trend(read_postings(spark, tables_dir))


def salary_band_by_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median lower and upper salary bounds per title and country."""
    return demand.salary_band_by_title(read_postings(spark, tables_dir))


def top_sectors_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The business sectors that recruit most in each country."""
    return demand.top_sectors_by_country(read_postings(spark, tables_dir))


def stats_period_matched_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid postings with the job-seeker count of their own country and quarter."""
    return demand.stats_period_matched(read_postings(spark, tables_dir), read_stats(spark, tables_dir))


def employer_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job markets in which a few employers offer most of the postings, and who leads each."""
    return markets.employer_concentration(read_postings(spark, tables_dir))


def recruiting_map_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tiles of a zoomable map: postings and leading title."""
    return markets.recruiting_map_tiles(read_postings(spark, tables_dir))


def related_titles_by_skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The titles that ask for the most similar skills to each title's."""
    return markets.related_titles_by_skills(read_postings(spark, tables_dir))


def jobseeker_trend_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job seekers per region and age band, against the quarter and the year before."""
    return jobseekers.jobseeker_trend_by_region(read_stats(spark, tables_dir))


def open_data_postings(spark: SparkSession, tables_dir: str, out_root: str | None = None, keys: str | None = None) -> DataFrame:
    """Current postings without personal data, published apart from the internal tables.

    ``keys`` is the private folder of the tokens' secret. By default it lies in the shared folder
    and serves every run there.
    """
    secret = publication.token_keys(spark, keys or f"{shared_dir(spark)}/labormart/recruiter-token-keys")
    published = f"{out_root or new_run_dir(spark, 'open-data')}/postings"
    publication.open_postings(current_postings_upsert(spark, tables_dir), secret).write.parquet(published)
    return spark.read.parquet(published)
