"""The three layer jobs: landing (Bronze), refining (Silver) and publishing (Gold).

Each job returns a small ``(name, n_rows)`` DataFrame of what it wrote. Row
counts come from ``DataFrame.observe`` on the written data, so counting costs
no extra pass over it. Each job raises on failure; :func:`run_layers` runs
them in order and stops at the first failure, and the ``main`` functions turn
that into a non-zero exit status.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from labormart.operators import analytics, quality
from labormart.operators.reuse import persisted
from labormart.plans import pipeline
from labormart.sources import jdbc
from labormart.sources.csv_files import (
    CORRUPT_COLUMN,
    FILE_COLUMNS,
    cast_posting_columns,
    delivered_files,
    read_delivered_csv,
    with_field_count,
)
from labormart.sources.snapshots import (
    PARTITION_COLUMNS,
    partition_path,
    read_snapshots,
    stamp_run_date,
    write_dated_snapshot,
    write_whole_table,
)

log = logging.getLogger("labormart")

# Table names of each layer.
BRONZE_POSTINGS = "offres_emploi"
BRONZE_STATS = "chomage_dares"
SILVER_ENRICHED = "offres_jointes"
SILVER_RANKED = "offres_agregees"
SILVER_PREVIEW = "offres_en_tete"
MART_TOP_JOBS = "datamart_top_metiers"
MART_SUPPLY_DEMAND = "datamart_chomage_vs_offres"
MART_CONTRACT_PROFILE = "datamart_profils_demandes"


class LayerError(RuntimeError):
    """A layer job failed; earlier layers' output stays as written."""


def _counts(spark: SparkSession, name_col: str, rows: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(rows, f"{name_col} string, n_rows bigint")


def _write_observed(df: DataFrame, write, label: str) -> int:
    obs = Observation(label)
    write(df.observe(obs, F.count(F.lit(1)).alias("n")))
    return int(obs.get["n"])


# --------------------------------------------------------------------------- landing


def land_postings(spark: SparkSession, incoming_dir: str, bronze_root: str, run_date: dt.date | str) -> int:
    """Land every delivered CSV file under ``incoming_dir`` as the run date's Bronze postings.

    Replaces the whole table; returns the number of data records landed.
    """
    records = read_delivered_csv(spark, incoming_dir)
    columns = [c for c in records.columns if c not in FILE_COLUMNS]
    typed = cast_posting_columns(records.select(*columns))
    landed = stamp_run_date(typed, run_date)
    n = _write_observed(landed, lambda d: write_whole_table(d, f"{bronze_root}/{BRONZE_POSTINGS}"), "postings")
    log.info("landed %s: %d rows, columns %s", BRONZE_POSTINGS, n, landed.columns)
    return n


def land_stats(stats: DataFrame, bronze_root: str, run_date: dt.date | str) -> int:
    """Land the statistics table, unchanged, as the run date's Bronze statistics."""
    landed = stamp_run_date(stats, run_date)
    n = _write_observed(landed, lambda d: write_whole_table(d, f"{bronze_root}/{BRONZE_STATS}"), "stats")
    log.info("landed %s: %d rows, columns %s", BRONZE_STATS, n, landed.columns)
    return n


def feeder_run(
    spark: SparkSession,
    incoming_dir: str,
    stats: DataFrame | Callable[[], DataFrame],
    bronze_root: str,
    run_date: dt.date | str,
) -> DataFrame:
    """Land postings then statistics under one run date; a failed second source leaves the first landed.

    ``stats`` may be a DataFrame or a function returning one (such as a JDBC
    read); a function is called only after the postings are landed, so an
    unreachable database cannot stop the first landing.
    """
    try:
        n_postings = land_postings(spark, incoming_dir, bronze_root, run_date)
    except Exception as exc:
        raise LayerError(f"landing {BRONZE_POSTINGS} failed: {exc}") from exc
    try:
        n_stats = land_stats(stats() if callable(stats) else stats, bronze_root, run_date)
    except Exception as exc:
        raise LayerError(f"landing {BRONZE_STATS} failed ({BRONZE_POSTINGS} stays landed): {exc}") from exc
    return _counts(spark, "table", [(BRONZE_POSTINGS, n_postings), (BRONZE_STATS, n_stats)])


def quarantine_malformed_records(spark: SparkSession, incoming_dir: str, out_root: str) -> DataFrame:
    """Split delivered records by field count and report per-file shape counts.

    Records with as many fields as their own file's header go to ``out_root/good``;
    the others go to ``out_root/quarantine`` with their parsed fields, their
    raw text, their field count and the header's. The files are parsed once per
    output; the counts ``(file_name, n_records, n_short, n_long)`` are then read
    from the two written tables. A file without records has a row of zeros.
    """
    counted = with_field_count(read_delivered_csv(spark, incoming_dir))
    data_cols = [c for c in counted.columns if c not in (*FILE_COLUMNS, "n_fields")]
    good = counted.where(F.col("n_fields") == F.col("header_fields")).select("file_name", *data_cols)
    bad = counted.where(F.col("n_fields") != F.col("header_fields")).select(
        "file_name", *data_cols, "n_fields", "header_fields", F.col(CORRUPT_COLUMN).alias("raw_record")
    )
    good.write.mode("overwrite").parquet(f"{out_root}/good")
    bad.write.mode("overwrite").parquet(f"{out_root}/quarantine")
    surplus = (F.col("n_fields") - F.col("header_fields")).alias("surplus")
    shapes = (
        spark.read.parquet(f"{out_root}/good")
        .select("file_name", F.lit(0).alias("surplus"))
        .unionByName(spark.read.parquet(f"{out_root}/quarantine").select("file_name", surplus))
    )
    counts = shapes.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("surplus") < 0).alias("n_short"),
        F.count_if(F.col("surplus") > 0).alias("n_long"),
    )
    return delivered_files(spark, incoming_dir).join(counts, "file_name", "left").fillna(0)


def read_bronze(spark: SparkSession, bronze_root: str, table: str, snapshot: str = "latest") -> DataFrame:
    """A Bronze table without its partition columns."""
    return read_snapshots(spark, f"{bronze_root}/{table}", snapshot).drop(*PARTITION_COLUMNS)


# --------------------------------------------------------------------------- refining


def processor_run(
    spark: SparkSession, postings: DataFrame, stats: DataFrame, silver_root: str, run_date: dt.date | str
) -> DataFrame:
    """Validate, join, count and rank; write the run date's two Silver snapshots.

    The groups ranked 1 to 5 in each country are stored beside them as a preview.
    Returns ``(stage, n_rows)`` for raw and valid inputs, joined and ranked rows.
    Only the run date's snapshots are replaced; earlier dates stay.
    """
    try:
        # The postings funnel is observed while the joined rows are written, so
        # it costs no pass of its own; the statistics table is small.
        steps = quality.funnel_aggregates(quality.posting_rules(postings))
        funnel = Observation("funnel")
        observed = postings.observe(funnel, *[agg for _, agg in steps])
        stats_funnel = quality.validation_funnel(stats, quality.stats_rules()).collect()
        raw_stats, valid_stats = stats_funnel[0]["n_rows"], stats_funnel[-1]["n_rows"]

        joined = pipeline.enriched(observed, stats)
        n_joined = _write_observed(
            joined, lambda d: write_dated_snapshot(d, f"{silver_root}/{SILVER_ENRICHED}", run_date), "joined"
        )
        survivors = [int(funnel.get[f"s{i}"]) for i in range(len(steps))]
        for i, ((label, _), n) in enumerate(zip(steps, survivors)):
            log.info("validation step %d (%s): %d rows", i, label, n)
        raw_postings, valid_postings = survivors[0], survivors[-1]
        ranked = pipeline.ranked(postings, stats)
        n_ranked = _write_observed(
            ranked, lambda d: write_dated_snapshot(d, f"{silver_root}/{SILVER_RANKED}", run_date), "ranked"
        )
        preview = analytics.top_per_group(read_snapshots(spark, f"{silver_root}/{SILVER_RANKED}", run_date), 5)
        write_dated_snapshot(preview, f"{silver_root}/{SILVER_PREVIEW}", run_date)
        log.info("leading groups of every country: %s", partition_path(f"{silver_root}/{SILVER_PREVIEW}", run_date))
    except Exception as exc:
        raise LayerError(f"refining failed for {run_date}: {exc}") from exc
    return _counts(
        spark,
        "stage",
        [
            ("raw_postings", raw_postings),
            ("raw_stats", raw_stats),
            ("valid_postings", valid_postings),
            ("valid_stats", valid_stats),
            ("joined", n_joined),
            ("ranked", n_ranked),
        ],
    )


# --------------------------------------------------------------------------- publishing


class MartStore(Protocol):
    """Where marts are published: each mart is replaced whole."""

    def replace(self, name: str, df: DataFrame) -> None: ...

    def count(self, name: str) -> int: ...


@dataclass
class JdbcMartStore:
    """Marts as database tables, dropped and refilled with bounded connections."""

    spark: SparkSession
    url: str
    properties: dict[str, str] = field(default_factory=dict)
    connections: int = jdbc.DEFAULT_WRITE_CONNECTIONS

    def replace(self, name: str, df: DataFrame) -> None:
        jdbc.overwrite_table(df, self.url, name, self.properties, self.connections)

    def count(self, name: str) -> int:
        return jdbc.count_rows(self.spark, self.url, name, self.properties)


@dataclass
class ParquetMartStore:
    """Marts as Parquet tables under one folder, each replaced whole."""

    spark: SparkSession
    root: str

    def replace(self, name: str, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/{name}")

    def count(self, name: str) -> int:
        return self.spark.read.parquet(f"{self.root}/{name}").count()

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}")


def build_marts(spark: SparkSession, silver_root: str, snapshot: str = "latest") -> dict[str, DataFrame]:
    """The three marts from stored Silver snapshots (the latest by default)."""
    joined = read_snapshots(spark, f"{silver_root}/{SILVER_ENRICHED}", snapshot)
    ranked = read_snapshots(spark, f"{silver_root}/{SILVER_RANKED}", snapshot)
    return _marts(joined, ranked)


def _marts(joined: DataFrame, ranked: DataFrame) -> dict[str, DataFrame]:
    return {
        MART_TOP_JOBS: analytics.mart_top_jobs(ranked),
        MART_SUPPLY_DEMAND: analytics.supply_demand_from_enriched(joined.select("join_country", "nb_demandeurs")),
        MART_CONTRACT_PROFILE: analytics.mart_contract_profile(ranked),
    }


def datamart_run(spark: SparkSession, silver_root: str, store: MartStore, snapshot: str = "latest") -> DataFrame:
    """Publish the three marts; returns ``(mart, n_rows)`` as stored.

    The ranked groups feed two marts, so they are read once and kept for both.
    """
    rows = []
    joined = read_snapshots(spark, f"{silver_root}/{SILVER_ENRICHED}", snapshot)
    ranked = read_snapshots(spark, f"{silver_root}/{SILVER_RANKED}", snapshot).select(*pipeline.RANKED_COLUMNS)
    try:
        with persisted(ranked) as kept:
            for name, mart in _marts(joined, kept).items():
                store.replace(name, mart)
                n = store.count(name)
                log.info("published %s: %d rows", name, n)
                rows.append((name, n))
    except Exception as exc:
        raise LayerError(f"publishing failed: {exc}") from exc
    return _counts(spark, "mart", rows)


def run_layers(
    spark: SparkSession,
    incoming_dir: str,
    stats: DataFrame | Callable[[], DataFrame],
    root: str,
    store: MartStore,
    run_date: dt.date | str,
) -> DataFrame:
    """Landing, refining and publishing in order; each starts only after the previous succeeded.

    Returns ``(table, n_rows)`` for the two Bronze, two Silver and three Gold tables.
    """
    bronze, silver = f"{root}/bronze", f"{root}/silver"
    landed = {r["table"]: r["n_rows"] for r in feeder_run(spark, incoming_dir, stats, bronze, run_date).collect()}
    postings = read_bronze(spark, bronze, BRONZE_POSTINGS)
    bronze_stats = read_bronze(spark, bronze, BRONZE_STATS)
    refined = {r["stage"]: r["n_rows"] for r in processor_run(spark, postings, bronze_stats, silver, run_date).collect()}
    published = {r["mart"]: r["n_rows"] for r in datamart_run(spark, silver, store).collect()}
    rows = [
        (BRONZE_POSTINGS, landed[BRONZE_POSTINGS]),
        (BRONZE_STATS, landed[BRONZE_STATS]),
        (SILVER_ENRICHED, refined["joined"]),
        (SILVER_RANKED, refined["ranked"]),
        *published.items(),
    ]
    return _counts(spark, "table", rows)
