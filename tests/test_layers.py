"""Layer jobs end to end on small made-up deliveries, including failures."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from labormart import cli
from labormart.plans import layers
from labormart.sources.snapshots import read_snapshots

HEADER = (
    "Job Id,Experience,Qualifications,Salary Range,location,Country,latitude,longitude,Work Type,Company Size,"
    "Job Posting Date,Preference,Contact Person,Contact,Job Title,Role,Job Portal,Job Description,Benefits,skills,"
    "Responsibilities,Company,Company Profile"
)


def _record(job_id: int, country: str, work_type: str, title: str, description: str = "Plain text.") -> str:
    # Made-up posting values for the tests.
    return (
        f'{job_id},1 to 2 Years,MBA,$40K-$60K,Town,{country},1.5,2.5,{work_type},100,2024-01-0{1 + job_id % 5},Both,'
        f'A Person,555-0000,{title},{title} - Lead,Board,"{description}",Benefits,skill,Do things.,Firm,"{{""Sector"":""X""}}"'
    )


@pytest.fixture()
def incoming():
    root = tempfile.mkdtemp(prefix="run-")
    folder = os.path.join(root, "incoming", "feed", "2024-01-05")
    os.makedirs(folder)
    lines = [HEADER] + [_record(i, "France" if i % 2 else "Peru", "Full-Time", "Nurse") for i in range(6)]
    lines.append(_record(9, "France", "Intern", "Analyst", 'Line one,\nline "two"'))
    with open(os.path.join(folder, "postings_0.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write("\r\n".join(lines) + "\r\n")
    return os.path.join(root, "incoming")


@pytest.fixture()
def stats(spark):
    rows = [("France", "A", "Total", "Total", f"2023-T{q}", str(100 * q), "brut", None) for q in (1, 2)]
    return spark.createDataFrame(
        rows,
        "champ string, categorie string, sexe string, tranche_age string, date_periode string, "
        "nb_demandeurs string, correction string, date_maj timestamp",
    )


def test_layers_in_order(spark, incoming, stats):
    root = tempfile.mkdtemp(prefix="run-")
    store = layers.ParquetMartStore(spark, f"{root}/marts")
    counts = {r.table: r.n_rows for r in layers.run_layers(spark, incoming, stats, f"{root}/lake", store, "2024-07-01").collect()}
    assert counts["offres_emploi"] == 7 and counts["chomage_dares"] == 2
    assert counts["offres_jointes"] == 3 * 2 + 3 + 1 * 2
    assert counts["datamart_chomage_vs_offres"] == 1
    bronze = read_snapshots(spark, f"{root}/lake/bronze/offres_emploi", "all")
    assert bronze.where(F.col("Job_Description").contains("\n")).count() == 1
    assert dict(bronze.dtypes)["Job_Id"] == "bigint"


def test_failed_second_source_leaves_first_landed(spark, incoming):
    root = tempfile.mkdtemp(prefix="run-")
    broken = spark.createDataFrame([("x",)], "champ string").select(F.raise_error("statistics source unavailable").alias("champ"))
    with pytest.raises(layers.LayerError, match="stays landed"):
        layers.feeder_run(spark, incoming, broken, f"{root}/bronze", "2024-07-01")
    assert spark.read.parquet(f"{root}/bronze/offres_emploi").count() == 7


def test_cli_exits_non_zero_on_failure(spark):
    root = tempfile.mkdtemp(prefix="run-")
    missing = os.path.join(root, "no-such-bronze")
    code = cli.main(["processor", "--bronze", missing, "--silver", f"{root}/silver", "--run-date", "2024-07-01"])
    assert code == 1
    assert spark.range(1).count() == 1


def test_cli_processor_and_datamart(spark, incoming, stats):
    root = tempfile.mkdtemp(prefix="run-")
    layers.feeder_run(spark, incoming, stats, f"{root}/bronze", "2024-07-01")
    assert cli.main(["processor", "--bronze", f"{root}/bronze", "--silver", f"{root}/silver", "--run-date", "2024-07-01"]) == 0
    assert cli.main(["datamart", "--silver", f"{root}/silver", "--mart-dir", f"{root}/marts"]) == 0
    profile = spark.read.parquet(f"{root}/marts/{layers.MART_CONTRACT_PROFILE}").collect()
    assert {r.work_type for r in profile} == {"Full-Time", "Intern"}
    supply = spark.read.parquet(f"{root}/marts/{layers.MART_SUPPLY_DEMAND}").collect()
    assert [(r.country, r.nb_offres_total) for r in supply] == [("FRANCE", 8)]


def test_cli_feeder_lands_postings_when_statistics_database_is_unreachable(spark, incoming):
    root = tempfile.mkdtemp(prefix="run-")
    code = cli.main(
        ["feeder", "--incoming", incoming, "--stats-url", "jdbc:nosuchdb://nowhere/stats", "--stats-table", "stats",
         "--bronze", f"{root}/bronze", "--run-date", "2024-07-01"]
    )
    assert code == 1
    assert spark.read.parquet(f"{root}/bronze/offres_emploi").count() == 7


def test_cli_runs_a_named_query(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-")
    code = cli.main(["query", "serve_top_jobs_country", "--tables", sf0001, "--country", "France", "--page", "1",
                     "--page-size", "3", "--out", f"{root}/page"])
    assert code == 0
    rows = spark.read.parquet(f"{root}/page").collect()
    assert 0 < len(rows) <= 3 and {r.country for r in rows} == {"France"}
    with pytest.raises(SystemExit):
        cli.main(["query", "no_such_job", "--tables", sf0001, "--show", "5"])
