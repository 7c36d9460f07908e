"""Sinks and sources: CSV parsing, header cleaning and dated Parquet snapshots.

The CSV text below is made up for the tests: a multi-line quoted field, doubled
quotes, a short record and a long record.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from labormart.plans import layers
from labormart.sources import csv_files, snapshots


def _tmp() -> str:
    return tempfile.mkdtemp(prefix="run-")


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_clean_header_name():
    assert csv_files.clean_header_name(" Job Title ") == "Job_Title"
    assert csv_files.clean_header_name("Pay (k=1);") == "Pay_k1"
    assert csv_files.clean_header_name("a,b") == "a,b"


def test_header_collision_is_an_error():
    with pytest.raises(ValueError):
        csv_files.check_no_collision(["a_b", "A_B"])
    csv_files.check_no_collision(["a_b", "c"])


def test_multiline_csv_and_shapes(spark):
    root = _tmp()
    _write(f"{root}/incoming/feed/2024-01-01/a.csv", 'x, y ,z\r\n1,"he said ""hi"", ok\nnext",3\r\n4,5\r\n6,7,8,9\r\n')
    _write(f"{root}/incoming/feed/2024-01-02/b.csv", "x,y,z\n20,,22\n")
    records = csv_files.read_delivered_csv(spark, f"{root}/incoming")
    assert records.columns[:4] == ["file_name", "x", "y", "z"]
    rows = sorted((r.file_name, r.x, r.y, r.z) for r in records.collect())
    assert rows == [
        ("incoming/feed/2024-01-01/a.csv", "1", 'he said "hi", ok\nnext', "3"),
        ("incoming/feed/2024-01-01/a.csv", "4", "5", None),
        ("incoming/feed/2024-01-01/a.csv", "6", "7", "8"),
        ("incoming/feed/2024-01-02/b.csv", "20", None, "22"),
    ]
    counted = csv_files.with_field_count(records).cache()
    fields = sorted((r.x, r.n_fields) for r in counted.collect())
    assert fields == [("1", 3), ("20", 3), ("4", 2), ("6", 4)]


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_quoted_line_breaks_stay_as_delivered(spark, end):
    root = _tmp()
    quoted = ["a\r\nb", "a\nb", "a\n\r\n", 'say ""x""\r\n']
    body = end.join(["x,y", *(f'{i},"{text}"' for i, text in enumerate(quoted)), "8,plain", '"9\r\n",""', "10"]) + end
    _write(f"{root}/incoming/own.csv", body)
    _write(f"{root}/incoming/other.csv", 'x,y\r\n20,"c\r\nd"\r\n' if end == "\n" else 'x,y\n20,"c\r\nd"\n')
    found = {r.x: r.y for r in csv_files.read_delivered_csv(spark, f"{root}/incoming").collect()}
    expected = {str(i): text.replace('""', '"') for i, text in enumerate(quoted)}
    assert found == expected | {"8": "plain", "9\r\n": None, "10": None, "20": "c\r\nd"}


def test_shapes_follow_each_files_own_header(spark):
    root = _tmp()
    _write(f"{root}/incoming/two.csv", "x,y\n1,2\n1,2,3\n1\n")
    _write(f"{root}/incoming/three.csv", "x,y,z\r\n1,2\r\n1,2,3\r\n")
    _write(f"{root}/incoming/header.csv", "x,y\r\n")
    counts = layers.quarantine_malformed_records(spark, f"{root}/incoming", f"{root}/out")
    found = {tuple(r) for r in counts.collect()}
    assert found == {("incoming/two.csv", 3, 1, 1), ("incoming/three.csv", 2, 1, 0), ("incoming/header.csv", 0, 0, 0)}


def test_header_fields_from_bodies(spark):
    bodies = spark.createDataFrame([("f.csv", " Job Id,Salary Range ,Pay (k=1)\r\n1,2,3\r\n")], "file_name string, body string")
    rows = [(r.position, r.raw_name, r.clean_name) for r in csv_files.header_fields(bodies).collect()]
    assert rows == [(1, " Job Id", "Job_Id"), (2, "Salary Range ", "Salary_Range"), (3, "Pay (k=1)\r", "Pay_k1")]
    clash = spark.createDataFrame([("g.csv", "a b,a_b\n")], "file_name string, body string")
    assert csv_files.header_collisions(csv_files.header_fields(clash)).count() == 1


def _day_rows(spark, day: str, n: int):
    return spark.createDataFrame([(i, day) for i in range(n)], "v int, tag string")


def test_whole_table_overwrite_keeps_only_last_date(spark):
    root = _tmp() + "/t"
    snapshots.write_whole_table(snapshots.stamp_run_date(_day_rows(spark, "d1", 3), "2024-01-01"), root)
    snapshots.write_whole_table(snapshots.stamp_run_date(_day_rows(spark, "d2", 2), "2024-01-02"), root)
    rows = snapshots.read_snapshots(spark, root, "all").select("tag", "year", "month", "day").distinct().collect()
    assert [tuple(r) for r in rows] == [("d2", 2024, 1, 2)]


def test_dated_snapshots_replace_only_their_date(spark):
    root = _tmp() + "/t"
    snapshots.write_dated_snapshot(_day_rows(spark, "d1", 3), root, "2024-01-01")
    snapshots.write_dated_snapshot(_day_rows(spark, "d2-first", 5), root, "2024-01-02")
    snapshots.write_dated_snapshot(_day_rows(spark, "d2", 2), root, "2024-01-02")
    every = snapshots.read_snapshots(spark, root, "all")
    assert sorted((r.tag, r.n) for r in every.groupBy("tag").agg(F.count("*").alias("n")).collect()) == [("d1", 3), ("d2", 2)]
    latest = snapshots.read_snapshots(spark, root)
    assert {r.tag for r in latest.collect()} == {"d2"}
    assert snapshots.snapshot_dates(spark, root) == [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]
    snapshots.write_dated_snapshot(_day_rows(spark, "none", 1).limit(0), root, "2024-01-02")
    assert {r.tag for r in snapshots.read_snapshots(spark, root, "all").collect()} == {"d1"}


def test_land_by_day_replaces_requested_days_only(spark):
    root = _tmp() + "/t"
    rows = [(i, dt.date(2024, 3, 1 + i % 3)) for i in range(9)]
    df = spark.createDataFrame(rows, "v int, batch_day date")
    snapshots.land_by_day(df, root, "batch_day")
    smaller = df.where(F.col("v") < 4)
    snapshots.land_by_day(smaller, root, "batch_day", [dt.date(2024, 3, 1), dt.date(2024, 3, 2)])
    snapshots.land_by_day(df.limit(0), root, "batch_day", [dt.date(2024, 3, 1)])
    counts = {
        (r.month, r.day): r.n
        for r in snapshots.read_snapshots(spark, root, "all").groupBy("month", "day").agg(F.count("*").alias("n")).collect()
    }
    assert counts == {(3, 2): 1, (3, 3): 3}


def test_latest_snapshot_reads_only_its_partition(spark):
    root = _tmp() + "/t"
    snapshots.write_dated_snapshot(_day_rows(spark, "old", 2), root, "2023-12-31")
    snapshots.write_dated_snapshot(_day_rows(spark, "new", 2), root, "2024-01-01")
    os.makedirs(f"{root}/year=2024/month=02/day=03/_temporary")  # a stopped write
    latest = snapshots.read_snapshots(spark, root)
    assert {tuple(r) for r in latest.collect()} == {(0, "new", 2024, 1, 1), (1, "new", 2024, 1, 1)}
    assert latest.inputFiles() and all("/year=2024/month=01/day=01/" in file for file in latest.inputFiles())
    assert snapshots.read_snapshots(spark, root, "2024-02-03").count() == 0
    assert snapshots.snapshot_dates(spark, root) == [dt.date(2023, 12, 31), dt.date(2024, 1, 1)]


def test_files_with_another_column_order_are_labelled_by_their_own_header(spark):
    root = _tmp()
    _write(f"{root}/incoming/a/1.csv", "x,y\r\n1,2\r\n")
    _write(f"{root}/incoming/b/2.csv", " y ,x\n20,10\n")
    rows = sorted((r.file_name, r.x, r.y) for r in csv_files.read_delivered_csv(spark, f"{root}/incoming").collect())
    assert rows == [("incoming/a/1.csv", "1", "2"), ("incoming/b/2.csv", "10", "20")]


def test_a_clash_in_any_file_is_an_error(spark):
    root = _tmp()
    _write(f"{root}/incoming/a/1.csv", "x,y\n1,2\n")
    _write(f"{root}/incoming/b/2.csv", "a b,A_B\n1,2\n")
    with pytest.raises(ValueError):
        csv_files.read_delivered_csv(spark, f"{root}/incoming")


def test_paths_with_spaces_and_plus(spark):
    root = _tmp()
    _write(f"{root}/incoming/my feed/a+b c.csv", "x,y\n1,2\n")
    rows = [(r.file_name, r.x) for r in csv_files.read_delivered_csv(spark, f"{root}/incoming").collect()]
    assert rows == [("incoming/my feed/a+b c.csv", "1")]
