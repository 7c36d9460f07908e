"""The stored change history: order and repetition of merges, and periods against a plain loop."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from labormart.operators import history
from labormart.operators.history import as_of, by_content, merge_deliveries, merged_periods, read_current, read_history, validity_periods
from labormart.plans import queries as q
from labormart.plans.oracle_sql import CURRENT_POSTINGS_SQL
from labormart.session import new_run_dir
from labormart.sources.tables import read_postings
from tests.compare import assert_same_bag, duck

SCHEMA = "id long, text string, size double, day date"


def day(n: int) -> dt.date:
    return dt.date(2024, 1, 20) + dt.timedelta(days=n * 6)


def rows() -> list[tuple]:
    draw = random.Random(8)
    found = [(i, draw.choice(["a", "b", None]), draw.choice([1.0, None]), day(n)) for n in range(9) for i in range(40) if draw.random() < 0.6]
    return found + found[:30]  # exact copies


def periods(rows: list[tuple]) -> set[tuple]:
    """Periods of each content, by walking through its key's deliveries."""
    found = set()
    for key in {r[0] for r in rows}:
        days = sorted({r[3] for r in rows if r[0] == key})
        for content in {r[:3] for r in rows if r[0] == key}:
            start = None
            for d in days:
                held = (*content, d) in rows
                if held and start is None:
                    start = d
                if not held and start is not None:
                    found.add((*content, start, d))
                    start = None
            if start is not None:
                found.add((*content, start, None))
    return found


def merged(spark, batches: list[list[tuple]]) -> str:
    folder = new_run_dir(spark, "history-test")
    for batch in batches:
        merge_deliveries(spark.createDataFrame(batch, SCHEMA), folder, "id", "day")
    return folder


def stored(spark, folder: str) -> list[tuple]:
    table = spark.read.parquet(folder).where("id is not null")
    return sorted((str(tuple(r)) for r in table.select("id", "text", "size", "valid_from", "valid_to", "delivered", "period").collect()))


def test_history_is_the_same_in_any_order_and_after_repeated_merges(spark):
    everything = rows()
    days = [[r for r in everything if r[3] == day(n)] for n in range(9)]
    once = merged(spark, [everything])
    found = [tuple(r) for r in read_history(spark, once, "id").collect()]
    assert len(found) == len(set(found)) and set(found) == periods(everything)
    in_order = merged(spark, days[:5] + [days[5] + days[6] + days[7], days[8], days[8]])
    shuffled = merged(spark, [days[n] for n in (6, 0, 8, 3, 0)] + [[r for n in (1, 2, 4, 5, 7) for r in days[n]]])
    assert stored(spark, in_order) == stored(spark, once) == stored(spark, shuffled)


def test_a_day_merged_in_two_parts(spark):
    first, second = [(1, "a", 1.0, day(0))], [(1, "b", 1.0, day(4))]
    folder = merged(spark, [first, second])
    assert {tuple(r) for r in read_history(spark, folder, "id").collect()} == {(1, "a", 1.0, day(0), day(4)), (1, "b", 1.0, day(4), None)}
    # The rest of the last day brings the first content back, so that its period never ended.
    merge_deliveries(spark.createDataFrame([(1, "a", 1.0, day(4)), (None, "x", 1.0, day(4))], SCHEMA), folder, "id", "day")
    assert {tuple(r) for r in read_history(spark, folder, "id").collect()} == {(1, "a", 1.0, day(0), None), (1, "b", 1.0, day(4), None)}
    merge_deliveries(spark.createDataFrame([], SCHEMA), folder, "id", "day")
    assert read_current(spark, folder, "id", "day").count() == 2


def test_history_as_of_a_day(spark):
    everything = rows()
    history = read_history(spark, merged(spark, [everything]), "id")
    latest = {i: max((r[3] for r in everything if r[0] == i and r[3] <= day(4)), default=None) for i in range(40)}
    expected = {r[:3] for r in everything if r[3] == latest[r[0]]}
    assert {tuple(r)[:3] for r in as_of(history, day(4)).collect()} == expected


@pytest.mark.parametrize("job", [q.current_postings_upsert, q.posting_change_history])
def test_postings_with_no_later_delivery_are_the_current_ones(spark, sf001, job):
    df = job(spark, sf001)
    con = duck(sf001)
    want = con.execute(CURRENT_POSTINGS_SQL).fetchall()
    columns = [c for c in read_postings(spark, sf001).columns if c != "batch_day" or job is q.current_postings_upsert]
    if job is q.posting_change_history:
        assert df.columns == [*columns, "valid_from", "valid_to"]
        assert df.where(F.col("valid_to").isNotNull()).count() > 0
        df, want = df.where("valid_to is null").select(*columns), [r[: len(columns)] for r in want]
    assert df.columns == columns
    assert_same_bag([tuple(r) for r in df.collect()], want, columns)


def test_untouched_rows_are_not_shuffled(spark, monkeypatch):
    folder = new_run_dir(spark, "history")
    merge_deliveries(spark.createDataFrame([(i, "a", 1.0, day(0)) for i in range(50)], SCHEMA), folder, "id", "day")
    split = []

    def merged(*given):
        split.append(merged_periods(*given))
        return split[-1]

    monkeypatch.setattr(history, "merged_periods", merged)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as with tables too large to broadcast
    try:
        merge_deliveries(spark.createDataFrame([(7, "b", 1.0, day(1))], SCHEMA), folder, "id", "day")
        plan = split[0]._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "LeftAnti" not in plan and "LeftSemi" not in plan
    found = {(r.id, r.text, r.valid_from, r.valid_to) for r in read_history(spark, folder, "id").collect()}
    kept = {(i, "a", day(0), None) for i in range(50) if i != 7}
    assert found == kept | {(7, "a", day(0), day(1)), (7, "b", day(1), None)}


def test_rows_are_shuffled_once_by_content_and_key(spark):
    deliveries = spark.createDataFrame(rows(), SCHEMA)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as with tables too large to broadcast
    try:
        found = validity_periods(by_content(deliveries, "id", ["id", "text", "size"], F.collect_set("day")), "id")
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("Exchange ") == 1
    assert {tuple(r) for r in found.drop("delivered").collect()} == periods(rows())


def test_merging_a_day_writes_only_delivered_postings_beside_the_table(spark, monkeypatch):
    folder = new_run_dir(spark, "history")
    merge_deliveries(spark.createDataFrame([(i, "a", 1.0, day(0)) for i in range(50)], SCHEMA), folder, "id", "day")
    made = []

    def run_dir(*given):
        made.append(new_run_dir(*given))
        return made[-1]

    monkeypatch.setattr(history, "new_run_dir", run_dir)
    merge_deliveries(spark.createDataFrame([(7, "b", 1.0, day(1))], SCHEMA), folder, "id", "day")
    beside = [tuple(r) for path in made for r in spark.read.parquet(path).where("id is not null").select("id", "text").collect()]
    assert sorted(beside) == [(7, "a"), (7, "b")]
    assert read_current(spark, folder, "id", "day").count() == 50
