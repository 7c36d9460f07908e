"""Row numbers and running totals over ranges, against plain Python."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from labormart.operators.running import number_rows, running
from labormart.operators.serving import all_pages
from tests.compare import plan_text


def _rows():
    draw = random.Random(4)
    rows = [(draw.choice("ab"), draw.randrange(10**6), i) for i in range(300)]
    return rows + [("hot", draw.randrange(10**6), i) for i in range(300, 1200)] + [(None, 5, 1200), (None, 6, 1201), ("ties", 7, 1202), ("ties", 7, 1203)]


def test_running_totals_match_a_plain_loop(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, at long, v long").repartition(5)
    summed = running(df, ["k"], ["at", "v"], {"n": F.lit(1), "total": F.col("v")})
    mixed = running(df, ["k"], ["at", "v"], {"x": F.col("v")}, "bit_xor")
    expected, seen = {}, {}
    for k, at, v in sorted(rows, key=lambda r: (r[0] or "", r[1], r[2])):
        n, total, x = seen.get(k, (0, 0, 0))
        seen[k] = expected[v] = (n + 1, total + v, x ^ v)
    assert {r.v: (r.n, r.total) for r in summed.collect()} == {v: e[:2] for v, e in expected.items()}
    assert {r.v: r.x for r in mixed.collect()} == {v: e[2] for v, e in expected.items()}


def test_rows_are_numbered_once_over_the_whole_table(spark):
    df = spark.createDataFrame(_rows(), "k string, at long, v long")
    found = number_rows(df, [F.col("at").desc(), "v"], "place").orderBy("place").collect()
    assert [r.place for r in found] == list(range(1, len(found) + 1))
    assert [(-r.at, r.v) for r in found] == sorted((-r.at, r.v) for r in found)
    assert number_rows(df.limit(0), ["v"], "place").count() == 0


def test_pages_number_no_whole_table_in_one_task(spark):
    df = spark.createDataFrame([(i % 7, i // 2) for i in range(500)], "a long, b long")
    pages = all_pages(df, ["a", "b"], 30)
    found = sorted(pages.collect(), key=lambda r: (r.page, r.position))
    assert [(r.page, r.position) for r in found] == [(i // 30 + 1, i % 30 + 1) for i in range(500)]
    assert [(r.a, r.b) for r in found] == sorted((i % 7, i // 2) for i in range(500))
    windows = [line for line in plan_text(pages).splitlines() if "Arguments" in line and "windowspecdefinition" in line]
    assert any("_range" in w for w in windows)
