"""Exact largest inner products against brute force. All vectors are made up."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from labormart.llm import top_products
from labormart.llm.top_products import SortedLists, largest_products, whole_components


def expected(rows: dict[int, list[int]], query_id: int, k: int) -> list[tuple[int, int]]:
    query = rows[query_id]
    scores = [(-sum(a * b for a, b in zip(query, v, strict=True)), i) for i, v in rows.items() if i != query_id and len(v) == len(query)]
    return [(i, -score) for score, i in sorted(scores)[:k]]


@pytest.mark.parametrize("spread", [1, 3, 500])
def test_lists_find_the_largest_products(spread):
    draw = np.random.default_rng(spread)
    data = draw.integers(-spread, spread + 1, (3000, 12))
    data[::7] = data[0]  # ties
    data[:40] *= 9
    lists = SortedLists(np.arange(3000), data.astype(float))
    rows = {i: list(map(int, v)) for i, v in enumerate(data)}
    rows[5000] = [0] * 12
    asked = np.array([0, 7, 501, 2999, 5000])
    found = lists.best(asked, np.array([rows[i] for i in asked], float), 10)
    for query_id, (near, scores) in zip(asked, found, strict=True):
        assert list(zip(near.tolist(), scores.tolist(), strict=True)) == [p for p in expected(rows, query_id, 11) if p[0] != 5000][:10]


def test_shards_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(top_products, "SHARD_ROWS", 100)
    monkeypatch.setattr(top_products, "QUERY_ROWS", 5)
    draw = np.random.default_rng(5)
    rows = {i: [float(x) for x in draw.normal(size=6)] for i in range(700)}
    rows |= {i: rows[3] for i in range(700, 900)} | {900: [0.0] * 6, 901: [1.0, 2.0], 902: [3.0, -1.0]}
    odd = [(910, None), (920, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (930, [math.nan] * 6), (940, [math.inf] * 6), (950, [])]
    table = spark.createDataFrame([*rows.items(), *odd], "vec_id long, embedding array<double>").withColumns({"dims": F.lit("x"), "shard": F.lit(1)})
    table = table.withColumn("components", whole_components("embedding"))
    found = largest_products(table, table.where("vec_id % 10 = 0 or vec_id = 901")).collect()
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows.items()}
    for query_id in {i for i in rows if i % 10 == 0} | {901}:
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query_id)
        assert own == [(rank, i, score) for rank, (i, score) in enumerate(expected(whole, query_id, 10), 1)]
    assert {r.query_id for r in found} <= set(rows)
    assert largest_products(table.limit(0), table.limit(0)).count() == 0
