"""Nearest neighbours by an inverted multi-index.

Each half of a vector is quantised on its own, so that two small codebooks cut the space
into the product of their cells (Babenko and Lempitsky, 2012). A query visits pairs of
centroids in order of their summed distance, kept in a heap, until it has enough
entries, and ranks these by exact distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labormart.llm.common import drawn_by_hash, stored
from labormart.llm.vectors import blocks, unblock, usable
from labormart.sources.tables import read_table

NEIGHBOURS = 10
CENTROIDS = 32
# Codebooks are fitted on so many vectors, chosen by a hash of their id.
SAMPLE = 16_384
SHARD_ROWS = 16_384
QUERY_ROWS = 512
# Every unit compares so many of its queries with all its entries, and searches on until this share is found.
AUDITED, RECALL = 16, 0.97


def codebook(points: np.ndarray, size: int, rounds: int = 15, seed: int = 1) -> np.ndarray:
    """Centroids of ``points`` by Lloyd's algorithm."""
    centres = points[np.random.default_rng(seed).permutation(len(points))[:size]].copy()
    for _ in range(rounds):
        own = distances(points, centres).argmin(axis=1)
        count = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        centres[count > 0] = sums[count > 0] / count[count > 0, None]
    return centres


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances of all rows of ``a`` to all rows of ``b``."""
    return np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T, 0)


class MultiIndex:
    """Entries listed by their pair of nearest centroids."""

    def __init__(self, data: np.ndarray, books: tuple[np.ndarray, np.ndarray]):
        self.data, self.books, self.half = data, books, books[0].shape[1]
        first, second = (distances(part, book).argmin(axis=1) for part, book in zip(self._halves(data), books, strict=True))
        cell = first * len(books[1]) + second
        self.entries = np.argsort(cell, kind="stable")
        self.starts = np.searchsorted(cell[self.entries], np.arange(len(books[0]) * len(books[1]) + 1))

    def _halves(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return rows[:, : self.half], rows[:, self.half :]

    def visit(self, query: np.ndarray) -> Iterator[np.ndarray]:
        """Entries cell by cell, in order of the centroids' summed distance to the query."""
        near = [distances(part, book)[0] for part, book in zip(self._halves(query[None]), self.books, strict=True)]
        order = [np.argsort(d, kind="stable") for d in near]
        near = [d[o] for d, o in zip(near, order, strict=True)]
        heap, width = [(near[0][0] + near[1][0], 0, 0)], len(near[1])
        while heap:
            _, i, j = heapq.heappop(heap)
            cell = order[0][i] * width + order[1][j]
            yield self.entries[self.starts[cell] : self.starts[cell + 1]]
            if j + 1 < width:
                heapq.heappush(heap, (near[0][i] + near[1][j + 1], i, j + 1))
            if j == 0 and i + 1 < len(near[0]):
                heapq.heappush(heap, (near[0][i + 1] + near[1][0], i + 1, 0))

    def candidates(self, query: np.ndarray, least: int) -> np.ndarray:
        found, count = [], 0
        for entries in self.visit(query):
            found.append(entries)
            count += len(entries)
            if count >= least:
                break
        return np.concatenate(found)


def nearest(ids: np.ndarray, data: np.ndarray, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` nearest of some entries but the query itself, by exact distance, ties to the smaller id."""
    apart = np.sqrt(((data - query) ** 2).sum(axis=1))
    apart[ids == query_id] = np.inf
    if len(ids) > k:
        near = np.flatnonzero(apart <= np.partition(apart, k)[k])
        ids, apart = ids[near], apart[near]
    order = np.lexsort((ids, apart))[:k]
    order = order[np.isfinite(apart[order])]
    return ids[order], apart[order]


def search_unit(ids, data, query_ids, queries, books, k: int) -> tuple[list, float]:
    """Neighbours of some queries among the entries of one shard, and the recall of the audited ones."""
    index = MultiIndex(data, books)
    audited = range(0, len(queries), max(1, len(queries) // AUDITED))
    truth = {i: set(nearest(ids, data, query_ids[i], queries[i], k)[0]) for i in audited}
    least = max(10 * k, len(ids) // 16)

    def search(i: int) -> tuple[np.ndarray, np.ndarray]:
        rows = index.candidates(queries[i], least)
        return nearest(ids[rows], data[rows], query_ids[i], queries[i], k)

    while True:
        hits = sum(len(truth[i] & set(search(i)[0])) for i in audited)
        recall = hits / max(1, sum(map(len, truth.values())))
        if recall >= RECALL or least >= len(ids):
            return [search(i) for i in range(len(queries))], recall
        least *= 2


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest of ``vectors`` to each of ``queries``, both (vec_id, embedding) of one dimension.

    Returns query_id, rank, vec_id and score (Euclidean distance). A query is no neighbour of
    itself; rows that can't be compared take no part. Entries are spread over shards by a hash,
    so that a crowded cell is in all of them, and blocks of queries meet every shard.
    """
    spark = vectors.sparkSession
    vectors = vectors.select("vec_id", "embedding").where(usable("embedding"))
    count = vectors.count()
    sample = drawn_by_hash(vectors, ["vec_id"], SAMPLE).select("embedding").toPandas()["embedding"]
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = np.stack(sample.to_numpy()).astype(float)
    half = sample.shape[1] // 2
    books = codebook(sample[:, :half], CENTROIDS), codebook(sample[:, half:], CENTROIDS)

    shards = -(-count // SHARD_ROWS)
    place = F.pmod(F.xxhash64("vec_id"), F.lit(shards))
    entries = stored(blocks(vectors.withColumn("shard", place), ["shard"]), "vector-shards")
    queries = queries.select("vec_id", "embedding").where(usable("embedding"))
    groups = -(-queries.count() // QUERY_ROWS) or 1
    queries = blocks(queries.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(groups))), ["part"])
    queries = queries.select("part", F.col("ids").alias("q_ids"), F.col("data").alias("q_data"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for unit in (row for batch in batches for row in batch.itertuples()):
            ids, data = unblock(unit.ids, unit.data)
            query_ids, own = unblock(unit.q_ids, unit.q_data)
            found, _ = search_unit(ids, data, query_ids, own, books, k)
            sizes = [len(near) for near, _ in found]
            near, apart = (np.concatenate(part) for part in zip(*found, strict=True))
            yield pd.DataFrame({"query_id": np.repeat(query_ids, sizes), "vec_id": near, "score": apart})

    units = queries.join(entries, "shard").repartition("part", "shard").select("ids", "data", "q_ids", "q_data")
    found = units.mapInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest neighbours of every hundredth embedding among all others."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
