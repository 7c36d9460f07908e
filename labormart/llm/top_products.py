"""Exact largest inner products by aggregating sorted lists, without random access.

Every dimension of a shard of vectors is a list in order of its component (Fagin, Lotem and
Naor, 2003). Lists are read from both ends, a stretch at a time, and each query uses the end
that serves it best. A component not read yet lies between the last one read and the end of
its list, which bounds every score from above and below. Once no vector outside can reach the
scores that are certain, reading stops and the few left are scored in full.

Components are whole numbers, so scores are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labormart.llm.common import stored
from labormart.llm.vectors import blocks, unblock
from labormart.sources.tables import read_table

BEST = 10
SCALE = 1024
SHARD_ROWS = 8192
QUERY_ROWS = 256
# Lists are read in so many stretches at most. Bounds are compared after each.
STRETCHES = 16
# Vectors that may be left when reading stops, for each that is wanted.
LEFT = 20


def whole_components(vector: str, scale: int = SCALE) -> Column:
    """A vector's components times ``scale``, rounded down; null if one is null or not finite, or there are none."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(vector) > 0)
    return F.when(good, F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("double")))


class SortedLists:
    """The components of a shard's vectors as one ascending list for each dimension."""

    def __init__(self, ids: np.ndarray, data: np.ndarray):
        self.ids, self.data = ids, data
        self.rows = np.argsort(data, axis=0, kind="stable")
        self.values = np.take_along_axis(data, self.rows, axis=0)

    def bounds(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Lower and upper bounds of all products, one row for each query, after each stretch of the lists."""
        count = len(self.ids)
        lowest, highest = self.values[0], self.values[-1]
        rising, falling = np.maximum(queries, 0), np.minimum(queries, 0)
        # What is known of each component to those who read from the top, and from the bottom.
        top_least, top_most, bottom_least, bottom_most = (np.tile(v, (count, 1)) for v in (lowest, highest, lowest, highest))
        unread_top, unread_bottom = np.ones((2, *self.data.shape), bool)
        step = max(1, -(-count // STRETCHES))
        for start in range(0, count, step):
            stop = min(start + step, count)
            for part, unread, known in (
                (slice(count - stop, count - start), unread_top, (top_least, top_most)),
                (slice(start, stop), unread_bottom, (bottom_least, bottom_most)),
            ):
                np.put_along_axis(unread, self.rows[part], False, axis=0)
                for bound in known:
                    np.put_along_axis(bound, self.rows[part], self.values[part], axis=0)
            np.copyto(top_most, self.values[count - stop], where=unread_top)
            np.copyto(bottom_least, self.values[stop - 1], where=unread_bottom)
            yield rising @ top_least.T + falling @ bottom_most.T, rising @ top_most.T + falling @ bottom_least.T

    def best(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query the ``k`` vectors with the largest products but itself, ties to the smaller id."""
        left = query_ids[:, None] != self.ids
        own = ~left
        if len(self.ids) > LEFT * k:
            for least, most in self.bounds(queries):
                least[own] = -np.inf
                certain = np.partition(least, -k, axis=1)[:, -k]
                left &= most >= certain[:, None]
                if left.sum(axis=1).max() <= LEFT * k:
                    break
        found = []
        for query, rows in zip(queries, map(np.flatnonzero, left), strict=True):
            scores = self.data[rows] @ query
            order = np.lexsort((self.ids[rows], -scores))[:k]
            found.append((self.ids[rows[order]], scores[order].astype(np.int64)))
        return found


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = BEST) -> DataFrame:
    """The ``k`` of ``vectors`` with the largest inner products with each of ``queries``.

    Both are (vec_id, components), the components whole numbers as doubles whose products
    add up to less than 2**53. Returns query_id, rank, vec_id and score, ties to the smaller vec_id. A
    query doesn't find its own vec_id. Null vectors take no part, and vectors meet only
    those of as many dimensions. Vectors are spread over shards by a hash, and every
    shard gives a query its own ``k`` best, of which the best of all are among.
    """
    columns = ["vec_id", F.col("components").alias("embedding"), F.size("components").alias("dims")]
    vectors, queries = (t.where("vec_id is not null and components is not null").select(*columns) for t in (vectors, queries))
    shards, parts = (-(-table.count() // rows) or 1 for table, rows in ((vectors, SHARD_ROWS), (queries, QUERY_ROWS)))
    entries = blocks(vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards))), ["dims", "shard"])
    entries = stored(entries, "list-shards")
    asked = blocks(queries.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts))), ["dims", "part"])
    asked = asked.select("dims", "part", F.col("ids").alias("q_ids"), F.col("data").alias("q_data"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for unit in (row for batch in batches for row in batch.itertuples()):
            lists = SortedLists(*unblock(unit.ids, unit.data))
            query_ids, own = unblock(unit.q_ids, unit.q_data)
            found = lists.best(query_ids, own, k)
            near, scores = (np.concatenate(part) for part in zip(*found, strict=True))
            yield pd.DataFrame({"query_id": np.repeat(query_ids, [len(n) for n, _ in found]), "vec_id": near, "score": scores})

    units = asked.join(entries, "dims").repartition("part", "shard").select("ids", "data", "q_ids", "q_data")
    found = units.mapInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 largest inner products of every hundredth embedding with all others."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", whole_components("embedding").alias("components"))
    return largest_products(vectors, vectors.where("vec_id % 100 = 0"))
