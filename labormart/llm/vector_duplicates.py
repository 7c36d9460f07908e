"""Near-duplicate vectors through navigable small-world graphs.

The vectors of a label are spread over shards of bounded size, and each shard gets a
hierarchical graph (Malkov and Yashunin, 2016). Every vector then queries every shard of
its label. A search walks to the nearest vectors and from there over all that are near
enough; its beam widens until every query of an audit finds what brute force finds.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labormart.llm.common import components, stored
from labormart.llm.vectors import blocks, unblock, usable
from labormart.operators.reuse import checkpointed
from labormart.sources.tables import read_table

COSINE = 0.98
SHARD_ROWS = 8192
QUERY_ROWS = 1024
LINKS = 12
BUILD_BEAM = 40
# Every unit compares so many of its queries with the whole shard. Each must find all its links and so many nearest vectors.
AUDITED, NEAREST = 64, 10


class Graph:
    """Layers of links between unit vectors; ``links[layer][node]`` has -1 where a place is free."""

    def __init__(self, data: np.ndarray, links: list[np.ndarray], entry: int):
        self.data, self.links, self.entry = data, links, entry
        self.incoming: tuple[np.ndarray, np.ndarray] | None = None

    @classmethod
    def build(cls, data: np.ndarray, seed: int = 1) -> Graph:
        draws = np.random.default_rng(seed).random(len(data))
        heights = (-np.log(1 - draws) / np.log(LINKS)).astype(int)
        links = [np.full((len(data), LINKS * (2 if not layer else 1)), -1, np.int32) for layer in range(heights.max() + 1)]
        graph = cls(data, links, 0)
        for node in range(1, len(data)):
            graph._insert(node, heights[node], heights[graph.entry])
        return graph

    def _insert(self, node: int, height: int, top: int) -> None:
        start = [self.entry]
        for layer in range(top, -1, -1):
            found = self.search(self.data[node], layer, start, BUILD_BEAM if layer <= height else 1)
            start = [i for _, i in found]
            if layer <= height:
                chosen = self._spread(np.array(start), np.array([s for s, _ in found]), LINKS)
                self.links[layer][node, : len(chosen)] = chosen
                for other in chosen:
                    self._link(layer, other, node)
        if height > top:
            self.entry = node

    def _link(self, layer: int, node: int, new: int) -> None:
        row = self.links[layer][node]
        free = np.flatnonzero(row < 0)
        if len(free):
            row[free[0]] = new
            return
        near = np.append(row, new)
        score = self.data[near] @ self.data[node]
        order = np.argsort(-score, kind="stable")
        chosen = self._spread(near[order], score[order], len(row))
        row[:] = -1
        row[: len(chosen)] = chosen

    def _spread(self, near: np.ndarray, score: np.ndarray, most: int) -> np.ndarray:
        """Of neighbours in order of nearness, those nearer to the node than to any chosen before; the nearest others fill up half of the rest."""
        mutual = self.data[near] @ self.data[near].T
        chosen, others = [], []
        for i in range(len(near)):
            (chosen if not chosen or mutual[i, chosen].max() < score[i] else others).append(i)
            if len(chosen) == most:
                break
        return near[chosen + others[: (most - len(chosen)) // 2]]

    def search(self, query: np.ndarray, layer: int, start: list[int], beam: int) -> list[tuple[float, int]]:
        """The ``beam`` nearest found from ``start`` on, as (cosine, node), nearest first."""
        links, seen = self.links[layer], set(start)
        scores = (self.data[start] @ query).tolist()
        best = list(zip(scores, start, strict=True))
        heapq.heapify(best)
        todo = [(-s, i) for s, i in best]
        heapq.heapify(todo)
        while todo:
            score, node = heapq.heappop(todo)
            if len(best) >= beam and -score < best[0][0]:
                break
            new = [i for i in links[node].tolist() if i >= 0 and i not in seen]
            if not new:
                continue
            seen.update(new)
            for s, i in zip((self.data[new] @ query).tolist(), new, strict=True):
                if len(best) < beam:
                    heapq.heappush(best, (s, i))
                elif s > best[0][0]:
                    heapq.heapreplace(best, (s, i))
                else:
                    continue
                heapq.heappush(todo, (-s, i))
        return sorted(best, reverse=True)

    def _incoming(self) -> tuple[np.ndarray, np.ndarray]:
        """Nodes with a link to each node of the lowest layer; some have no other way in."""
        if self.incoming is None:
            targets = self.links[0].ravel()
            order = np.argsort(targets, kind="stable")
            starts = np.searchsorted(targets[order], np.arange(len(self.data) + 1))
            self.incoming = order // self.links[0].shape[1], starts
        return self.incoming

    def nearest(self, query: np.ndarray, beam: int) -> list[tuple[float, int]]:
        """The ``beam`` nearest nodes found from the top layer down, as (cosine, node), nearest first."""
        start = [self.entry]
        for layer in range(len(self.links) - 1, 0, -1):
            start = [self.search(query, layer, start, 1)[0][1]]
        return self.search(query, 0, start, beam)

    def within(self, query: np.ndarray, least: float, beam: int) -> np.ndarray:
        """Nodes whose cosine with ``query`` is at least ``least``, as far as the beam and the links from node to node lead.

        The walk also passes through nodes just outside, at up to about 1.4 times the angle.
        """
        reach = 2 * least - 1
        found = np.array([i for s, i in self.nearest(query, beam) if s >= reach], np.int64)
        known = np.zeros(len(self.data), bool)
        known[found] = True
        while len(found):
            sources, starts = self._incoming()
            back = [sources[starts[i] : starts[i + 1]] for i in found]
            new = np.unique(np.concatenate([self.links[0][found].ravel(), *back]))
            new = new[new >= 0]
            new = new[~known[new]]
            found = new[self.data[new] @ query >= reach]
            known[found] = True
        found = np.flatnonzero(known)
        return found[self.data[found] @ query >= least]


def _unit(data: np.ndarray) -> np.ndarray:
    data = data / np.abs(data).max(axis=1, keepdims=True)
    return data / np.sqrt((data**2).sum(axis=1, keepdims=True))


def linked(graph: Graph, queries: np.ndarray, least: float, own: np.ndarray | None = None) -> list[np.ndarray]:
    """For every query the nodes within ``least``, with a beam as wide as the audit asks for.

    ``own`` has the node of each query if they are in the graph; finding that proves nothing.
    Every audited query has nearest vectors, so the audit also tells where there are no links.
    A beam that would meet most of the shard gives way to comparing with all of it.
    """
    audited = range(0, len(queries), max(1, len(queries) // AUDITED))
    truth = {}
    for i in audited:
        scores = graph.data @ queries[i]
        links = np.flatnonzero(scores >= least)
        if own is not None:
            scores = np.delete(scores, own[i])
        truth[i] = links, np.sort(scores)[::-1][:NEAREST]

    def passes(i: int, beam: int) -> bool:
        links, best = truth[i]
        scores = [s for s, node in graph.nearest(queries[i], beam) if own is None or node != own[i]][: len(best)]
        # Equally near vectors may stand in for each other.
        return len(scores) == len(best) and bool((scores >= best - 1e-6).all()) and len(graph.within(queries[i], least, beam)) == len(links)

    beam = 16
    while beam * graph.links[0].shape[1] < len(graph.data):
        if all(passes(i, beam) for i in audited):
            return [graph.within(query, least, beam) for query in queries]
        beam *= 2
    return [np.flatnonzero(graph.data @ query >= least) for query in queries]


def links_between(one: Graph, other: Graph | None, least: float) -> np.ndarray:
    """Which vectors of two shards, or of ``one`` shard alone, are linked, as a matrix.

    Each side queries the other's graph, and a link found from either side counts for both.
    """
    target = other or one
    found = np.zeros((len(one.data), len(target.data)), bool)
    for start in range(0, len(one.data), QUERY_ROWS):
        queries = one.data[start : start + QUERY_ROWS]
        own = None if other else np.arange(start, start + len(queries))
        for i, near in enumerate(linked(target, queries, least, own), start):
            found[i, near] = True
    if other is None:
        return found | found.T
    for start in range(0, len(other.data), QUERY_ROWS):
        for i, near in enumerate(linked(one, other.data[start : start + QUERY_ROWS], least), start):
            found[near, i] = True
    return found


def smallest_reached(ids: np.ndarray, targets: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For both sides of the links ``found`` between ``ids`` and ``targets``, the smallest id that each one reaches."""
    reached = np.concatenate([ids, targets])
    for i in np.flatnonzero(found.any(axis=1)):
        joined = np.unique(np.append(reached[len(ids) :][found[i]], reached[i]))
        if len(joined) > 1:
            reached[np.isin(reached, joined)] = joined[0]
    return reached[: len(ids)], reached[len(ids) :]


def duplicate_vectors(vectors: DataFrame, least: float = COSINE) -> DataFrame:
    """Links and components of ``vectors`` (vec_id, embedding, label).

    Only vectors of one label are compared; null labels, and vectors that are null, zero or
    not finite, link with nothing. Returns for every row vec_id, n_links, component_id and
    kept. A task returns how many links a vector has and one path to its component, never
    all pairs of a group.
    """
    good = vectors.where(usable("embedding") & F.col("label").isNotNull()).select("vec_id", "embedding", "label")
    counts = good.groupBy("label").agg(F.ceil(F.count("*") / SHARD_ROWS).alias("shards"))
    place = F.pmod(F.xxhash64("vec_id"), F.col("shards"))
    shards = stored(blocks(good.join(counts, "label").withColumn("shard", place), ["label", "shard"]), "vector-shards")

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shard in (row for batch in batches for row in batch.itertuples()):
            graph = Graph.build(_unit(unblock(shard.ids, shard.data)[1]))
            layers = [layer.tobytes() for layer in graph.links]
            yield pd.DataFrame({"label": [shard.label], "shard": [shard.shard], "links": [layers], "entry": [graph.entry]})

    spread = shards.repartition("label", "shard")
    graphs = stored(spread.mapInPandas(build, "label long, shard long, links array<binary>, entry long"), "vector-graphs")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def graph(data: np.ndarray, layers: list[bytes], entry: int) -> Graph:
            return Graph(_unit(data), [np.frombuffer(layer, np.int32).reshape(len(data), -1) for layer in layers], entry)

        for unit in (row for batch in batches for row in batch.itertuples()):
            (ids, data), (targets, others) = unblock(unit.ids, unit.data), unblock(unit.o_ids, unit.o_data)
            alone = unit.shard == unit.o_shard
            found = links_between(graph(data, unit.links, unit.entry), None if alone else graph(others, unit.o_links, unit.o_entry), least)
            if alone:
                found &= ids[:, None] != ids
            sides = [(ids, found.sum(axis=1)), (targets, found.sum(axis=0))]
            for (own, n), reaches in list(zip(sides, smallest_reached(ids, targets, found), strict=True))[: 1 if alone else 2]:
                # Rows that repeat an id join its component, but only the last one counts links.
                n = np.where(np.append(own[1:] != own[:-1], True), n, 0)
                table = pd.DataFrame({"vec_id": own, "n_links": n, "reaches": reaches})
                yield table[(n > 0) | (reaches != own)]

    built = shards.join(graphs, ["label", "shard"])
    others = built.select("label", *[F.col(c).alias(f"o_{c}") for c in ("shard", "ids", "data", "links", "entry")])
    units = built.join(others, "label").where("shard <= o_shard").repartition("label", "shard", "o_shard")
    found = stored(units.mapInPandas(search, "vec_id long, n_links long, reaches long"), "vector-links")
    joined = checkpointed(components(found.select(F.col("vec_id").alias("a"), F.col("reaches").alias("b"))))
    links = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    component = F.coalesce("component", "vec_id")
    return (
        vectors.select("vec_id")
        .join(links, "vec_id", "left")
        .join(joined.withColumnRenamed("id", "vec_id"), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
    )


def find_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicates among all embeddings of the same label."""
    return duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
