"""Trie of shared conversation beginnings, with totals over every subtree.

A node is a distinct sequence of first turns. It is known by a running hash of its turns,
each hashed with its position, so that all conversations find the same node on their own.

Subtree totals roll up in bands of fixed height: a node adds its values to its ancestors
within the band only. What a band then holds below its top becomes the value of that top in
a tree of band tops, which is as many times less deep, and is rolled up the same way. Both
the rows that a node makes and the number of steps stay small in very long conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labormart.llm.common import stored
from labormart.operators.running import number_rows, running

BAND = 8
# Member ids joined to one piece of text before a list is hashed.
PIECE_BITS = 10
# The key of the node without turns, whose hashes are none.
ROOT = "named_struct('a', 0L, 'b', 0L)"


def _keyed(turns: DataFrame) -> DataFrame:
    """Turns as (conv_id, depth, node, parent, size): the node they lead to, the one before, bytes of text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("t"), F.xxhash64(text, F.lit(1), role).alias("u"), F.octet_length(text).cast("long").alias("size")
    )
    numbered = number_rows(rows, [F.col("turn").asc_nulls_first(), "t", "u"], "depth", by=["conv_id"])
    numbered = numbered.withColumns({"x": F.xxhash64("depth", "t", "u"), "y": F.xxhash64("u", "depth", "t")})
    keyed = running(numbered.drop("turn", "t", "u"), ["conv_id"], ["depth"], {"a": F.col("x"), "b": F.col("y")}, "bit_xor")
    parent = F.struct(F.col("a").bitwiseXOR(F.col("x")).alias("a"), F.col("b").bitwiseXOR(F.col("y")).alias("b"))
    # Adding a turn's hash once more takes it away, which leaves the parent.
    return keyed.select("conv_id", "depth", F.struct("a", "b").alias("node"), parent.alias("parent"), "size")


def _paths(turns: DataFrame, band: int) -> DataFrame:
    """Add ``path`` to ``turns`` (conv_id, depth, node, parent): the nodes from the top of the band to the own one."""
    within = Window.partitionBy("conv_id", F.expr(f"(depth - 1) div {band}")).orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    return turns.withColumn("path", F.concat(F.collect_list("parent").over(within), F.array("node")))


def _below(turns: DataFrame, values: DataFrame, names: list[str], depth: int, band: int) -> DataFrame:
    """Totals of ``values`` (node and ``names``) over each node and all below it; the root may be among them.

    ``turns`` has the paths of all nodes but the root, and ``depth`` is the greatest in it.
    """
    total = [F.sum(n).alias(n) for n in names]
    paths = stored(turns.groupBy("node").agg(F.any_value("path").alias("path")), "trie-paths")
    if depth > band:
        tops = paths.join(values, "node").groupBy(F.col("path")[0].alias("node")).agg(*total)
        bottoms = turns.where(F.col("depth") % band == 0)
        bottoms = bottoms.select("conv_id", F.expr(f"depth div {band}").alias("depth"), "node", F.col("path")[0].alias("parent"))
        tops = _below(stored(_paths(bottoms, band), "band-tops"), tops, names, depth // band, band)
        values = stored(values.unionByName(tops).groupBy("node").agg(*total), "trie-values")
        # The top of a band already has the total of what is below it.
        paths = paths.select("node", F.expr("slice(path, 2, size(path))").alias("path"))
    reach = values.join(paths, "node", "left").select(F.explode(F.coalesce("path", F.array("node"))).alias("node"), *names)
    return reach.groupBy("node").agg(*total)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, band: int = BAND) -> tuple[DataFrame, DataFrame]:
    """The trie of all conversations in ``turns`` (conv_id, turn, role, text): its nodes, and where each ends.

    A conversation's turns follow in order of ``turn``, null first, and equal ones in an order
    that their content fixes. Null role and text are empty; rows without conv_id are left
    out. ``conversations`` (conv_id) may name more of them, which have no turns and end at the root.

    Nodes have node (their key), parent (null for the root), conv_id (the smallest member), depth,
    n_convs (members), n_children and, over the subtree with the node itself, n_leaves and saved_bytes:
    the bytes of text that are stored once for all members and not once for each. Ends are rows
    (conv_id, node). Without conversations both are empty.
    """
    keyed = stored(_keyed(turns), "keyed-turns")
    last = keyed.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("last")).select("conv_id", "last.node")
    if conversations is not None:
        last = conversations.where("conv_id is not null").select("conv_id").distinct().join(last, "conv_id", "full")
    ends = stored(last.select("conv_id", F.coalesce("node", F.expr(ROOT)).alias("node")), "conversation-ends")

    first, members = F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")
    nodes = keyed.groupBy("node").agg(first, members, *[F.any_value(c).alias(c) for c in ("parent", "depth", "size")])
    root = ends.agg(first, members).where("n_convs > 0")
    root = root.withColumns({"node": F.expr(ROOT), "parent": F.lit(None), "depth": F.lit(0), "size": F.lit(0)})
    nodes = stored(nodes.unionByName(root), "trie-nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "trie-children")

    own = nodes.select("node", F.expr("if(n_children = 0, 1L, 0L)").alias("n_leaves"), F.expr("(n_convs - 1) * size").alias("saved_bytes"))
    depth = nodes.agg(F.max("depth")).first()[0] or 0
    totals = _below(stored(_paths(keyed, band), "turn-paths"), own, ["n_leaves", "saved_bytes"], depth, band)
    return nodes.drop("size").join(totals, "node"), ends


def member_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's list of ids: ``ends`` (conv_id, node) to (node, ids_sha256).

    Ids are decimal, ascending and joined by commas. They are joined in pieces first, and the
    hash reads the pieces of a node as they come, so no list is ever held whole.
    """
    number = F.array_sort(F.collect_list("conv_id"))
    pieces = ends.groupBy("node.a", "node.b", F.shiftright("conv_id", PIECE_BITS).alias("piece"))
    pieces = pieces.agg(F.array_join(number.cast("array<string>"), ",").alias("ids"))
    pieces = pieces.repartition("a", "b").sortWithinPartitions("a", "b", "piece")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, sha, done = None, None, []
        for batch in batches:
            for a, b, ids in zip(*(batch[c].to_pylist() for c in ("a", "b", "ids")), strict=True):
                if (a, b) == now:
                    sha.update(b",")
                else:
                    if now:
                        done.append((*now, sha.hexdigest()))
                    now, sha = (a, b), hashlib.sha256()
                sha.update(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], ["a", "b", "ids_sha256"])
                done = []
        if now:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*now, sha.hexdigest())], ["a", "b", "ids_sha256"])

    found = pieces.select("a", "b", "ids").mapInArrow(digest, "a long, b long, ids_sha256 string")
    return found.select(F.struct("a", "b").alias("node"), "ids_sha256")
