"""The trie of conversation beginnings against a plain dictionary of prefixes. All turns are made up."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from labormart.llm.conversation_trie import member_digests, prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> dict:
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    found = {}
    for node, inside in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        children = sum(1 for m in members if m and m[:-1] == node)
        ends = ",".join(map(str, sorted(c for c in inside if len(conversations[c]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        found[min(inside), len(node)] = (parent, len(inside), children, len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest())
    return found


def compare(spark, conversations, rows, ids=None, **options):
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4).withColumns({"depth": F.lit("x"), "node": F.lit(1), "size": F.lit(None)})
    nodes, ends = prefix_trie(turns, ids, **options)
    digests = {r.node: r.ids_sha256 for r in member_digests(ends).collect()}
    nodes = nodes.collect()
    first = {r.node: r.conv_id for r in nodes}
    empty = hashlib.sha256(b"").hexdigest()
    found = {
        (r.conv_id, r.depth): (first.get(r.parent), r.n_convs, r.n_children, r.n_leaves, r.saved_bytes, digests.get(r.node, empty)) for r in nodes
    }
    assert len(nodes) == len(found) and found == brute_force(conversations)


@pytest.mark.parametrize("band", [2, 8])
def test_trie_matches_brute_force(spark, band):
    draw = random.Random(3)
    conversations = {i: [(draw.choice("ua"), draw.choice(["oui", "no", "é"])) for _ in range(draw.randrange(7))] for i in range(-5, 90)}
    conversations |= {1000 + i: [("u", "hot"), ("a", "same")] for i in range(1500)}  # one long list of members
    conversations[2000] = [("u", "hot"), *[("a", str(i % 3)) for i in range(20)]]
    conversations[2001] = conversations[2000][:17]
    rows = [(c, t, role, text) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    compare(spark, conversations, rows, spark.createDataFrame([(c,) for c in conversations], "conv_id long"), band=band)


def test_odd_turns(spark):
    rows = [(1, 5, "u", "b"), (1, None, None, "a"), (2, 0, "", "a"), (2, 1, "u", "b"), (3, 1, "u", None), (3, 1, "u", ""), (None, 1, "u", "x")]
    compare(spark, {1: [("", "a"), ("u", "b")], 2: [("", "a"), ("u", "b")], 3: [("u", ""), ("u", "")]}, rows)
    nodes, ends = prefix_trie(spark.createDataFrame([], SCHEMA))
    assert nodes.count() == 0 and member_digests(ends).count() == 0
    compare(spark, {4: []}, [], spark.createDataFrame([(4,), (4,), (None,)], "conv_id long"))
