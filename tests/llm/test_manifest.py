"""The Merkle manifest against a tree built by a plain loop. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from labormart.llm import manifest


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def expected_proofs(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of a list of digests and each one's neighbours, level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            run = nodes[i - i % 8 : i - i % 8 + 8]
            paths[leaf].append(("".join(run[: i % 8]), "".join(run[i % 8 + 1 :])))
            at[leaf] = i // 8
        nodes = [digest("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def check(spark, rows, **options):
    table = spark.createDataFrame(rows, "grp string, doc_id long, leaf string, claimed string").repartition(3)
    groups = {}
    for grp, doc_id, leaf, _ in rows:
        groups.setdefault(grp, []).append((doc_id, leaf))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    inner = {g: expected_proofs([leaf for _, leaf in sorted(groups[g])]) for g in order}
    root, above = expected_proofs([inner[g][0] for g in order])
    expected = []
    for g, up in zip(order, above, strict=True):
        for place, ((doc_id, leaf), path) in enumerate(zip(sorted(groups[g]), inner[g][1], strict=True)):
            sides = [*path, *up]
            expected.append((doc_id, leaf, place, inner[g][0], root, [a for a, _ in sides], [b for _, b in sides]))
    found = manifest.proofs(table.withColumns({"size": F.lit("x"), "place": F.lit(None)}), **options)
    assert sorted(map(tuple, found.drop("claimed").select("doc_id", "leaf", "place", "subroot", "root", "lefts", "rights").collect())) == sorted(expected)
    folded = found.select("root", "leaf", "claimed", manifest.folded(F.coalesce("claimed", "leaf"), "lefts", "rights").alias("folded"))
    assert all((r.folded == r.root) == (r.claimed in (None, r.leaf)) for r in folded.collect())


def test_proofs_of_several_bands_match_a_plain_tree(spark):
    draw = random.Random(1)
    rows = [("en", i * 3 - 500, digest(f"en{i}"), digest("other") if i % 5 == 0 else None) for i in range(700)]
    rows += [("é", draw.randrange(-(2**62), 2**62), digest(f"x{i}"), None) for i in range(65)]  # ids far apart
    rows += [(None, 2**63 - 1, digest("last"), None), (None, -(2**63), digest("first"), digest("first")), ("", 7, digest("one"), None)]
    rows += [("en", 1, digest("same id"), None), ("fr", 4, digest("copy"), None), ("fr", 4, digest("copy"), None)]
    check(spark, rows, band=64)


def test_more_groups_than_a_run_holds(spark, request):
    # Small partitions stay apart, as they do in a large run.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled"))
    check(spark, [(f"g{i}", i, digest(str(i)), None) for i in range(20)], band=8)


def test_single_rows_and_empty_tables(spark):
    check(spark, [("en", 5, digest("a"), None)])
    schema = "grp string, doc_id long, leaf string, claimed string"
    assert manifest.proofs(spark.createDataFrame([], schema)).count() == 0
    assert manifest.proofs(spark.createDataFrame([("en", None, digest("a"), None)], schema)).count() == 0


def test_leaf_digests_tell_null_from_text(spark):
    df = spark.createDataFrame([(12, None, "é|"), (12, "-", None)], "id long, a string, b string")
    found = [r[0] for r in df.select(manifest.leaf_digest("id", "a", "b")).collect()]
    assert found == [digest("2:12-3:é|"), digest("2:121:--")]
