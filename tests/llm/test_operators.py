"""Operators on training text against brute force, exact round trips and known answers.

All texts, pages and vectors here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from labormart.llm import language, mixing, near_duplicates, packing, token_store, vector_duplicates, vector_search, warc
from labormart.llm.common import components
from labormart.llm.tokens import encoder, tokenizer_path
from labormart.session import new_run_dir
from tests.compare import plan_text

VOCABULARY = [f"{a}{b}{c}" for a in "bdfgklmnprst" for b in "aeiou" for c in "lmnrst"]


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(VOCABULARY) for _ in range(words))


def documents(spark, rows):
    """Documents with columns that clash with names used inside the operators."""
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return table.withColumns({"n": F.lit("x"), "start": F.lit(1), "size": F.lit(2), "label": F.lit(None).cast("int")})


ODD = [(900, None, None), (901, "", "a"), (902, "!!! ...", "b"), (903, "Word", None), (904, "ß 漢字 \U0001f600 é", "a")]


@pytest.fixture(scope="module")
def texts():
    """Prose, exact copies, near copies, a shared passage, odd rows and one long text."""
    rows = [(i, prose(i, 120), "ab"[i % 2]) for i in range(30)]
    rows += [(100 + i, prose(3, 120), "a") for i in range(4)]
    near = prose(5, 120).split()
    rows += [(200 + i, " ".join([*near[: 20 * i], "changed", *near[20 * i + 1 :]]), "b") for i in range(4)]
    shared = prose(77, 60)
    rows += [(300 + i, f"{prose(400 + i, 90)} {shared} {prose(500 + i, 90)}", "a") for i in range(3)]
    return [*rows, *ODD, (950, prose(8, 30_000), "long"), (951, "tick " * 200, "b")]


def test_components_of_paths_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(1, 20)] + [(50, i) for i in range(60, 70)] + [(5, 5), (7, 6), (7, 6)]
    found = {r.id: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(2, 21)}, **{i: 50 for i in range(60, 70)}}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_are_grouped_and_others_left_alone(spark, texts):
    classes = near_duplicates.near_duplicate_classes(documents(spark, texts))
    found = {r.doc_id: r.class_id for r in classes.collect()}
    expected = {i: i for i, _, _ in texts} | {100 + i: 3 for i in range(4)} | {200 + i: 5 for i in range(4)}
    assert found == expected


def test_near_duplicates_differ_in_typography_or_one_ideograph(spark):
    french = " ".join(f"l'{a} d'{b}" for a, b in zip(prose(20, 60).split(), prose(21, 60).split(), strict=True))
    spaced = prose(22, 60)
    chinese = "".join(chr(0x4E00 + 7 * i) for i in range(80))
    rows = [(1, french), (2, french.replace("'", "\u2019")), (3, spaced), (4, spaced.replace(" ", "\u00a0\u2014\u00a0"))]
    rows += [(5, chinese), (6, f"{chinese[:40]}\u3002{chinese[40:]}"), (7, f"{chinese[:40]}\u9fa0{chinese[41:]}"), (8, chinese[::-1])]
    classes = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in classes.collect()} == {1: 1, 2: 1, 3: 3, 4: 3, 5: 5, 6: 5, 7: 5, 8: 8}


def test_signatures_estimate_weighted_similarity():
    items = np.arange(1, 401, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    left, right = np.ones(400), np.where(np.arange(400) < 100, 3.0, 1.0)
    signed = near_duplicates.signatures(np.tile(items, 2), np.concatenate([left, right]), np.repeat([0, 1], 400), 2)
    assert abs((signed[0] == signed[1]).mean() - 400 / 600) < 0.17


def test_tokens_round_trip_and_random_access(spark, texts):
    folder = new_run_dir(spark, "tokens")
    token_store.write_tokens(documents(spark, [*texts, (960, "it's <|endoftext|> 12, Ça va?!", "a")]), folder, tokenizer_path())
    stored = token_store.read_tokens(spark, folder, "doc_id long, start long, n_tokens long, ids_crc32 long, ids array<int>").collect()
    tokenizer, start = Tokenizer.from_file(tokenizer_path()), 0
    by_id = {i: text for i, text, _ in texts} | {960: "it's <|endoftext|> 12, Ça va?!"}
    for row in sorted(stored, key=lambda r: r.doc_id):
        ids = [*tokenizer.encode(by_id.pop(row.doc_id) or "", add_special_tokens=False).ids, 2]
        assert (row.ids, row.n_tokens, row.start) == (ids, len(ids), start)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert not by_id


def test_words_are_encoded_as_the_tokenizer_does():
    """Made-up words with capitals, accents and signs, Turkish dotted capitals among them."""
    draw, words = random.Random(2), encoder(tokenizer_path())
    tokenizer = Tokenizer.from_file(tokenizer_path())
    letters = "aeıiİIÇçßẞÉéĞğΣςжЖ.,!?'-\u0307 "
    texts = ["LİDERİ.", "İ,", "İ", "Aİ. b", "(İ)"] + ["".join(draw.choice(letters) for _ in range(12)) for _ in range(5000)]
    for text in texts:
        assert np.frombuffer(words.text(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packing_of_bits_round_trips(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1001).astype(np.uint32)
    packed = token_store.pack(ids, bits)
    assert len(packed) == (1001 * bits + 7) // 8
    assert (token_store.unpack(packed, 1001, bits) == ids).all()


def test_mixing_meets_targets_and_repeats_itself(spark):
    rows = [(i, "w " * (i % 50 + 1), "abc"[min(i % 6, 2)]) for i in range(1000, 4000)] + ODD
    first = mixing.mix_sources(documents(spark, rows)).collect()
    again = mixing.mix_sources(documents(spark, rows).repartition(7)).collect()
    assert sorted(first) == sorted(again) and len(first) == len(rows)
    assert all(r.taken in (0, r.size, 2 * r.size) for r in first)
    source, taken, target = dict((i, s) for i, _, s in rows), Counter(), {}
    for r in first:
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
        assert r.target <= 2 * r.source_size + 1e-6
    assert all(abs(taken[s] - target[s]) <= 50 for s in target)
    assert abs(sum(target.values()) - 1.5 * sum(r.size for r in first)) < 1e-6


def test_bucket_boundaries_waste_least():
    from itertools import combinations

    lengths, counts = np.array([1, 2, 3, 5, 8, 13, 21]), np.array([5, 1, 9, 2, 7, 1, 3])
    waste = lambda ends: sum(int(c) * (min(e for e in ends if e >= v) - int(v)) for v, c in zip(lengths, counts, strict=True))
    best = min(waste([*cut, 21]) for cut in combinations(lengths[:-1].tolist(), 2))
    assert waste(packing.boundaries(lengths, counts, 3)) == best


def test_batches_hold_every_token_within_budget(spark):
    sizes = [(i, i % 90) for i in range(4000)] + [(5000, 1000), (5001, None), (1, 1)]
    packed = packing.pack(spark.createDataFrame(sizes, "doc_id long, n_tokens long"), longest=64, buckets=4, budget=1024).collect()
    assert sum(r.length for r in packed) == sum(n or 0 for _, n in sizes)
    assert all(r.length <= r.bucket for r in packed)
    batches = Counter((r.batch, r.bucket) for r in packed)
    assert all(n * bucket <= 1024 for (_, bucket), n in batches.items())
    assert len({(r.batch, r.slot) for r in packed}) == len(packed)


def test_batches_hold_the_ids_of_their_texts(spark, texts):
    packed = packing.pack_whole(documents(spark, [*texts, texts[0]])).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    found = {}
    for row in sorted(packed, key=lambda r: (r.doc_id, r.start)):
        assert len(row.ids) == row.length <= row.bucket
        found.setdefault(row.doc_id, {})[row.start] = row.ids
    assert len(found[950]) > 1 and sum(r.doc_id == texts[0][0] for r in packed) == 2
    ids = {i: sum(pieces.values(), []) for i, pieces in found.items()}
    assert {i: tokenizer.decode(own[:-1], skip_special_tokens=False) for i, own in ids.items()} == {i: text or "" for i, text, _ in texts}
    assert len({own[-1] for own in ids.values()}) == 1


def test_held_out_languages_are_recognised(spark, sf001):
    found = language.identify_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id")
    right = found.where("held_out and length(text) > 50").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_texts_without_letters_have_no_language(spark, texts):
    labelled = documents(spark, texts).withColumn("lang", F.lit("xx"))
    profiles = language.train_profiles(labelled)
    found = labelled.select("doc_id", language.predicted(F.col("text"), profiles).alias("f")).select("doc_id", "f.*").collect()
    assert {r.doc_id for r in found if r.language == "und"} == {900, 901, 902}
    assert all(0 <= r.score <= 1 for r in found)


def test_unlabelled_corpus_keeps_its_texts(spark, texts):
    import corpus_pipeline

    unlabelled = documents(spark, texts).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.identify_language(spark, unlabelled, "")
    assert kept.columns == unlabelled.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, _, _ in texts} - {900, 901, 902}


def vectors(spark):
    draw = np.random.default_rng(3)
    data = draw.normal(size=(400, 16))
    data[200:260] = data[0] + 0.02 * draw.normal(size=(60, 16))
    rows = [(i, v.tolist(), i % 2 if i < 200 else 0) for i, v in enumerate(data)]
    return rows, [(500, None, 0), (501, [0.0] * 16, 0), (502, [float("nan")] * 16, 1), (503, [None] * 16, 1), (504, rows[0][1], None)]


def test_vector_links_match_brute_force(spark):
    rows, odd = vectors(spark)
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_duplicates.duplicate_vectors(table).collect()}
    data = np.array([v for _, v, _ in rows], np.float32).astype(float)
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    labels = np.array([label for *_, label in rows])
    alike = (data @ data.T >= 0.98) & (labels[:, None] == labels)
    assert {i: found[i][0] for i in range(400)} == {i: int(alike[i].sum()) - 1 for i in range(400)}
    assert all(found[i] == (60, 0, False) for i in range(200, 260)) and found[504] == (0, 504, True)


def test_vector_links_over_several_shards_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "SHARD_ROWS", 300)
    draw = np.random.default_rng(5)
    data = draw.normal(size=(1000, 16))
    data[:330] = data[0]
    data[400:600] = np.repeat(data[400:500], 2, axis=0) + 0.001 * draw.normal(size=(200, 16))
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(data)], "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: r.n_links for r in vector_duplicates.duplicate_vectors(table).collect()}
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    assert found == {i: int(n) - 1 for i, n in enumerate((data @ data.T >= 0.98).sum(axis=1))}


@pytest.mark.parametrize("hot", [0, 700])
def test_links_are_found_where_the_graph_is_torn(hot):
    draw = np.random.default_rng(6)
    data = draw.normal(size=(1000, 16))
    data[:hot] = data[0]
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    graph = vector_duplicates.Graph.build(data)
    for layer in graph.links:  # no way leads to the last 100 nodes
        layer[layer >= 900] = -1
        layer[900:] = -1
    graph.entry = 0
    graph.links = graph.links[:1]
    queries = np.concatenate([data[:hot:10], draw.normal(size=(130, 16))])
    queries[-1] = data[950]
    queries /= np.linalg.norm(queries, axis=1, keepdims=True)
    found = vector_duplicates.linked(graph, queries, 0.98)
    assert [i.tolist() for i in found] == [np.flatnonzero(data @ q >= 0.98).tolist() for q in queries]


def test_links_found_from_one_side_count_for_both(monkeypatch):
    data = np.eye(4)
    one, other = (vector_duplicates.Graph.build(data) for _ in range(2))
    # Only the second shard's queries find anything.
    monkeypatch.setattr(vector_duplicates, "linked", lambda graph, queries, *_: [np.array([i] if graph is one else [], int) for i in range(len(queries))])
    found = vector_duplicates.links_between(one, other, 0.98)
    assert (found == np.eye(4, dtype=bool)).all()
    reached = vector_duplicates.smallest_reached(np.array([5, 6, 7, 8]), np.array([1, 2, 3, 9]), found)
    assert [r.tolist() for r in reached] == [[1, 2, 3, 8], [1, 2, 3, 8]]


def test_nearest_neighbours_are_found(spark):
    rows, odd = vectors(spark)
    table = spark.createDataFrame([*rows, *odd[:4]], "vec_id long, embedding array<float>, label int")
    found = vector_search.nearest_neighbours(table, table.where("vec_id % 100 = 0")).collect()
    data, hits = np.array([v for _, v, _ in rows], np.float32).astype(float), 0
    for query in range(0, 400, 100):
        apart = np.sqrt(((data - data[query]) ** 2).sum(axis=1))
        apart[query] = np.inf
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [r for r, *_ in own] == list(range(1, 11)) and all(abs(apart[i] - s) < 1e-9 for _, i, s in own)
        hits += len({i for _, i, _ in own} & set(np.argsort(apart)[:10].tolist()))
    assert hits >= 36


def test_archives_round_trip_and_take_filters(spark):
    pages = [(1, "http://a.example/", "<p>é</p>"), (2, "http://b.example/x y", "<p>é</p>"), (3, None, None), (4, "http://c.example/", ""), (5, "http://c.example/2", "WARC/1.1\r\n\r\n")]
    folder = new_run_dir(spark, "warc")
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    rows = {r.record_id: r for r in warc.read_warc(spark, folder).collect()}
    for page, _, html in pages:
        row, data = rows[f"urn:page:{page}"], (html or "").encode()
        assert row.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode() and row.payload_bytes == len(data)
        original = {1: "urn:page:2", 3: "urn:page:4"}.get(page)
        assert (row.record_type, row.refers_to) == (("revisit", original) if original else ("response", None))
        assert row.payload == (None if original else data)
    read = warc.read_warc(spark, folder, "record_id string, record_type string")
    assert {r.record_id for r in read.where("record_type = 'revisit'").collect()} == {"urn:page:1", "urn:page:3"}


def test_pipeline_classifies_and_cuts_each_text_once(spark, sf0001):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for stage in (corpus_pipeline.identify_language, corpus_pipeline.remove_repeats):
        assert plan_text(stage(spark, docs, sf0001), "simple").count("ArrowEvalPython") == 1


def test_pipeline_runs_all_stages(spark, sf0001):
    import corpus_pipeline

    assert os.path.basename(sf0001) == "sf0.001"
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.count() > 0 and packed.columns == ["doc_id", "start", "length", "bucket", "batch", "slot", "ids"]


def test_families_around_the_threshold_match_brute_force(spark, monkeypatch):
    """Several hundred texts of one family, most pairs of which are just below or above the similarity."""
    monkeypatch.setattr(near_duplicates, "BUCKET_ROWS", 60)
    monkeypatch.setattr(near_duplicates, "FAMILY_SHINGLES", 12_000)
    draw, base = random.Random(6), prose(60, 150).split()
    rows = []
    for i in range(400):
        words = list(base)
        for at in draw.sample(range(150), draw.choice([2, 3, 4, 5])):
            words[at] = f"new{i}x{at}"
        rows.append((i, " ".join(words)))
    rows += [(1000 + i, prose(2000 + i, 80)) for i in range(50)]
    sets = {i: Counter(tuple(t.split()[j : j + 5]) for j in range(len(t.split()) - 4)) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for n, i in enumerate(ids):
        for j in ids[n + 1 :]:
            shared = (sets[i] & sets[j]).total()
            if shared and shared / (sets[i] | sets[j]).total() >= 0.8:
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    assert {r.doc_id: r.class_id for r in found.collect()} == {i: root(i) for i in ids}
    assert 20 < len({root(i) for i in ids if i < 1000}) < 380


def test_overlaps_are_weighted_similarities():
    texts = [prose(1, 60), " ".join([prose(1, 60)] * 2), prose(2, 30), "one two", "a b c d e " * 9]
    overlaps = near_duplicates.Overlaps(near_duplicates.pa.array(texts))
    sets = [Counter(tuple(t.split()[j : j + 5]) for j in range(max(1, len(t.split()) - 4))) for t in texts]
    for i, own in enumerate(sets):
        assert np.allclose(overlaps.similarity(i), [(own & other).total() / (own | other).total() for other in sets])
