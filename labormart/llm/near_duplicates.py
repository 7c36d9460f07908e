"""Near-duplicate documents by DartMinHash signatures of their word shingles.

A document is the multiset of its five-word shingles, each weighing as often as it
occurs. Its signature follows Christiani's DartMinHash (2020): every shingle has a
fixed, hashed shower of darts over the plane of weight and time; of the darts that
fall below the document's weights, each coordinate keeps the earliest. Two documents
agree in a coordinate with the probability of their weighted Jaccard similarity.

Words are runs of letters and digits in lower case. In scripts written without spaces
every character is a word. A text of fewer words is one shingle; a text without words
resembles nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labormart.llm.common import components, slices, stored
from labormart.llm.hashing import Hasher, mix, text_bytes
from labormart.operators.id_filter import maybe_among
from labormart.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
COORDINATES = 128
# 25 bands of 5 coordinates miss a pair of similarity 0.8 once in 20,000.
BANDS, BAND_ROWS = 25, 5
# A pair of similarity 0.8 agrees in 104 +- 4.4 of the 128 coordinates kept at 4 bits each.
LIKELY = 85
BLOCK = 1 << 20
# Sketches of a bucket, and shingles of a family of texts, in one block. A task compares two blocks.
BUCKET_ROWS = 8192
FAMILY_SHINGLES = 200_000

# Signs outside ASCII, such as curly quotes, dashes and no-break spaces.
SIGNS = r"[^\x00-\x7F\p{L}\p{M}\p{N}]+"
# Characters of scripts that put no spaces between words.
UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
# Bytes of words, once all signs outside ASCII are spaces.
_WORD = np.zeros(256, bool)
_WORD[[*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = True
_PLACES = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of ``texts`` in order, and where each text's start, with the end at last."""
    texts = pc.replace_substring_regex(pc.utf8_lower(texts), SIGNS, " ")
    data, bounds = text_bytes(pc.replace_substring_regex(texts, UNSPACED, r" \1 "))
    word = _WORD[data]
    first = np.zeros(len(data) + 1, bool)
    first[bounds] = True
    before = np.concatenate([[False], word[:-1]]) if len(word) else word
    after = np.concatenate([word[1:], [False]]) if len(word) else word
    starts = np.flatnonzero(word & (~before | first[:-1]))
    ends = np.flatnonzero(word & (~after | first[1:])) + 1
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):  # by blocks, as a hash needs 16 bytes for each byte of text
        stop = max(at + 1, int(np.searchsorted(starts, starts[at] + BLOCK)))
        low = starts[at]
        hashes[at:stop] = Hasher(data[low : ends[stop - 1]])(starts[at:stop] - low, ends[at:stop] - low)
        at = stop
    words = np.searchsorted(starts, bounds)  # of each text, the first
    count = np.diff(words)
    last = np.repeat(words[1:], count)
    place = np.arange(len(starts))
    total = np.zeros(len(starts), np.uint64)
    for j in range(SHINGLE_WORDS):
        inside = place + j < last
        total[inside] += hashes[place[inside] + j] * _PLACES[j]
    whole = (place + SHINGLE_WORDS <= last) | (place == np.repeat(words[:-1], count))
    kept = np.concatenate([[0], np.cumsum(whole)])
    return mix(total[whole]), kept[words]


def multiset(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(hashes, return_counts=True)


def _uniform(x: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1] from hashes."""
    return ((x >> np.uint64(11)) + np.uint64(1)) * 2.0**-53


def signatures(items: np.ndarray, weights: np.ndarray, owner: np.ndarray, owners: int) -> np.ndarray:
    """DartMinHash signatures: for each of ``owners`` sets the earliest dart of every coordinate.

    ``items`` are hashes, ``weights`` their positive weights and ``owner`` the set each
    belongs to; every set has at least one item.
    """
    result = np.zeros((owners, COORDINATES), np.uint64)
    mass = np.bincount(owner, weights, owners)
    # Enough darts to reach every coordinate in 19 of 20 sets; the others get more time.
    limit = COORDINATES * (np.log(COORDINATES) + 3) / mass
    todo = np.arange(owners)
    while len(todo):
        chosen = np.isin(owner, todo) if len(todo) < owners else slice(None)
        cell, time, dart = _throw(items[chosen], weights[chosen], owner[chosen], limit)
        late_first = np.argsort(-time, kind="stable")
        flat = np.zeros(owners * COORDINATES, np.uint64)
        flat[cell[late_first]] = dart[late_first]
        flat = flat.reshape(owners, COORDINATES)
        full = (flat[todo] != 0).all(axis=1)
        result[todo[full]] = flat[todo[full]]
        todo = todo[~full]
        limit[todo] *= 2
    return result


def _throw(items, weights, owner, limit):
    """All darts under the items' weights before each owner's time limit: cell, time and identity.

    The plane is cut into strips of weight 0 to 1, 1 to 2, 2 to 4 and so on. In a strip
    darts fall as a Poisson process in time whose gaps come from hashes of item, strip
    and number, so that any document sees the same darts in it.
    """
    found = []
    low, high = 0.0, 1.0
    strip = 1
    while len(items):
        seeds = mix(items + np.uint64(strip * 0xD1B54A32D192ED03 % 2**64))
        now, active, number, many = np.zeros(len(items)), np.arange(len(items)), 1, 1
        while len(active):
            numbers = np.arange(number, number + many, dtype=np.uint64)
            darts = mix(seeds[active, None] + numbers * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
            times = now[active, None] - np.cumsum(np.log(_uniform(darts)), axis=1) / (high - low)
            spot = mix(darts)
            until = limit[owner[active], None]
            hit = (times < until) & (low + (high - low) * _uniform(mix(spot)) <= weights[active, None])
            row, column = np.nonzero(hit)
            cell = owner[active[row]] * COORDINATES + (spot[row, column] % np.uint64(COORDINATES)).astype(np.int64)
            found.append((cell, times[row, column], darts[row, column]))
            now[active] = times[:, -1]
            active = active[times[:, -1] < until[:, 0]]
            number, many = number + many, 16
        above = weights > high
        items, weights, owner = items[above], weights[above], owner[above]
        low, high, strip = high, high * 2, strip + 1
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 1 << 19):
        hashes, bounds = shingles(batch["text"])
        sizes = np.diff(bounds)
        rows = np.flatnonzero(sizes)
        sums = np.add.reduceat(mix(hashes), bounds[rows]) if len(rows) else np.empty(0, np.uint64)
        sets = [multiset(hashes[bounds[i] : bounds[i + 1]]) for i in rows]
        owner = np.repeat(np.arange(len(rows)), [len(items) for items, _ in sets])
        if not len(rows):
            continue
        items, counts = (np.concatenate(x) for x in zip(*sets, strict=True))
        signed = signatures(items, counts.astype(float), owner, len(rows))
        bands = signed[:, : BANDS * BAND_ROWS].reshape(-1, BANDS, BAND_ROWS)
        bands = mix((bands * _PLACES[:BAND_ROWS]).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
        nibbles = (signed >> np.uint64(32)).astype(np.uint8) & 15
        sketch = (nibbles[:, ::2] << 4 | nibbles[:, 1::2]).copy().view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                batch["doc_id"].take(pa.array(rows)),
                pa.array(sums.view(np.int64)),
                pa.array(sizes[rows]),
                pa.FixedSizeListArray.from_arrays(bands.view(np.int64).ravel(), BANDS).cast(pa.list_(pa.int64())),
                pa.FixedSizeListArray.from_arrays(sketch.ravel(), COORDINATES // 16).cast(pa.list_(pa.int64())),
            ],
            ["doc_id", "content", "n_shingles", "bands", "sketch"],
        )


def agreement(a: str, b: str) -> Column:
    """Number of equal 4-bit coordinates of two sketches."""
    parts = []
    for i in range(COORDINATES // 16):
        x = F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])
        x = x.bitwiseOR(F.shiftright(x, 1)).bitwiseOR(F.shiftright(x, 2)).bitwiseOR(F.shiftright(x, 3))
        parts.append(16 - F.bit_count(x.bitwiseAND(F.lit(0x1111111111111111))))
    return sum(parts[1:], parts[0])


def similarity(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two multisets."""
    _, i, j = np.intersect1d(left[0], right[0], assume_unique=True, return_indices=True)
    shared = np.minimum(left[1][i], right[1][j]).sum()
    return float(shared / (left[1].sum() + right[1].sum() - shared))


def verified(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The ``pairs`` (a, b) whose texts are similar enough, compared shingle by shingle."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text_a", 1 << 20):
            sides = []
            for side in "ab":
                ids, place, row = np.unique(batch[side].to_numpy(), return_index=True, return_inverse=True)
                hashes, bounds = shingles(batch[f"text_{side}"].take(pa.array(place)))
                sides.append(([multiset(hashes[bounds[i] : bounds[i + 1]]) for i in range(len(ids))], row))
            (left, i), (right, j) = sides
            alike = [similarity(left[x], right[y]) >= least for x, y in zip(i, j, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def in_block_pairs(rows: DataFrame) -> DataFrame:
    """Repeat ``rows`` (doc_id, blocks and others) so that any two of one group meet in one unit.

    A group's rows are dealt over as many ``blocks`` as it needs. Each two of these, and each with
    itself, are a unit (x, y), and ``own`` tells the block that a row comes from.
    """
    dealt = rows.withColumn("own", F.pmod(F.xxhash64("doc_id"), "blocks"))
    met = dealt.withColumn("_with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return met.withColumns({"x": F.least("own", "_with"), "y": F.greatest("own", "_with")}).drop("blocks", "_with")


def joining_pairs(rows: pd.DataFrame, alike: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Pairs of rows that join the components of a unit, as few as do.

    ``alike(i, others)`` picks those that row i resembles. Rows already joined aren't compared,
    nor those of the largest component with each other.
    """
    labels, own = pd.factorize(rows["component"])[0], rows["own"].to_numpy()
    both = rows["x"].iloc[0] != rows["y"].iloc[0]
    found = []
    for i in np.flatnonzero(labels != np.bincount(labels).argmax()):
        apart = labels != labels[i]
        near = alike(i, np.flatnonzero(apart & (own != own[i]) if both else apart))
        others, first = np.unique(labels[near], return_index=True)
        found += [(i, near[j]) for j in first]
        labels[np.isin(labels, others)] = labels[i]
    return found


def likely(sketches: np.ndarray) -> Callable[[int, np.ndarray], np.ndarray]:
    """Picks the rows whose sketches agree with one as those of similar texts do."""

    def alike(i: int, others: np.ndarray) -> np.ndarray:
        differ = sketches[others] ^ sketches[i]
        differ |= differ >> np.uint64(1)
        differ |= differ >> np.uint64(2)
        equal = COORDINATES - np.bitwise_count(differ & np.uint64(0x1111111111111111)).sum(axis=1, dtype=np.int64)
        return others[equal >= LIKELY]

    return alike


class Overlaps:
    """Similarity of one of a few texts to all others at once, through lists of the texts that hold a shingle."""

    def __init__(self, texts: pa.Array):
        hashes, bounds = shingles(texts)
        self.sizes = np.diff(bounds)
        self.bounds, owner = bounds, np.repeat(np.arange(len(texts)), self.sizes)
        # A shingle's second occurrence in a text is an item of its own, and so on: multisets become sets.
        order = np.lexsort((hashes, owner))
        hashes = hashes[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        place = np.arange(len(hashes))
        repeat = place - np.maximum.accumulate(np.where(new, place, 0))
        _, self.items, counts = np.unique(mix(hashes + repeat.astype(np.uint64)), return_inverse=True, return_counts=True)
        self.holders, self.starts, self.counts = owner[np.argsort(self.items, kind="stable")], np.cumsum(counts) - counts, counts

    def similarity(self, i: int) -> np.ndarray:
        items = self.items[self.bounds[i] : self.bounds[i + 1]]
        counts = self.counts[items]
        places = np.repeat(self.starts[items] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        shared = np.bincount(self.holders[places], minlength=len(self.sizes))
        return shared / (self.sizes[i] + self.sizes - shared)


def links_between(placed: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Links (a, b) that join components of ``placed`` (band, doc_id, component, sketch, n_shingles), as few as do.

    Sketches of a bucket are compared first, to see which components may belong together. Only
    their texts are compared, in blocks of bounded size and once for all buckets. A family
    thus costs rows in proportion to its texts times its blocks, also where no two texts are similar enough.
    """

    def components_met(rows: pd.DataFrame) -> pd.DataFrame:
        pairs = joining_pairs(rows, likely(np.stack(rows["sketch"].to_numpy()).view(np.uint64)))
        component = rows["component"].to_numpy()
        return pd.DataFrame([(component[i], component[j]) for i, j in pairs], columns=["a", "b"])

    size = placed.groupBy("band").agg(F.ceil(F.count("*") / BUCKET_ROWS).alias("blocks"))
    units = in_block_pairs(placed.select("band", "doc_id", "component", "sketch").join(size, "band"))
    families = components(units.groupBy("band", "x", "y").applyInPandas(components_met, "a long, b long"))
    families = stored(families.unionByName(families.select(F.col("component").alias("id"), "component").distinct()), "families")
    families = families.select(F.col("id").alias("component"), F.col("component").alias("family"))

    def similar(rows: pd.DataFrame) -> pd.DataFrame:
        sketched, overlaps = likely(np.stack(rows["sketch"].to_numpy()).view(np.uint64)), Overlaps(pa.array(rows["text"], pa.string()))

        def alike(i: int, others: np.ndarray) -> np.ndarray:
            others = sketched(i, others)
            return others[overlaps.similarity(i)[others] >= least] if len(others) else others

        ids = rows["doc_id"].to_numpy()
        return pd.DataFrame([(ids[i], ids[j]) for i, j in joining_pairs(rows, alike)], columns=["a", "b"])

    related = placed.select("doc_id", "component", "sketch", "n_shingles").dropDuplicates(["doc_id"]).join(families, "component")
    size = related.groupBy("family").agg(F.ceil(F.sum("n_shingles") / FAMILY_SHINGLES).alias("blocks"))
    units = in_block_pairs(related.join(size, "family").join(texts, "doc_id").drop("n_shingles"))
    return units.groupBy("family", "x", "y").applyInPandas(similar, "a long, b long")


def near_duplicate_classes(documents: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Class of every document of ``documents`` (doc_id, text): rows (doc_id, class_id, n_shingles).

    Documents with a similarity of ``least`` or more are in one class, as are those linked
    through others; ``class_id`` is the smallest doc_id in it. Texts with equal shingles
    are first reduced to one. In every bucket the others are then compared with the text
    that meets most others; what that leaves in separate classes is compared in blocks. Null
    and wordless texts are classes of their own.
    """
    documents = documents.select("doc_id", "text")
    signed = stored(
        documents.mapInArrow(_sign, "doc_id long, content long, n_shingles long, bands array<long>, sketch array<long>"),
        "signatures",
    )
    same = signed.groupBy("content", "n_shingles").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    copies = signed.join(same.where("n > 1"), ["content", "n_shingles"]).where("doc_id <> first")
    copies = stored(copies.select("doc_id", "first"), "equal-texts")
    distinct = signed.join(copies, "doc_id", "left_anti")

    bands = distinct.select("doc_id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(bands.join(shared, "band"), "bucket-members")
    met = members.groupBy("doc_id").agg(F.sum("n").alias("met"))
    known = stored(met.join(signed.select("doc_id", "sketch", "n_shingles"), "doc_id"), "bucket-texts")
    members = members.select("band", "doc_id").join(known, "doc_id")
    maybe, _ = maybe_among(documents, known, "doc_id")

    hubs = members.groupBy("band").agg(F.max(F.struct("met", -F.col("doc_id"), "doc_id", "sketch")).alias("hub"))
    hubs = hubs.select("band", "hub.doc_id", "hub.sketch")
    a, b = members.alias("a"), hubs.alias("b")
    pairs = a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.doc_id") != F.col("b.doc_id")) & (agreement("a", "b") >= LIKELY))
    pairs = pairs.select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")).distinct()
    links = stored(verified(pairs, maybe, least), "hub-links")

    joined = components(links)
    placed = members.join(joined.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    placed = placed.select("band", "doc_id", "sketch", "n_shingles", F.coalesce("component", "doc_id").alias("component"))
    open_bands = placed.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    placed = stored(placed.join(open_bands.select("band"), "band"), "open-buckets")
    more = stored(links_between(placed, maybe, least), "family-links")

    joined = components(links.unionByName(more).unionByName(copies.select(F.col("doc_id").alias("a"), F.col("first").alias("b"))))
    return (
        documents.select("doc_id")
        .join(signed.select("doc_id", "n_shingles"), "doc_id", "left")
        .join(joined.withColumnRenamed("id", "doc_id"), "doc_id", "left")
        .select("doc_id", F.coalesce("component", "doc_id").alias("class_id"), F.coalesce("n_shingles", F.lit(0)).alias("n_shingles"))
    )


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every document, and whether it is the one to keep."""
    classes = near_duplicate_classes(read_table(spark, tables_dir, "documents"))
    return classes.withColumn("kept", F.col("doc_id") == F.col("class_id"))
