"""Pack documents into training batches of similar length.

Documents are cut into sequences of at most the model's length. From the histogram of all
sequence lengths, dynamic programming chooses the padded lengths (bucket boundaries) that
waste least. Inside a bucket, batches take as many sequences as fit a token budget.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labormart.llm.common import slices, stored
from labormart.llm.tokens import tokenizer_path
from labormart.sources.tables import read_table

MOST_TOKENS = 2048
BUCKETS = 16
BATCH_TOKENS = 65_536
# Full batches per numbering group; each group ends with one batch that may be part full.
GROUP_BATCHES = 100
# How the byte-level vocabulary splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def sequences(documents: DataFrame, vocabulary: str, longest: int = MOST_TOKENS) -> DataFrame:
    """Token ids of every text in pieces of at most ``longest``: rows (doc_id, start, length, ids).

    Each text is encoded whole and ends with one id more, the first after the vocabulary's own.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(vocabulary, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        end = max(ranks.values()) + 1
        for batch in slices(batches, "text", 1 << 22):
            texts = [np.array([*encoding.encode_ordinary(t.as_py() or ""), end], np.int32) for t in batch["text"]]
            sizes = np.array([len(ids) for ids in texts])
            pieces = -(-sizes // longest)
            row = np.repeat(np.arange(len(texts)), pieces)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * longest
            length = np.minimum(longest, sizes[row] - start)
            offsets = pa.array(np.concatenate([[0], np.cumsum(length)]), pa.int32())
            ids = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(texts)))
            columns = [batch["doc_id"].take(pa.array(row)), pa.array(start), pa.array(length), ids]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids"])

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, start long, length long, ids array<int>")


def boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Padded lengths that minimise padding over a histogram of sorted distinct ``lengths``.

    ``best[j]`` is the least number of padded tokens for the lengths up to j with the
    buckets so far; one more bucket ends at j and starts after some i.
    """
    upto = np.concatenate([[0], np.cumsum(counts)])
    cost = lengths[None, :] * (upto[None, 1:] - upto[:-1, None]).astype(float)  # a bucket from i to j
    cost[np.tril_indices(len(lengths), -1)] = np.inf
    best, cuts = cost[0], []
    for _ in range(1, min(buckets, len(lengths))):
        total = np.vstack([np.full(len(lengths), np.inf), best[:-1, None] + cost[1:]])
        total[0] = best
        cuts.append(total.argmin(axis=0))
        best = total.min(axis=0)
    ends, j = [], len(lengths) - 1
    for cut in reversed(cuts):
        if cut[j]:
            ends.append(int(lengths[j]))
            j = cut[j] - 1
    return sorted([*ends, int(lengths[j])])


def pack(
    sizes: DataFrame, longest: int = MOST_TOKENS, buckets: int = BUCKETS, budget: int = BATCH_TOKENS
) -> DataFrame:
    """Batches for documents of known ``sizes`` (doc_id, n_tokens): one row per sequence, as `pack_sequences` returns.

    Documents of null or no tokens have no row.
    """
    start = F.explode(F.sequence(F.lit(0), F.col("n_tokens") - 1, F.lit(longest)))
    pieces = sizes.where("n_tokens > 0").select("doc_id", "n_tokens", start.alias("start"))
    pieces = pieces.select("doc_id", "start", F.least(F.lit(longest), F.col("n_tokens") - F.col("start")).alias("length"))
    return pack_sequences(pieces, longest, buckets, budget)


def pack_sequences(
    pieces: DataFrame, longest: int = MOST_TOKENS, buckets: int = BUCKETS, budget: int = BATCH_TOKENS
) -> DataFrame:
    """Batches of ``pieces`` (doc_id, start, length and any others, such as the ids): one row per sequence.

    Returns doc_id, start and length of the sequence in the document, bucket (the padded
    length), batch (unique), slot in it and the other columns. No batch exceeds ``budget``
    padded tokens. Repeated rows are packed as often as they occur. The histogram has at
    most ``longest`` bars, so it is small at any scale.
    """
    others = [c for c in pieces.columns if c not in ("doc_id", "start", "length")]
    bars = pieces.groupBy("length").agg(F.count("*").alias("n")).orderBy("length").collect()
    lengths, counts = np.array([b["length"] for b in bars], np.int64), np.array([b["n"] for b in bars], np.int64)
    ends = boundaries(lengths, counts, buckets) if bars else [longest]
    plan, at = [], 0
    for end in ends:
        stop = int(np.searchsorted(lengths, end, "right"))
        room = max(1, budget // end)
        plan.append((end, room, -(-int(counts[at:stop].sum()) // (room * GROUP_BATCHES)) or 1))
        at = stop
    chosen = F.array(*[F.struct(F.lit(e).alias("bucket"), F.lit(r).alias("room"), F.lit(g).alias("groups")) for e, r, g in plan])
    pieces = pieces.withColumn("p", F.filter(chosen, lambda p: p["bucket"] >= F.col("length"))[0])
    group = F.pmod(F.xxhash64("doc_id", "start"), F.col("p.groups"))
    pieces = pieces.select("doc_id", "start", "length", "p.bucket", "p.room", group.alias("group"), *others)
    number = F.row_number().over(Window.partitionBy("bucket", "group").orderBy(F.xxhash64("doc_id", "start"), "doc_id", "start")) - 1
    numbered = pieces.withColumn("number", number)
    batch = F.format_string("%d-%d-%d", "bucket", "group", F.floor(F.col("number") / F.col("room")))
    return numbered.select("doc_id", "start", "length", "bucket", batch.alias("batch"), (F.col("number") % F.col("room")).alias("slot"), *others)


def pack_whole(documents: DataFrame, folder: str | None = None) -> DataFrame:
    """Batches over all of ``documents`` (doc_id, text), with the byte-level BPE ``ids`` of each sequence.

    Only the lengths are sorted into batches. The ids stay where they are stored and get their
    places by a hash join, as sorting them too would fill the executors' memory.
    """
    whole = sequences(documents, tokenizer_path("byte_bpe_50k.tiktoken", folder))
    whole = stored(whole.withColumn("row", F.monotonically_increasing_id()), "sequences")
    places = pack_sequences(whole.drop("ids"))
    return whole.select("row", "ids").join(places.hint("shuffle_hash"), "row").select(*[c for c in places.columns if c != "row"], "ids")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training batches of all documents."""
    return pack_whole(read_table(spark, tables_dir, "documents"))
