"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams (1 to 3 letters, words padded
with a space) by rank. A document's own most frequent n-grams are looked up in every
profile; the language with the smallest sum of rank differences wins (Cavnar and
Trenkle, 1994).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labormart.llm.common import slices
from labormart.sources.tables import read_table

UNDETERMINED = "und"
PROFILE_SIZE = 400
# Training reads about this many documents of each language; a profile of 400 n-grams settles well before.
TRAINING_DOCUMENTS = 2000
# Letters counted at a time, so that a very long text needs little memory beside itself.
BLOCK = 1 << 20


def _letters() -> np.ndarray:
    """For every code point: itself if it is a letter, else the space."""
    return np.fromiter((c if chr(c).isalpha() else 32 for c in range(0x110000)), np.uint32, 0x110000)


def ngram_counts(text: str, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of ``text`` as packed code points (21 bits each), and their counts."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    points = letters[np.concatenate([[32], points, [32]])].astype(np.int64)
    points = points[np.concatenate([[True], (points[1:] != 32) | (points[:-1] != 32)])]
    grams, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    for start in range(0, len(points), BLOCK):
        one = points[start : start + BLOCK + 2]
        two = (one[:-1] << 21) | one[1:]
        three = (two[:-1] << 21) | one[2:]
        own = [one[:BLOCK][one[:BLOCK] != 32], two[:BLOCK], three[:BLOCK]]
        found, n = np.unique(np.concatenate(own), return_counts=True)
        if len(grams):
            found, place = np.unique(np.concatenate([grams, found]), return_inverse=True)
            n = np.bincount(place, np.concatenate([counts, n])).astype(np.int64)
        grams, counts = found, n
    return grams, counts


def ranked(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, most frequent first, ties by n-gram."""
    if len(grams) > size:
        least = np.partition(counts, len(counts) - size)[len(counts) - size]
        grams, counts = grams[counts >= least], counts[counts >= least]
    return grams[np.argsort(-counts, kind="stable")][:size]


def train_profiles(
    labelled: DataFrame, size: int = PROFILE_SIZE, documents: int = TRAINING_DOCUMENTS
) -> dict[str, np.ndarray]:
    """Profiles by language from ``labelled`` (doc_id, text, lang).

    Takes about ``documents`` documents of each language, chosen by a hash of their id,
    and all of them where there are fewer. The profiles hold ``size`` n-grams for each
    distinct language, so they fit in memory. Rows without language or text are ignored.
    """
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    totals = labelled.groupBy("lang").agg(F.count("*").alias("n"))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) * F.col("n") < documents * (1 << 30)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = _letters()
        for batch in slices(batches, "text", 1 << 22):
            rows = []
            for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist(), strict=True):
                grams, n = ngram_counts(text, letters)
                rows.append(pd.DataFrame({"lang": lang, "gram": grams, "n": n}))
            merged = pd.concat(rows).groupby(["lang", "gram"], as_index=False)["n"].sum()
            yield pa.RecordBatch.from_pandas(merged, preserve_index=False)

    grams = (
        # One row for each language, as in the profiles. Texts that aren't drawn stay where they are.
        labelled.join(F.broadcast(totals), "lang")
        .where(drawn)
        .select("text", "lang")
        .mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = grams.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    profiles = top.orderBy("lang", "rank").select("lang", "gram").toPandas()
    return {lang: part["gram"].to_numpy(np.int64) for lang, part in profiles.groupby("lang")}


class Classifier:
    """Out-of-place distances of one text's ranks to all profiles at once."""

    def __init__(self, profiles: dict[str, np.ndarray], size: int = PROFILE_SIZE):
        self.languages = sorted(profiles)
        self.size = size
        self.letters = _letters()
        self.grams = np.unique(np.concatenate([np.empty(0, np.int64), *profiles.values()]))
        # One row more than n-grams: the row of those that no profile has.
        self.ranks = np.full((len(self.grams) + 1, len(profiles)), -1, np.int32)
        for k, lang in enumerate(self.languages):
            self.ranks[np.searchsorted(self.grams, profiles[lang]), k] = np.arange(len(profiles[lang]))

    def predict(self, text: str | None) -> tuple[str, float]:
        own = ranked(*ngram_counts(text or "", self.letters), self.size)
        if not len(own) or not self.languages:
            return UNDETERMINED, 0.0
        place = np.searchsorted(self.grams, own)
        known = self.grams[np.minimum(place, len(self.grams) - 1)] == own
        ranks = self.ranks[np.where(known, place, len(self.grams))]
        apart = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(own))[:, None])).sum(axis=0)
        best = int(apart.argmin())
        return self.languages[best], 1 - float(apart[best]) / (self.size * len(own))


def predicted(text: Column, profiles: dict[str, np.ndarray], size: int = PROFILE_SIZE) -> Column:
    """Struct (language, score) for each text, read whole.

    The score is 1 for a text that ranks its n-grams exactly as the profile does and 0
    for one that shares none. Null texts and texts without a letter get ``und`` and 0;
    equally near languages go to the first by code point.
    """

    @F.pandas_udf("language string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        classifier = Classifier(profiles, size)
        for batch in texts:
            yield pd.DataFrame([classifier.predict(t) for t in batch], columns=["language", "score"])

    # Spark would otherwise classify again, in a second Python worker, for a filter on the result.
    return predict.asNondeterministic()(text)


def held_out() -> Column:
    """Whether a document is kept from training: a third of all, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones that aren't held out.

    Returns doc_id, held_out, lang_pred and score. The held-out third serves to measure accuracy.
    """
    documents = read_table(spark, tables_dir, "documents")
    profiles = train_profiles(documents.where(~held_out()))
    found = documents.select("doc_id", held_out().alias("held_out"), predicted(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")
