"""From raw documents to training batches, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; `run` writes it under
the shared folder and hands the stored table to the next. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labormart.llm.common import stored
from labormart.llm.language import UNDETERMINED, predicted, train_profiles
from labormart.llm.mixing import mix_sources
from labormart.llm.near_duplicates import near_duplicate_classes
from labormart.llm.packing import pack_whole
from labormart.llm.repeated_text import without_repeats
from labormart.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no language: null texts, texts without letters or without any known n-gram.

    ``lang`` is set to the language found. Where no document is labelled there is nothing to
    learn languages from: every text with a letter stays then, and ``lang`` as it is.
    """
    profiles = train_profiles(docs)
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("_found", predicted(F.col("text"), profiles))
    found = found.where((F.col("_found.language") != UNDETERMINED) & (F.col("_found.score") > 0))
    return found.withColumn("lang", F.col("_found.language")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate class."""
    classes = near_duplicate_classes(docs)
    return docs.join(classes.where("doc_id <> class_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def remove_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 200 bytes and more that occur elsewhere too, and drop documents of which nothing remains.

    Characters cut in two by the edge of a passage go as well.
    """
    hit, clean = without_repeats(docs, as_text=True)
    hit = hit.withColumn("text", F.col("_cut.kept")).where("text <> ''")
    return hit.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns).unionByName(clean)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources meet their target weights."""
    copies = mix_sources(docs).groupBy("doc_id").agg(F.max("copies").alias("_copies")).where("_copies > 0")
    taken = docs.join(copies, "doc_id")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training batches: one row per sequence, with its token ids."""
    return pack_whole(docs)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeats),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a tables folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"stage-{name}")
    return docs
