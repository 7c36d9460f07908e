"""Steps that several operators share: stored intermediates, connected components, Arrow slices."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labormart.operators.reuse import checkpointed
from labormart.session import new_run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    Cuts the lineage like a checkpoint, but compressed and with column pruning,
    so it suits the larger intermediates.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    table.stored_at = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that `stored` wrote and that no result still to be computed reads."""
    for table in tables:
        spark = table.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(table.stored_at)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def drawn_by_hash(df: DataFrame, keys: list[str], about: int) -> DataFrame:
    """About ``about`` rows of ``df``, or all if there are fewer: those whose ``keys`` have a low hash.

    The threshold comes from a count, so no row is moved or sorted to choose.
    """
    places = 1 << 30
    least = places * about // max(about, df.count())
    return df.where(F.pmod(F.xxhash64(*keys), F.lit(places)) < least)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of undirected ``edges`` (a, b): rows (id, component).

    ``component`` is the smallest id reachable; the smallest ids themselves have no
    row. Alternates the large-star and small-star steps of Kiveris et al. (2014)
    until nothing changes; each step is a grouping and a join, so hubs with very
    many links only ever meet partial minima.
    """
    now = checkpointed(
        edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    seen = None
    while True:
        state = now.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if state == seen or not state[0]:
            return now.select(F.col("u").alias("id"), F.col("v").alias("component"))
        seen = state
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        now = checkpointed(small.unionByName(least.withColumnRenamed("m", "v")).distinct())


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that ``column`` holds about ``most_bytes`` in each, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_pylist()
        start = held = 0
        for i, size in enumerate(sizes):
            if held and held + size > most_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < len(sizes):
            yield batch.slice(start)
