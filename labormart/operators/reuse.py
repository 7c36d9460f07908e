"""Materialise a DataFrame once for several consumers."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from labormart.session import shared_dir


@contextmanager
def persisted(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Persist ``df`` for the ``with`` block and unpersist it afterwards.

    Results are unchanged; blocks lost with an executor are recomputed from the
    plan. Project to the needed columns before persisting: a cached relation
    stores every column it holds.
    """
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once in the shared checkpoint folder and cut its lineage.

    For small intermediate results (aggregated groups) that several later
    steps read, including separate jobs such as a size check: they read the
    checkpointed files instead of recomputing the plan, so the large input
    behind it is scanned once. The files live in ``spark.checkpoint.dir``, so
    they survive the loss of an executor.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        folder = shared_dir(df.sparkSession)
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(folder)
    return df.checkpoint(eager=True)
