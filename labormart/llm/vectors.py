"""Vectors in blocks: rows of Arrow binaries that one task works on with numpy."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """Whether a vector can be compared: not null, not zero, all components finite."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(good & F.exists(vector, lambda x: x != 0), F.lit(False))


def blocks(vectors: DataFrame, keys: list[str]) -> DataFrame:
    """One row for each value of ``keys``, with ids and vectors in order of id as binaries.

    ``vectors`` has vec_id and embedding besides the keys; the caller bounds how many share a key.
    """

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vec_id", kind="stable")
        data = np.stack(rows["embedding"].to_numpy()).astype("<f8")
        own = {k: [rows[k].iloc[0]] for k in keys}
        return pd.DataFrame(own | {"ids": [rows["vec_id"].to_numpy("<i8").tobytes()], "data": [data.tobytes()]})

    columns = ", ".join(f"{k} long" for k in keys)
    keyed = vectors.select(*[F.col(k).cast("long").alias(k) for k in keys], "vec_id", "embedding")
    return keyed.groupBy(*keys).applyInPandas(gather, f"{columns}, ids binary, data binary")


def unblock(ids: bytes, data: bytes) -> tuple[np.ndarray, np.ndarray]:
    own = np.frombuffer(ids, "<i8")
    return own, np.frombuffer(data, "<f8").reshape(len(own), -1)
