"""Merkle manifest of a dataset: one digest for everything, and short proofs for single documents.

Documents are leaves, in order of their id within a group such as the language. A leaf's
place comes from bitmaps: the ids of a group set bits in 64-bit words, of which only
those in use are kept, and a directory of running popcounts tells how many ids lie before
each word. No document is ever sorted. Leaves then go to the slots that their places name,
and every eight neighbouring slots become one digest of the next level, until one is left.

All digests are lower-case hexadecimal SHA-256, and inner ones cover their children's text.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labormart.llm.common import stored
from labormart.operators.running import number_rows

FAN_OUT = 8
# A task step takes so many neighbouring nodes through four levels at once, about half a megabyte.
BAND = FAN_OUT**4
# Words or directory entries under one entry of the next directory, as bits of the id.
DIRECTORY_BITS = 16
PATH = "subroot string, root string, lefts array<string>, rights array<string>"


def leaf_digest(*columns: str | Column) -> Column:
    """Digest of a row: each value as its UTF-8 length, a colon and itself, or ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields), 256)


def _digest(parts: list[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def folded(leaf: str | Column, lefts: str, rights: str) -> Column:
    """The root that a leaf digest and the neighbours of its proof amount to."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    levels = F.arrays_zip(F.col(lefts).alias("l"), F.col(rights).alias("r"))
    return F.aggregate(levels, start, lambda own, level: F.sha2(F.concat(level["l"], own, level["r"]), 256))


def _digest(parts: list[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _rows_before(counts: DataFrame, bits: int) -> DataFrame:
    """Rows before each entry of ``counts`` (grp, at, n), whose ``at`` has ``bits`` bits: (grp, at, before).

    A directory over the directory keeps every window at 2**16 entries, however large a group is.
    """
    own = "coalesce(sum(n) over (partition by grp, up order by at rows between unbounded preceding and 1 preceding), 0)"
    up = F.shiftright("at", DIRECTORY_BITS) if bits > DIRECTORY_BITS else F.lit(0)
    inside = counts.withColumn("up", up).select("grp", "at", "up", "n", F.expr(own).alias("before"))
    if bits <= DIRECTORY_BITS:
        return inside.select("grp", "at", "before")
    above = inside.groupBy("grp", F.col("up").alias("at")).agg(F.sum("n").alias("n"))
    above = _rows_before(above, bits - DIRECTORY_BITS).select("grp", F.col("at").alias("up"), F.col("before").alias("earlier"))
    return inside.join(above, ["grp", "up"]).select("grp", "at", (F.col("before") + F.col("earlier")).alias("before"))


def placed(leaves: DataFrame) -> DataFrame:
    """Add ``place`` (from 0, in order of doc_id within ``grp``) and the group's ``size`` to ``leaves`` (grp, doc_id, leaf).

    Rows that repeat a doc_id within their group are placed in order of their digest.
    """
    columns = leaves.columns
    leaves = leaves.withColumn("_word", F.shiftright("doc_id", 6))
    bit = F.expr("shiftleft(1L, cast(doc_id & 63 as int))")
    words = stored(leaves.groupBy("grp", "_word").agg(F.bit_or(bit).alias("_bits"), F.count("*").alias("_n")), "id-bitmaps")
    sizes = stored(words.groupBy("grp").agg(F.sum("_n").alias("size")), "group-sizes")
    before = _rows_before(words.select("grp", F.col("_word").alias("at"), F.col("_n").alias("n")), 64 - 6)
    directory = words.join(before.withColumnRenamed("at", "_word"), ["grp", "_word"]).join(sizes, "grp")
    lower = F.expr("bit_count(_bits & ~shiftleft(-1L, cast(doc_id & 63 as int)))")
    found = stored(leaves.join(directory, ["grp", "_word"]).withColumn("place", F.col("before") + lower), "leaf-places")
    # A word with more rows than bits holds repeated ids, whose rows its bitmap can't tell apart.
    order = F.expr("row_number() over (partition by grp, _word order by doc_id, leaf)")
    repeated = found.where("_n > bit_count(_bits)").withColumn("place", F.col("before") + order - 1)
    return found.where("_n = bit_count(_bits)").unionByName(repeated).select(*columns, "place", "size")


def _levels(nodes: pd.DataFrame, band: int) -> list[list[str]]:
    """Digests of one band, level by level from the given nodes up, until the band or its group is down to one."""
    slots = np.empty(len(nodes), object)
    slots[nodes["place"].to_numpy() % band] = nodes["digest"].to_numpy()
    levels, size = [slots.tolist()], min(band, int(nodes["size"].iloc[0]))
    while size > 1:
        last = levels[-1]
        levels.append([_digest(last[i : i + FAN_OUT]) for i in range(0, len(last), FAN_OUT)])
        size = -(-size // FAN_OUT)
    return levels


def _bands(nodes: DataFrame, band: int) -> DataFrame:
    return nodes.withColumn("band", F.expr(f"place div {band}")).groupBy("grp", "band")


def _raised(nodes: DataFrame, band: int) -> DataFrame:
    """The digests that stand for whole bands of ``nodes``, both (grp, size, place, digest)."""

    def raise_band(rows: pd.DataFrame) -> pd.DataFrame:
        first = rows.iloc[0]
        top = {"grp": first["grp"], "size": -(-first["size"] // band), "place": first["place"] // band}
        return pd.DataFrame([top | {"digest": _levels(rows, band)[-1][0]}])

    return _bands(nodes, band).applyInPandas(raise_band, "grp string, size long, place long, digest string")


def _tree(nodes: DataFrame, band: int) -> list[DataFrame]:
    """``nodes`` and the bands above them, one at least, up to a single digest for each group."""
    tree, size = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while size > 1 or len(tree) == 1:
        tree.append(stored(_raised(tree[-1], band), "bands"))
        size = -(-size // band)
    return tree


def _paths(nodes: DataFrame, above: DataFrame, band: int, own: str = "") -> DataFrame:
    """Give ``nodes`` the proof paths of the bands ``above`` them, each with its neighbours in the band put first.

    ``own`` names further columns of ``nodes`` to keep.
    """
    kept = ["grp", "place", *(c.split()[0] for c in own.split(",") if c)]

    def descend(rows: pd.DataFrame, tops: pd.DataFrame) -> pd.DataFrame:
        levels, top = _levels(rows, band)[:-1], tops.iloc[0]
        lefts, rights = [], []
        for slot in rows["place"].to_numpy() % band:
            left, right = [], []
            for level in levels:
                first = slot - slot % FAN_OUT
                left.append("".join(level[first:slot]))
                right.append("".join(level[slot + 1 : first + FAN_OUT]))
                slot //= FAN_OUT
            lefts.append([*left, *top["lefts"]])
            rights.append([*right, *top["rights"]])
        return rows[kept].assign(subroot=top["subroot"], root=top["root"], lefts=lefts, rights=rights)

    schema = ", ".join(["grp string, place long", *([own] if own else []), PATH])
    return _bands(nodes, band).cogroup(above.withColumnRenamed("place", "band").groupBy("grp", "band")).applyInPandas(descend, schema)


def proofs(leaves: DataFrame, band: int = BAND) -> DataFrame:
    """Build the tree over ``leaves`` (grp, doc_id, leaf, claimed) and return a proof for each.

    The digests of the groups, null first and then in order of their UTF-8 bytes, make the
    root just as leaves make a group's. ``claimed`` is any other digest to carry along,
    such as that of a copy to check. ``band`` is the number of nodes, a power of eight, that
    one step works on.

    Returns doc_id, leaf, claimed, place, subroot (the group's digest), root, and for each
    level from the leaf up the neighbours on either side, joined (lefts, rights); see
    `folded`. Every row is a leaf, repeated ones too. Rows without doc_id have no place and
    are left out. An empty table has no proofs.
    """
    grp = F.coalesce(F.concat(F.lit("="), F.col("grp")), F.lit("")).alias("grp")
    leaves = stored(leaves.where("doc_id is not null").select(grp, "doc_id", "leaf", "claimed"), "leaves")
    leaves = stored(placed(leaves), "placed-leaves").withColumn("digest", F.col("leaf"))
    groups = _tree(leaves.select("grp", "size", "place", "digest"), band)

    ordered = number_rows(groups[-1].select("grp", "digest"), ["grp"], "place")
    ordered = ordered.select(F.lit("").alias("grp"), F.expr("place - 1").alias("place"), "digest", F.col("grp").alias("member"))
    ordered = stored(ordered, "groups")
    top = _tree(ordered.withColumn("size", F.lit(ordered.count())), band)

    nothing = F.array().cast("array<string>")
    paths = top[-1].select("grp", "place", F.lit("").alias("subroot"), F.col("digest").alias("root"), nothing.alias("lefts"), nothing.alias("rights"))
    for nodes in reversed(top[1:-1]):
        paths = _paths(nodes, paths, band)
    paths = _paths(top[0], paths, band, "member string, digest string")
    paths = paths.select(F.col("member").alias("grp"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "root", "lefts", "rights")
    for nodes in reversed(groups[1:-1]):
        paths = _paths(nodes, paths, band)
    return _paths(leaves, paths, band, "doc_id long, leaf string, claimed string").drop("grp")
