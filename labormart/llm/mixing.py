"""Mix sources to target weights by pivotal rounding of copies.

Each source gets a target number of words; each of its documents then should occur
``target / size of the source`` times. The whole part is certain. The fractional parts
are settled by duels between two documents: words move from one to the other, at random
but fair, until one of them holds a whole copy more or none. No duel changes the words of
the source, so the total misses the target by a part of one document at most.

The duels form a tree: documents meet in groups of about a hundred, every group leaves
one document undecided, and those meet again. All of it is built-in DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labormart.llm.common import stored
from labormart.operators.reuse import checkpointed
from labormart.sources.tables import read_table

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2
GROUP = 128
WORD = r"[^\x20\x09-\x0D]+"


def targets(totals: DataFrame, share: float, weights: tuple[float, ...], most: float) -> DataFrame:
    """Target words of every source in ``totals`` (source, source_size, n).

    Sources in order of code point, null last, take the ``weights`` in turn. Together they
    get ``share`` times all words (``share`` below ``most``), split by weight; none gets more
    than ``most`` times its own words, and what it can't take goes to the others by weight. The common level
    ``words / weight`` of the sources below their limit solves this in one pass over the
    sources, ordered by the level at which each reaches its limit.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    limits = totals.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    filled = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = filled.rowsBetween(Window.unboundedPreceding, -1), Window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing))
    levels = limits.withColumn("level", left / open_weight)
    # The first source that stays below its limit sets the level for itself and all after it.
    below = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    level = F.first(below, ignorenulls=True).over(filled.rowsBetween(Window.unboundedPreceding, 0))
    return levels.withColumn("target", F.least("limit", F.coalesce(level * F.col("weight"), F.col("limit")))).select(
        "source", "source_size", "n", "target"
    )


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _duel(state: Column, item: Column, seed: int) -> Column:
    """One duel between the undecided document and the next: who is settled joins ``done``."""
    held = state["held"]
    up = F.least(held["size"] * (1 - held["part"]), item["size"] * item["part"])
    down = F.least(held["size"] * held["part"], item["size"] * (1 - item["part"]))
    draw = F.pmod(F.xxhash64(held["doc_id"], item["doc_id"], F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))

    def moved(words: Column) -> Column:
        def settle(pair: Column) -> Column:
            first, second = pair["held"], pair["item"]
            whole = (first["part"] < 1e-9) | (first["part"] > 1 - 1e-9)
            out, kept = F.when(whole, first).otherwise(second), F.when(whole, second).otherwise(first)
            settled = F.struct(out["doc_id"].alias("doc_id"), (out["part"] > 0.5).alias("extra"))
            return F.struct(kept.alias("held"), F.array_append(state["done"], settled).alias("done"))

        first = F.struct(held["doc_id"].alias("doc_id"), held["size"].alias("size"), (held["part"] + words / held["size"]).alias("part"))
        second = F.struct(item["doc_id"].alias("doc_id"), item["size"].alias("size"), (item["part"] - words / item["size"]).alias("part"))
        return _let(F.struct(first.alias("held"), second.alias("item")), settle)

    return _let(
        F.struct(up.alias("up"), down.alias("down")),
        lambda m: _let(F.when(draw * (m["up"] + m["down"]) < m["down"], m["up"]).otherwise(-m["down"]), moved),
    )


def settle_parts(parts: DataFrame, seed: int = 0) -> DataFrame:
    """Round ``parts`` (source, n, doc_id, size, part) to whole copies: rows (doc_id, extra).

    ``part`` lies strictly between 0 and 1 and ``size`` is positive; ``n`` is at least the
    number of rows of the source. A repeated run gives the same result, in any order of rows.
    """
    groups = F.ceil(F.col("n") / GROUP)
    item = F.struct("doc_id", "size", "part")
    level = parts.select("source", groups.alias("groups"), F.pmod(F.xxhash64("doc_id", F.lit(seed)), groups).alias("group"), item.alias("item"))
    nobody = F.expr("named_struct('doc_id', cast(null as bigint), 'size', 1D, 'part', 0D)")
    start = F.struct(nobody.alias("held"), F.expr("cast(array() as array<struct<doc_id:bigint,extra:boolean>>)").alias("done"))
    settled = None
    while True:
        met = level.groupBy("source", "groups", "group").agg(F.sort_array(F.collect_list("item")).alias("items"))
        fought = met.select("source", "groups", "group", F.aggregate("items", start, lambda s, x: _duel(s, x, seed)).alias("state"))
        fought = checkpointed(fought)
        done = fought.select(F.explode("state.done").alias("d")).select("d.*")
        settled = done if settled is None else settled.unionByName(done)
        if not fought.where("groups > 1").take(1):
            break
        # Sources with one group left pass through once more; their single document duels with nobody.
        level = fought.select(
            "source",
            F.ceil(F.col("groups") / GROUP).alias("groups"),
            F.floor(F.col("group") / GROUP).alias("group"),
            F.col("state.held").alias("item"),
        )
    last = fought.select("state.held.*")
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    return settled.unionByName(last.select("doc_id", (draw < F.col("part")).alias("extra"))).where("doc_id is not null")


def mix_sources(
    documents: DataFrame,
    share: float = SHARE,
    weights: tuple[float, ...] = WEIGHTS,
    most: int = MOST_COPIES,
    seed: int = 0,
) -> DataFrame:
    """How often a training mix takes each of ``documents`` (doc_id, text, source).

    Returns doc_id, size (words; 0 for null), source_size, target, copies and taken (words
    times copies). Documents without words are taken 0 times. Rows that repeat a doc_id are
    taken alike.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = stored(documents.select("doc_id", "source", size.alias("size")), "sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    goals = checkpointed(targets(totals, share, weights, most))
    documents = sizes.join(goals.withColumnRenamed("source", "goal"), F.col("source").eqNullSafe(F.col("goal"))).drop("goal")
    wanted = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(wanted + 1e-9)
    documents = documents.withColumn("whole", whole).withColumn("part", wanted - whole)
    parts = documents.where("part > 1e-9").withColumn("size", F.col("size").cast("double"))
    extra = settle_parts(parts.select("source", "n", "doc_id", "size", "part"), seed)
    extra = extra.groupBy("doc_id").agg(F.max("extra").alias("extra"))
    copies = F.col("whole") + F.coalesce(F.col("extra"), F.lit(False)).cast("long")
    return (
        documents.join(extra, "doc_id", "left")
        .withColumn("copies", copies)
        .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
    )


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The production mix of all documents: weights 5, 2, 1 in turn, half as many words again as there are."""
    return mix_sources(read_table(spark, tables_dir, "documents"))
