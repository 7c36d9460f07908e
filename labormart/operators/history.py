"""The stored change history of keyed records that arrive in daily deliveries.

A row of the table is one content (all columns but the delivery day) and a period in which
every delivery of its key held it: ``valid_from`` is the first such delivery, ``valid_to`` the
delivery that no longer did, or NULL. ``delivered`` lists the days in between, so that a day
can be merged late, or again, and still give the same table.

Rows lie in folders by the month in which they ended, with those still valid in ``open``.
Merging days reads and replaces only ``open`` and the months since the first of them, which
for a daily run is the current table and the current month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labormart.operators.id_filter import maybe_among
from labormart.session import new_run_dir
from labormart.sources.folders import exists

PERIOD = "period"
# Sorts after all closed months.
OPEN = "open"


def _period() -> Column:
    return F.coalesce(F.date_format("valid_to", "'closed-'yyyy-MM"), F.lit(OPEN))


def by_content(rows: DataFrame, key: str, own: list[str], delivered: Column) -> DataFrame:
    """One row for each content, the columns ``own``, with all its days ``delivered``.

    Rows are dealt by their key alone, so that steps by content and by key share one shuffle of the wide rows.
    """
    return rows.repartition(F.col(key)).groupBy(*own).agg(F.array_sort(delivered).alias("delivered"))


def validity_periods(contents: DataFrame, key: str) -> DataFrame:
    """One row for each unbroken run of deliveries: ``contents`` with their ``delivered`` days, cut into periods.

    Days without a delivery of the key break no run. Contents that `by_content` grouped aren't shuffled again.
    """
    days = F.array_distinct(F.flatten(F.collect_set("delivered").over(Window.partitionBy(key))))
    own = [c for c in contents.columns if c != "delivered"]
    starts = "filter(delivered, d -> not coalesce(array_contains(delivered, array_max(filter(_days, x -> x < d))), false))"
    end = "array_min(filter(_days, x -> x > d and not array_contains(delivered, x)))"
    runs = F.expr(f"inline(transform({starts}, d -> named_struct('valid_from', d, 'valid_to', {end})))")
    cut = contents.withColumn("_days", days).select(*own, "delivered", runs)
    inside = "filter(delivered, d -> d >= valid_from and (valid_to is null or d < valid_to))"
    return cut.withColumn("delivered", F.expr(inside))


def merged_periods(stored: DataFrame, deliveries: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """``stored`` rows of a history with the ``new`` contents of ``deliveries`` taken in.

    Rows of keys that weren't delivered are neither shuffled nor written here. The few that pass for
    delivered ones are worked out again and come out as they were. Those worked out are stored, so
    that they outlast the folders they come from.
    """
    touched, others = maybe_among(stored.where(F.col(key).isNotNull()), deliveries.select(key), key)
    held = touched.select(*new.columns).unionByName(new)
    own = [c for c in new.columns if c != "delivered"]
    held = by_content(held, key, own, F.array_distinct(F.flatten(F.collect_list("delivered"))))
    changed = validity_periods(held, key).withColumn(PERIOD, _period())
    # A row without key in every folder read makes sure that each is replaced, even by nothing.
    marks = stored.select(PERIOD).distinct()
    changed = changed.unionByName(marks, allowMissingColumns=True)
    folder = new_run_dir(stored.sparkSession, "changed-periods")
    changed.write.parquet(folder)
    return others.unionByName(stored.sparkSession.read.schema(changed.schema).parquet(folder))


def merge_deliveries(deliveries: DataFrame, folder: str, key: str, day: str) -> None:
    """Take the rows of ``deliveries``, of one or many days, into the history stored under ``folder``.

    Neither the order of days nor merging one twice changes what is stored. Rows without key
    or day must be set aside before; they are ignored here. Ended rows are written before those
    still valid, so after a stop part-way merging the same days again mends the table.
    """
    spark = deliveries.sparkSession
    columns = [c for c in deliveries.columns if c != day]
    deliveries = deliveries.where(F.col(key).isNotNull() & F.col(day).isNotNull())
    first = deliveries.agg(F.min(day)).first()[0]
    if first is None:
        return
    new = by_content(deliveries, key, columns, F.collect_set(day))
    if not exists(spark, folder):
        table = validity_periods(new, key).withColumn(PERIOD, _period())
        table.write.partitionBy(PERIOD).parquet(folder)
        return

    stored = spark.read.parquet(folder).where(F.col(PERIOD) >= f"closed-{first:%Y-%m}")
    merged = merged_periods(stored, deliveries, new, key)
    # Each part reads only the folders that it replaces, which Spark does once all of it is written.
    # Few rows end in each month: rebalancing gives a month one file instead of one from every task.
    for part in (merged.where(F.col(PERIOD) != OPEN).hint("rebalance", PERIOD), merged.where(F.col(PERIOD) == OPEN)):
        part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PERIOD).parquet(folder)


def read_history(spark: SparkSession, folder: str, key: str) -> DataFrame:
    """All periods: the records' columns, valid_from and valid_to."""
    return spark.read.parquet(folder).where(F.col(key).isNotNull()).drop("delivered", PERIOD)


def read_current(spark: SparkSession, folder: str, key: str, day: str) -> DataFrame:
    """What each key's latest delivery holds, with that ``day``; only the open folder is read."""
    rows = spark.read.parquet(folder).where((F.col(PERIOD) == OPEN) & F.col(key).isNotNull())
    return rows.withColumn(day, F.array_max("delivered")).drop("delivered", "valid_from", "valid_to", PERIOD)


def as_of(history: DataFrame, day: dt.date) -> DataFrame:
    """The rows of a history that were valid on ``day``."""
    ended = F.col("valid_to").isNotNull() & (F.col("valid_to") <= F.lit(day))
    return history.where((F.col("valid_from") <= F.lit(day)) & ~ended)
