"""Dated Parquet snapshots partitioned by ``year/month/day``.

Three write modes, matching the three layers:

* :func:`write_whole_table` replaces the whole table (Bronze landing): landing
  a new run date removes every earlier date.
* :func:`write_dated_snapshot` replaces only the run date's partition (Silver):
  other dates stay, a re-run leaves the date present once, and an empty re-run
  leaves the date empty. It writes straight into the date's partition folder
  with Spark's overwrite mode: a stopped run leaves no visible partial files
  (uncommitted output stays in the hidden ``_temporary`` folder), the date's
  old rows are already replaced, and the re-run rewrites the date whole, also
  over whatever a store without atomic commits kept.
* :func:`land_by_day` lands many days in one job with dynamic partition
  overwrite and replaces days of the requested range that have no rows.

Partition values are written as zero-padded strings (``month=07``) and read
back as integers by partition inference.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labormart.sources.folders import children

PARTITION_COLUMNS = ("year", "month", "day")

# Largest number of rows per written file, so no single file grows with a hot day.
MAX_RECORDS_PER_FILE = 5_000_000


def as_date(run_date: dt.date | str) -> dt.date:
    """A run date given as a date or as ``yyyy-MM-dd`` text."""
    return run_date if isinstance(run_date, dt.date) else dt.date.fromisoformat(run_date)


def date_parts(run_date: dt.date | str) -> tuple[str, str, str]:
    """``('2024', '07', '01')`` for 2024-07-01."""
    d = as_date(run_date)
    return f"{d.year:04d}", f"{d.month:02d}", f"{d.day:02d}"


def stamp_run_date(df: DataFrame, run_date: dt.date | str) -> DataFrame:
    """Add constant zero-padded string columns ``year``, ``month``, ``day``."""
    y, m, d = date_parts(run_date)
    return df.withColumns({"year": F.lit(y), "month": F.lit(m), "day": F.lit(d)})


def stamp_from_date(df: DataFrame, date_col: str) -> DataFrame:
    """Add zero-padded string ``year``, ``month``, ``day`` from a date column."""
    c = F.col(date_col)
    return df.withColumns(
        {
            "year": F.lpad(F.year(c).cast("string"), 4, "0"),
            "month": F.lpad(F.month(c).cast("string"), 2, "0"),
            "day": F.lpad(F.dayofmonth(c).cast("string"), 2, "0"),
        }
    )


def partition_path(root: str, run_date: dt.date | str) -> str:
    """Folder of ``run_date``'s snapshot under ``root``: ``root/year=yyyy/month=MM/day=dd``."""
    y, m, d = date_parts(run_date)
    return f"{root.rstrip('/')}/year={y}/month={m}/day={d}"


def _writer(df: DataFrame):
    return df.write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)


def write_whole_table(df: DataFrame, root: str) -> None:
    """Overwrite the table at ``root``, partitioned by year, month, day."""
    _writer(df).mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*PARTITION_COLUMNS).parquet(
        root
    )


def write_dated_snapshot(df: DataFrame, root: str, run_date: dt.date | str) -> None:
    """Replace only ``run_date``'s snapshot under ``root``; other dates stay.

    An empty ``df`` leaves the date with no rows.
    """
    data = df.drop(*[c for c in PARTITION_COLUMNS if c in df.columns])
    _writer(data).mode("overwrite").parquet(partition_path(root, run_date))


def land_by_day(df: DataFrame, root: str, date_col: str, days: Iterable[dt.date] | None = None) -> None:
    """Land rows into the partition of their ``date_col``; only those days are replaced.

    One job writes every day present, with dynamic partition overwrite. When
    ``days`` is given, only rows of those days are landed and any of those days
    without rows is replaced by an empty snapshot, so a re-run that lost its
    rows removes the day's old rows too.
    """
    data = df
    if days is not None:
        days = sorted(set(days))
        data = df.where(F.col(date_col).isin(days))
    stamped = stamp_from_date(data, date_col).drop(date_col)
    (
        _writer(stamped)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(root)
    )
    if days is not None:
        present = {r[0] for r in data.select(date_col).distinct().collect()}
        empty = stamped.limit(0).drop(*PARTITION_COLUMNS)
        for day in days:
            if day not in present:
                write_dated_snapshot(empty, root, day)


def _folders(spark: SparkSession, folder: str, name: str, newest_first: bool = False) -> list[tuple[str, int]]:
    """The ``name=<number>`` folders in ``folder`` with their numbers, in order."""
    found = [(f"{folder}/{child}", int(child.split("=")[1])) for child in children(spark, folder) if re.fullmatch(rf"{name}=\d+", child)]
    return sorted(found, key=lambda pair: pair[1], reverse=newest_first)


def _dated_folders(spark: SparkSession, root: str, newest_first: bool = False) -> Iterator[tuple[dt.date, str]]:
    """Dates with a snapshot under ``root`` and their folders. Later folders are listed only when asked for."""
    for in_year, year in _folders(spark, root.rstrip("/"), "year", newest_first):
        for in_month, month in _folders(spark, in_year, "month", newest_first):
            for folder, day in _folders(spark, in_month, "day", newest_first):
                if children(spark, folder):  # a stopped write leaves a folder without visible files
                    yield dt.date(year, month, day), folder


def snapshot_dates(spark: SparkSession, root: str) -> list[dt.date]:
    """Dates with a snapshot under ``root``, from the folder tree."""
    return [date for date, _ in _dated_folders(spark, root)]


def read_snapshots(spark: SparkSession, root: str, snapshot: str | dt.date = "latest") -> DataFrame:
    """Read snapshots under ``root``: ``'latest'`` (default), ``'all'`` or one date.

    The latest date is the first found going down from the newest year, and only its own
    folder is given to Spark, so the files of other dates are not even listed. A date
    without a snapshot has no rows.
    """
    if snapshot == "all":
        return spark.read.parquet(root)
    if snapshot == "latest":
        folder = next((folder for _, folder in _dated_folders(spark, root, newest_first=True)), None)
    else:
        folder = partition_path(root, snapshot)
    if not folder or not children(spark, folder):
        return spark.read.parquet(root).limit(0)
    return spark.read.option("basePath", root).parquet(folder)
