"""Delivered CSV files: header cleaning, multi-line parsing and record audits.

Postings arrive as CSV files with a header record. Fields may be quoted, hold
commas and line breaks, and escape a quote by doubling it; records end at LF or
CRLF outside quotes. Files are parsed by Spark's CSV reader in multi-line mode,
one file per task (a multi-line file cannot be split), so parallelism comes
from the number of files.

Each file is read with its own line ending, as its header line shows it, so a
line break inside a quoted field stays as it was delivered.

A record whose field count differs from its file's header is kept by the reader in
permissive mode (missing trailing fields are NULL, extra fields dropped) and
its raw text is kept in a corrupt-record column; field counts are computed only
for those records, from their raw text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT_COLUMN = "_corrupt_record"
# What reading adds to a file's own columns.
FILE_COLUMNS = ("file_name", CORRUPT_COLUMN, "file_modification_time", "header_fields")

# Characters deleted from header names after spaces become '_': CR, LF and ; { } ( ) =
HEADER_DELETED_CHARS = "\r\n;{}()="

# Typed columns of a landed postings table; every other column stays a string.
POSTING_COLUMN_TYPES = {
    "Job_Id": "bigint",
    "Company_Size": "bigint",
    "latitude": "double",
    "longitude": "double",
}

# A quoted CSV field: a quote, then non-quote runs or doubled quotes, then a quote.
_QUOTED_FIELD = r"\"(?:[^\"]++|\"\")*+\""


def clean_header_name(name: str) -> str:
    """Strip outer whitespace, turn spaces into ``_``, delete CR, LF and ``;{}()=``.

    Case is kept; commas and inner tabs are kept.
    """
    cleaned = name.strip().replace(" ", "_")
    return cleaned.translate({ord(ch): None for ch in HEADER_DELETED_CHARS})


def clean_header_column(c: Column) -> Column:
    """:func:`clean_header_name` as a column expression (outer whitespace = ASCII <= 0x20)."""
    stripped = F.regexp_replace(c, r"^[\x00-\x20]+|[\x00-\x20]+$", "")
    spaced = F.regexp_replace(stripped, " ", "_")
    return F.regexp_replace(spaced, "[\r\n;{}()=]", "")


def check_no_collision(names: Sequence[str]) -> None:
    """Raise ``ValueError`` when two names are equal ignoring case."""
    seen: dict[str, str] = {}
    for name in names:
        key = name.lower()
        if key in seen:
            raise ValueError(f"header names collide after cleaning: {seen[key]!r} and {name!r}")
        seen[key] = name


def _all_files(reader: DataFrameReader) -> DataFrameReader:
    return reader.option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv")


def _csv_reader(spark: SparkSession, line_end: str) -> DataFrameReader:
    return (
        _all_files(spark.read)
        .option("header", True)
        .option("multiLine", True)
        .option("lineSep", line_end)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
    )


def file_headers(spark: SparkSession, folder: str | list[str]) -> dict[str, tuple[list[str], str]]:
    """Each ``*.csv`` file under ``folder``, or of a list of files, with its raw header names and its line ending.

    The header is the first line of the file's first block, split on commas
    (header names hold no quotes or commas). One row per file reaches the
    driver, like a file listing.
    """
    lines = (
        _all_files(spark.read)
        .option("lineSep", "\n")  # keeps the CR that tells a CRLF file
        .text(folder)
        .where(F.col("_metadata.file_block_start") == 0)
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("value"),
            F.monotonically_increasing_id().alias("_line"),
        )
    )
    first = lines.groupBy("path").agg(F.min_by("value", "_line").alias("header")).collect()
    ends = {True: "\r\n", False: "\n"}
    return {unquote(r["path"]): (r["header"].removesuffix("\r").split(","), ends[r["header"].endswith("\r")]) for r in first}


def qualified(path: str) -> str:
    """``path`` as Spark reports file paths: with a scheme (``file:`` for local paths)."""
    if re.match(r"^[a-zA-Z][a-zA-Z0-9+.-]*:", path):
        return path.rstrip("/")
    return "file:" + os.path.abspath(path).rstrip("/")


def scanned_path() -> Column:
    """The scanned file's path, decoded from the URI form Spark reports (``%20`` -> space, ``+`` kept)."""
    return F.url_decode(F.regexp_replace(F.col("_metadata.file_path"), r"\+", "%2B"))


def relative_file_name(base: str) -> Column:
    """The scanned file's path relative to folder ``base`` (its full path when outside it)."""
    prefix = qualified(base) + "/"
    path = scanned_path()
    return F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(path)


def _parent(folder: str) -> str:
    return os.path.dirname(folder.rstrip("/"))


def delivered_files(spark: SparkSession, folder: str, relative_to: str | None = None) -> DataFrame:
    """The ``file_name`` of every ``*.csv`` file under ``folder``, with records or without. No content is read."""
    files = _all_files(spark.read.format("binaryFile")).load(folder)
    return files.select(relative_file_name(relative_to or _parent(folder)).alias("file_name"))


def read_delivered_csv(spark: SparkSession, folder: str | list[str], relative_to: str | None = None) -> DataFrame:
    """Every ``*.csv`` record under ``folder`` as strings, with cleaned column names.

    ``folder`` may be a list of files instead, which then needs ``relative_to``.

    Each file is read under its own header and line ending: files are grouped by
    both and each group is parsed on its own, so a delivery with another column
    order is still labelled correctly; groups are unioned by name. Adds
    ``file_name`` (the file's path relative to ``relative_to``, by default the
    parent of ``folder``), ``file_modification_time``, the raw text of malformed
    records in ``_corrupt_record`` and ``header_fields``, the number of names in
    the file's header. Raises ``ValueError`` when two cleaned names of one file
    are equal ignoring case.
    """
    groups: dict[tuple[tuple[str, ...], str], list[str]] = {}
    for path, (raw, line_end) in sorted(file_headers(spark, folder).items()):
        names = tuple(clean_header_name(n) for n in raw)
        check_no_collision(names)
        groups.setdefault((names, line_end), []).append(path)
    if not groups:
        raise ValueError(f"no CSV files under {folder}")
    base = relative_to or _parent(folder)
    parts = []
    for (names, line_end), paths in groups.items():
        schema = T.StructType([T.StructField(n, T.StringType()) for n in (*names, CORRUPT_COLUMN)])
        raw = (
            _csv_reader(spark, line_end)
            .schema(schema)
            .option("enforceSchema", True)
            .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
            .csv(paths)
        )
        parts.append(
            raw.select(
                relative_file_name(base).alias("file_name"),
                *names,
                F.col(CORRUPT_COLUMN),
                F.col("_metadata.file_modification_time").alias("file_modification_time"),
                F.lit(len(names)).alias("header_fields"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def field_count(raw_record: Column) -> Column:
    """Number of fields in a raw CSV record: commas outside quoted fields, plus one."""
    unquoted = F.regexp_replace(raw_record, _QUOTED_FIELD, "")
    return F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", "")) + F.lit(1)


def with_field_count(records: DataFrame) -> DataFrame:
    """Add ``n_fields``: the width of the file's header for well-formed records, else counted from raw text."""
    raw = F.regexp_replace(F.col(CORRUPT_COLUMN), r"[\r\n]+$", "")
    return records.withColumn(
        "n_fields", F.when(F.col(CORRUPT_COLUMN).isNull(), F.col("header_fields")).otherwise(field_count(raw))
    )


def cast_posting_columns(records: DataFrame, types: dict[str, str] = POSTING_COLUMN_TYPES) -> DataFrame:
    """Cast the typed posting columns; a value that does not parse becomes NULL."""
    return records.select(
        *[F.col(c).try_cast(types[c]).alias(c) if c in types else F.col(c) for c in records.columns]
    )


def header_fields(bodies: DataFrame) -> DataFrame:
    """One row per file and header position: ``file_name, position, raw_name, clean_name``.

    The header is the first line of each body, split on commas; a CRLF file's
    last raw name keeps its CR.
    """
    first_line = F.substring_index(F.col("body"), "\n", 1)
    exploded = bodies.select("file_name", F.posexplode(F.split(first_line, ",", -1)).alias("pos", "raw_name"))
    return exploded.select(
        "file_name",
        (F.col("pos") + 1).cast("int").alias("position"),
        "raw_name",
        clean_header_column(F.col("raw_name")).alias("clean_name"),
    )


def header_collisions(headers: DataFrame) -> DataFrame:
    """Files whose cleaned header names collide ignoring case (one row per clash)."""
    return (
        headers.groupBy("file_name", F.lower("clean_name").alias("folded"))
        .agg(F.count(F.lit(1)).alias("n"), F.collect_set("clean_name").alias("names"))
        .where(F.col("n") > 1)
    )
