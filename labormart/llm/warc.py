"""WARC archives as a Spark data source.

Every archive file is one partition. The reader parses a record's headers first, tests the
predicates that Spark pushes down on them, and seeks past payloads that no requested column
needs. The writer stores a payload once and refers to it from revisit records.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, StringStartsWith
from pyspark.sql.types import StructType

from labormart.llm.part_files import DraftFile, PartFile, Written, discard, open_folder, publish
from labormart.operators.id_filter import maybe_among
from labormart.operators.reuse import checkpointed
from labormart.session import new_run_dir
from labormart.sources.tables import read_table

LEAST_BYTES = 0
# Columns read from the record's own headers, on which predicates can be tested before anything else.
HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
COLUMNS = ", ".join(f"{name} string" for name in HEADERS) + ", payload_bytes long, payload binary"


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header lines up to the empty one, by lower-case name."""
    found = {}
    while (line := stream.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def records(
    stream: io.BufferedIOBase, wanted: Callable[[dict[str, str]], bool], http: bool, payload: bool
) -> Iterator[tuple[dict[str, str], int | None, bytes | None]]:
    """Headers, full payload size and payload of the ``wanted`` records; the last two only where asked for."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = _headers(stream)
        left = int(headers.get("content-length", 0))
        size = body = None
        if wanted(headers):
            if http or payload:
                if headers.get("content-type", "").startswith("application/http"):
                    at = stream.tell()
                    stream.readline()
                    size = _headers(stream).get("content-length")
                    left -= stream.tell() - at
                size = int(size) if size is not None else left
            if payload and headers.get("warc-type") != "revisit":
                body, left = stream.read(left), 0
            yield headers, size, body
        stream.seek(left, io.SEEK_CUR)


class WarcReader(DataSourceReader):
    def __init__(self, schema: StructType, options: dict[str, str]):
        self.folder, self.names = options["path"], schema.names
        self.tests: list[tuple[str, type, object]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take equality, membership and prefix tests on header columns; Spark does the others."""
        for test in filters:
            if isinstance(test, (EqualTo, In, StringStartsWith)) and test.attribute[0] in HEADERS:
                self.tests.append((test.attribute[0], type(test), test.value))
            else:
                yield test

    def partitions(self) -> list[PartFile]:
        files, root = open_folder(self.folder)
        names = [f.path for f in files.get_file_info(fs.FileSelector(root)) if re.search(r"/[^_./][^/]*\.warc(\.gz)?$", f.path)]
        return [PartFile(name) for name in sorted(names)] or [PartFile()]

    def _wanted(self, headers: dict[str, str]) -> bool:
        for name, kind, value in self.tests:
            own = _column(headers, name)
            if own is None or not (own.startswith(value) if kind is StringStartsWith else own in (value if kind is In else (value,))):
                return False
        return True

    def read(self, partition: PartFile) -> Iterator[tuple]:
        if not partition.path:
            return
        raw = open_folder(self.folder)[0].open_input_file(partition.path)
        stream = io.BufferedReader(raw, 1 << 16)
        stream = gzip.open(stream) if partition.path.endswith(".gz") else stream
        for headers, size, body in records(stream, self._wanted, "payload_bytes" in self.names, "payload" in self.names):
            own = {"payload_bytes": size, "payload": body}
            yield tuple(own[n] if n in own else _column(headers, n) for n in self.names)


def _column(headers: dict[str, str], name: str) -> str | None:
    value = headers.get(HEADERS[name])
    if value and name in ("record_id", "refers_to"):
        return value.strip("<>")
    return value.removeprefix("sha1:") if value and name == "payload_digest" else value


class WarcWriter(DataSourceArrowWriter):
    """Writes rows of (record_id, record_type, target_uri, payload_digest, refers_to, payload_bytes, payload)."""

    def __init__(self, options: dict[str, str]):
        self.folder = options["path"]
        self.date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        draft, count, size = None, 0, 0
        for batch in iterator:
            for start in range(0, batch.num_rows, 256):
                draft = draft or DraftFile(self.folder, ".warc")
                for row in batch.slice(start, 256).to_pylist():
                    size += draft.stream.write(self._record(row))
                    count += 1
        return draft.finish(count, size) if draft else Written()

    def _record(self, row: dict) -> bytes:
        http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
        block = http + (row["payload"] or b"")
        lines = {
            "WARC-Type": row["record_type"],
            "WARC-Record-ID": f"<{row['record_id']}>",
            "WARC-Date": self.date,
            "WARC-Target-URI": row["target_uri"] and re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", row["target_uri"]),
            "WARC-Payload-Digest": f"sha1:{row['payload_digest']}",
            "WARC-Refers-To": row["refers_to"] and f"<{row['refers_to']}>",
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if row["refers_to"] else None,
            "Content-Type": "application/http;msgtype=response",
            "Content-Length": str(len(block)),
        }
        head = "".join(f"{name}: {value}\r\n" for name, value in lines.items() if value)
        return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"

    def commit(self, messages: list[Written | None]) -> None:
        publish(self.folder, messages)

    def abort(self, messages: list[Written | None]) -> None:
        discard(self.folder, messages)


class WarcSource(DataSource):
    """``spark.read.format("warc")``; a schema with fewer of the columns reads just those."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return COLUMNS

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options)


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base 32, as WARC digests have it: each 10 hexadecimal digits make 8."""
    hexadecimal = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(hexadecimal, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_warc(pages: DataFrame, folder: str, least_bytes: int = LEAST_BYTES) -> None:
    """Archive ``pages`` (page_id, url, html), one record each.

    Of pages with the same payload of at least ``least_bytes`` bytes, the one with the largest
    page_id is stored; the others become revisits of it. A null html is an empty payload.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"))
    pages = pages.withColumns({"payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": base32_sha1(F.col("payload"))})
    digests = checkpointed(pages.where(F.col("payload_bytes") >= least_bytes).select("page_id", "payload_digest"))
    stored = digests.groupBy("payload_digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1")
    revisits = digests.join(stored, "payload_digest").where("page_id <> original").select("page_id", "original").distinct()
    maybe, others = maybe_among(pages, revisits, "page_id")
    every = maybe.join(revisits, "page_id", "left").unionByName(others.withColumn("original", F.lit(None).cast("long")))
    revisit = F.col("original").isNotNull()
    rows = every.select(
        F.concat(F.lit("urn:page:"), "page_id").alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"),
        "payload_digest",
        F.concat(F.lit("urn:page:"), "original").alias("refers_to"),
        "payload_bytes",
        F.when(~revisit, F.col("payload")).alias("payload"),
    )
    pages.sparkSession.dataSource.register(WarcSource)
    rows.write.format("warc").mode("append").save(folder)


def read_warc(spark: SparkSession, folder: str, columns: str = COLUMNS) -> DataFrame:
    """Records of the archives in ``folder`` with the ``columns`` asked for, as a DDL string.

    Turns on the session's filter pushdown for Python data sources, which the reader needs.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").schema(columns).load(folder)


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and return what the archives say of each, without reading payloads.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to.
    """
    folder = new_run_dir(spark, "warc")
    write_warc(read_table(spark, tables_dir, "pages"), folder)
    columns = "record_id string, payload_bytes long, payload_digest string, record_type string, refers_to string"
    page = lambda name: F.regexp_extract(name, r"(-?\d+)$", 1).cast("long")
    return read_warc(spark, folder, columns).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
