"""Token ids on disk at the fewest bits a vocabulary needs.

A file holds one block of packed ids per document, each starting at a whole byte, and
ends with an index: document ids, numbers of ids and byte offsets as 64-bit arrays,
then their length and the bits per id. Any document, or any stretch of one, is read
by seeking to its offset; blocks are packed and unpacked by numpy as a whole.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader
from pyspark.sql.types import StructType

from labormart.llm.part_files import DraftFile, PartFile, Written, discard, open_folder, publish, published
from labormart.llm.tokens import encoder, tokenizer_path
from labormart.session import new_run_dir
from labormart.sources.tables import read_table

MAGIC = b"TOKB"
FOOTER = struct.Struct("<QI4s")
END_OF_DOCUMENT = 2
# Packed bytes that a reader holds at a time, one document at least.
READ_BYTES = 1 << 22


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as consecutive ``bits``-wide big-endian fields, padded to a whole byte."""
    if bits == 16:
        return ids.astype(">u2").tobytes()
    wide = np.unpackbits(ids.astype(">u4").view(np.uint8)).reshape(-1, 32)
    return np.packbits(wide[:, 32 - bits :]).tobytes()


def unpack(data: bytes | memoryview, count: int, bits: int) -> np.ndarray:
    """The first ``count`` ids of a packed block."""
    if bits == 16:
        return np.frombuffer(data, ">u2", count).astype(np.uint32)
    fields = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits).reshape(-1, bits)
    wide = np.zeros((count, 32), np.uint8)
    wide[:, 32 - bits :] = fields
    return np.packbits(wide).view(">u4").astype(np.uint32)


class TokenWriter(DataSourceArrowWriter):
    """Writes partitions of (doc_id, n_tokens, packed), ordered by doc_id, as they come."""

    def __init__(self, options: dict[str, str]):
        self.folder, self.bits = options["path"], int(options["bits"])

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        draft, ids, counts, sizes = None, [], [], []
        for batch in iterator:
            if not batch.num_rows:
                continue
            draft = draft or DraftFile(self.folder, ".tokens")
            ids += batch["doc_id"].to_pylist()
            counts += batch["n_tokens"].to_pylist()
            for block in batch["packed"]:
                sizes.append(draft.stream.write(block.as_buffer()))
        if not draft:
            return Written()
        starts = np.cumsum([0, *sizes])[:-1]
        draft.stream.write(np.array([ids, counts, starts], "<i8").tobytes())
        draft.stream.write(FOOTER.pack(len(ids), self.bits, MAGIC))
        return draft.finish(len(ids), sum(counts))

    def commit(self, messages: list[Written | None]) -> None:
        publish(self.folder, messages)

    def abort(self, messages: list[Written | None]) -> None:
        discard(self.folder, messages)


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, files: fs.FileSystem, path: str):
        self.file = files.open_input_file(path)
        size = self.file.size()
        count, self.bits, magic = FOOTER.unpack(self.file.read_at(FOOTER.size, size - FOOTER.size))
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token file")
        at = size - FOOTER.size - 24 * count
        self.doc_ids, self.counts, self.starts = np.frombuffer(self.file.read_at(24 * count, at), "<i8").reshape(3, -1)
        self.ends = np.append(self.starts[1:], at)

    def ids(self, row: int, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the document in ``row``, without reading the others."""
        stop = int(self.counts[row]) if stop is None else min(stop, int(self.counts[row]))
        first = start - start % 8  # eight ids always fill whole bytes
        at = int(self.starts[row]) + first * self.bits // 8
        data = self.file.read_at(((stop - first) * self.bits + 7) // 8, at)
        return unpack(data, stop - first, self.bits)[start - first :]

    def documents(self) -> Iterator[tuple[int, np.ndarray]]:
        """All documents in order: row and ids."""
        row = 0
        while row < len(self.starts):
            last = max(row + 1, int(np.searchsorted(self.ends, self.starts[row] + READ_BYTES, "right")))
            base = int(self.starts[row])
            data = memoryview(self.file.read_at(int(self.ends[last - 1]) - base, base))
            for i in range(row, last):
                block = data[int(self.starts[i]) - base : int(self.ends[i]) - base]
                yield i, unpack(block, int(self.counts[i]), self.bits)
            row = last


class TokenReader(DataSourceReader):
    """One partition per file. Gives the columns that the schema names."""

    def __init__(self, schema: StructType, options: dict[str, str]):
        self.folder, self.names = options["path"], schema.names

    def partitions(self) -> list[PartFile]:
        return list(published(self.folder)) or [PartFile()]

    def read(self, partition: PartFile) -> Iterator[tuple]:
        if not partition.path:
            return
        tokens = TokenFile(open_folder(self.folder)[0], partition.path)
        starts = partition.units_before + np.cumsum(tokens.counts) - tokens.counts
        make = {
            "doc_id": lambda i, ids: int(tokens.doc_ids[i]),
            "start": lambda i, ids: int(starts[i]),
            "n_tokens": lambda i, ids: len(ids),
            "ids_crc32": lambda i, ids: zlib.crc32(ids.astype("<u4").tobytes()),
            "ids": lambda i, ids: ids.tolist(),
        }
        columns = [make[name] for name in self.names]
        for i, ids in tokens.documents():
            yield tuple(column(i, ids) for column in columns)


class TokenSource(DataSource):
    """``spark.read.format("token_blocks")``; a schema with fewer of the columns reads just those."""

    @classmethod
    def name(cls) -> str:
        return "token_blocks"

    def schema(self) -> str:
        return "doc_id long, start long, n_tokens long, ids_crc32 long, ids array<int>"

    def reader(self, schema: StructType) -> TokenReader:
        return TokenReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> TokenWriter:
        return TokenWriter(self.options)


def write_tokens(documents: DataFrame, folder: str, vocabulary: str, end_id: int = END_OF_DOCUMENT) -> None:
    """Encode every whole text of ``documents`` (doc_id, text) and store it in order of doc_id.

    Each document ends with ``end_id``; a null or empty text is that id alone. Repeated
    ids are stored as often as they occur. Texts are put in order before they are encoded:
    finding the ranges of ids reads the rows twice, and encoding them costs more than moving them.
    """
    bits = encoder(vocabulary).bits

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(vocabulary)
        end = np.array([end_id], np.uint32)
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                ids = [np.append(np.frombuffer(words.text(t), "<u4"), end) for t in part["text"].to_pylist()]
                packed = pa.array([pack(i, bits) for i in ids], pa.binary())
                counts = pa.array([len(i) for i in ids], pa.int64())
                yield pa.RecordBatch.from_arrays([part["doc_id"], counts, packed], ["doc_id", "n_tokens", "packed"])

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    encoded = ordered.mapInArrow(encode, "doc_id long, n_tokens long, packed binary")
    documents.sparkSession.dataSource.register(TokenSource)
    encoded.write.format("token_blocks").mode("append").option("bits", bits).save(folder)


def read_tokens(spark: SparkSession, folder: str, columns: str) -> DataFrame:
    """Documents of a token folder with the ``columns`` of `TokenSource` asked for, as a DDL string."""
    spark.dataSource.register(TokenSource)
    return spark.read.format("token_blocks").schema(columns).load(folder)


def tokenize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the ids of all documents and return what the stored files hold of each.

    Returns doc_id, start (ids before the document), n_tokens and ids_crc32.
    """
    folder = new_run_dir(spark, "tokens")
    write_tokens(read_table(spark, tables_dir, "documents"), folder, tokenizer_path())
    return read_tokens(spark, folder, "doc_id long, start long, n_tokens long, ids_crc32 long")
