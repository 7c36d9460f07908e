"""Part files of custom binary formats, written by tasks and published by a commit."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql.datasource import InputPartition, WriterCommitMessage

MANIFEST = "_files.json"


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """File system and plain path of a folder given as a path or URI."""
    scheme, _, rest = path.partition(":")
    if not rest.startswith("/"):
        return fs.LocalFileSystem(), path
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(path)


@dataclass
class Written(WriterCommitMessage):
    """What a task wrote: a file under a provisional name, and numbers about it."""

    draft: str = ""
    name: str = ""
    rows: int = 0
    units: int = 0


@dataclass
class PartFile(InputPartition):
    """One published file, with the rows and units (ids, bytes) in the files before it."""

    path: str = ""
    rows_before: int = 0
    units_before: int = 0


class DraftFile:
    """A part file that becomes visible only when the whole write commits.

    Every attempt of a task writes its own draft, so a repeated or lost task leaves the
    published files alone.
    """

    def __init__(self, folder: str, suffix: str):
        self.fs, root = open_folder(folder)
        self.fs.create_dir(root)
        part = TaskContext.get().partitionId()
        self.name = f"part-{part:06d}{suffix}"
        self.path = f"{root}/_draft-{part:06d}-{uuid.uuid4().hex}"
        self.stream = self.fs.open_output_stream(self.path)

    def finish(self, rows: int, units: int) -> Written:
        self.stream.close()
        return Written(self.path, self.name, rows, units)


def publish(folder: str, messages: list[Written | None]) -> None:
    """Give every draft its final name and list the files, in order of partition."""
    files, root = open_folder(folder)
    files.create_dir(root)
    listed = []
    for message in sorted((m for m in messages if m and m.draft), key=lambda m: m.name):
        files.move(message.draft, f"{root}/{message.name}")
        listed.append([message.name, message.rows, message.units])
    with files.open_output_stream(f"{root}/{MANIFEST}") as out:
        out.write(json.dumps(listed).encode())


def discard(folder: str, messages: list[Written | None]) -> None:
    """Delete the drafts of a write that failed."""
    files, _ = open_folder(folder)
    for message in messages:
        if message and message.draft:
            files.delete_file(message.draft)


def published(folder: str) -> Iterator[PartFile]:
    """The files of a finished write, with running totals."""
    files, root = open_folder(folder)
    with files.open_input_stream(f"{root}/{MANIFEST}") as manifest:
        listed = json.loads(manifest.read())
    rows = units = 0
    for name, n_rows, n_units in listed:
        yield PartFile(f"{root}/{name}", rows, units)
        rows, units = rows + n_rows, units + n_units
