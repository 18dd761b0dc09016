"""Read and write web archive files (WARC, ISO 28500) on the executors.

Files are streamed through Arrow's file systems, so a task buffers a few megabytes of records regardless of file size.
"""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from contextlib import ExitStack

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestrata.llm.batches import BATCH_BYTES
from carestrata.llm.documents import unique_column_name
from carestrata.llm.staging import stage
from carestrata.sources import files
from carestrata.storage.location import Location, ManagedFolder

# File size recommended by the WARC standard.
TARGET_FILE_BYTES = 10**9

_RECORD_END = b"\r\n\r\n"
_GZIP_SIGNATURE = b"\x1f\x8b"
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d{1,18})[ \t]*\r?$", re.IGNORECASE | re.MULTILINE
)
_PENDING_DIR = "_pending"
_RECORD_LOCATION_TYPE = pa.struct(
    {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the plain or gzipped archives in `folder` into rows of `file` (relative path) and `record`.

    Unexpected bytes between records become separate rows, and a missing, inaccessible or corrupt gzip file ends with
    a null record, so that `warc.derive_records` can report them. As in Spark's own readers, names that start with an
    underscore or a dot are skipped. An empty file or folder produces no rows.
    """

    def read_records(store: fs.FileSystem, root: str, file: dict) -> Iterator[tuple]:
        stream = files.open_file(store, f"{root}/{file['name']}")
        with stream or io.BytesIO() as handle:
            for record in split_archive(handle) if stream else [None]:
                yield file["name"], record

    visible_files = files.list_files(spark, folder, ("",)).filter(
        ~F.col("name").rlike("(^|/)[._]")
    )
    return files.map_files(
        visible_files, folder, read_records, "file string, record binary"
    )


def write_archives(
    records: DataFrame, folder: str, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Write each non-null `record` to `.warc.gz` files in `folder`, which must not exist, and return their index.

    Each record is a separate gzip member, which allows random access. The index keeps the other columns of each
    written row, and adds or replaces the member's `file`, `offset` and `length`. Files roll over once they reach
    `file_bytes`. Rows are not deduplicated, and empty input produces no archives.

    Each task attempt writes its own staging files, and only those listed in the materialized index are committed.
    Failed or retried tasks therefore cannot drop, duplicate or truncate records. `_SUCCESS` marks completion.
    """
    target = Location(records.sparkSession, folder)
    if target.exists():
        raise FileExistsError(folder)
    pending = ManagedFolder(records.sparkSession, (target / _PENDING_DIR).path)
    pending_uri = pending.uri()

    @F.arrow_udf("file string, offset long, length long")
    def write(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _write_gzip_members(batches, pending_uri, file_bytes)

    location_col = unique_column_name(records, "place")
    written = records.dropna(subset=["record"]).withColumn(
        location_col, write.asNondeterministic()("record")
    )
    index = stage(
        written.withColumns(
            {name: F.col(location_col)[name] for name in _RECORD_LOCATION_TYPE.names}
        ).drop(location_col, "record")
    )
    files.map_files(
        index.select(F.col("file").alias("name")).distinct(),
        folder,
        _commit_file,
        "name string",
    ).count()
    pending.remove()
    (target / "_SUCCESS").touch()
    return index


def split_archive(file: io.RawIOBase | pa.NativeFile) -> Iterator[bytes | None]:
    """Yield the records of an open archive file. Storage errors propagate so that Spark retries the file."""
    stream = io.BufferedReader(file, BATCH_BYTES)
    if stream.peek(2).startswith(_GZIP_SIGNATURE):
        stream = gzip.GzipFile(fileobj=stream)
    buffer = bytearray()
    try:
        while line := stream.readline(BATCH_BYTES):
            if buffer and (line.startswith(b"WARC/") or len(buffer) >= BATCH_BYTES):
                yield bytes(buffer)
                buffer.clear()
            if buffer or line.strip():
                buffer += line
            if buffer and not line.strip():
                header, buffer = bytes(buffer), bytearray()
                match = header.startswith(b"WARC/") and _CONTENT_LENGTH.search(header)
                yield b"".join(
                    [
                        header,
                        *_read_chunks(
                            stream, int(match[1]) + len(_RECORD_END) if match else 0
                        ),
                    ]
                )
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield None
    if buffer:
        yield bytes(buffer)


def _read_chunks(stream: io.BufferedIOBase, length: int) -> Iterator[bytes]:
    """Yield up to `length` bytes in chunks, so that an invalid length cannot cause an oversized allocation."""
    while chunk := stream.read(min(length, BATCH_BYTES)):
        length -= len(chunk)
        yield chunk


def _write_gzip_members(
    batches: Iterator[pa.Array], uri: str, file_bytes: int
) -> Iterator[pa.Array]:
    """Write a task's records as gzip members, and yield the file, offset and length of each."""
    (store, root), task = files.resolve_file_system(uri), TaskContext.get()
    file_number, offset = 0, file_bytes
    with ExitStack() as stack:
        for records in batches:
            locations = []
            for record in records:
                if offset >= file_bytes:
                    stack.close()
                    name = f"part-{task.partitionId():05d}-{task.taskAttemptId()}-{file_number:03d}.warc.gz"
                    stream = stack.enter_context(
                        store.open_output_stream(f"{root}/{name}", None, BATCH_BYTES)
                    )
                    file_number, offset = file_number + 1, 0
                length = stream.write(
                    gzip.compress(record.as_py(), compresslevel=6, mtime=0)
                )
                locations.append((name, offset, length))
                offset += length
            yield pa.array(locations, _RECORD_LOCATION_TYPE)


def _commit_file(store: fs.FileSystem, root: str, file: dict) -> Iterator[tuple]:
    """Move a pending file to its final path, unless an earlier attempt already committed it."""
    name = file["name"]
    if store.get_file_info(f"{root}/{name}").type == fs.FileType.NotFound:
        store.move(f"{root}/{_PENDING_DIR}/{name}", f"{root}/{name}")
    yield (name,)
