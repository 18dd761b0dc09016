"""List and process a folder's files on the executors.

Spark's built-in file sources skip empty files and names starting with an underscore or a dot, fail on names containing
a colon, and ignore redelivered files when streaming. All of these must be ingested, so landing folders are read
through Arrow's file systems (local or mounted, HDFS, S3, GCS, Azure). File listings are never collected to the
driver or client.
"""

from __future__ import annotations

import logging
import os
import re
import stat
import sys
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby
from urllib.parse import quote, unquote_to_bytes

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carestrata.operators.shape import union_all
from carestrata.session import shuffle_partitions
from carestrata.storage.location import Location
from carestrata.storage.scratch import stage_with_counts

cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

LISTING_SCHEMA = (
    "name string, modified timestamp_ntz, size long, stamp string, problem string"
)

# File system timestamps have limited resolution, so a file modified this recently could change again undetected.
SETTLING_SECONDS = 2

# Marks a non-UTF-8 name that has been percent-encoded. No other relative name starts with this prefix.
_ESCAPED_NAME_PREFIX = "./"
_BATCH_SIZE = 8 << 20
_BATCH_ROWS = 10_000
# Memory overhead per record batch, in bytes. This dominates memory usage for small files.
_BATCH_OVERHEAD = 16 << 10


def list_files(
    spark: SparkSession, folder: str, suffixes: tuple[str, ...]
) -> DataFrame:
    """Recursively list files matching `suffixes` as `LISTING_SCHEMA` rows, with relative names and UTC timestamps.

    `stamp` is a metadata fingerprint: an unchanged value means unchanged contents. It is null for recently changed
    files. `problem` holds the error for inaccessible entries and unlistable subfolders, whose names end in a slash.
    """
    if not Location(spark, folder).exists():
        raise FileNotFoundError(folder)

    def list_matching_entries(
        filesystem: fs.FileSystem, root: str, directory: dict
    ) -> Iterator[tuple]:
        try:
            entries = list_directory(filesystem, root, directory["name"])
            yield from (
                entry for entry in entries if entry[0].endswith((*suffixes, "/"))
            )
        except OSError as error:
            yield directory["name"] or "/", None, None, None, format_read_error(error)

    is_directory = F.col("name").endswith("/") & F.isnull("problem")
    levels = []
    directories = spark.range(1, numPartitions=1).select(F.lit("").alias("name"))
    directory_count = 1
    while directory_count:
        level, (directory_count,) = stage_with_counts(
            map_files(
                directories,
                folder,
                list_matching_entries,
                LISTING_SCHEMA,
                directory_count,
            ),
            is_directory,
        )
        levels.append(level)
        directories = level.where(is_directory)
    return union_all(*levels).where(~is_directory)


def list_directory(
    filesystem: fs.FileSystem, root: str, directory: str
) -> Iterator[tuple]:
    """Yield `LISTING_SCHEMA` rows for one directory. Listing is lazy for local or mounted paths and eager otherwise."""
    if not isinstance(filesystem, fs.LocalFileSystem):
        for entry in filesystem.get_file_info(fs.FileSelector(f"{root}/{directory}")):
            name = directory + entry.base_name
            yield (
                _build_file_entry(name, entry.size, entry.mtime_ns)
                if entry.is_file
                else (f"{name}/", *[None] * 4)
            )
        return
    with os.scandir(_local_path(root, directory)) as entries:
        for entry in entries:
            name = _decode_file_name(_encode_file_name(directory) + entry.name)
            try:
                status = entry.stat()
            except OSError as error:
                yield name, None, None, None, format_read_error(error)
                continue
            if stat.S_ISREG(status.st_mode):
                yield _build_file_entry(
                    name, status.st_size, status.st_mtime_ns, status.st_ctime_ns
                )
            elif not stat.S_ISDIR(status.st_mode):
                yield name, None, None, None, "not a regular file"
            elif not (entry.is_symlink() and _is_symlink_cycle(entry.path)):
                yield f"{name}/", None, None, None, None


def _build_file_entry(name: str, size: int, *times_ns: int) -> tuple:
    """Build a listing row. The first timestamp is the mtime; the last is the hardest to backdate (ctime, if known)."""
    is_stable = time.time_ns() - times_ns[-1] > SETTLING_SECONDS * 10**9
    return (
        name,
        times_ns[0] // 1000,
        size,
        str([size, *times_ns]) if is_stable else None,
        None,
    )


def _is_symlink_cycle(link: bytes) -> bool:
    return (os.path.realpath(os.path.dirname(link)) + b"/").startswith(
        os.path.realpath(link).rstrip(b"/") + b"/"
    )


def _decode_file_name(relative_path: bytes) -> str:
    try:
        return relative_path.decode()
    except UnicodeDecodeError:
        return _ESCAPED_NAME_PREFIX + quote(relative_path)


def _encode_file_name(name: str) -> bytes:
    return (
        unquote_to_bytes(name.removeprefix(_ESCAPED_NAME_PREFIX))
        if name.startswith(_ESCAPED_NAME_PREFIX)
        else name.encode()
    )


def _local_path(root: str, name: str) -> bytes:
    return root.encode() + b"/" + _encode_file_name(name)


def format_read_error(error: Exception) -> str:
    """Format a file read error, replacing characters that cannot be encoded as UTF-8."""
    return (
        f"{type(error).__name__}: {getattr(error, 'strerror', None) or error}".encode(
            errors="replace"
        ).decode()
    )


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    return fs.FileSystem.from_uri(quote(re.sub(r"\As3[an]:", "s3:", uri), safe="/:@"))


def open_listed_file(filesystem: fs.FileSystem, root: str, name: str) -> pa.NativeFile:
    """Open a listed file for random-access reading."""
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    return (
        pa.PythonFile(open(_local_path(root, name), "rb"))
        if is_local
        else filesystem.open_input_file(f"{root}/{name}")
    )


def open_file(filesystem: fs.FileSystem, path: str) -> pa.NativeFile | None:
    """Open a file as a byte stream without decompression. Log a warning and return None if it cannot be opened."""
    try:
        return filesystem.open_input_stream(path, compression=None)
    except OSError as error:
        log.warning("Cannot read %s: %s", path, error)
        return None


def map_files(
    entries: DataFrame,
    folder: str,
    process_entry: Callable[..., Iterable[tuple | pa.RecordBatch]],
    schema_ddl: str,
    max_tasks: int = sys.maxsize,
    deal_by: Sequence[str] = ("name",),
) -> DataFrame:
    """Repartition entries by `deal_by` and return the rows or batches from `process_entry(filesystem, root, entry)`."""
    spark = entries.sparkSession
    schema = StructType.fromDDL(schema_ddl)
    uri = Location(spark, folder).uri()
    row_type = pa.struct(to_arrow_schema(schema))

    def rows_to_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filesystem, root = resolve_file_system(uri)
        results = chain.from_iterable(
            process_entry(filesystem, root, entry)
            for batch in batches
            for entry in batch.to_pylist()
        )
        for result_type, group in groupby(results, type):
            yield from map(
                rows_to_batch if result_type is tuple else pa.concat_batches,
                _iter_bounded_batches(group),
            )

    num_partitions = max(1, min(max_tasks, shuffle_partitions(spark)))
    return entries.repartition(num_partitions, *deal_by).mapInArrow(
        process_partition, schema
    )


def _iter_bounded_batches(items: Iterable[tuple | pa.RecordBatch]) -> Iterator[list]:
    buffer, buffer_size = [], 0
    for item in items:
        buffer.append(item)
        if isinstance(item, tuple):
            buffer_size += sum(
                len(value) for value in item if isinstance(value, (str, bytes))
            )
        else:
            buffer_size += item.nbytes + _BATCH_OVERHEAD
        if buffer_size >= _BATCH_SIZE or len(buffer) == _BATCH_ROWS:
            yield buffer
            buffer, buffer_size = [], 0
    if buffer:
        yield buffer
