"""Read exactly the files in a listing, in blocks distributed across the cluster, isolating failures per file.

Each block is checksummed, validated and parsed in one pass, then staged. File-level validity and each block's row
offset are computed afterwards, so a large file can be read by many tasks and a failed file contributes no rows.
"""

from __future__ import annotations

import codecs
import hashlib
import re
import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carestrata.operators.lookup import lookup_join
from carestrata.operators.shape import project
from carestrata.sources import files
from carestrata.storage.scratch import stage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 64 << 20
# Maximum size of a line or document. A single Spark value can hold about twice this much.
MAX_VALUE_BYTES = 1 << 30

# Leading bytes that identify each Unicode encoding: a byte-order mark (BOM) or, in UTF-16, a bare "<".
_ENCODING_SIGNATURES = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF32_LE: "utf-32",
    codecs.BOM_UTF32_BE: "utf-32",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
    b"<\0": "utf-16-le",
    b"\0<": "utf-16-be",
}
_DECLARED_ENCODING = re.compile(rb"""<\?xml\s[^>]*?encoding\s*=\s*["']([\w.-]+)""")
_LINE_END = re.compile(rb"\r\n|\r|\n")
_SEARCH_BYTES = 1 << 16
_BATCH_ROWS = 10_000
_TEXT_CHUNK_BYTES = 1 << 20


class FileReader(NamedTuple):
    """Defines how to read a file format.

    Attributes:
        columns: the row schema, as a DDL string.
        content: reads a block's bytes, given the file and the block's start and end offsets. Together, the blocks
            cover the whole file.
        parse: parses those bytes into record batches. Also receives the file and the offsets.
        block_bytes: the block size, or None to read each file as a single block.
    """

    columns: str
    content: Callable[[pa.NativeFile, int, int], bytes]
    parse: Callable[[bytes, pa.NativeFile, int, int], Iterable[pa.RecordBatch]]
    block_bytes: int | None


class ScanResult(NamedTuple):
    """Per-file status and parsed rows from scanning a listing.

    Attributes:
        files: one row per `name`, with either a `problem` or a `row_count`, and `file_md5` if all bytes were readable.
            For a multi-block file this is the MD5 of the block digests followed by the block count, like an object
            store's multipart ETag.
        rows: rows from valid files, with the file `name`, a 1-based row `number` and the reader's columns in the
            `row` struct.
    """

    files: DataFrame
    rows: DataFrame


def lines(errors: str = "strict", block_bytes: int = BLOCK_BYTES) -> FileReader:
    """Return a reader that produces one `text` row per UTF-8 line.

    Lines end at CR, LF or CRLF, and belong to the block in which they start.
    """
    return FileReader(
        "text string", _read_whole_lines, partial(_split_lines, errors), block_bytes
    )


def whole_text_reader(
    decode: Callable[[bytes, str], str], errors: str = "strict"
) -> FileReader:
    """Return a reader that produces one `text` row per file."""

    def parse(content: bytes, *_) -> list[pa.RecordBatch]:
        return [pa.record_batch({"text": [decode(content, errors)]})]

    return FileReader("text string", _read_range, parse, None)


def parquet(schema: StructType, block_bytes: int = BLOCK_BYTES) -> FileReader:
    """Return a Parquet reader for the columns in `schema`.

    Names are matched case-insensitively and missing columns are null. Row groups belong to the block in which they
    start.
    """
    return FileReader(
        schema.toDDL(),
        _read_range,
        partial(_read_row_groups, to_arrow_schema(schema)),
        block_bytes,
    )


def scan(listing_df: DataFrame, folder: str, reader: FileReader) -> ScanResult:
    """Eagerly read the listed files.

    A file that is missing, inaccessible, undecodable or still being written is reported with a `problem`.
    """
    ddl = f"name string, start long, digest string, problem string, number long, row struct<{reader.columns}>"
    step = f"{reader.block_bytes}L" if reader.block_bytes else "greatest(size, 1L)"
    blocks_df = listing_df.selectExpr(
        "*", f"explode(sequence(0L, greatest(size - 1, 0L), {step})) AS start"
    )
    blocks_df = blocks_df.selectExpr(
        "name", "size", "problem", "start", f"least(start + {step}, size) AS end"
    )
    read_block = partial(_read_block, reader, to_arrow_schema(StructType.fromDDL(ddl)))
    scanned_df = stage(
        files.map_files(blocks_df, folder, read_block, ddl, deal_by=["name", "start"])
    )

    # Stage the summaries separately so Spark knows they are small and does not shuffle the data rows for the join.
    summaries_df = stage(
        scanned_df.where("digest IS NOT NULL OR problem IS NOT NULL").drop("row")
    )
    digests = F.array_join(
        F.sort_array(F.collect_list(F.struct("start", "digest")))["digest"], ""
    )
    file_md5 = F.when(F.count("*") == 1, digests).otherwise(
        F.concat_ws("-", F.md5(F.unhex(digests)), F.count("*"))
    )
    file_status_df = summaries_df.groupBy("name").agg(
        F.min("problem").alias("problem"),
        F.when(F.count("problem") == 0, F.sum("number")).alias("row_count"),
        F.when(F.count("digest") == F.count("*"), file_md5).alias("file_md5"),
    )
    file_window = Window.partitionBy("name")
    start_row = F.sum("number").over(file_window.orderBy("start")) - F.col("number") + 1
    offsets_df = project(
        summaries_df,
        "name",
        "start",
        first=start_row,
        faults=F.count("problem").over(file_window),
    )
    data_df = scanned_df.where("digest IS NULL AND problem IS NULL")
    data_df = lookup_join(
        data_df, offsets_df.where("faults = 0"), ["name", "start"], "inner"
    )
    return ScanResult(
        file_status_df,
        project(data_df, "name", number=F.col("first") + F.col("number"), row="row"),
    )


def decode_utf8(content: bytes, errors: str) -> str:
    """Decode UTF-8, stripping a leading BOM."""
    return content.decode("utf-8-sig", errors)


def decode_xml(content: bytes, errors: str) -> str:
    """Decode XML using its BOM, then its declared encoding if that matches the bytes, falling back to UTF-8."""
    for signature, encoding in _ENCODING_SIGNATURES.items():
        if content.startswith(signature):
            return content.decode(encoding, errors)
    if declaration := _DECLARED_ENCODING.match(content):
        with suppress(LookupError, UnicodeError):
            if (text := content.decode(declaration[1].decode(), errors)).startswith(
                "<?xml"
            ):
                return text.encode(errors=errors).decode()
    return decode_utf8(content, errors)


def _read_block(
    reader: FileReader, schema: pa.Schema, store: fs.FileSystem, root: str, block: dict
) -> Iterator[pa.RecordBatch]:
    """Yield a block's rows, then a summary record (null `row`) with the row count, digest and any read error."""
    name = block["name"]
    start = block["start"]
    end = block["end"]
    summary = {"name": name, "start": start, "problem": block["problem"], "number": 0}
    if not block["problem"]:
        try:
            with files.open_listed_file(store, root, name) as file:
                if file.size() != block["size"]:
                    raise OSError("the file has changed since it was listed")
                content = reader.content(file, start, end)
                summary["digest"] = hashlib.md5(
                    content, usedforsecurity=False
                ).hexdigest()
                for batch in reader.parse(content, file, start, end):
                    indices, nulls = summary["number"] + np.arange(
                        len(batch)
                    ), pa.nulls(len(batch), pa.string())
                    block_key = pa.repeat(name, len(batch)), pa.repeat(
                        start, len(batch)
                    )
                    yield pa.record_batch(
                        [*block_key, nulls, nulls, indices, batch.to_struct_array()],
                        schema=schema,
                    )
                    summary["number"] += len(batch)
        except (
            OSError,
            ValueError,
            pa.ArrowNotImplementedError,
            pa.ArrowTypeError,
        ) as error:
            summary["problem"] = files.format_read_error(error)
    yield pa.RecordBatch.from_pylist([summary], schema)


def _read_range(file: pa.NativeFile, start: int, end: int) -> bytes:
    if end - start > MAX_VALUE_BYTES:
        raise ValueError(f"a line or document is longer than {MAX_VALUE_BYTES} bytes")
    return file.read_at(end - start, start)


def _find_line_start(file: pa.NativeFile, offset: int, limit: int) -> int:
    """Return the first line start at or after `offset`, or `limit` if no line starts before `limit`."""
    if offset == 0:
        return 0
    for position in range(offset - 1, limit, _SEARCH_BYTES):
        # Read one extra byte to detect a CRLF that spans the chunk boundary.
        match = _LINE_END.search(file.read_at(_SEARCH_BYTES + 1, position))
        if match and match.start() < _SEARCH_BYTES:
            return min(position + match.end(), limit)
    return limit


def _read_whole_lines(file: pa.NativeFile, start: int, end: int) -> bytes:
    line_start = _find_line_start(file, start, end)
    return (
        _read_range(file, line_start, _find_line_start(file, end, file.size()))
        if line_start < end
        else b""
    )


def _split_lines(
    errors: str, content: bytes, _file: pa.NativeFile, start: int, _end: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of decoded lines.

    Decoding and splitting copy the text several times, so it is processed in line-aligned chunks to limit memory use.
    """
    content = content if start else content.removeprefix(codecs.BOM_UTF8)
    offset = 0
    while offset < len(content):
        line_end = _LINE_END.search(content, offset + _TEXT_CHUNK_BYTES)
        chunk_end = line_end.end() if line_end else len(content)
        try:
            text = (
                content[offset:chunk_end]
                .decode("utf-8", errors)
                .replace("\r\n", "\n")
                .replace("\r", "\n")
            )
        except UnicodeDecodeError as error:
            raise UnicodeDecodeError(
                "utf-8", content, offset + error.start, offset + error.end, error.reason
            ) from None
        chunk_lines = pc.split_pattern(
            pa.array([text.removesuffix("\n")], pa.string()), "\n"
        )
        yield from pa.table({"text": chunk_lines.flatten()}).to_batches(_BATCH_ROWS)
        offset = chunk_end


def _read_row_groups(
    schema: pa.Schema, _content: bytes, file: pa.NativeFile, start: int, end: int
) -> Iterator[pa.RecordBatch]:
    parquet_file = pq.ParquetFile(file)
    file_columns = {name.lower(): name for name in parquet_file.schema_arrow.names}
    matched = {
        name: file_columns[name.lower()]
        for name in schema.names
        if name.lower() in file_columns
    }
    for row_group in range(parquet_file.num_row_groups):
        if (
            start
            <= parquet_file.metadata.row_group(row_group).column(0).data_page_offset
            < end
        ):
            for batch in parquet_file.iter_batches(
                _BATCH_ROWS, [row_group], list(matched.values()), use_threads=False
            ):
                columns = [
                    batch[matched[name]] if name in matched else pa.nulls(len(batch))
                    for name in schema.names
                ]
                yield pa.record_batch(columns, schema.names).cast(schema)
