"""Parse web archives (WARC, ISO 28500) and derive metadata and plain-text records from their responses.

Each DataFrame row holds one complete record in the binary column `record`. Records are parsed, validated and
serialized with Spark expressions; only payload parsing runs in Python. No shuffle is required. See `archives` for
reading and writing WARC files.
"""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestrata.functions.text import classify, empty_to_null, or_empty
from carestrata.llm import web_pages
from carestrata.llm.web_pages import MAX_DECOMPRESSED_BYTES, PAGE_SCHEMA
from carestrata.operators.shape import project

_CRLF = "\r\n"
_BLANK_LINE = "\r\n\r\n"
# Spark's `conv` uses a different base-32 alphabet from the RFC 4648 one used in WARC digests.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def derive_records(
    records: DataFrame, most_inflated_bytes: int = MAX_DECOMPRESSED_BYTES
) -> DataFrame:
    """Derive a JSON `metadata` record and a plain-text `conversion` record from each response.

    Both reference the response and copy its URI and date. The metadata record links to the conversion through
    `WARC-Concurrent-To` and contains all WARC and HTTP headers in order, the declared and computed digests, the title
    and the links. IDs are deterministic, so reruns and duplicate rows produce identical records. Payloads are converted
    in full, and an empty payload yields empty text. Payloads that decompress beyond `most_inflated_bytes` get no
    conversion record.

    Output columns: `warc_type`, `record_id`, `refers_to`, `target_uri`, `source_payload_digest`, `block_digest`,
    `problem` and `record`. Responses without readable text get metadata only, while truncated responses and those with
    a digest mismatch are still converted; `problem` reports each case. A null or malformed record, or a response
    without an ID, yields one row with `problem` set and a null `record`. Other record types and empty input yield no
    rows. Input columns other than `record` are ignored.
    """
    responses = _parse_responses(records, most_inflated_bytes)
    page = F.col("page")
    has_text = F.isnotnull("page.text")
    is_valid = F.isnotnull("id") & F.isnotnull("type")
    problem = classify(
        [
            (F.isnull("type"), "not a WARC record"),
            (F.isnull("id"), "no record id"),
            (F.length("block") < F.col("length"), "truncated"),
            (
                _has_digest_mismatch("Block", "block")
                | _has_digest_mismatch("Payload", "payload"),
                "digest mismatch",
            ),
        ],
        page["problem"],
    )
    metadata = F.struct(
        _parse_headers("head").alias("warc_headers"),
        F.regexp_extract("http_head", r"[^\r\n]*", 0).alias("http_status"),
        _parse_headers("http_head").alias("http_headers"),
        "block_digest",
        "payload_digest",
        F.length("payload").alias("payload_length"),
        page["title"].alias("title"),
        page["links"].alias("links"),
    )
    enriched = project(
        responses,
        "payload_digest",
        refers_to="id",
        target_uri=_get_header("head", "WARC-Target-URI"),
        date=_get_header("head", "WARC-Date"),
        problem=problem,
        metadata_id=F.when(
            is_valid, record_id(F.concat(F.lit("metadata"), "id", "block_digest"))
        ),
        conversion_id=F.when(
            is_valid & has_text,
            record_id(F.concat(F.lit("conversion"), "id", "block_digest")),
        ),
        metadata=F.when(is_valid, F.to_json(metadata)),
        conversion=page["text"],
    )

    def build_record_struct(
        warc_type: str, content_type: str, concurrent_to: Column
    ) -> Column:
        return F.struct(
            F.when(F.isnotnull(f"{warc_type}_id"), warc_type).alias("warc_type"),
            F.col(f"{warc_type}_id").alias("record_id"),
            concurrent_to.alias("concurrent_to"),
            F.lit(content_type).alias("content_type"),
            F.col(warc_type).cast("binary").alias("block"),
        )

    record_structs = F.array(
        build_record_struct("metadata", "application/json", F.col("conversion_id")),
        build_record_struct("conversion", "text/plain; charset=utf-8", F.lit(None)),
    )
    record_columns = F.inline(
        F.slice(record_structs, 1, F.when(F.isnull("conversion_id"), 1).otherwise(2))
    )
    derived = enriched.select(
        "refers_to", "target_uri", "date", "payload_digest", "problem", record_columns
    )
    headers = {
        "WARC-Type": "warc_type",
        "WARC-Record-ID": "record_id",
        "WARC-Date": "date",
        "WARC-Target-URI": "target_uri",
        "WARC-Refers-To": "refers_to",
        "WARC-Concurrent-To": "concurrent_to",
        "WARC-Block-Digest": "block_digest",
        "Content-Type": "content_type",
    }
    return project(
        with_digest(derived, "block"),
        "warc_type",
        "record_id",
        "refers_to",
        "target_uri",
        source_payload_digest="payload_digest",
        block_digest="block_digest",
        problem="problem",
        record=format_record(headers, F.col("block")),
    )


def format_record(headers: Mapping[str, Column | str], block: Column) -> Column:
    """Serialize a WARC record, or return null if `block` is null.

    Null headers are omitted, and line breaks in header values are percent-encoded.
    """

    def format_header(name: str, value: Column | str) -> Column:
        escaped = F.replace(
            F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
        )
        return F.concat(F.lit(f"{name}: "), escaped)

    lines = [
        format_header(*header)
        for header in {
            **headers,
            "Content-Length": F.length(block).cast("string"),
        }.items()
    ]
    header_text = F.concat_ws(_CRLF, F.lit("WARC/1.1"), *lines, F.lit(_CRLF))
    return F.concat(header_text.cast("binary"), block, F.lit(_BLANK_LINE.encode()))


def record_id(name: Column) -> Column:
    """Return a name-based UUID formatted as a WARC record ID."""
    return F.regexp_replace(
        F.md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def with_digest(df: DataFrame, column: str) -> DataFrame:
    """Add the SHA-1 of `column` as `<column>_sha1` (hex) and `<column>_digest` (WARC format, `sha1:<base32>`)."""
    groups = [
        F.lpad(F.conv(F.substring(f"{column}_sha1", start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    ]
    digest = F.concat(
        F.lit("sha1:"), F.translate(F.concat(*groups), _CONV_DIGITS, _BASE32_DIGITS)
    )
    return df.withColumn(f"{column}_sha1", F.sha1(column)).withColumn(
        f"{column}_digest", digest
    )


def _parse_responses(records: DataFrame, most_inflated_bytes: int) -> DataFrame:
    """Parse response records into columns, keeping malformed records with a null `type`."""

    @F.arrow_udf(PAGE_SCHEMA)
    def read_pages(
        payloads: pa.Array, content_types: pa.Array, encodings: pa.Array
    ) -> pa.Array:
        return web_pages.read_pages(
            payloads, content_types, encodings, most_inflated_bytes
        )

    parts = _split_headers_and_body(
        project(records, message=F.col("record").cast("binary")),
        "message",
        "head",
        "rest",
    )
    length = _get_header("head", "Content-Length").try_cast("int")
    is_record = F.col("head").startswith("WARC/") & (length >= 0)
    warc_type = F.when(is_record, F.lower(_get_header("head", "WARC-Type")))
    typed = parts.withColumns(
        {
            "type": warc_type,
            "length": length,
            "id": _get_header("head", "WARC-Record-ID"),
        }
    )
    responses = typed.filter("coalesce(type, 'response') = 'response'")
    blocks = responses.withColumn(
        "block", F.when(F.isnotnull("type"), F.substring("rest", 1, F.col("length")))
    )

    is_http = F.substring("block", 1, 5) == F.lit(b"HTTP/")
    http_parts = _split_headers_and_body(
        blocks, "block", "http_head", "payload"
    ).withColumns(
        {
            "http_head": F.when(is_http, F.col("http_head")),
            "payload": F.when(is_http, F.col("payload")).otherwise(F.col("block")),
        }
    )
    content_type = or_empty(
        _get_header(F.coalesce("http_head", "head"), "Content-Type")
    )
    encodings = F.concat_ws(
        ",",
        _get_header("http_head", "Content-Encoding"),
        _get_header("http_head", "Transfer-Encoding"),
    )
    parsed = http_parts.withColumn(
        "page", read_pages("payload", content_type, encodings)
    )
    return with_digest(with_digest(parsed, "block"), "payload")


def _split_headers_and_body(
    df: DataFrame, message_col: str, header_col: str, body_col: str
) -> DataFrame:
    """Split a binary message at the first blank line into unfolded header text and a binary body.

    Accepts both CRLF line endings and the bare LF that some servers send.
    """
    before_crlf = F.substring_index(F.col(message_col).cast("string"), "\n\r\n", 1)
    with_headers = df.withColumn(header_col, F.substring_index(before_crlf, "\n\n", 1))
    blank_line_pos = F.octet_length(header_col) + 2
    start = blank_line_pos + F.when(
        F.substring(message_col, blank_line_pos, F.lit(1)) == F.lit(b"\r"), 2
    ).otherwise(1)
    unfolded = F.regexp_replace(F.make_valid_utf8(header_col), r"\r?\n[ \t]+", " ")
    return with_headers.withColumns(
        {
            header_col: unfolded,
            body_col: F.substring(message_col, start, F.length(message_col)),
        }
    )


def _get_header(header_col: Column | str, name: str) -> Column:
    """Return the value of the first header matching `name` (case-insensitive), or null if it is missing or empty."""
    return empty_to_null(
        F.btrim(
            F.regexp_extract(header_col, rf"\n(?i){name}:([^\r\n]*)", 1), F.lit(" \t")
        )
    )


def _parse_headers(header_col: str) -> Column:
    """Parse headers into an array of name/value structs, preserving order and duplicates."""

    def parse_header(line: Column) -> Column:
        name = F.substring_index(line, ":", 1)
        value = F.btrim(
            F.substring(line, F.length(name) + 2, F.length(line)), F.lit(" \t")
        )
        return F.struct(name.alias("name"), value.alias("value"))

    return F.transform(
        F.regexp_extract_all(header_col, F.lit(r"\n([^\r\n]+)")), parse_header
    )


def _has_digest_mismatch(digest_type: str, column: str) -> Column:
    """Check whether the record declares a SHA-1 digest (base32 or hex) that differs from the computed one."""
    declared = F.upper(_get_header("head", f"WARC-{digest_type}-Digest"))
    computed = F.upper(f"{column}_digest"), F.upper(
        F.concat(F.lit("sha1:"), f"{column}_sha1")
    )
    return declared.startswith("SHA1:") & ~declared.isin(*computed)
