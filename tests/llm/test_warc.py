"""Test derived WARC records by parsing them with the standard library. All responses are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import zlib
from email import message_from_bytes

import pyarrow as pa
import pytest

from carestrata.llm import warc
from carestrata.llm.web_pages import read_pages
from tests.brute_force.values import group_by
from tests.support import collect, make_df

PAGE = b'<title>T &amp; t</title><script>x="</p>"</script><p>caf\xe9 <b>au</b>\n lait<!--x--><p><a href="/m">menu</a>'
LATIN1_HEADERS = (
    "Content-Type: text/html;\r\n charset=ISO-8859-1\r\nSet-Cookie: a\r\nSet-Cookie: b"
)


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def record(
    record_id: str,
    payload: bytes = PAGE,
    http_headers: str = LATIN1_HEADERS,
    kind: str = "response",
    extra: str = "",
) -> bytes:
    block = f"HTTP/1.1 200 OK\r\n{http_headers}\r\n\r\n".encode() + payload
    warc_header = (
        f"WARC/1.0\r\nwarc-type: {kind}\r\nWARC-Record-ID: {record_id}\r\nWARC-Date: 2024-01-02T03:04:05Z\r\n{extra}"
        f"WARC-Target-URI: http://example.org/\r\nWARC-Block-Digest: {digest(block)}\r\nContent-Length: {len(block)}"
    )
    return b"\r\n\r\n".join([warc_header.encode(), block, b""])


def parsed(raw_record: bytes) -> tuple[dict, bytes]:
    warc_header, _, rest = raw_record.partition(b"\r\n\r\n")
    headers = dict(message_from_bytes(warc_header.removeprefix(b"WARC/1.1\r\n")))
    block = rest[: int(headers["Content-Length"])]
    assert rest == block + b"\r\n\r\n" and headers["WARC-Block-Digest"] == digest(block)
    return headers, block


def run_derive_records(spark, records, **options):
    rows = [(raw_record, "clash", "clash") for raw_record in records]
    return warc.derive_records(
        make_df(spark, "record binary, block string, head string", rows), **options
    )


def test_derived_records_are_linked_and_preserve_source_headers_and_digests(spark):
    by_type = group_by(
        collect(run_derive_records(spark, [record("<a>")] * 2)), "warc_type"
    )
    assert all(first == second for first, second in by_type.values())
    metadata_headers, metadata = parsed(by_type["metadata",][0]["record"])
    conversion_headers, text = parsed(by_type["conversion",][0]["record"])
    assert text.decode() == "café au lait\nmenu"
    assert (
        metadata_headers["WARC-Concurrent-To"]
        == conversion_headers["WARC-Record-ID"]
        != metadata_headers["WARC-Record-ID"]
    )
    inherited = {
        "WARC-Refers-To": "<a>",
        "WARC-Date": "2024-01-02T03:04:05Z",
        "WARC-Target-URI": "http://example.org/",
    }
    assert (
        inherited.items() <= metadata_headers.items()
        and inherited.items() <= conversion_headers.items()
    )

    metadata = json.loads(metadata)
    assert {"name": "WARC-Block-Digest", "value": metadata["block_digest"]} in metadata[
        "warc_headers"
    ]
    assert [field["value"] for field in metadata["http_headers"]] == [
        "text/html; charset=ISO-8859-1",
        "a",
        "b",
    ]
    assert [metadata[name] for name in ("payload_digest", "title", "links")] == [
        digest(PAGE),
        "T & t",
        ["/m"],
    ]


def test_edge_case_responses_are_converted_or_reported(spark):
    gzipped = gzip.compress(b"<p>zipped")
    gzip_bomb = gzip.compress(bytes(3_000_001))
    chunked = b"3\r\n%s\r\n%x\r\n%s\r\n0\r\n\r\n" % (
        gzipped[:3],
        len(gzipped) - 3,
        gzipped[3:],
    )
    cases = {
        record(
            "<coded>", chunked, "Transfer-Encoding: chunked\r\nContent-Encoding: gzip"
        ): (None, b"zipped"),
        record("<empty>", b""): (None, b""),
        record("<long>", b"<p>word" * 100_000): (None, b"\n".join([b"word"] * 100_000)),
        record("<plain>", b"a <b>\r\n\r\nc", "Content-Type: text/plain"): (
            None,
            b"a <b>\r\n\r\nc",
        ),
        record("<cut>", b"whole text")[:-9]: ("truncated", b"whole"),
        record("<forged>", b"x", extra=f"WARC-Payload-Digest: {digest(b'y')}\r\n"): (
            "digest mismatch",
            b"x",
        ),
        record("<image>", b"\xff\xd8", "Content-Type: image/jpeg"): ("not text", None),
        record("<broken>", b"no gzip", "Content-Encoding: gzip"): (
            "unreadable content coding",
            None,
        ),
        record("<bare-lf>", b"two", "Content-Type: text/plain\n\none"): (
            None,
            b"one\r\n\r\ntwo",
        ),
        record("<xhtml>", b'<script src="a.js"/>kept<svg><title/></svg> too'): (
            None,
            b"kept too",
        ),
        record("<late>", b" " * 5000 + b"<meta charset=latin-1>caf\xe9", "A: b"): (
            None,
            "café".encode(),
        ),
        record("<members>", gzipped * 2, "Content-Encoding: gzip"): (
            None,
            b"zipped\nzipped",
        ),
        record("<half>", gzipped[:-11], "Content-Encoding: gzip"): (
            "content coding cut short",
            b"zipp",
        ),
        record("<torn>", b"9\r\nwhole", "Transfer-Encoding: chunked"): (
            "content coding cut short",
            b"whole",
        ),
        record("<zlib>", zlib.compress(b"text"), "Content-Encoding: deflate"): (
            None,
            b"text",
        ),
        record(
            "<bare>", zlib.compress(b"text", wbits=-15), "Content-Encoding: deflate"
        ): (None, b"text"),
        record(
            "<br>", pa.compress(b"text", "brotli", asbytes=True), "Content-Encoding: br"
        ): (None, b"text"),
        record("<bad-br>", b"no brotli", "Content-Encoding: br"): (
            "unreadable content coding",
            None,
        ),
        record("<large>", gzip.compress(b"a" * 3_000_000), "Content-Encoding: gzip"): (
            None,
            b"a" * 3_000_000,
        ),
        record("<bomb>", gzip_bomb, "Content-Encoding: gzip"): (
            "inflates beyond the limit",
            None,
        ),
    }
    unusable_records = [
        None,
        b"",
        b"\xff junk",
        record(""),
        record("<request>", kind="request"),
    ]
    by_source = group_by(
        collect(
            run_derive_records(
                spark, [*cases, *unusable_records], most_inflated_bytes=3_000_000
            )
        ),
        "refers_to",
    )
    errors = sorted((row["problem"], row["record"]) for row in by_source.pop((None,)))
    assert errors == [("no record id", None)] + [("not a WARC record", None)] * 3
    assert len(by_source) == len(cases)
    for (record_id,), rows in by_source.items():
        texts = [
            parsed(row["record"])[1] for row in rows if row["warc_type"] == "conversion"
        ]
        expected = next(
            outcome for source, outcome in cases.items() if record_id.encode() in source
        )
        assert (rows[0]["problem"], next(iter(texts), None)) == expected and len(
            rows
        ) == 1 + len(texts)


@pytest.mark.parametrize("opening", ["<a ", "<a b='", "<!--", "<script>", "<", "&#"])
def test_unclosed_markup_is_parsed_in_linear_time(opening):
    html = f"start{opening * 100_000}{'9' * 5000}".encode()
    assert (
        read_pages(pa.array([html]), pa.array([""]), pa.array([""]))[0]["text"]
        .as_py()
        .startswith("start")
    )


def test_empty_input_returns_no_rows_and_pages_are_parsed_once(spark, capsys):
    assert run_derive_records(spark, []).isEmpty()
    run_derive_records(spark, [record("<a>")]).explain()
    plan = capsys.readouterr().out
    assert plan.count("read_pages(") == 1 and "Exchange" not in plan
