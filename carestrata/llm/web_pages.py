"""Extract the title, plain text and links from HTTP response payloads."""

from __future__ import annotations

import codecs
import re
import zlib
from collections.abc import Iterator
from functools import partial
from html import unescape

import pyarrow as pa

PAGE_SCHEMA = "title string, text string, links array<string>, problem string"
_PAGE_ARROW_TYPE = pa.struct(
    {
        "title": pa.string(),
        "text": pa.string(),
        "links": pa.list_(pa.string()),
        "problem": pa.string(),
    }
)

# Each record is held in memory, so payloads that decompress beyond this limit are flagged to avoid crashing the task.
MAX_DECOMPRESSED_BYTES = 256 << 20

# Arrow codec names for the content encodings that zlib does not support.
_ARROW_CODECS = {"br": "brotli", "zstd": "zstd"}
_GZIP_SIGNATURE = b"\x1f\x8b"
_DECOMPRESS_CHUNK_BYTES = 1 << 20

# Elements that introduce a line break in the extracted text.
_BLOCK_ELEMENTS = frozenset(
    "address article aside blockquote br caption dd div dl dt figcaption figure footer form h1 h2 h3 h4 h5 h6 header "
    "hr li main nav ol option p pre section table td th tr ul".split()
)
# As in a browser, unclosed markup extends to the end of the input, which also keeps matching linear-time.
# Self-closing tags (XHTML, SVG) do not consume the text that follows them.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<raw>script|style|template|title)(?=[\s/>])[^>]*>? (?:(?<=/>)|(?P<content>.*?)(?:</(?P=raw)\s*>|\Z))
           | /?(?P<name>[a-z][^\s/>]*) (?P<attributes>(?:[^>=]+|=\s*"[^"]*"?|=\s*'[^']*'?|=)*) >?
           | [!?][^>]*>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_LINK = re.compile(
    r"""\s(?:href|src)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))""", re.IGNORECASE
)
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_DECLARED_CHARSET = re.compile(
    rb"""<(?:meta\s[^<>]*?charset|\?xml\s[^<>]*?encoding)\s*=\s*["']?([\w-]+)""", re.I
)
_CHUNK_HEADER = re.compile(rb"(?:\r?\n)?([0-9a-fA-F]+) *(?:;[^\n]*)?\r?\n")


def read_pages(
    payloads: pa.Array,
    content_types: pa.Array,
    encodings: pa.Array,
    max_bytes: int = MAX_DECOMPRESSED_BYTES,
) -> pa.Array:
    """Parse each payload into a `PAGE_SCHEMA` struct. If `text` is null or incomplete, `problem` gives the reason."""
    responses = zip(payloads, content_types.to_pylist(), encodings.to_pylist())
    pages = [
        _parse_page(payload.as_py(), mime.lower(), encoding.lower(), max_bytes)
        for payload, mime, encoding in responses
    ]
    return pa.array(pages, _PAGE_ARROW_TYPE)


def _parse_page(
    payload: bytes | None, content_type: str, encodings: str, max_bytes: int
) -> tuple | None:
    if payload is None:
        return None
    is_html = not content_type or "html" in content_type
    if not is_html and not content_type.startswith("text/plain"):
        return None, None, [], "not text"
    try:
        content, is_complete = _decode_content(payload, encodings, max_bytes)
    except OverflowError:
        return None, None, [], "inflates beyond the limit"
    except (ValueError, OSError, zlib.error):
        return None, None, [], "unreadable content coding"
    text = _decode_text(content, content_type)
    return *(_parse_html(text) if is_html else (None, text, [])), (
        None if is_complete else "content coding cut short"
    )


def _decode_content(
    payload: bytes, encodings: str, max_bytes: int
) -> tuple[bytes, bool]:
    """Return the decoded payload and whether it is complete. `encodings` are listed in the order they were applied."""
    is_complete = True
    for encoding in reversed(encodings.replace(",", " ").split() if payload else []):
        # Some crawlers de-chunk the body but keep the Transfer-Encoding header.
        if (
            encoding == "identity"
            or encoding == "chunked"
            and not _CHUNK_HEADER.match(payload)
        ):
            continue
        chunks, size = [], 0
        try:
            for chunk in _iter_decoded_chunks(payload, encoding):
                chunks.append(chunk)
                if (size := size + len(chunk)) > max(max_bytes, len(payload)):
                    raise OverflowError
        except EOFError:
            is_complete = False
        payload = b"".join(chunks)
    return payload, is_complete


def _iter_decoded_chunks(payload: bytes, encoding: str) -> Iterator[bytes]:
    """Iterate over decoded chunks, raising EOFError after the last one if the payload is truncated."""
    if encoding == "chunked":
        return _iter_http_chunks(payload)
    if encoding in _ARROW_CODECS:
        stream = pa.CompressedInputStream(
            pa.BufferReader(payload), _ARROW_CODECS[encoding]
        )
        return iter(partial(stream.read, _DECOMPRESS_CHUNK_BYTES), b"")
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(encoding)
    # Many servers send raw deflate with no zlib header. A valid header specifies method 8 and is a multiple of 31.
    header = int.from_bytes(payload[:2], "big")
    is_raw = (
        encoding == "deflate"
        and not payload.startswith(_GZIP_SIGNATURE)
        and (header >> 8 & 15 != 8 or header % 31)
    )
    return _inflate(payload, -zlib.MAX_WBITS if is_raw else zlib.MAX_WBITS | 32)


def _inflate(payload: bytes, window_bits: int) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(window_bits)
    while not decompressor.eof:
        yield (chunk := decompressor.decompress(payload, _DECOMPRESS_CHUNK_BYTES))
        payload = decompressor.unconsumed_tail
        if decompressor.unused_data.startswith(_GZIP_SIGNATURE):
            decompressor, payload = (
                zlib.decompressobj(window_bits),
                decompressor.unused_data,
            )
        elif not (chunk or payload or decompressor.eof):
            raise EOFError


def _iter_http_chunks(payload: bytes) -> Iterator[bytes]:
    position = 0
    while (header := _CHUNK_HEADER.match(payload, position)) and (
        size := int(header[1], 16)
    ):
        position = min(header.end() + size, len(payload))
        yield payload[header.end() : position]
    if not header:
        raise EOFError


def _decode_text(content: bytes, content_type: str) -> str:
    """Decode bytes to text. Charset precedence: byte-order mark, HTTP header, first in-page declaration, UTF-8."""
    if content.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return content.decode("utf-16", "replace")
    charset_match = _CHARSET.search(content_type.encode()) or _DECLARED_CHARSET.search(
        content
    )
    if charset_match and not content.startswith(codecs.BOM_UTF8):
        try:
            return (
                content.decode(charset_match[1].decode(), "replace")
                .encode(errors="replace")
                .decode()
            )
        except (LookupError, UnicodeError):
            pass
    return content.decode("utf-8-sig", "replace")


def _parse_html(html: str) -> tuple[str | None, str, list[str]]:
    title, lines, links, position = None, [[]], [], 0
    for markup in _MARKUP.finditer(html):
        lines[-1].append(html[position : markup.start()])
        position = markup.end()
        raw_text_tag, content, tag_name, attributes = markup.groups()
        if content is not None and raw_text_tag.lower() == "title" and title is None:
            title = _normalize_whitespace(content)
        if tag_name and tag_name.lower() in _BLOCK_ELEMENTS:
            lines.append([])
        if attributes and (link := _LINK.search(attributes)):
            links.append(link[link.lastindex].replace("&amp;", "&"))
    lines[-1].append(html[position:])
    return (
        title,
        "\n".join(
            filter(None, (_normalize_whitespace("".join(line)) for line in lines))
        ),
        links,
    )


def _normalize_whitespace(text: str) -> str:
    try:
        text = unescape(text)
    except ValueError:
        # `unescape` fails on character references with thousands of digits; leave the line escaped.
        pass
    return " ".join(text.split())
