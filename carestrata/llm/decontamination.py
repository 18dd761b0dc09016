"""Benchmark decontamination with a distributed positional inverted index.

The corpus is indexed in segments of a few megabytes, with one posting list of positions per segment and term. No
posting list or group is larger than a segment, regardless of how frequent a word or passage is. A search shuffles only
the posting lists of benchmark terms. Within each segment, it takes the positions of each distinct window's rarest
term, shifts them by that term's offset, and intersects them with the other terms' posting lists, rarest first. Each
window's matches are merged before being mapped back to the benchmark items that contain it.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestrata.llm.batches import (
    to_binary_array,
    to_list_array,
    chunk_by_weight,
    from_bytes,
    offsets_to_parent_indices,
    concat_ranges,
    segments,
    split_words,
)
from carestrata.llm.documents import (
    drop_documents,
    document_key_type,
    select_keyed_texts,
    sanitized_text,
)
from carestrata.llm.staging import stage, stage_result, with_cumulative_offset
from carestrata.operators.shape import project, union_all

WINDOW_WORDS = 10
BLOCK_BYTES = 8 << 20

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Sentinel term for the row that stores a segment's documents and their offsets. Safe because words are never empty.
_DIRECTORY_TERM = ""
_CANDIDATES_PER_CHUNK = 1 << 20
# Per-item overhead added to the text size when splitting a benchmark into blocks.
_ITEM_OVERHEAD_BYTES = 64


class _Windows(NamedTuple):
    """Distinct windows as rows of indices into `terms`, padded with -1, and the `items` containing each window."""

    terms: pa.Array
    rows: np.ndarray
    items: np.ndarray
    item_bounds: np.ndarray


def build_index(docs: DataFrame) -> DataFrame:
    """Build full-text postings: `segment`, `term`, `positions` (32-bit little-endian) and, once per segment, `docs`.

    Materialize the result before searching it, because segment ids are only consistent within one computation. A
    materialized index can be reused for any number of benchmarks.
    """
    schema = f"segment long, term string, positions binary, docs array<{document_key_type(docs)}>"
    return select_keyed_texts(docs).mapInArrow(_build_postings, schema)


def find_matches(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Search for windows of `benchmark` items (`item_id`, `text`), returning `row`, `doc`, `item_id`, `start`, `end`.

    A window is `window` consecutive words of an item, or the whole item if it is shorter. It matches where its words
    occur in order with at most `slop` intervening words; 0 requires an exact phrase match. `start` and `end` are
    zero-based word positions in the document, and `end` is exclusive. Overlapping matches of an item may be merged
    into one span. `row` is the id of the indexed row.

    The full benchmark is searched regardless of size, in blocks of about `block_bytes` to limit the broadcast size.
    """
    doc_type = index.schema["docs"].dataType.elementType
    item_type = benchmark.schema["item_id"].dataType
    schema = f"row long, doc {doc_type.simpleString()}, item_id {item_type.simpleString()}, start long, end long"
    return union_all(
        *(
            _search_index(index, items, window, slop, schema)
            for items in _split_benchmark(benchmark, block_bytes)
        )
    )


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return `doc`, `doc_id`, `n_words`, `n_hit` (words inside a match), `item_ids` and `contaminated` per input row.

    Null and empty texts have no words, and long texts are never truncated. Rows with null or duplicate ids each get a
    result. Items without words match nothing, and duplicate items count once. Items with a null id count toward
    `n_hit` but are left out of `item_ids`. Other columns are ignored. With an empty benchmark, all documents are clean.
    """
    index = stage(build_index(docs))
    matches = find_matches(index, benchmark, window, slop)
    preceding_spans = (
        Window.partitionBy("row")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_newly_covered = F.greatest(
        F.col("end") - F.greatest("start", F.max("end").over(preceding_spans)), F.lit(0)
    )
    spans_by_row = matches.withColumn("newly_hit", n_newly_covered).groupBy("row")
    hits = spans_by_row.agg(
        F.sum("newly_hit").alias("n_hit"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )

    directories = index.filter(F.col("term") == _DIRECTORY_TERM)
    indexed_docs = directories.mapInArrow(
        _decode_directories, f"row long, doc {document_key_type(docs)}, n_words long"
    )
    return project(
        indexed_docs.join(hits, "row", "left"),
        "doc",
        doc_id="doc.doc_id",
        n_words="n_words",
        n_hit=F.coalesce("n_hit", F.lit(0)),
        item_ids=F.coalesce("item_ids", F.array()),
        contaminated=F.isnotnull("n_hit"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop the rows that `measure_contamination` would flag as contaminated, preserving all columns."""
    matches = stage_result(
        docs.sparkSession,
        lambda: find_matches(stage(build_index(docs)), benchmark, window, slop),
    )
    return drop_documents(docs, matches)


def _build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for segment_id, batch in segments(batches):
        terms, codes, doc_offsets = split_words(batch["text"], _SEPARATORS)
        postings = np.sort(codes.astype(np.int64) << 32 | np.arange(len(codes)))
        term_offsets = np.searchsorted(postings, np.arange(len(terms) + 1) << 32)
        positions = np.concatenate([doc_offsets, postings]).astype("<u4")
        yield pa.record_batch(
            {
                "segment": np.full(len(terms) + 1, segment_id),
                "term": pa.concat_arrays([pa.array([_DIRECTORY_TERM]), terms]),
                "positions": to_binary_array(
                    positions, np.append(0, len(doc_offsets) + term_offsets)
                ),
                "docs": to_list_array(
                    batch["doc"], np.append(0, np.full(len(terms) + 1, len(batch)))
                ),
            }
        )


def _decode_directories(
    directories: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in directories:
        for segment_id, offsets, docs in zip(
            batch["segment"].to_pylist(), batch["positions"].to_pylist(), batch["docs"]
        ):
            n_words = np.diff(np.frombuffer(offsets, "<u4").astype(np.int64))
            yield pa.record_batch(
                {
                    "row": segment_id + np.arange(len(docs)),
                    "doc": docs.values,
                    "n_words": n_words,
                }
            )


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """A benchmark of several blocks is sorted by text, so that items with one opening share their block."""
    items = project(benchmark, "item_id", text=sanitized_text())
    item_bytes = F.octet_length("text") + _ITEM_OVERHEAD_BYTES
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= block_bytes:
        yield items.toArrow()
        return
    items_with_block = stage(
        with_cumulative_offset(items, ["text", "item_id"], item_bytes).selectExpr(
            "*", f"offset div {block_bytes} AS block"
        )
    )
    for (block,) in items_with_block.select("block").distinct().collect():
        yield items_with_block.filter(F.col("block") == block).toArrow()


def _search_index(
    index: DataFrame, items: pa.Table, window: int, slop: int, schema: str
) -> DataFrame:
    spark = index.sparkSession
    windows = _build_windows(items["text"], window)
    benchmark_broadcast = spark.sparkContext.broadcast((*windows, items["item_id"]))

    def search_segment(postings: pa.Table) -> pa.Table:
        *window_fields, item_ids = benchmark_broadcast.value
        segment = _SegmentPostings(postings, window_fields[0])
        item, start, end = segment.spans(_Windows(*window_fields), slop)
        row = segment.row_at(start)
        doc_start = segment.doc_bounds[row]
        columns = [
            segment.id + row,
            segment.docs.take(row),
            item_ids.take(item),
            start - doc_start,
            end - doc_start,
        ]
        return pa.table(columns, ["row", "doc", "item_id", "start", "end"])

    query_terms = spark.createDataFrame(
        pa.table(
            {"term": pa.concat_arrays([pa.array([_DIRECTORY_TERM]), windows.terms])}
        )
    )
    postings = index.join(F.broadcast(query_terms), "term", "left_semi")
    matches = stage(postings.groupBy("segment").applyInArrow(search_segment, schema))
    benchmark_broadcast.unpersist()
    return matches


def _build_windows(texts: pa.ChunkedArray, width: int) -> _Windows:
    terms, codes, offsets = split_words(texts, _SEPARATORS)
    lengths = np.diff(offsets)
    window_counts = np.maximum(lengths - width + 1, lengths > 0)
    items = np.repeat(np.arange(len(lengths)), window_counts)
    positions = concat_ranges(offsets[:-1], window_counts)[:, None] + np.arange(width)
    windows = np.where(
        positions < offsets[items + 1, None], codes.take(positions, mode="clip"), -1
    )
    distinct, window_ids = np.unique(windows, axis=0, return_inverse=True)
    pairs = np.unique(window_ids.ravel() << 32 | items)
    return _Windows(
        terms,
        distinct,
        pairs & 0xFFFFFFFF,
        np.searchsorted(pairs, np.arange(len(distinct) + 1) << 32),
    )


class _SegmentPostings:
    """Posting lists of the query terms in one segment, stored as a single sorted array of `term << 32 | position`."""

    def __init__(self, postings: pa.Table, terms: pa.Array):
        is_directory = pc.equal(postings["term"], _DIRECTORY_TERM)
        directory = postings.filter(is_directory)
        postings = postings.filter(pc.invert(is_directory))
        self.id = directory["segment"][0].as_py()
        self.docs = directory["docs"][0].values
        self.doc_bounds = from_bytes(directory["positions"], "<u4")[0].astype(np.int64)
        positions, offsets = from_bytes(postings["positions"], "<u4")
        term_ids = pc.index_in(postings["term"], terms).to_numpy().astype(np.int64)
        self.postings = np.append(
            np.sort(term_ids[offsets_to_parent_indices(offsets)] << 32 | positions),
            np.iinfo(np.int64).max,
        )
        self.term_bounds = np.searchsorted(
            self.postings, np.arange(len(terms) + 1) << 32
        )

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.doc_bounds, positions, "right") - 1

    def spans(self, query: _Windows, slop: int) -> np.ndarray:
        """Return a 3-row array with the item, start and end of each run of overlapping matches."""
        # The padding value -1 indexes the appended count, so padding sorts after all real terms.
        counts, candidates = np.append(
            np.diff(self.term_bounds), len(self.postings)
        ), np.arange(len(query.rows))
        for terms in query.rows.T:
            candidates = candidates[counts[terms[candidates]] > 0]
        windows = query.rows[candidates]
        frequencies = counts[windows]
        matches = [np.empty((3, 0), np.int64)]
        for chunk in chunk_by_weight(
            frequencies.min(axis=1) * (slop + 1), _CANDIDATES_PER_CHUNK
        ):
            window, start = self._intersect(
                windows[chunk], np.argsort(frequencies[chunk], axis=1), slop
            )
            window, start, end = _merged(
                *self._in_order(windows[chunk], window, start, slop)
            )
            item_start, item_end = (
                query.item_bounds[candidates[chunk][window] + shift] for shift in (0, 1)
            )
            items = query.items[concat_ranges(item_start, item_end - item_start)]
            matches.append(
                _merged(
                    items,
                    np.repeat(start, item_end - item_start),
                    np.repeat(end, item_end - item_start),
                )
            )
        return np.hstack(matches)

    def _next(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's next occurrence at or after a position, or a sentinel past the segment if none exists."""
        base = np.maximum(terms, 0).astype(np.int64) << 32
        next_postings = self.postings.take(
            np.searchsorted(self.postings, base + positions), mode="clip"
        )
        return np.minimum(next_postings - base, 1 << 31)

    def _intersect(
        self, windows: np.ndarray, rarest_first: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (window, start) pairs where every term occurs at its offset or up to `slop` words later."""
        rarest = windows[np.arange(len(windows)), rarest_first[:, 0]]
        counts = np.diff(self.term_bounds)[rarest]
        window = np.repeat(np.arange(len(windows)), counts)
        start = (
            self.postings[concat_ranges(self.term_bounds[rarest], counts)] & 0xFFFFFFFF
        ) - rarest_first[window, 0]
        window = np.repeat(window, slop + 1)
        start = (start[:, None] - np.arange(slop + 1)).ravel()
        window = window[start >= 0]
        start = start[start >= 0]
        for offsets in rarest_first.T[1:]:
            term = windows[window, offsets[window]]
            expected_pos = start + offsets[window]
            is_match = (term < 0) | (
                self._next(term, expected_pos) <= expected_pos + slop
            )
            window, start = window[is_match], start[is_match]
        return window, start

    def _in_order(
        self, windows: np.ndarray, window: np.ndarray, start: np.ndarray, slop: int
    ) -> np.ndarray:
        """Return the window, start and end of candidates whose terms occur in order within a single document."""
        end = start
        for terms in windows.T:
            end = np.where(terms[window] < 0, end, self._next(terms[window], end) + 1)
        is_match = self._next(windows[window, 0], start) == start
        is_match &= end - start <= (windows >= 0).sum(axis=1)[window] + slop
        is_match &= end <= self.doc_bounds[self.row_at(start) + 1]
        return np.stack([window, start, end])[:, is_match]


def _merged(key: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Merge overlapping spans per key. Adjacent spans are not merged, as they may belong to different documents."""
    starts = np.sort(key << 32 | start)
    ends = np.sort(key << 32 | end)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= ends[:-1]
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    return np.stack([starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF])
