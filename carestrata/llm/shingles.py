"""Word-shingle sets, reduced by prefix filtering for a Jaccard similarity join.

With each set sorted by ascending document frequency, two sets with similarity at least `t` must share a shingle among
the first `size - ceil(t * size) + 1` of each (Chaudhuri, Ganti and Kaushik, ICDE 2006). We call this prefix the set's
*rare* shingles. Most documents share no rare shingles, however much boilerplate they contain, and can be pruned.

Every shingle of every document is counted. To keep this cheap, counts are pre-aggregated per corpus segment and shuffled
as packed arrays between segments and hash ranges, so frequent shingles do not cause skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestrata.llm.batches import (
    BATCH_BYTES,
    WHITESPACE,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    chunk_by_weight,
    extend_hashes,
    from_bytes,
    list_sums,
    concat_ranges,
    rebatch_by_text_size,
    segments,
    split_words,
    hash_words,
)
from carestrata.llm.documents import document_key_type, select_keyed_texts
from carestrata.llm.staging import stage
from carestrata.session import shuffle_partitions

# Hash ranges are aggregated one at a time, with at least one range per this many bytes of text.
_TEXT_BYTES_PER_RANGE = 4 * BATCH_BYTES
# Shingling uses about 20x the text size in memory, so segments are processed in chunks of this size.
_TEXT_BYTES_PER_CHUNK = 1 << 19
# Keys are also chunked, to bound the memory of the hash table that aggregates a range's counts.
_KEYS_PER_CHUNK = 100_000
# Frequencies are log-quantized to one byte, which covers counts up to 2**42 at this resolution.
_STEPS_PER_DOUBLING = 6


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text, as flat values and offsets."""
    chunk_results = [
        _shingle_chunk(texts[chunk], width)
        for chunk in chunk_by_weight(
            pc.binary_length(texts).to_numpy(), _TEXT_BYTES_PER_CHUNK
        )
    ]
    shingles, sizes = map(
        np.concatenate, zip(*chunk_results or [_shingle_chunk(texts, width)])
    )
    return shingles, lengths_to_offsets(sizes)


def _shingle_chunk(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, WHITESPACE)
    hashes = hash_words(words.vocabulary)[words.codes]
    lengths = np.diff(words.bounds)
    counts = np.maximum(lengths - width + 1, lengths > 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    text_lengths = np.repeat(lengths, counts)
    shingles = np.zeros(len(starts), np.uint64)
    for position in range(width):
        np.copyto(
            shingles,
            extend_hashes(shingles, hashes.take(starts + position, mode="clip")),
            where=position < text_lengths,
        )
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], np.diff(lengths_to_offsets(is_first[:-1])[offsets])


def build_reduced_sets(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Build a prefix-filtered shingle set for each row of `docs`.

    The result has a unique `row` id, the `doc` key, the full set's `size` and 128-bit `digest`, and:

    * `rare`: keys of the rare shingles that may also occur in another document;
    * `shared`: all shingles that may also occur in another document, or empty if `rare` is empty;
    * `centrality`: the number of shingles above half the set's median frequency, minus the number of other shingles.
      An original document scores higher than its edited copies, excerpts and extensions.
    """
    serialized = stage(
        select_keyed_texts(docs).mapInArrow(
            _serialize_segments, "segment long, n_bytes long, rows binary"
        )
    )
    n_bytes = serialized.agg(F.sum("n_bytes")).first()[0] or 0
    range_bits = max(
        n_bytes // _TEXT_BYTES_PER_RANGE, 2 * shuffle_partitions(docs.sparkSession)
    ).bit_length()
    # A key is a shingle's range id plus the next 32 hash bits. Collisions merge counts but cause no false negatives.
    key_shift = np.uint64(32 - range_bits)

    def count_segment_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment_id, payload in zip(batch["segment"].to_pylist(), batch["rows"]):
                yield _count_keys_by_range(
                    segment_id,
                    build_shingle_sets(_deserialize_segment(payload)["text"], width)[0]
                    >> key_shift,
                )

    def reduce_segment(segment: pa.Table, segment_frequencies: pa.Table) -> pa.Table:
        rows = _deserialize_segment(segment["rows"][0])
        shingles, offsets = build_shingle_sets(rows["text"], width)
        keys = shingles >> key_shift
        frequencies = from_bytes(segment_frequencies.sort_by("range")["frequencies"])[
            0
        ][np.unique(keys, return_inverse=True)[1]]
        id_columns = {
            "row": segment["segment"][0].as_py() + np.arange(len(rows)),
            "doc": rows["doc"],
        }
        return pa.table(
            id_columns
            | _reduce_shingle_sets(shingles, keys, frequencies, offsets, threshold)
        )

    partial_counts = serialized.mapInArrow(
        count_segment_keys, "range long, segment long, keys binary, counts binary"
    )
    global_frequencies = partial_counts.groupBy("range").applyInArrow(
        _aggregate_range_counts, "range long, segment long, frequencies binary"
    )
    return (
        serialized.groupBy("segment")
        .cogroup(global_frequencies.groupBy("segment"))
        .applyInArrow(
            reduce_segment,
            f"row long, doc {document_key_type(docs)}, size long, digest binary, rare array<long>, shared array<long>, "
            "centrality long",
        )
    )


def _serialize_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each segment as one compressed Arrow IPC value, which halves the shuffle size of its rows."""
    for segment_id, rows in segments(rebatch_by_text_size(batches)):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(
            sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
        ) as writer:
            writer.write_batch(rows)
        yield pa.record_batch(
            {
                "segment": [segment_id],
                "n_bytes": [rows.nbytes],
                "rows": [sink.getvalue().to_pybytes()],
            }
        )


def _deserialize_segment(payload: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(payload.as_py()).read_next_batch()


def _count_keys_by_range(segment_id: int, keys: np.ndarray) -> pa.RecordBatch:
    keys, counts = np.unique(keys, return_counts=True)
    range_ids, starts = np.unique(keys.view(np.int64) >> 32, return_index=True)
    offsets = np.append(starts, len(keys))
    packed = {
        "keys": to_binary_array(keys.astype("<u4"), offsets),
        "counts": to_binary_array(counts.astype("<u4"), offsets),
    }
    return pa.record_batch(
        {"range": range_ids, "segment": np.full(len(range_ids), segment_id)} | packed
    )


def _aggregate_range_counts(asked: pa.Table) -> pa.Table:
    """Sum the partial counts in a hash range and return the global frequency of each segment's keys.

    Each frequency is one byte holding the log-quantized total count, which is 0 only for a count of one.
    """
    keys, offsets = from_bytes(asked["keys"], "<u4")
    counts = from_bytes(asked["counts"], "<u4")[0]
    frequencies = np.empty(len(keys), np.uint8)
    num_chunks = len(keys) // _KEYS_PER_CHUNK + 1
    chunk_ids = keys % num_chunks
    for chunk_id in range(num_chunks):
        indices = np.flatnonzero(chunk_ids == chunk_id)
        key_codes = pa.array(keys[indices]).dictionary_encode().indices.to_numpy()
        totals = np.bincount(key_codes, counts[indices])
        frequencies[indices] = np.minimum(
            _STEPS_PER_DOUBLING * np.log2(totals), 255
        ).astype(np.uint8)[key_codes]
    return asked.select(["range", "segment"]).append_column(
        "frequencies", to_binary_array(frequencies, offsets)
    )


def _reduce_shingle_sets(
    shingles: np.ndarray,
    keys: np.ndarray,
    frequencies: np.ndarray,
    offsets: np.ndarray,
    threshold: Fraction,
) -> dict:
    sizes = np.diff(offsets)
    is_shared = frequencies > 0
    is_rare = np.zeros(len(shingles), bool)
    n_shared = list_sums(is_shared, offsets)
    centrality = np.zeros_like(sizes)
    for row, (start, end) in enumerate(pairwise(offsets.tolist())):
        min_overlap = ceil(threshold * (end - start))
        if n_shared[row] < max(min_overlap, 1):
            is_shared[start:end] = False
            continue
        frequency_order = start + np.argsort(frequencies[start:end], kind="stable")
        is_rare[frequency_order[: sizes[row] - min_overlap + 1]] = True
        half_median = (
            int(frequencies[frequency_order[sizes[row] // 2]]) - _STEPS_PER_DOUBLING
        )
        centrality[row] = sizes[row] - 2 * np.count_nonzero(
            frequencies[start:end] <= half_median
        )
    is_rare &= is_shared
    return {
        "size": sizes,
        "digest": [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets.tolist())
        ],
        "rare": to_list_array(
            keys[is_rare].view(np.int64), lengths_to_offsets(is_rare)[offsets]
        ),
        "shared": to_list_array(
            shingles[is_shared].view(np.int64), lengths_to_offsets(is_shared)[offsets]
        ),
        "centrality": centrality,
    }
