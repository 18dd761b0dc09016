"""Array helpers for work inside tasks: bounded batches, words, and hashes of words and their character n-grams.

Lists of lists are held flat, as values and `bounds`: list `i` is `values[bounds[i]:bounds[i + 1]]`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext

WHITESPACE = b" \t\n\v\f\r"

# Text that a task works on at once. Its memory use is a multiple of this, or of the longest text if that is more.
BATCH_BYTES = 4 << 20
# What a row counts for besides its text, so that a batch of empty texts is bounded too.
_ROW_OVERHEAD_BYTES = 64


class EncodedWords(NamedTuple):
    """The words of some texts, in order, as `codes` into a `vocabulary` of the distinct ones."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each value, the number of the list that holds it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges of the given starts and lengths, one after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def list_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each list, which depends on that list alone; 0 for an empty one."""
    sums = np.zeros(len(bounds) - 1)
    filled = np.diff(bounds) > 0
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=np.float64)
    return sums


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The memory of each list as one binary value."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )


def from_bytes(
    packed: pa.Array | pa.ChunkedArray, dtype: str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """The values and bounds in binary or string values without nulls; the reverse of `as_bytes`."""
    packed = packed.cast(pa.large_binary())
    packed = packed.combine_chunks() if isinstance(packed, pa.ChunkedArray) else packed
    _, offsets, data = packed.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(packed) + 1, 8 * packed.offset)
    values = np.frombuffer((data or b"")[int(bounds[0]) : int(bounds[-1])], dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def chunk_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into runs that weigh less than `limit`, not counting the last item of each."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(weights)[:-1] // limit, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(weights)])
    )


def _chunk_texts(texts: pa.Array) -> Iterator[slice]:
    return chunk_by_weight(
        pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES, BATCH_BYTES
    )


def split_text_batches(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """The same whole texts, in batches of about `BATCH_BYTES`."""
    return (texts[chunk] for texts in batches for chunk in _chunk_texts(texts))


def rebatch_by_text_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows with about `BATCH_BYTES` of `text` in every batch but the last, however they arrive."""
    held = []
    for batch in batches:
        rows = pa.concat_batches([*held, batch])
        pieces = [rows[chunk] for chunk in _chunk_texts(rows["text"])]
        yield from pieces[:-1]
        held = pieces[-1:]
    yield from held


def segments(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """A task's rows in bounded segments, each with an id. Id plus row number is unique across all tasks."""
    row = TaskContext.get().partitionId() << 36
    for batch in batches:
        for chunk in _chunk_texts(batch["text"]):
            yield row + chunk.start, batch[chunk]
        row += len(batch)


def dictionary_encode_slices(
    data: np.ndarray, starts: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Cut UTF-8 bytes at `starts`. Returns the distinct strings, and which of them each piece is."""
    encoded = (
        to_binary_array(data, np.append(starts, len(data)))
        .view(pa.string())
        .dictionary_encode()
    )
    return encoded.dictionary, encoded.indices.to_numpy()


def split_words(texts: pa.Array, separators: bytes, lower: bool = True) -> EncodedWords:
    """Split texts at runs of the given ASCII bytes, by default after lower-casing A-Z."""
    data, bounds = from_bytes(texts)
    raw = data.tobytes().lower() if lower else data.tobytes()
    in_word = np.frombuffer(
        raw.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    after_gap = np.concatenate([[True], ~in_word])
    after_gap[bounds] = True
    opens = in_word & after_gap[:-1]
    letters = np.frombuffer(raw.translate(None, separators), np.uint8)
    vocabulary, codes = dictionary_encode_slices(
        letters, np.flatnonzero(opens[in_word])
    )
    return EncodedWords(
        vocabulary, codes, np.searchsorted(np.flatnonzero(opens), bounds)
    )


def hash_words(words: pa.Array) -> np.ndarray:
    raw = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(words))


def extend_hashes(hashes: np.ndarray, items: np.ndarray) -> np.ndarray:
    """The 64-bit hashes of sequences after one more item each. The multiplier is 2**64 over the golden ratio."""
    mixed = (hashes + items) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ (mixed >> np.uint64(32))


def hash_character_ngrams(
    words: pa.Array, longest: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n from 1 to `longest`: the word number and hash of each n-gram. From 2 on, spaces mark the word ends."""
    words = words.cast(pa.string())
    padded, _ = from_bytes(pc.binary_join_element_wise(" ", words, " ", ""))
    characters = np.frombuffer(padded.tobytes().decode().encode("utf-32-le"), "<u4")
    owners = offsets_to_parent_indices(
        lengths_to_offsets(pc.utf8_length(words).to_numpy() + 2)
    )
    hashes = np.ones(len(characters) + 1, np.uint64)
    for last in range(longest):
        hashes = extend_hashes(hashes[:-1], characters[last:])
        whole = (
            owners[: len(hashes)] == owners[last:] if last else characters != ord(" ")
        )
        yield owners[last:][whole], hashes[whole]
