"""Compressed bitmaps of the rows containing each term, with bit planes for term frequencies.

Rows are numbered within a *block*. Plane 0 of a term is its document bitmap, and planes 1 and up hold the binary
digits of its per-row count minus one (a bit-sliced index; O'Neil and Quass, SIGMOD 1997). Only non-zero 64-bit words
are stored, each with a 16-bit address made up of its plane and its index within that plane.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from carestrata.llm.batches import (
    to_binary_array,
    from_bytes,
    offsets_to_parent_indices,
)

_ROW_BITS, _PLACE_BITS = 16, 10
BLOCK_ROWS = 1 << _ROW_BITS

POSTINGS_SCHEMA = (
    "term long, n_documents long, n_occurrences long, addresses binary, words binary"
)

_WORDS_PER_CHUNK = 1 << 15


class Bitmaps(NamedTuple):
    """Bitmap words sorted by key. Each key packs a term in its high bits and an address in its low bits."""

    keys: np.ndarray
    words: np.ndarray


def build_bitmaps(terms: np.ndarray, rows: np.ndarray) -> Bitmaps:
    """Build bit planes from (term, row) occurrences. Terms must be below 2**47."""
    pairs, counts = np.unique(terms << _ROW_BITS | rows, return_counts=True)
    rows = pairs % BLOCK_ROWS
    keys = pairs - rows + rows // 64
    masks = np.uint64(1) << (rows % 64).astype(np.uint64)
    planes, plane_bits = [], 2 * counts - 1
    while not planes or plane_bits.size:
        is_set = plane_bits % 2 == 1
        has_more_bits = plane_bits > 1
        planes.append(
            _bitwise_or_by_key(
                keys[is_set] + (len(planes) << _PLACE_BITS), masks[is_set]
            )
        )
        keys = keys[has_more_bits]
        masks = masks[has_more_bits]
        plane_bits = plane_bits[has_more_bits] // 2
    return union_bitmaps(planes)


def union_bitmaps(bitmaps: Sequence[Bitmaps]) -> Bitmaps:
    """Return the union of bitmaps covering disjoint rows of the same block."""
    keys, words = map(np.concatenate, zip(*bitmaps))
    order = np.argsort(keys, kind="stable")
    return _bitwise_or_by_key(keys[order], words[order])


def to_postings(bitmaps: Bitmaps) -> dict:
    """Convert bitmaps to `POSTINGS_SCHEMA` columns, with one row per term. Both counts are computed from popcounts."""
    terms, addresses = np.divmod(bitmaps.keys, BLOCK_ROWS)
    starts = _find_run_starts(terms)
    popcounts = np.bitwise_count(bitmaps.words).astype(np.int64)
    offsets = np.append(starts, len(terms))
    return {
        "term": terms[starts],
        "n_documents": np.add.reduceat(
            popcounts * (addresses >> _PLACE_BITS == 0), starts
        ),
        "n_occurrences": np.add.reduceat(
            popcounts * _bit_plane_weights(addresses), starts
        ),
        "addresses": to_binary_array(addresses.astype("<u2"), offsets),
        "words": to_binary_array(bitmaps.words.astype("<u8"), offsets),
    }


def weighted_sums(
    postings: pa.Table | pa.RecordBatch, weights: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute the weighted sum of term counts for each row of a block, once per array of posting weights."""
    addresses, offsets = from_bytes(postings["addresses"], "<u2")
    words = from_bytes(postings["words"], "<u8")[0]
    posting_indices = offsets_to_parent_indices(offsets)
    sums = np.zeros((len(weights), BLOCK_ROWS), np.int64)
    for start in range(0, len(words), _WORDS_PER_CHUNK):
        chunk = slice(start, start + _WORDS_PER_CHUNK)
        set_bits = np.flatnonzero(
            np.unpackbits(words[chunk].view(np.uint8), bitorder="little").view(bool)
        )
        word_indices = set_bits >> 6
        chunk_addresses = addresses[chunk].astype(np.int64)
        rows = (chunk_addresses % (1 << _PLACE_BITS) * 64)[word_indices] + (
            set_bits & 63
        )
        for total, weight in zip(sums, weights):
            np.add.at(
                total,
                rows,
                (weight[posting_indices[chunk]] * _bit_plane_weights(chunk_addresses))[
                    word_indices
                ],
            )
    return sums


def _bit_plane_weights(addresses: np.ndarray) -> np.ndarray:
    return 1 << np.maximum((addresses >> _PLACE_BITS) - 1, 0)


def _find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(sorted_values, prepend=-1))


def _bitwise_or_by_key(keys: np.ndarray, words: np.ndarray) -> Bitmaps:
    starts = _find_run_starts(keys)
    return Bitmaps(keys[starts], np.bitwise_or.reduceat(words, starts))
