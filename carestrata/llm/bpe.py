"""Byte-pair encoding and decoding with contiguous rank arrays.

Each word is stored as an array of symbols and an array of merge ranks, one per boundary between symbols. Each step
scans for the lowest rank, merges that pair, and updates the two adjacent ranks, until no merge applies. Words with the
same number of symbols are stacked into one matrix, so each step is vectorized over thousands of words. Words are first
split between any two bytes that no merge joins. This leaves the tokens unchanged and keeps words short in scripts
written without spaces.

Vocabularies are `tokenizer.json` files of byte-level BPE models, with or without an end-of-word suffix. The
`tokenizers` package is used only to normalize and pre-tokenize text that is not a plain word, since its Unicode tables
define those steps.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType
from tokenizers import Tokenizer

from carestrata.llm.batches import (
    BATCH_BYTES,
    to_binary_array,
    to_list_array,
    split_text_batches,
    lengths_to_offsets,
    chunk_by_weight,
    dictionary_encode_slices,
    from_bytes,
    concat_ranges,
)
from carestrata.llm.documents import sanitized_text

# Pre-tokenizer pattern for vocabularies with an end-of-word suffix.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Normalization and pre-tokenization steps for each supported vocabulary type.
_END_OF_WORD_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]
_BYTE_LEVEL_STEPS = [
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
]

# Byte-level vocabularies map these bytes to themselves, and all others to code points starting at 256.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = {byte: byte for byte in _PRINTABLE} | dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE)), 256)
)

_PLAIN_WORD_PATTERN = r"\A ?[A-Za-zÀ-ÖØ-öø-ÿ]+\z"
# Scanning is quadratic in word length, so longer words use a heap to find the lowest rank.
_SHORT_WORD_LIMIT = 128
_NO_RANK = np.iinfo(np.int32).max


def encode(docs: DataFrame, tokenizer_file: str, packed: bool = False) -> DataFrame:
    """Add or replace `token_ids` as an array or, with `packed`, as a binary of 32-bit little-endian integers.

    Texts are encoded in full, with no truncation, padding or added tokens. Special tokens that appear in the text map
    to their ids, and rank ties merge leftmost first. Null and empty texts produce no tokens. No shuffle is needed:
    duplicate rows and other columns are preserved, and empty input returns no rows. The file is read on the driver.
    """
    config_broadcast = _broadcast_definition(docs, tokenizer_file)

    @F.arrow_udf("binary" if packed else "array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(json.loads(config_broadcast.value))
        for ids, offsets in map(encoder.encode, split_text_batches(batches)):
            yield (
                to_binary_array(ids.astype("<u4"), offsets)
                if packed
                else to_list_array(ids, offsets)
            )

    # Stop the optimizer from inlining the UDF into every expression that reads the ids, which would encode texts twice.
    nondeterministic_udf = encode_udf.asNondeterministic()
    return docs.withColumn("token_ids", nondeterministic_udf(sanitized_text()))


def decode(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add or replace `decoded` with the text of each row's `token_ids` (array or packed). Null decodes to empty text.

    Special tokens are kept, and out-of-vocabulary ids are skipped. A vocabulary with a byte-level decoder restores
    the original text; one without a decoder returns its tokens joined by spaces.
    """
    config_broadcast = _broadcast_definition(df, tokenizer_file)
    packed = df.schema["token_ids"].dataType == BinaryType()

    @F.arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(json.loads(config_broadcast.value))
        for batch in batches:
            ids, offsets = (
                from_bytes(batch, "<u4") if packed else _flatten_id_lists(batch)
            )
            for chunk in chunk_by_weight(np.diff(offsets), BATCH_BYTES // 4):
                chunk_offsets = offsets[chunk.start : chunk.stop + 1]
                yield decoder.decode(
                    ids[chunk_offsets[0] : chunk_offsets[-1]],
                    chunk_offsets - chunk_offsets[0],
                )

    ids = F.coalesce("token_ids", F.lit(b"") if packed else F.array())
    return df.withColumn("decoded", F.make_valid_utf8(decode_udf(ids).cast("string")))


class Encoder:
    def __init__(self, config: dict):
        model = config["model"]
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._rank_of = {
            vocab[left] << 32 | vocab[right]: rank
            for rank, (left, right) in enumerate(merges)
        }
        self._pairs = pd.Index(list(self._rank_of), np.int64)
        self._pair_ranks = np.array([*self._rank_of.values(), _NO_RANK], np.int32)
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )
        self._stay_apart = np.ones((256, 256), bool)
        for left, right in merges:
            self._stay_apart[
                _CODE_POINT_TO_BYTE[ord(left[-1])], _CODE_POINT_TO_BYTE[ord(right[0])]
            ] = False
        alphabet = [
            chr(code_point)
            for code_point in sorted(_CODE_POINT_TO_BYTE, key=_CODE_POINT_TO_BYTE.get)
        ]
        self._inner_ids = np.array([vocab[char] for char in alphabet], np.int32)
        self._last_ids = np.array([vocab[char + suffix] for char in alphabet], np.int32)

        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._drops_case_and_spaces = (
            _get_preprocessing_steps(config) == _END_OF_WORD_STEPS
        )
        tokenizer = Tokenizer.from_str(
            json.dumps(config | {"model": model | {"merges": []}})
        )
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of each text as values and offsets. Each distinct text fragment is encoded once."""
        data, text_offsets = from_bytes(texts)
        starts = _find_safe_split_points(data, text_offsets)
        fragments, codes = dictionary_encode_slices(data, starts)
        symbols, word_offsets, word_to_fragment = self._words(fragments)
        lengths = self._merge_words(symbols, word_offsets)
        order = np.argsort(word_to_fragment, kind="stable")
        ids = symbols[concat_ranges(word_offsets[order], lengths[order])]
        fragment_offsets = lengths_to_offsets(
            np.bincount(word_to_fragment, lengths, len(fragments)).astype(np.int64)
        )
        encoded = to_list_array(ids, fragment_offsets).take(codes)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[
            np.searchsorted(starts, text_offsets)
        ].astype(int)

    def _words(self, fragments: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pre-tokenize fragments, and return the unmerged symbols, word offsets and each word's fragment index."""
        is_plain = pc.match_substring_regex(fragments, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain_words = fragments.filter(is_plain)
        if self._drops_case_and_spaces:
            plain_words = pc.utf8_lower(pc.ascii_ltrim(plain_words, " "))
        other_words = []
        parent_indices = []
        special_ids_by_word = {}
        for index, fragment in zip(
            np.flatnonzero(~is_plain).tolist(), fragments.filter(~is_plain).to_pylist()
        ):
            for piece in self._special.split(fragment):
                if piece in self._special_ids:
                    special_ids_by_word[len(plain_words) + len(other_words)] = (
                        self._special_ids[piece]
                    )
                    other_words.append(b"\0")
                else:
                    words = self._split(self._normalize(piece))
                    other_words += [
                        word.translate(_CODE_POINT_TO_BYTE).encode("latin-1")
                        for word, _ in words
                    ]
            parent_indices += [index] * (len(other_words) - len(parent_indices))

        data, offsets = from_bytes(
            pa.concat_arrays(
                [plain_words.cast(pa.binary()), pa.array(other_words, pa.binary())]
            )
        )
        symbols = self._inner_ids[data]
        symbols[offsets[1:] - 1] = self._last_ids[data[offsets[1:] - 1]]
        symbols[offsets[list(special_ids_by_word)]] = list(special_ids_by_word.values())
        word_to_fragment = np.concatenate(
            [np.flatnonzero(is_plain), np.array(parent_indices, np.int64)]
        )
        split_points = self._lasting_boundaries(data, offsets)
        return (
            symbols,
            split_points,
            np.repeat(
                word_to_fragment, np.diff(np.searchsorted(split_points, offsets))
            ),
        )

    def _lasting_boundaries(
        self, data: np.ndarray, word_offsets: np.ndarray
    ) -> np.ndarray:
        """Return word boundaries and in-word positions that no merge can cross. Each side merges independently."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._stay_apart[data[:-1], data[1:]]
        is_boundary[word_offsets] = True
        return np.flatnonzero(is_boundary)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        return self._pair_ranks[self._pairs.get_indexer(pairs.ravel())].reshape(
            pairs.shape
        )

    def _merge_words(self, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Merge each word in place, writing to the start of its range in `values`, and return the new lengths."""
        input_lengths = np.diff(offsets)
        lengths = np.diff(offsets)
        for word in np.flatnonzero(input_lengths > _SHORT_WORD_LIMIT):
            merged = self._merge_long_word(
                values[offsets[word] : offsets[word + 1]].tolist()
            )
            values[offsets[word] : offsets[word] + len(merged)], lengths[word] = (
                merged,
                len(merged),
            )

        max_width = input_lengths[input_lengths <= _SHORT_WORD_LIMIT].max(initial=0)
        words = np.empty(0, np.int64)
        # `ranks[w, k]` is the rank of the boundary before `symbols[w, k]`; the first and last columns are sentinels.
        symbols = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width + 1), np.int32)
        for width in range(max_width, 0, -1):
            new_words = np.flatnonzero(input_lengths == width)
            new_symbols = values[offsets[new_words, None] + np.arange(width)]
            new_ranks = np.full((len(new_words), width + 1), _NO_RANK, np.int32)
            new_ranks[:, 1:-1] = self._ranks(new_symbols[:, :-1], new_symbols[:, 1:])
            words, symbols, ranks = map(
                np.concatenate,
                ((words, new_words), (symbols, new_symbols), (ranks, new_ranks)),
            )

            boundary = ranks.argmin(axis=1)
            done = boundary == 0
            (
                values[offsets[words[done], None] + np.arange(width)],
                lengths[words[done]],
            ) = (symbols[done], width)
            words = words[~done]
            symbols, ranks = self._delete_boundary(
                symbols[~done], ranks[~done], boundary[~done]
            )
        return lengths

    def _delete_boundary(
        self, symbols: np.ndarray, ranks: np.ndarray, boundary: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Merge the symbol pair at one boundary of each word, and update the ranks on both sides of the new symbol."""
        (n_words, width), rows = symbols.shape, np.arange(len(symbols))
        symbols[rows, boundary - 1] = self._merged[ranks[rows, boundary]]
        keep = np.arange(width + 1) != boundary[:, None]
        symbols = symbols[keep[:, :-1]].reshape(n_words, width - 1)
        ranks = ranks[keep].reshape(n_words, width)
        for neighbor in (boundary - 1, boundary):
            valid_rows = np.flatnonzero((neighbor > 0) & (neighbor < width - 1))
            cols = neighbor[valid_rows]
            ranks[valid_rows, cols] = self._ranks(
                symbols[valid_rows, cols - 1], symbols[valid_rows, cols]
            )
        return symbols, ranks

    def _merge_long_word(self, symbols: list[int]) -> list[int]:
        """Merge with a heap, in the same order as the scan. Deleted symbols become -1; stale entries are skipped."""

        def get_rank(left: int, right: int) -> int:
            return self._rank_of.get(left << 32 | right, _NO_RANK)

        symbols = [-1, *symbols, -1]
        prev_pos = list(range(-1, len(symbols) - 1))
        next_pos = list(range(1, len(symbols) + 1))
        heap = sorted(
            (get_rank(*pair), pos) for pos, pair in enumerate(pairwise(symbols))
        )
        while heap[0][0] != _NO_RANK:
            min_rank, pos = heapq.heappop(heap)
            if get_rank(symbols[pos], symbols[next_pos[pos]]) == min_rank:
                symbols[pos], symbols[next_pos[pos]] = int(self._merged[min_rank]), -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for left in (prev_pos[pos], pos):
                    heapq.heappush(
                        heap, (get_rank(symbols[left], symbols[next_pos[left]]), left)
                    )
        return [symbol for symbol in symbols if symbol >= 0]


class Decoder:
    def __init__(self, config: dict):
        as_text = config["decoder"] is None
        tokens = {
            token_id: (
                token.encode()
                if as_text
                else token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")
            )
            for token, token_id in config["model"]["vocab"].items()
        }
        tokens |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        self._tokens = pa.array(
            [tokens.get(token_id) for token_id in range(max(tokens) + 2)], pa.binary()
        )
        self._is_known = self._tokens.is_valid().to_numpy(zero_copy_only=False)
        self._separator = pa.scalar(b" " if as_text else b"")

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        in_vocab = (ids >= 0) & self._is_known.take(ids, mode="clip")
        return pc.binary_join(
            to_list_array(
                self._tokens.take(ids[in_vocab]), lengths_to_offsets(in_vocab)[offsets]
            ),
            self._separator,
        )


def _broadcast_definition(df: DataFrame, tokenizer_file: str) -> Broadcast:
    """Validate that the tokenizer file is supported and broadcast its JSON text."""
    with open(tokenizer_file, encoding="utf-8") as file:
        config_json = file.read()
    config = json.loads(config_json)
    model = config["model"]
    decoder = config["decoder"]
    special_tokens_supported = all(
        not (
            token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            or set(token["content"]) & set(" \n,.")
        )
        and not (token["normalized"] and config["normalizer"])
        for token in config["added_tokens"]
    )
    if (
        model["type"] != "BPE"
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        or _get_preprocessing_steps(config)
        not in (_END_OF_WORD_STEPS, _BYTE_LEVEL_STEPS)
        or (decoder and decoder["type"] != "ByteLevel")
        or not special_tokens_supported
    ):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE vocabulary.")
    return df.sparkSession.sparkContext.broadcast(config_json)


def _get_preprocessing_steps(config: dict) -> list[dict]:
    components = (config["normalizer"], "normalizers"), (
        config["pre_tokenizer"],
        "pretokenizers",
    )
    stages = [stage.get(steps_key, [stage]) for stage, steps_key in components if stage]
    return [
        {key: value for key, value in step.items() if key != "trim_offsets"}
        for stage in stages
        for step in stage
    ]


def _find_safe_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return text start offsets and positions that no word crosses in either vocabulary type.

    It is safe to split before a space or line feed that does not follow whitespace, and before a comma or period that
    follows a letter. Non-ASCII whitespace is two bytes starting with C2, or three bytes starting with E1 to E3.
    """
    positions = np.flatnonzero(
        np.frombuffer(
            data.tobytes().translate(bytes(byte in b" \n,." for byte in range(256))),
            bool,
        )
    )
    prev1, prev2, prev3 = (data.take(positions - lag, mode="clip") for lag in (1, 2, 3))
    after_letter = ((prev1 | 0x20) >= ord("a")) & ((prev1 | 0x20) <= ord("z"))
    after_non_whitespace = (
        (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[
        positions[np.where(data[positions] <= 0x20, after_non_whitespace, after_letter)]
    ] = True
    is_split_point[text_offsets] = True
    return np.flatnonzero(is_split_point[:-1])


def _flatten_id_lists(ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return ids.flatten().fill_null(-1).to_numpy(), lengths_to_offsets(
        ids.value_lengths().to_numpy()
    )
