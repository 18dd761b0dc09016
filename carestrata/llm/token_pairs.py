"""Lining up the tokens of a byte-level BPE vocabulary (A) with those of a SentencePiece model (B), inside a task.

Neither tokenizer lets a token run from a word into the space or line feed after it. Texts are cut into *stretches* at
those places, and each distinct stretch is encoded and lined up once.
"""

from __future__ import annotations

import json
import os
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from carestrata.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    chunk_by_weight,
    dictionary_encode_slices,
    from_bytes,
)
from carestrata.llm.bpe import Decoder

# A link is known by its A id, shifted by this, and its B id.
ID_BITS = 23

_BYTES_PER_BATCH = 1 << 17
# The last two UTF-8 bytes of each character beyond ASCII that is, or once was, white space.
_WHITESPACE_BYTE_SUFFIXES = [
    int.from_bytes(chr(point).encode()[-2:], "big")
    for point in (
        0x85,
        0xA0,
        0x1680,
        0x180E,
        *range(0x2000, 0x200C),
        0x2028,
        0x2029,
        0x202F,
        0x205F,
        0x3000,
    )
]


class Vocabularies(NamedTuple):
    """The contents of a `tokenizer.json` file and of a SentencePiece model file."""

    a: str
    b: bytes

    @classmethod
    def read(cls, a_file: str, b_file: str) -> Vocabularies:
        """Read both on the submitting machine, and refuse any that would encode a stretch otherwise than in a text."""
        vocabularies = cls(Path(a_file).read_text("utf-8"), Path(b_file).read_bytes())
        definition = json.loads(vocabularies.a)
        splitting = [
            (definition["pre_tokenizer"] or {}).get(key)
            for key in ("type", "use_regex", "add_prefix_space")
        ]
        if definition["normalizer"] or splitting != ["ByteLevel", True, False]:
            raise ValueError(f"{a_file} is not a plain byte-level vocabulary.")
        if not _SentencePieceTokenizer(vocabularies.b).keeps_stretches_apart():
            raise ValueError(
                f"{b_file} must add one space, keep white space, and have no piece that spans words."
            )
        return vocabularies


def split_into_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct stretches of texts with a space before each, and those of each text as codes and bounds."""
    spaced = pc.if_else(
        pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
    )
    data, bounds = from_bytes(spaced)
    is_start = _word_end_mask(data)
    is_start[bounds] = True
    starts = np.flatnonzero(is_start[:-1])
    return *dictionary_encode_slices(data, starts), np.searchsorted(starts, bounds)


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Which offsets lie before a space or line feed that follows no white space."""
    at = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    last, second_last = (
        data.take(at - back, mode="clip").astype(np.uint16) for back in (1, 2)
    )
    is_end = np.zeros(len(data) + 1, bool)
    is_end[at] = (last > ord(" ")) & ~np.isin(
        second_last << 8 | last, _WHITESPACE_BYTE_SUFFIXES
    )
    return is_end


class TokenAligner:
    def __init__(self, vocabularies: Vocabularies):
        self._sides = _ByteLevelTokenizer(vocabularies.a), _SentencePieceTokenizer(
            vocabularies.b
        )

    def align(self, stretches: pa.Array) -> pa.RecordBatch:
        """Per stretch: whether both sides spell it (`is_spelt`), `n_a`, `n_b`, `n_groups`, `groups` and `links`."""
        parts = list(
            chunk_by_weight(pc.binary_length(stretches).to_numpy(), _BYTES_PER_BATCH)
        ) or [slice(0)]
        return pa.concat_batches([self._align(stretches[part]) for part in parts])

    def _align(self, stretches: pa.Array) -> pa.RecordBatch:
        texts, is_spelt = stretches.to_pylist(), np.ones(len(stretches), bool)
        encoded = [_flatten_with_offsets(side.encode(texts)) for side in self._sides]
        for side, (ids, bounds) in zip(self._sides, encoded):
            spelt = pc.binary_join(to_list_array(side.spellings.take(ids), bounds), b"")
            is_spelt &= pc.equal(spelt, stretches.cast(pa.binary())).to_numpy(
                zero_copy_only=False
            )

        counts = [np.diff(bounds) * is_spelt for _, bounds in encoded]
        tokens = [ids[np.repeat(is_spelt, np.diff(bounds))] for ids, bounds in encoded]
        offsets = lengths_to_offsets(pc.binary_length(stretches).to_numpy() * is_spelt)
        # `is_last[side, byte]` says that a token of that side ends with that byte.
        is_last = np.zeros((2, offsets[-1]), bool)
        for marks, side, ids in zip(is_last, self._sides, tokens):
            marks[np.cumsum(pc.binary_length(side.spellings).to_numpy()[ids]) - 1] = (
                True
            )

        # The overlap of two tokens ends where either does, and a group ends where both do.
        link_ends = np.flatnonzero(is_last.any(axis=0))
        ending = is_last[:, link_ends]
        ended = ending.cumsum(axis=1)
        closes = ending.all(axis=0)
        a_ids, b_ids = (ids[places] for ids, places in zip(tokens, ended - ending))
        group_bounds = np.searchsorted(link_ends[closes], offsets)
        halves = (
            pc.binary_join(
                to_list_array(pa.array(ids).cast(pa.string()), np.append(0, stops)), ","
            )
            for ids, stops in zip(tokens, ended[:, closes])
        )
        return pa.record_batch(
            {
                "is_spelt": is_spelt,
                "n_a": counts[0],
                "n_b": counts[1],
                "n_groups": np.diff(group_bounds),
                "groups": pc.binary_join(
                    to_list_array(
                        pc.binary_join_element_wise(*halves, "|"), group_bounds
                    ),
                    ";",
                ),
                "links": to_list_array(
                    a_ids << ID_BITS | b_ids, np.searchsorted(link_ends, offsets)
                ),
            }
        )


class _ByteLevelTokenizer:
    def __init__(self, definition: str):
        # A task has one core, and the package would start a thread for each of the machine's.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        ids = np.arange(self._tokenizer.get_vocab_size() + 1)
        self.spellings = Decoder(json.loads(definition) | {"decoder": {}}).decode(
            ids[:-1], ids
        )

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


class _SentencePieceTokenizer:
    def __init__(self, model: bytes):
        self._processor = SentencePieceProcessor(model_proto=model)
        self.spellings = pa.array(
            map(self._spelling, range(len(self._processor))), pa.binary()
        )

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The model adds a space. That stands for the stretch's own, or else is a token by itself and is taken off."""
        encoded = self._processor.encode(
            [text.removeprefix(" ") for text in texts], num_threads=1
        )
        space = [self._processor.piece_to_id("▁")]
        return [
            (ids or space) if text[0] == " " else ids[1:]
            for text, ids in zip(texts, encoded)
        ]

    def keeps_stretches_apart(self) -> bool:
        data, bounds = from_bytes(self.spellings)
        is_inner_end = _word_end_mask(data)
        is_inner_end[bounds] = False
        spans = (
            is_inner_end.any() or pc.any(pc.starts_with(self.spellings, " \n")).as_py()
        )
        return self._processor.normalize("a  b\n") == "▁a▁▁b\n" and not spans

    def _spelling(self, number: int) -> bytes:
        piece = self._processor.id_to_piece(number)
        return (
            bytes.fromhex(piece[3:5])
            if self._processor.is_byte(number)
            else piece.replace("▁", " ").encode()
        )


def _flatten_with_offsets(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(lists), np.int64), lengths_to_offsets(
        np.fromiter(map(len, lists), np.int64)
    )
