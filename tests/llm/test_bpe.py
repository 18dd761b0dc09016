from __future__ import annotations

import hashlib
import json
import os
import random
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from carestrata.llm import bpe, queries
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    sha256,
)
from tests.support import assert_rows, make_df

# Text fragments that exercise edge cases in normalization, pre-tokenization and chunking.
PIECES = [
    *"aeiostnrAT  \n\n\t\r,.'!1×ßÉéÿİΣς記😀²\x00\x1c\x7f\x85\xa0\u0301\u1680\u180e\u2003\u200b\u2028\u3000\ufeff",
    *(
        "'s",
        "'LL",
        "the",
        "ing",
        "aaaa",
        "</w>",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "\u1100\u1161",
    ),
]


@pytest.fixture(scope="module", params=[queries.TOKENIZER, "byte_bpe_50k.json"])
def vocabulary(request) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], request.param)


def test_token_ids_match_tokenizers_library_on_edge_cases(vocabulary):
    rng = random.Random(1)
    texts = ["".join(rng.choices(PIECES, k=rng.randrange(25))) for _ in range(4000)]
    texts += [
        "".join(rng.choices("aeinst", k=length)) for length in (127, 128, 129, 20_000)
    ] + ["a" * 999, "=" * 300]
    texts += [
        " ".join(
            f"a{chr(code_point)}b {chr(code_point)}" for code_point in range(0x3100)
        )
    ]
    ids, offsets = bpe.Encoder(json.loads(vocabulary.read_text())).encode(
        pa.array(texts)
    )
    expected = Tokenizer.from_file(str(vocabulary)).encode_batch(
        texts, add_special_tokens=False
    )
    for text, token_ids, encoding in zip(
        texts, np.split(ids, offsets[1:-1]), expected, strict=True
    ):
        assert token_ids.tolist() == encoding.ids, repr(text)


def test_cjk_text_avoids_long_word_merge_path(vocabulary):
    rng = random.Random(2)
    letters = [*map(chr, range(0x4E00, 0x5A00)), *map(chr, range(0x3041, 0x3097))]
    texts = [
        "".join(rng.choices(letters, k=length))
        for length in (1, 40, 43, 50, 500, 20_000)
    ]
    encoder = bpe.Encoder(json.loads(vocabulary.read_text()))
    with mock.patch.object(
        encoder, "_merge_long_word", side_effect=AssertionError("A word stayed long.")
    ):
        ids, offsets = encoder.encode(pa.array(texts))
    expected = Tokenizer.from_file(str(vocabulary)).encode_batch(
        texts, add_special_tokens=False
    )
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
        encoding.ids for encoding in expected
    ]


def test_encodes_and_decodes_edge_case_rows(spark, vocabulary):
    tokenizer = Tokenizer.from_file(str(vocabulary))
    rows = [(1, generate_text(1, 50_000) + "<|endoftext|>"), *EDGE_CASE_DOCUMENTS]
    decoded = bpe.decode(
        bpe.encode(documents(spark, rows), str(vocabulary)), str(vocabulary)
    )
    ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]
    texts = tokenizer.decode_batch(ids, skip_special_tokens=False)
    assert_rows(decoded.select("token_ids", "decoded"), zip(ids, texts))
    assert_extra_columns_preserved(decoded, "token_ids")
    if tokenizer.decoder:
        assert texts == [text or "" for _, text in rows]


def test_unknown_and_null_ids_are_skipped(spark):
    df = make_df(spark, "token_ids array<int>", [(None,), ([-1, None, 64, 10**6, 65],)])
    assert_rows(
        bpe.decode(df, queries.get_tokenizer_path()).select("decoded"),
        [("",), ("a b",)],
    )


def test_rejects_unsupported_vocabulary(spark, tmp_path):
    tokenizer_config = json.loads(Path(queries.get_tokenizer_path()).read_text()) | {
        "normalizer": {"type": "NFKD"}
    }
    (tmp_path / "other.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(documents(spark, []), str(tmp_path / "other.json"))


def test_sample_corpus_is_encoded_once_and_matches_reference(
    spark, corpus_dir, corpus, capsys
):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path())
    expected = []
    encodings = tokenizer.encode_batch(
        [row["text"] for row in corpus.values()], add_special_tokens=False
    )
    for doc_id, encoding in zip(corpus, encodings):
        packed = np.array(encoding.ids, "<u4")
        text = tokenizer.decode(encoding.ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(packed), hashlib.sha256(packed).hexdigest(), sha256(text))
        )
    result = queries.token_round_trip(spark, corpus_dir)
    result.explain()
    assert capsys.readouterr().out.count("token_ids(") == 1
    assert_rows(result, expected)
