"""Small test corpora. All texts, URLs and pages in these tests are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import hashlib
import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# Output and intermediate column names used by the operators, added to inputs to test for name collisions.
COLLIDING_COLUMNS = "doc Doc_ row value size score lines dropped hits prediction shard offset kept token_ids segment".split()

# Null, empty and blank texts, null ids, an id with two texts, and a duplicate row.
EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\r\x0b\x0c"),
    (9004, "ÉCOLE İstanbul ΟΔΟΣ 記😀 a\u00a0b\x00c e\u0301"),
    (None, "a text without any id"),
    (None, "another that has no id"),
    (9005, "one id with this text"),
    (9005, "and with that other one"),
    (-9006, "the very same row twice"),
    (-9006, "the very same row twice"),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a (doc_id, text) DataFrame and add each of `COLLIDING_COLUMNS` with its own name as the value."""
    docs = make_df(spark, "doc_id long, text string", rows).repartition(
        partitions, "doc_id"
    )
    return docs.withColumns({name: F.lit(name) for name in COLLIDING_COLUMNS})


def assert_extra_columns_preserved(
    result: DataFrame, *overwritten_columns: str
) -> None:
    names = [name for name in COLLIDING_COLUMNS if name not in overwritten_columns]
    assert result.select(*names).distinct().collect() == [tuple(names)]


def words(seed: int, count: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def generate_text(seed: int, count: int, vocabulary: int = 5000) -> str:
    return " ".join(words(seed, count, vocabulary))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, tokens = random.Random(seed), text.split()
    for position in rng.sample(range(len(tokens)), n_edits):
        tokens[position] = f"x{rng.random()}"
    return " ".join(tokens)


def lowered(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
