"""Near-duplicate detection with SimHash (Charikar, STOC 2002): similar texts have fingerprints that differ in few bits.

Text is split into words on ASCII whitespace, with A-Z lowercased. Each shingle of `width` words, including repeats, is
joined with spaces and hashed with XXH64; a shorter text forms a single shingle. A fingerprint bit is set if it is set
in more than half of the hashes, so ties resolve to zero. Texts are read once and never shuffled: all later steps work
on eight bytes per document (see `pivot_tables`).
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestrata.llm.documents import (
    drop_documents_and_deduplicate,
    document_key,
    sanitized_text,
)
from carestrata.llm.pivot_tables import PAGE_SIZE, find_hamming_components
from carestrata.llm.staging import stage, stage_result
from carestrata.operators.lookup import lookup_join, salted_lookup_join
from carestrata.operators.shape import project

SHINGLE_WORDS = 5
MAX_DISTANCE = 4
# Matches the seed of Spark's built-in `xxhash64`.
SEED = 42

_SHINGLES_PER_BATCH = (1 << 16) - 1


def fingerprint(text: Column, width: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of a non-null text as a signed long. A text with no words hashes to zero."""
    if width < 1:
        raise ValueError("A shingle has at least one word.")

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(value.as_py(), width)
                for value in texts.cast(pa.large_binary())
            ],
            pa.int64(),
        )

    return compute_fingerprints(text)


def as_hex(column: Column | str) -> Column:
    return F.format_string("%016x", column)


def find_simhash_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return `doc`, `doc_id`, `fingerprint`, `component_id`, `component_size` and `kept` for each row of `docs`.

    Documents are connected if the Hamming distance between their fingerprints is at most `max_distance`.
    `component_id` is the minimum id in the connected component, and that document is marked `kept`; null ids sort
    last, and `doc` breaks ties. Null, empty and blank texts have fingerprint zero and are matched like any other.
    Duplicate rows get identical results, and each counts towards the component size. Texts are never truncated, other
    columns are ignored, and empty input returns no rows. `page_size` only controls the size of each unit of work.
    """
    hashed_docs = stage(
        project(
            docs, doc=document_key(), fingerprint=fingerprint(sanitized_text(), width)
        )
    )
    sort_key = F.struct(F.isnull("doc.doc_id").alias("unnamed"), "doc")
    groups = stage(
        hashed_docs.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("rows")
        )
    )
    labelled = lookup_join(
        groups,
        find_hamming_components(groups, max_distance, page_size),
        {"node": "fingerprint"},
    )
    labelled = stage(labelled.withColumn("label", F.coalesce("label", "fingerprint")))
    components = labelled.groupBy("label").agg(
        F.min("first")["doc"].alias("leader"), F.sum("rows").alias("size")
    )
    component_lookup = salted_lookup_join(
        labelled.select("fingerprint", "label"),
        components,
        ["label"],
        "inner",
        ["fingerprint"],
    )
    return project(
        salted_lookup_join(
            hashed_docs, component_lookup, ["fingerprint"], "inner", spread_by=["doc"]
        ),
        "doc",
        doc_id="doc.doc_id",
        fingerprint="fingerprint",
        component_id="leader.doc_id",
        component_size="size",
        kept=F.col("doc") == F.col("leader"),
    )


def drop_simhash_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Deduplicate `docs` to the one row per component chosen by `find_simhash_duplicates`, preserving all columns."""

    def find_docs_to_drop() -> DataFrame:
        return find_simhash_duplicates(docs, width, max_distance).filter("NOT kept")

    return drop_documents_and_deduplicate(
        docs, stage_result(docs.sparkSession, find_docs_to_drop)
    )


def _compute_fingerprint(text: bytes, width: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(islice(words, start, None) for start in range(min(width, len(words))))),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while digests := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )
