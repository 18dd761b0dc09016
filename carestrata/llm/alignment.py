"""Cross-tokenizer alignment: find the tokens from two vocabularies that cover the same bytes across a corpus.

This is the first step in distilling between models or transferring embeddings to a new vocabulary. Each text is
prefixed with a space and encoded by both tokenizers; special token strings are treated as plain text. Shared token
boundaries split the text into *groups*, and each pair of tokens with overlapping byte ranges is a *link*.

Links outnumber words, so they are never materialized as rows. Each block of documents gets an inverted index with one
compressed bitmap per id pair (see `bitmaps`). Population counts give the corpus statistics, and the same postings map
those back to the documents, so texts are encoded only once. Even a pair found in every document has one row per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carestrata.functions.text import as_column
from carestrata.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    chunk_by_weight,
    offsets_to_parent_indices,
)
from carestrata.llm.bitmaps import (
    BLOCK_ROWS,
    POSTINGS_SCHEMA,
    to_postings,
    build_bitmaps,
    union_bitmaps,
    weighted_sums,
)
from carestrata.llm.documents import sanitized_text
from carestrata.llm.staging import stage
from carestrata.llm.token_pairs import (
    ID_BITS,
    TokenAligner,
    Vocabularies,
    split_into_segments,
)
from carestrata.operators.lookup import lookup_join
from carestrata.operators.shape import project

# Bytes of text per block. Links are expanded one eighth of a block at a time, and the resulting bitmaps are merged.
BLOCK_BYTES = 16 << 20

_COUNT_COLUMNS = ("n_a", "n_b", "n_groups")
_SCORE_COLUMNS = ("n_links", "n_best", "count_sum")


@dataclass(frozen=True)
class AlignmentIndex:
    """Materialized token alignment index for a corpus.

    Attributes:
        documents: one row per input row: `row` number, `doc_id`, token counts `n_a` and `n_b`, `n_groups` and `groups`.
        postings: the `POSTINGS_SCHEMA` columns per `block` (identified by its first row number) and id pair (`term`).
        pairs: one row per `term`, with `a_id`, `b_id`, the corpus-wide `n_documents` and `n_links`, and `is_best`,
            which flags the pair with the highest document frequency for its A id, including ties.
    """

    documents: DataFrame
    postings: DataFrame
    pairs: DataFrame

    def scores(self) -> DataFrame:
        """Return `documents` with `n_links`, `n_best` (best-pair links) and `count_sum` (summed document frequencies).

        A text with rare links would be poorly represented by a token-to-token mapping.
        """
        pair_stats = self.pairs.select("term", "n_documents", "is_best")
        block_stats = lookup_join(
            project(self.postings, "block", "term"), pair_stats, ["term"], "inner"
        )
        bit_planes = project(self.postings, "block", "term", "addresses", "words")
        schema = ", ".join(f"{name} long" for name in ("row", *_SCORE_COLUMNS))
        sums = (
            bit_planes.groupBy("block")
            .cogroup(block_stats.groupBy("block"))
            .applyInArrow(_score_block, schema)
        )
        scored = self.documents.join(sums, "row", "left").fillna(
            0, list(_SCORE_COLUMNS)
        )
        return scored.select("doc_id", *_COUNT_COLUMNS, *_SCORE_COLUMNS, "groups")

    def documents_with(self, a_id: int, b_id: int) -> DataFrame:
        """Return `doc_id` and the pair's `n_links` for each document in which `a_id` and `b_id` are linked."""
        postings = self.postings.where(F.col("term") == (a_id << ID_BITS | b_id))
        matching_rows = postings.mapInArrow(
            _decode_posting_rows, "row long, n_links long"
        )
        return self.documents.join(matching_rows, "row").select("doc_id", "n_links")


def index_alignments(
    docs: DataFrame,
    a_file: str,
    b_file: str,
    groups: Column | str = "groups",
    block_bytes: int = BLOCK_BYTES,
) -> AlignmentIndex:
    """Align every text using a byte-level `tokenizer.json` (A) and a SentencePiece model (B), and count the pairs.

    A text that is null or empty, or that either tokenizer cannot encode losslessly, has no tokens: its counts are zero
    and its groups are empty. Texts are never truncated. Every row counts as a document, including duplicate rows and
    rows with null or duplicate ids. Other columns are ignored, and empty input produces empty tables.

    Args:
        groups: the expression to store for the `groups` column. That column serializes the ids as `a1,a2|b1;a3|b2,b3`
            (see `parse_groups`) and is about four times the size of the text.
        block_bytes: controls the processing block size only.
    """
    vocabularies = docs.sparkSession.sparkContext.broadcast(
        Vocabularies.read(a_file, b_file)
    )
    counts_ddl = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    schema = StructType.fromDDL(
        f"row long, {counts_ddl}, groups string, block long, {POSTINGS_SCHEMA}"
    )
    fields = to_arrow_schema(schema.add("doc_id", docs.schema["doc_id"].dataType))

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = None
        first_row = TaskContext.get().partitionId() << 36
        for block in _split_into_blocks(batches, block_bytes):
            aligner = aligner or TokenAligner(vocabularies.value)
            for columns in _invert_block(
                block, first_row, aligner, block_bytes // 8 + 1
            ):
                length = len(next(iter(columns.values())))
                yield pa.record_batch(
                    {field.name: pa.nulls(length, field.type) for field in fields}
                    | columns,
                    fields,
                )
            first_row += len(block)

    inverted = docs.select("doc_id", sanitized_text().alias("text")).mapInArrow(
        index_partition, schema
    )
    staged = stage(inverted.withColumn("groups", as_column(groups)))
    postings = staged.where("block IS NOT NULL").select(
        "block", *StructType.fromDDL(POSTINGS_SCHEMA).names
    )
    documents = staged.where("row IS NOT NULL").select(
        "row", "doc_id", *_COUNT_COLUMNS, "groups"
    )
    return AlignmentIndex(
        documents, postings, stage(_compute_pair_statistics(postings))
    )


def parse_groups(groups: Column | str) -> Column:
    """Parse a serialized `groups` string into an array of structs with `a_ids` and `b_ids`."""

    def parse_group(group: Column) -> Column:
        a_ids, b_ids = (
            F.split(F.substring_index(group, "|", side), ",").cast("array<int>")
            for side in (1, -1)
        )
        return F.struct(a_ids.alias("a_ids"), b_ids.alias("b_ids"))

    return F.transform(F.array_remove(F.split(groups, ";"), ""), parse_group)


def _compute_pair_statistics(postings: DataFrame) -> DataFrame:
    """Aggregate corpus-wide counts for each pair and flag the best pairs for each A id.

    Blocks are disjoint, so their population counts can be summed. The size of vocabulary B bounds each window partition.
    """
    sums = F.sum("n_documents").alias("n_documents"), F.sum("n_occurrences").alias(
        "n_links"
    )
    ids = {
        "a_id": F.shiftright("term", ID_BITS).cast("int"),
        "b_id": (F.col("term") % (1 << ID_BITS)).cast("int"),
    }
    pairs = postings.groupBy("term").agg(*sums).withColumns(ids)
    is_best = F.col("n_documents") == F.max("n_documents").over(
        Window.partitionBy("a_id")
    )
    return project(pairs, "term", *ids, "n_documents", "n_links", is_best=is_best)


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch a task's rows into blocks by text size. A minimum row weight caps each block at `BLOCK_ROWS` rows."""
    remainder: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*remainder, batch])
        weights = np.maximum(
            pc.binary_length(rows["text"]).to_numpy(), block_bytes // BLOCK_ROWS + 1
        )
        blocks = [rows[chunk] for chunk in chunk_by_weight(weights, block_bytes)]
        yield from blocks[:-1]
        remainder = blocks[-1:]
    yield from remainder


def _invert_block(
    block: pa.RecordBatch, first_row: int, aligner: TokenAligner, chunk_bytes: int
) -> Iterator[dict]:
    """Yield the block's document columns one chunk at a time, followed by its postings columns."""
    segments, all_codes, all_offsets = split_into_segments(block["text"])
    aligned = aligner.align(segments)
    chunk_bitmaps = []
    is_lossy = ~aligned["is_spelt"].to_numpy(zero_copy_only=False)
    for chunk in chunk_by_weight(
        pc.binary_length(block["text"]).to_numpy(), chunk_bytes
    ):
        rows, offsets = (
            np.arange(chunk.start, chunk.stop),
            all_offsets[chunk.start : chunk.stop + 1],
        )
        codes, offsets = all_codes[offsets[0] : offsets[-1]], offsets - offsets[0]
        has_tokens = _sum_by_offsets(is_lossy[codes], offsets) == 0
        lengths = np.diff(offsets)
        valid, offsets = aligned.take(
            codes[np.repeat(has_tokens, lengths)]
        ), lengths_to_offsets(lengths * has_tokens)
        link_offsets = valid["links"].offsets.to_numpy()[offsets]
        chunk_bitmaps.append(
            build_bitmaps(
                valid["links"].values.to_numpy(),
                rows[offsets_to_parent_indices(link_offsets)],
            )
        )
        yield {
            "row": first_row + rows,
            "doc_id": block["doc_id"][chunk],
            **{
                name: _sum_by_offsets(valid[name].to_numpy(), offsets)
                for name in _COUNT_COLUMNS
            },
            "groups": pc.binary_join(to_list_array(valid["groups"], offsets), ";"),
        }
    postings = to_postings(union_bitmaps(chunk_bitmaps))
    yield postings | {"block": np.full(len(postings["term"]), first_row)}


def _sum_by_offsets(values: np.ndarray | pa.Array, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(np.asarray(values))[offsets])


def _score_block(postings: pa.Table, answers: pa.Table) -> pa.Table:
    answers = answers.sort_by("term")
    weights = [
        np.ones(len(answers), np.int64),
        answers["is_best"].to_numpy(),
        answers["n_documents"].to_numpy(),
    ]
    sums = weighted_sums(postings.sort_by("term"), weights)
    rows = np.flatnonzero(sums[0])
    return pa.table(
        {
            "row": postings["block"][0].as_py() + rows,
            **dict(zip(_SCORE_COLUMNS, sums[:, rows])),
        }
    )


def _decode_posting_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, first_row in enumerate(batch["block"].to_pylist()):
            (n_links,) = weighted_sums(batch.slice(i, 1), [np.ones(1, np.int64)])
            yield pa.record_batch(
                {
                    "row": first_row + np.flatnonzero(n_links),
                    "n_links": n_links[n_links > 0],
                }
            )
