"""Substring join implemented with equi-joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestrata.functions.arrays import let
from carestrata.operators.lookup import lookup_join
from carestrata.operators.shape import project

# Term prefixes only identify candidate match positions. They are never the join key between texts and terms.
PREFIX_BYTES = 3


def join_on_substring(
    df: DataFrame,
    text_col: str,
    terms: DataFrame,
    term_col: str,
    texts: DataFrame | None = None,
) -> DataFrame:
    """Join each row to every distinct, non-empty `term_col` value that is an exact substring of its `text_col`.

    Distinct texts and terms are matched before joining back to `df`, and neither set needs to be small. Both inputs
    are read more than once. If `df` is expensive to compute, pass a materialized table of all its texts as `texts`.
    """
    matches = find_contained_terms(
        df if texts is None else texts, text_col, terms, term_col
    )
    return lookup_join(df, matches, {"_text_digest": F.md5(text_col)}, "inner").filter(
        F.contains(text_col, term_col)
    )


def find_contained_terms(
    df: DataFrame, text_col: str, terms: DataFrame, term_col: str
) -> DataFrame:
    """Return the digest of each distinct text paired with each distinct term it contains.

    For each position in a text, look up the lengths of the terms whose prefix matches there. Substrings of those
    lengths are joined to the terms on a 128-bit digest of the full value. The cost for terms sharing a long prefix
    therefore depends only on their distinct lengths, and a text is joined only to terms it contains.
    """
    terms = terms.select(term_col).filter(F.col(term_col) != "").distinct()
    term_bytes = F.col(term_col).cast("binary")
    prefix = F.substring(term_bytes, 1, PREFIX_BYTES).alias("_opening")
    lengths = terms.groupBy(prefix).agg(
        F.collect_set(F.length(term_bytes)).alias("_lengths")
    )

    # Key each position by the text's digest instead of the full text, so data volume stays linear in text length.
    texts = df.select(text_col).filter(F.col(text_col) != "").distinct()
    texts = project(
        texts, _text_digest=F.md5(text_col), _bytes=F.col(text_col).cast("binary")
    )
    positions = texts.select(F.inline(let(F.col("_bytes"), _positions_with_prefixes)))
    prefix_hits = lookup_join(
        positions.withColumn("_opening", F.explode("_openings")),
        lengths,
        ["_opening"],
        "inner",
    )
    candidates = prefix_hits.groupBy("_text_digest").agg(
        F.collect_list(F.struct("_start", "_lengths")).alias("_places")
    )
    substring_digest = F.explode(let(F.col("_bytes"), _substring_digests))
    substrings = project(
        texts.join(candidates, "_text_digest"), "_text_digest", _piece=substring_digest
    )
    return lookup_join(
        substrings, terms.withColumn("_piece", F.md5(term_col)), ["_piece"], "inner"
    ).drop("_piece")


def _positions_with_prefixes(content: Column) -> Column:
    """Return each byte position (`_start`) in `content` with its candidate term prefixes (`_openings`)."""

    def build_position_struct(start: Column) -> Column:
        prefixes = F.array(
            *(F.substring(content, start, size + 1) for size in range(PREFIX_BYTES))
        )
        return F.struct(
            "_text_digest",
            start.alias("_start"),
            F.array_distinct(prefixes).alias("_openings"),
        )

    return F.transform(F.sequence(F.lit(1), F.length(content)), build_position_struct)


def _substring_digests(content: Column) -> Column:
    def hash_substrings(position: Column) -> Column:
        return F.transform(
            position["_lengths"],
            lambda length: F.md5(F.substring(content, position["_start"], length)),
        )

    return F.array_distinct(F.flatten(F.transform("_places", hash_substrings)))
