"""Fuzzy record linkage of patient IDs across feeds, tolerating misspelled names and missing fields.

Each rule generates one or more *match keys* per record, and records that share a key are treated as the same person.
Unlike a blocking key, a match key needs no pairwise verification. Linking each record to one other record with the
same key therefore gives the same clusters as an all-pairs comparison, in linear work and with no cap on group size.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestrata.functions.text import empty_to_null, or_default
from carestrata.operators.components import connected_components
from carestrata.operators.lookup import lookup_join
from carestrata.operators.ranking import keep_first_per_key
from carestrata.operators.shape import project
from carestrata.plans.identity import (
    SOURCE_KEY,
    extract_identity_records,
    clean_identifiers,
)
from carestrata.sources.parsed import CCDA, CSV, HL7, Sources
from carestrata.storage.scratch import stage


class MatchRule(NamedTuple):
    """Criteria for matching two records to the same person.

    Attributes:
        method: the name reported in `match_method`.
        confidence: the match score when the records agree on every field populated in both.
        equal: fields that must be present and equal.
        shared_id: whether the records must also have an identifier in common.
        similar: a name field that must be present and may differ by one typo. A typo in a short name lowers the score
            more. For first names, if one feed has the two spellings under different IDs, they are treated as twins
            (e.g. Maria and Marta) and the key is discarded; linking them requires a shared identifier.
        unambiguous: fields that may be null, but invalidate the key if any two records with that key disagree on one.
            This prevents merging twins, or parents and children with the same name.
    """

    method: str
    confidence: float
    equal: tuple[str, ...]
    shared_id: bool = False
    similar: str | None = None
    unambiguous: tuple[str, ...] = ()


MATCH_RULES = (
    MatchRule("SHARED_ID", 1.0, ("dob",), shared_id=True),
    MatchRule("SHARED_ID", 0.98, ("last_name",), shared_id=True),
    MatchRule("SHARED_ID", 0.96, ("first_name",), shared_id=True),
    MatchRule("NAME_DOB", 0.97, ("first_name", "last_name", "dob", "sex")),
    MatchRule("NAME_DOB", 0.95, ("both_names", "dob"), unambiguous=("sex",)),
    MatchRule(
        "SIMILAR_NAME_DOB",
        0.9,
        ("last_name", "dob"),
        similar="first_name",
        unambiguous=("sex",),
    ),
    MatchRule(
        "SIMILAR_NAME_DOB",
        0.9,
        ("first_name", "dob"),
        similar="last_name",
        unambiguous=("sex",),
    ),
    MatchRule(
        "NAME_ADDRESS",
        0.85,
        ("first_name", "last_name", "street", "postal_code"),
        unambiguous=("dob", "sex"),
    ),
    MatchRule(
        "PART_NAME_DOB_ADDRESS",
        0.85,
        ("first_name", "dob", "street", "postal_code"),
        unambiguous=("sex",),
    ),
    MatchRule(
        "PART_NAME_DOB_ADDRESS",
        0.8,
        ("last_name", "dob", "street", "postal_code"),
        unambiguous=("first_name", "sex"),
    ),
)
UNMATCHED = "UNMATCHED"
CONFLICTING = "CONFLICTING_RECORDS"

# Fields allowed in `MatchRule.unambiguous`.
GUARD_FIELDS = ("first_name", "dob", "sex")

# Weight of each field in the similarity score of two matched records.
FIELD_WEIGHTS = {
    "first_name": 3,
    "last_name": 3,
    "dob": 4,
    "sex": 1,
    "street": 1,
    "postal_code": 1,
}
FREE_TEXT_FIELDS = ("first_name", "last_name", "street")


def _build_accent_map() -> dict[str, str]:
    """Map accented uppercase Latin letters to their base letters."""
    decomposed = {
        letter: unicodedata.normalize("NFD", letter)[0]
        for letter in map(chr, range(0xC0, 0x180))
    }
    ascii_map = {
        letter: base for letter, base in decomposed.items() if "A" <= base <= "Z"
    }
    return ascii_map | {"Ø": "O", "Ł": "L", "Đ": "D"}


def _normalize_text(column: str) -> Column:
    """Uppercase text and strip accents, spaces and punctuation. Empty or placeholder results become null."""
    accents = _build_accent_map()
    unaccented = F.translate(
        F.upper(column), "".join(accents), "".join(accents.values())
    )
    return F.nullif(
        empty_to_null(F.regexp_replace(unaccented, r"[^\p{L}\p{N}]+", "")),
        F.lit("UNKNOWN"),
    )


def _typo_pattern_hashes(name: str) -> Column:
    """Hash a name's single-edit patterns: wildcard substitution, wildcard insertion and adjacent transposition.

    Each pattern encodes the edit position, so two names of any length share a pattern if and only if they are equal
    or differ by one substitution, insertion, deletion or adjacent transposition.
    """

    def hash_patterns_at(position: Column) -> Column:
        letters = F.substring(name, position, 1), F.substring(name, position + 1, 1)
        sorted_pair = F.concat(F.lit("~"), F.least(*letters), F.greatest(*letters))
        edits = (F.lit("?"), 1), (F.lit("?"), 0), (sorted_pair, 2)
        return F.array(
            *(
                F.xxhash64(F.overlay(name, replacement, position, length))
                for replacement, length in edits
            )
        )

    return F.array_distinct(
        F.flatten(
            F.transform(F.sequence(F.lit(1), F.length(name) + 1), hash_patterns_at)
        )
    )


def _build_record_variants(sources: Sources) -> DataFrame:
    """Return every distinct normalized record per source ID (`node`), so one clean record is enough to match."""
    normalized = project(
        extract_identity_records(sources),
        node=F.concat_ws("|", *SOURCE_KEY),
        identifiers=clean_identifiers("identifiers"),
        **{name: _normalize_text(name) for name in (*FREE_TEXT_FIELDS, "postal_code")},
        dob=F.col("dob").cast("string"),
        sex=empty_to_null(
            F.regexp_extract(F.upper(F.trim("sex")), r"\A([MF])(?:ALE|EMALE)?\z", 1)
        ),
    )
    return normalized.groupBy(*normalized.columns).agg(F.count("*").alias("records"))


def _all_present(*fields: str) -> Column:
    return F.isnotnull(F.concat(*fields))


def _digest(*parts: Column | str) -> Column:
    return F.unhex(F.md5(F.concat_ws("|", *parts)))


def _build_match_keys(variants: DataFrame, rules: Sequence[MatchRule]) -> DataFrame:
    """Return one row per variant and 128-bit match `key`, with the index of the `rule` that generated it.

    Each row also has hashes of the rule's `unambiguous` fields and, for fuzzy name rules, the `name` to compare
    later. If that is a first name, `given_name` holds its hash.
    """
    name_fields = ("first_name", "last_name")
    sorted_names = F.when(
        _all_present(*name_fields),
        F.concat_ws("|", F.least(*name_fields), F.greatest(*name_fields)),
    )

    def build_key_struct(index: int, rule: MatchRule) -> Column:
        has_required_fields = _all_present(
            *rule.equal, *([rule.similar] if rule.similar else [])
        )
        guard_hashes = {
            name: F.when(F.isnotnull(name), F.xxhash64(name))
            for name in rule.unambiguous
        }
        return F.struct(
            F.lit(index).alias("rule"),
            F.when(has_required_fields, F.concat_ws("|", *rule.equal)).alias("equal"),
            (F.col("identifiers") if rule.shared_id else F.array(F.lit(""))).alias(
                "identifiers"
            ),
            (F.col(rule.similar) if rule.similar else F.lit(None)).alias("name"),
            F.when(F.lit(rule.similar == "first_name"), F.xxhash64("first_name")).alias(
                "given_name"
            ),
            *(guard_hashes.get(name, F.lit(None)).alias(name) for name in GUARD_FIELDS),
        )

    key_fields = F.inline(
        F.array(*(build_key_struct(index, rule) for index, rule in enumerate(rules)))
    )
    return (
        variants.withColumn("both_names", sorted_names)
        .select("node", key_fields)
        .filter("equal IS NOT NULL")
        .withColumn("identifier", F.explode("identifiers"))
        .select(
            "node",
            "rule",
            "name",
            "given_name",
            *GUARD_FIELDS,
            _digest("rule", "equal", "identifier").alias("key"),
        )
    )


def _has_multiple_values(column: Column | str) -> Column:
    return or_default(F.min(column) != F.max(column), False)


def _find_shared_keys(match_keys: DataFrame) -> DataFrame:
    """Keep rows whose key is shared by multiple nodes, expanding fuzzy name keys into one key per typo pattern.

    Patterns multiply the row count, so they are generated only where names differ and the rule's other fields match.
    """
    shared_keys = (
        match_keys.groupBy("key")
        .agg(
            _has_multiple_values(F.xxhash64("node")).alias("is_shared"),
            _has_multiple_values(F.xxhash64("name")).alias("names_differ"),
        )
        .filter("is_shared")
    )
    patterns = F.when(F.col("names_differ"), _typo_pattern_hashes("name")).otherwise(
        F.array(F.lit(0))
    )
    exploded = lookup_join(match_keys, shared_keys, ["key"], "inner").withColumn(
        "pattern", F.explode(patterns)
    )
    return exploded.select(
        "node",
        "rule",
        *GUARD_FIELDS,
        "given_name",
        _digest(F.hex("key"), "pattern").alias("key"),
    )


def _weighted_similarity() -> Column:
    """Compute the weighted similarity (0 to 1) of the `own` and `other` structs over fields populated in both."""
    scores, weights = [], []
    for name, weight in FIELD_WEIGHTS.items():
        left = F.col(f"own.{name}")
        right = F.col(f"other.{name}")
        if name in FREE_TEXT_FIELDS:
            similarity = 1 - F.levenshtein(left, right) / F.greatest(
                F.length(left), F.length(right)
            )
        else:
            similarity = (left == right).cast("double")
        scores.append(or_default(similarity * weight, 0.0))
        weights.append(F.when(F.isnotnull(similarity), weight).otherwise(0))
    return F.try_divide(sum(scores), sum(weights))


def _build_match_links(match_keys: DataFrame) -> DataFrame:
    """Link each node to one other node per valid shared key, keeping the highest-confidence rule for each pair."""

    def has_twins(feed: str) -> Column:
        in_feed = F.col("node").startswith(f"{feed}|")
        return _has_multiple_values(
            F.when(in_feed, F.col("given_name"))
        ) & _has_multiple_values(F.when(in_feed, F.xxhash64("node")))

    is_ambiguous = F.greatest(
        *map(_has_multiple_values, GUARD_FIELDS), *map(has_twins, (CSV, HL7, CCDA))
    )
    valid_keys = (
        match_keys.groupBy("key")
        .agg(
            F.min("node").alias("first"),
            F.max("node").alias("last"),
            is_ambiguous.alias("ambiguous"),
        )
        .filter("first != last AND NOT ambiguous")
    )
    return (
        lookup_join(match_keys, valid_keys, ["key"], "inner")
        .groupBy("node", F.expr("IF(node = first, last, first) AS partner"))
        .agg(F.min("rule").alias("rule"))
    )


def _score_links(
    links: DataFrame, source_ids: DataFrame, rules: Sequence[MatchRule]
) -> DataFrame:
    for join_key, alias in (("node", "own"), ("partner", "other")):
        links = lookup_join(
            links,
            source_ids.withColumnRenamed("description", alias),
            {"node": join_key},
            "inner",
        )
    confidence = F.get(F.lit([rule.confidence for rule in rules]), "rule") * or_default(
        _weighted_similarity(), 1.0
    )
    method = F.get(F.lit([rule.method for rule in rules]), "rule")
    return project(
        links,
        "node",
        "partner",
        match_method=method,
        confidence_score=F.round(confidence, 4),
    )


def _summarize_source_ids(variants: DataFrame) -> DataFrame:
    """Return one row per node, with its most frequent demographics (`description`) and a `conflicting` flag.

    An ID whose records differ in both birth date and first name is shared by multiple people, such as a sender's
    fallback ID. Matching on it would merge them all.
    """
    demographics = F.struct(*FIELD_WEIGHTS)
    return variants.groupBy("node").agg(
        F.max_by(demographics, F.struct("records", demographics)).alias("description"),
        (_has_multiple_values("dob") & _has_multiple_values("first_name")).alias(
            "conflicting"
        ),
    )


def patient_matches(
    sources: Sources, rules: Sequence[MatchRule] = MATCH_RULES
) -> DataFrame:
    """Build a patient map with one row per source ID, including the best match linking that ID to its cluster.

    `confidence_score` is the rule's confidence multiplied by the similarity of the two IDs' most frequent demographics.
    An unmatched ID gets its own master ID, a null score, and the method 'UNMATCHED' or 'CONFLICTING_RECORDS'.
    """
    rules = sorted(rules, key=lambda rule: -rule.confidence)
    variants = stage(_build_record_variants(sources))
    source_ids = stage(_summarize_source_ids(variants))
    valid_variants = lookup_join(
        variants, source_ids.filter("conflicting"), ["node"], "left_anti"
    )
    links = stage(
        _build_match_links(
            stage(_find_shared_keys(_build_match_keys(valid_variants, rules)))
        )
    )

    best_matches = _score_links(
        keep_first_per_key(links, ["node"], ["rule", "partner"]),
        source_ids.drop("conflicting"),
        rules,
    )
    clusters = connected_components(links, "node", "partner")

    def split_source_key(node_column: str) -> list[Column]:
        return [F.get(F.split(node_column, r"\|", 2), index) for index in (0, 1)]

    return project(
        source_ids.join(best_matches, "node", "left").join(clusters, "node", "left"),
        **dict(zip(SOURCE_KEY, split_source_key("node"))),
        mpi_id=F.md5(F.coalesce("component", "node")),
        cluster_size=or_default("component_size", 1),
        **dict(
            zip(
                ("matched_source_system", "matched_patient_id"),
                split_source_key("partner"),
            )
        ),
        match_method=F.coalesce(
            "match_method",
            F.when(F.col("conflicting"), CONFLICTING).otherwise(UNMATCHED),
        ),
        confidence_score="confidence_score",
    )
