"""Conform, normalize and deduplicate allergy records from all three feeds, and map them to standard allergens."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestrata.functions.text import (
    ColumnOrName,
    classify,
    matches,
    or_default,
    trim_to_null,
)
from carestrata.functions.times import (
    parse_digits_timestamp_ntz,
    parse_iso_timestamp_ntz,
)
from carestrata.operators.lookup import lookup_join
from carestrata.operators.ranking import keep_first_per_key
from carestrata.operators.shape import project, union_all
from carestrata.plans.identity import with_master_id
from carestrata.sources.parsed import ARRIVAL_COLUMN, CCDA, CSV, HL7, ReadSpec, Sources

READS = ReadSpec(segments=("AL1",), parts=("allergies",))

CONFORMED_COLUMNS = (
    "source_system",
    "mpi_id",
    "patient_source_id",
    "event_dt",
    "code",
    "display_raw",
    "group_raw",
    "category_raw",
    "severity_raw",
    "reaction_text",
)
KEY = ("mpi_id", "code", "event_dt", "source_system")

# Genus and species abbreviations from the allergen nomenclature (e.g. "Der p 1"), keyed by reporting group.
ALLERGEN_GROUPS = {
    "house dust mite": ("Der f", "Der p"),
    "peanut": ("Ara h",),
    "animal dander": ("Can f", "Fel d"),
    "tree nut": ("Jug r", "Che a"),
    "mold": ("Pen n",),
}
# Abbreviations keyed by standard name, used as a fallback for codes missing from the allergen map.
STANDARD_NAMES = {
    "House dust mite (organism)": ("Der f", "Der p"),
    "Peanut (substance)": ("Ara h",),
    "Animal dander (substance)": ("Can f",),
    "Tree nut (substance)": ("Jug r", "Che a"),
    "Mold (organism)": ("Pen n",),
}
DEFAULT_STANDARD_NAME = "Allergy to substance (finding)"

# Regex patterns for the lowercased category and severity text; the first match takes precedence.
CATEGORIES = {"medication": "medic|drug", "food": "food", "environment": "env"}
SEVERITIES = {"SEVERE": "^sev", "MODERATE": "^mod", "MILD": "^mild"}

_KEY_BUCKETS = 1024
_ALLERGEN_IDENTITY = (
    "standard_system",
    "standard_code",
    "standard_display",
    "category",
)


def strip_qualifiers(text: ColumnOrName) -> Column:
    """Remove terminology qualifiers such as '(substance)' and their surrounding whitespace.

    The lookbehind ensures each run of whitespace is tried only once, which keeps matching linear.
    """
    return F.regexp_replace(
        text, r"(?i)(?:(?<!\s)\s++)?\((?:substance|organism|finding)\)\s*", ""
    )


def _classify_by_allergen_code(
    code_column: str,
    species_by_label: Mapping[str, Sequence[str]],
    default: Column | str,
) -> Column:
    def build_pattern(species: Sequence[str]) -> str:
        return "(?i)(?:{}) \\d".format("|".join(species)).replace(" ", r"\s?")

    return classify(
        [
            (matches(code_column, build_pattern(species)), label)
            for label, species in species_by_label.items()
        ],
        default,
    )


def _classify_by_pattern(
    text: ColumnOrName, patterns: Mapping[str, str], default: Column | str
) -> Column:
    return classify(
        [
            (matches(text, pattern, whole=False), label)
            for label, pattern in patterns.items()
        ],
        default,
    )


def conform_allergies(
    sources: Sources,
    patient_map: DataFrame | None = None,
    csv_category_columns: Sequence[str] = ("allergy_type", "category"),
    csv_severity_column: str | None = None,
) -> DataFrame:
    """Return one row per allergy record with `CONFORMED_COLUMNS` and `arrival`, preserving duplicates.

    Patients without a master id get a fallback derived from the feed and source id. The CSV extract records severity
    per reaction rather than per allergy, so its severity is null unless `csv_severity_column` is set.
    """
    al1_columns = (
        "allergen_code",
        "allergen_text",
        "allergy_type_desc",
        "severity_desc",
        "reaction_first",
        "reaction_raw",
    )
    hl7_df = project(
        sources.segment("AL1", *al1_columns, "id_dt_ntz"),
        ARRIVAL_COLUMN,
        source_system=F.lit(HL7),
        source_patient_id="patient_id",
        local_id=or_default(F.concat(F.lit("MPI-HL7-"), "patient_id"), "MPI-UNKNOWN"),
        patient_source_id="patient_id",
        event_dt="id_dt_ntz",
        code=trim_to_null("allergen_code"),
        display_raw=F.coalesce(
            trim_to_null("allergen_text"), trim_to_null("allergen_code")
        ),
        category_raw=F.lower(trim_to_null("allergy_type_desc")),
        severity_raw=trim_to_null("severity_desc"),
        reaction_text=F.coalesce(
            trim_to_null("reaction_first"), trim_to_null("reaction_raw")
        ),
    )
    csv_df = project(
        sources.extract("allergies"),
        ARRIVAL_COLUMN,
        source_system=F.lit(CSV),
        source_patient_id="patient",
        local_id=F.concat(F.lit("MPI-CSV-"), "patient"),
        patient_source_id="patient",
        event_dt=F.coalesce(
            parse_iso_timestamp_ntz("start_raw"),
            parse_digits_timestamp_ntz("start_raw"),
        ),
        code=trim_to_null("code"),
        display_raw=trim_to_null("description"),
        category_raw=F.lower(F.coalesce(*map(trim_to_null, csv_category_columns))),
        **(
            {"severity_raw": trim_to_null(csv_severity_column)}
            if csv_severity_column
            else {}
        ),
    )
    ccda_df = project(
        sources.document_rows("allergies"),
        ARRIVAL_COLUMN,
        source_system=F.lit(CCDA),
        source_patient_id="patient_id",
        local_id=or_default(trim_to_null("patient_id"), "MPI-CCDA-UNKNOWN"),
        patient_source_id="document_id",
        event_dt=parse_digits_timestamp_ntz("start_raw"),
        code="substance_code",
        display_raw=trim_to_null("substance_desc"),
        group_raw=trim_to_null("substance_code_system"),
    )
    allergies_df = with_master_id(
        union_all(hl7_df, csv_df, ccda_df), patient_map, fallback="local_id"
    )
    return allergies_df.select(*CONFORMED_COLUMNS, ARRIVAL_COLUMN)


def normalize_allergies(conformed_df: DataFrame) -> DataFrame:
    """Normalize display name, group, category and severity. C-CDA documents provide no category or severity."""
    display_name = strip_qualifiers(F.lower("display_raw"))
    is_ccda = F.col("source_system") == CCDA

    def override_for_ccda(normalized: Column, ccda_value: Column | str) -> Column:
        return F.when(is_ccda, ccda_value).otherwise(normalized)

    return project(
        conformed_df,
        "mpi_id",
        "patient_source_id",
        "event_dt",
        "code",
        standard_display=override_for_ccda(display_name, F.col("display_raw")),
        display_group=override_for_ccda(
            _classify_by_allergen_code("display_raw", ALLERGEN_GROUPS, display_name),
            or_default("group_raw", "SUBSTANCE"),
        ),
        category=override_for_ccda(
            _classify_by_pattern(
                "category_raw", CATEGORIES, or_default("category_raw", "unknown")
            ),
            "UNKNOWN",
        ),
        severity=override_for_ccda(
            _classify_by_pattern(F.lower("severity_raw"), SEVERITIES, "UNKNOWN"),
            "UNKNOWN",
        ),
        reaction_text="reaction_text",
        source_system="source_system",
        arrival=ARRIVAL_COLUMN,
    )


def silver_allergy(normalized_df: DataFrame) -> DataFrame:
    """Deduplicate normalized rows on `KEY`, keeping the earliest arrival."""
    return keep_first_per_key(normalized_df, KEY, [ARRIVAL_COLUMN]).drop(ARRIVAL_COLUMN)


def silver_allergy_from_feeds(
    sources: Sources, patient_map: DataFrame | None = None
) -> DataFrame:
    return silver_allergy(normalize_allergies(conform_allergies(sources, patient_map)))


def _with_allergen_mapping(
    df: DataFrame, code_column: str, allergen_map: DataFrame
) -> DataFrame:
    """Join the manually maintained map on case-insensitive code, using one entry with a display name per code."""
    mapping_columns = ("normalized_display", "standard_system", "standard_code")
    lookup_df = project(
        allergen_map.filter("normalized_display IS NOT NULL"),
        *mapping_columns,
        lowered=F.lower("iuis_code_text"),
    )
    return lookup_join(
        df,
        keep_first_per_key(
            lookup_df, ["lowered"], list(map(F.asc_nulls_last, mapping_columns))
        ),
        {"lowered": F.lower(code_column)},
    )


def standardize_allergens(sources: Sources, allergen_map: DataFrame) -> DataFrame:
    """Look up each HL7 allergen code's standard name, falling back to pattern matching and then to a default."""
    fallback_name = _classify_by_allergen_code(
        "allergen_code", STANDARD_NAMES, DEFAULT_STANDARD_NAME
    )
    return project(
        _with_allergen_mapping(
            sources.segment("AL1", "allergen_code"), "allergen_code", allergen_map
        ),
        "filename",
        "file_row_number",
        "message_id",
        "patient_id",
        iuis_code_text="allergen_code",
        normalized_display=F.coalesce("normalized_display", fallback_name),
    )


def build_allergy_fact(silver_df: DataFrame, allergen_map: DataFrame) -> DataFrame:
    """Enrich each `silver_allergy` row with its standard allergen and that allergen's hash as `allergen_sk`."""
    mapped_df = _with_allergen_mapping(silver_df, "code", allergen_map).withColumns(
        {
            "standard_code": F.nvl2("normalized_display", "standard_code", "code"),
            "standard_display": F.coalesce("normalized_display", "standard_display"),
        }
    )
    # JSON encoding distinguishes null from '' and preserves field boundaries.
    surrogate_key = F.md5(F.to_json(F.array(*_ALLERGEN_IDENTITY))).alias("allergen_sk")
    return mapped_df.select(
        *KEY,
        "patient_source_id",
        surrogate_key,
        *_ALLERGEN_IDENTITY,
        "severity",
        "reaction_text",
    )


def build_allergen_dimension(fact_df: DataFrame) -> DataFrame:
    return (
        fact_df.select("allergen_sk", *_ALLERGEN_IDENTITY)
        .distinct()
        .withColumn("is_active", F.lit(True))
    )


def extend_allergen_dimension(
    existing_df: DataFrame | None, fact_df: DataFrame
) -> DataFrame:
    """Append new allergens from `fact_df` to `existing_df`, with integer surrogate keys above the current maximum.

    Keys combine a hash bucket and the rank within it to avoid a single-partition window, so they are not contiguous.
    """
    new_df = fact_df.select(*_ALLERGEN_IDENTITY).distinct()
    max_key = F.lit(0)
    if existing_df is not None:
        new_df = lookup_join(
            new_df, existing_df, _ALLERGEN_IDENTITY, "left_anti", nulls_match=True
        )
        max_key = F.coalesce(existing_df.select(F.max("allergen_sk")).scalar(), max_key)
    bucket = F.pmod(F.xxhash64(*_ALLERGEN_IDENTITY), F.lit(_KEY_BUCKETS))
    rank = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(*_ALLERGEN_IDENTITY))
        .cast("long")
        - 1
    )
    keyed_df = new_df.withColumns(
        {
            "allergen_sk": max_key + rank * _KEY_BUCKETS + bucket + 1,
            "is_active": F.lit(True),
        }
    )
    return keyed_df if existing_df is None else existing_df.unionByName(keyed_df)


def assign_surrogate_keys(dimension_df: DataFrame, fact_df: DataFrame) -> DataFrame:
    """Replace the hash keys from `build_allergy_fact` with the integer keys from `extend_allergen_dimension`."""
    return lookup_join(
        fact_df.drop("allergen_sk"), dimension_df, _ALLERGEN_IDENTITY, nulls_match=True
    ).select(*fact_df.columns)
