"""Parse C-CDA XML deliveries into validated documents and domain tables.

`parse_documents` parses each delivery once into a single row, with one column per requested part. The tables
are projections of that row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestrata.functions.arrays import let
from carestrata.functions.reuse import built_once
from carestrata.functions.text import classify, first_non_empty, or_default, or_empty
from carestrata.functions.times import cda_wall_clock, parse_prefix_timestamp_ntz
from carestrata.operators.ranking import keep_first_per_key
from carestrata.operators.shape import project, repartition_small_scan
from carestrata.sources import ccda_narrative, ccda_paths, xml_paths
from carestrata.sources.ccda_paths import DOMAINS
from carestrata.sources.xml_paths import ArrayOf, Record

PARSED = "parsed"
REJECTED = "rejected"
FAILED = "failed"

DEMOGRAPHICS = "demographics"
SECTIONS = "sections"
NARRATIVES = "narratives"
OBSERVATION_DOMAINS = ("results", "vitals", "functional_status")

_PART_SHAPES = {
    DEMOGRAPHICS: ccda_paths.PATIENT,
    SECTIONS: ArrayOf(
        ccda_paths.SECTIONS,
        item=Record(
            title=ccda_paths.SECTION_TITLE,
            section_code=ccda_paths.SECTION_CODE,
            section_code_system=ccda_paths.SECTION_CODE_SYSTEM,
        ),
    ),
    NARRATIVES: ArrayOf(ccda_paths.SECTIONS, item=ccda_paths.NARRATIVE_TABLE),
}

# The allergy table uses substance_* column names and has reaction columns that are not populated from documents.
_SUBSTANCE_COLUMNS = {
    "description": "substance_desc",
    "code_system": "substance_code_system",
    "code": "substance_code",
}
_REACTION_COLUMNS = (
    "reaction_desc",
    "reaction_code_system",
    "reaction_code",
    "severity",
)


def deliveries(files_df: DataFrame) -> DataFrame:
    return files_df.filter(F.col("file_name").endswith(".xml"))


def parse_latest_documents(files_df: DataFrame, parts: Iterable[str]) -> DataFrame:
    """Return the latest parsed delivery per file name. Deduplicating after parsing avoids shuffling raw XML."""
    return get_latest_deliveries(parse_documents(files_df, parts))


def get_latest_deliveries(deliveries_df: DataFrame) -> DataFrame:
    return keep_first_per_key(deliveries_df, ["file_name"], [F.desc("load_ts")])


def parse_documents(files_df: DataFrame, parts: Iterable[str]) -> DataFrame:
    """Parse each delivery into one row with its `status`, `reason`, IDs and a column for each of `parts`.

    A part is `DEMOGRAPHICS`, `SECTIONS`, `NARRATIVES` or a domain name. A domain column holds an array of the
    document's rows for that domain. IDs and parts are null unless the status is 'parsed'.
    """
    parts = list(dict.fromkeys(parts))
    domains = [name for name in parts if name in DOMAINS]
    part_shapes = {name: _PART_SHAPES[name] for name in parts if name not in DOMAINS}
    if domains:
        part_shapes["domains"] = ccda_paths.route_domain_sections(domains)
    document_shape = Record(
        own_id=ccda_paths.DOCUMENT_ID, patient_ids=ccda_paths.PATIENT_IDS, **part_shapes
    )
    needs_narrative = NARRATIVES in parts or any(
        DOMAINS[name].description_headers for name in domains
    )

    xml_df = repartition_small_scan(deliveries(files_df)).withColumn(
        "doc_md5", F.md5("doc")
    )
    parsed_df = xml_paths.project_xml(
        xml_df,
        "doc",
        document_shape,
        ccda_paths.NARRATIVE_ELEMENTS if needs_narrative else {},
    )
    return parsed_df.select(
        "file_name",
        "load_ts",
        *_status_and_id_columns(),
        *map(_build_part_column, ["patient_ids", *parts]),
    )


def _is_clinical_document() -> Column:
    return F.col("doc.root").endswith("ClinicalDocument")


@built_once
def _status_and_id_columns() -> list[Column]:
    outcome = F.col("doc.outcome")
    reasons = [
        (outcome == xml_paths.EMPTY, "empty input"),
        (outcome == xml_paths.MALFORMED, "XML parse failed"),
        (_is_clinical_document(), "OK"),
        (outcome == xml_paths.READ, "Root element is not ClinicalDocument."),
    ]
    document_id = first_non_empty(
        "doc.content.own_id.extension", "doc.content.own_id.root", "doc_md5"
    )
    return [
        classify(
            [(_is_clinical_document(), PARSED), (outcome == xml_paths.FAILED, FAILED)],
            REJECTED,
        ).alias("status"),
        classify(reasons, F.col("doc.error")).alias("reason"),
        F.when(
            _is_clinical_document(), _patient_id(F.col("doc.content.patient_ids"))
        ).alias("patient_id"),
        F.when(_is_clinical_document(), document_id).alias("document_id"),
    ]


@built_once
def _build_part_column(name: str) -> Column:
    return F.when(
        _is_clinical_document(),
        (
            _extract_domain_entries(name)
            if name in DOMAINS
            else F.col(f"doc.content.{name}")
        ),
    ).alias(name)


def _patient_id(ids: Column) -> Column:
    """Select the patient ID, preferring the first extension with an assigning authority.

    Fall back to the first non-empty extension, then the first ID's root, then the document hash.
    """
    ids_with_extension = F.filter(ids, lambda identifier: identifier["extension"] != "")
    ids_with_authority = F.filter(
        ids_with_extension,
        lambda identifier: identifier["assigningAuthorityName"] != "",
    )
    return first_non_empty(
        F.get(ids_with_authority, 0)["extension"],
        F.get(ids_with_extension, 0)["extension"],
        F.get(ids, 0)["root"],
        "doc_md5",
    )


def _extract_domain_entries(name: str) -> Column:
    """Return an array of a document's rows for one domain, in document order."""
    domain = DOMAINS[name]
    sections = F.col(f"doc.content.domains.{name}")

    def extract_statements(section: Column) -> Column:
        candidates = section["found"]
        return F.array_compact(
            F.transform(candidates, domain.statement)
            if domain.statement
            else candidates
        )

    def build_row(fields: dict[str, Column]) -> Column:
        return ccda_narrative.entry(fields, domain.columns)

    def parse_narrative(section: Column) -> Column:
        rows = ccda_narrative.parse_table_rows(
            section["table"], domain.columns, domain.description_headers
        )
        if not domain.reads_list:
            return rows
        return _first_non_empty_array(
            F.array(
                rows,
                F.transform(
                    section["items"], lambda text: build_row({"description": text})
                ),
            )
        )

    statements_by_section = F.transform(sections, extract_statements)
    structured_rows = F.transform(
        F.flatten(statements_by_section),
        lambda statement: build_row(domain.fields(statement)),
    )
    if not domain.description_headers:
        return structured_rows

    # The narrative fallback applies only to sections before the first structured entry. Of those, only the first
    # section that yields rows is used.
    has_entries = F.transform(
        statements_by_section, lambda statements: F.array_size(statements) > 0
    )
    leading_sections = F.slice(
        sections,
        1,
        (F.array_position(F.array_append(has_entries, True), True) - 1).cast("int"),
    )
    fallback_rows = _first_non_empty_array(
        F.transform(leading_sections, parse_narrative)
    )
    return let(
        structured_rows, lambda rows: F.coalesce(F.concat(fallback_rows, rows), rows)
    )


def _first_non_empty_array(candidates: Column) -> Column:
    return F.get(F.filter(candidates, lambda rows: F.array_size(rows) > 0), 0)


def _explode_with_position(
    df: DataFrame, array_column: Column | str, position_column: str, *kept: str
) -> DataFrame:
    """Explode an array of structs into rows, with a column per field and the 1-based index in `position_column`.

    `posexplode_outer` prevents Spark from inferring a filter that would evaluate the array a second time.
    """
    exploded_df = df.select(
        *kept, F.posexplode_outer(array_column).alias("position", "item")
    )
    return exploded_df.filter("position IS NOT NULL").select(
        *kept, (F.col("position") + 1).alias(position_column), "item.*"
    )


def _patient_ids_to_json() -> Column:
    return F.to_json("patient_ids", {"ignoreNullFields": "false"})


def identifiers(documents_df: DataFrame) -> DataFrame:
    """Return each parsed document's selected patient ID and document ID, plus all its patient IDs as JSON."""
    parsed_df = documents_df.filter(F.col("status") == PARSED)
    return project(
        parsed_df,
        "file_name",
        "patient_id",
        "document_id",
        patient_ids_all=_patient_ids_to_json(),
    )


def sections(documents_df: DataFrame) -> DataFrame:
    """Return the title and code of each document's top-level sections."""
    return _explode_with_position(
        documents_df, SECTIONS, "section_no", "file_name"
    ).withColumn("title", or_empty("title"))


def extract_narrative_rows(documents_df: DataFrame) -> DataFrame:
    """Extract the rows of each section's first narrative table, mapping its headers to standard column names."""
    tables = F.transform(
        NARRATIVES,
        lambda table: F.struct(ccda_narrative.parse_table_rows(table).alias("rows")),
    )
    sections_df = _explode_with_position(
        documents_df, tables, "section_no", "file_name"
    )
    return _explode_with_position(
        sections_df, "rows", "row_no", "file_name", "section_no"
    )


def demographics(documents_df: DataFrame, kept: Sequence[str] = ()) -> DataFrame:
    """Extract patient demographics from each parsed document's header, with its patient IDs and load timestamp."""

    def extract_telecom(scheme: str) -> Column:
        first_match = F.get(
            F.filter(
                f"{DEMOGRAPHICS}.telecoms", lambda value: value.startswith(scheme)
            ),
            0,
        )
        return F.substr(first_match, F.lit(len(scheme) + 1))

    def map_header_fields(*names: str) -> dict[str, str]:
        return {name: f"{DEMOGRAPHICS}.{name}" for name in names}

    return project(
        documents_df.filter(F.col("status") == PARSED),
        *kept,
        doc_id="file_name",
        **map_header_fields(
            "street_address_line", "city", "state", "postal_code", "country"
        ),
        phone_raw=extract_telecom("tel:"),
        email_raw=extract_telecom("mailto:"),
        date_of_birth=F.to_date(
            parse_prefix_timestamp_ntz(f"{DEMOGRAPHICS}.birth_time", 8)
        ),
        **map_header_fields(
            "gender_code",
            "race_code",
            "ethnicity_code",
            "patient_id_root",
            "patient_id_extension",
        ),
        **map_header_fields("language_code", "given_name", "family_name"),
        patient_id="patient_id",
        patient_id_extensions="patient_ids.extension",
        load_ts="load_ts",
    )


def build_domain_table(
    documents_df: DataFrame, *names: str, kept: Sequence[str] = ()
) -> DataFrame:
    """Build a table for one or more domains that share a schema, with parsed timestamps and document lineage."""
    stack_args = ", ".join(f"'{name}', {name}" for name in names)
    entries_df = (
        documents_df.withColumn("patient_ids_all", _patient_ids_to_json())
        .selectExpr("*", f"stack({len(names)}, {stack_args}) AS (record_type, entries)")
        .selectExpr("*", "posexplode_outer(entries) AS (position, entry)")
    )
    return entries_df.filter("position IS NOT NULL").select(
        *_build_domain_columns(names[0]), *kept
    )


@built_once
def _build_domain_columns(domain: str) -> list[Column]:
    fields = {name: F.col(f"entry.{name}") for name in DOMAINS[domain].columns}
    raw_timestamps = {
        name: value for name, value in fields.items() if name.endswith("_raw")
    }
    clinical_fields = {
        name: value for name, value in fields.items() if name not in raw_timestamps
    }
    if domain == "allergies":
        clinical_fields = {
            _SUBSTANCE_COLUMNS[name]: value for name, value in clinical_fields.items()
        }
        clinical_fields |= dict.fromkeys(_REACTION_COLUMNS, F.lit(""))
    columns = {
        **{name: F.col(name) for name in ("file_name", "record_type")},
        "entry_no": F.col("position") + 1,
        **raw_timestamps,
        **{
            name.replace("_raw", "_iso"): cda_wall_clock(value)
            for name, value in raw_timestamps.items()
        },
        **clinical_fields,
        **{
            name: F.col(name)
            for name in ("patient_id", "document_id", "patient_ids_all", "load_ts")
        },
        "source_system": F.lit("CCDA"),
    }
    return [value.alias(name) for name, value in columns.items()]


def build_part_table(
    documents_df: DataFrame, part: str, kept: Sequence[str] = ()
) -> DataFrame:
    """Build the output table for a domain or `DEMOGRAPHICS`, passing through the document columns in `kept`."""
    return (
        demographics(documents_df, kept)
        if part == DEMOGRAPHICS
        else build_domain_table(documents_df, part, kept=kept)
    )


def file_column(part: str) -> str:
    """Return the column that holds the source file name in the output of `build_part_table`."""
    return "doc_id" if part == DEMOGRAPHICS else "file_name"


def manifest(documents_df: DataFrame) -> DataFrame:
    """Return each delivery's parse status and row count per domain. The input must be parsed for all domains."""
    counts = {
        f"count_{name}": or_default(F.array_size(name), 0).cast("long")
        for name in DOMAINS
    }
    lineage = {name: name for name in ("patient_id", "document_id", "load_ts")}
    return project(documents_df, "file_name", "status", "reason", **counts, **lineage)
