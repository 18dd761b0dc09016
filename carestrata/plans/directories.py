"""Master id crosswalks for providers, facilities and payers, which HL7 and CSV sources identify differently."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestrata.functions.text import ColumnOrName, first_non_empty, hash_key, or_empty
from carestrata.operators.shape import project, union_all
from carestrata.sources.parsed import CSV, HL7, ReadSpec, Sources

READS = ReadSpec(segments=("PV1", "IN1"))

# Clinician roles in order of precedence for selecting a visit's provider.
CLINICIAN_ROLES = ("attending", "referring", "consulting", "admitting")


def _name(text: ColumnOrName) -> Column:
    return F.upper(or_empty(text))


def _build_crosswalk(
    entity: str, prefix: str, hl7_df: DataFrame, csv_df: DataFrame
) -> DataFrame:
    """Aggregate both feeds by `match_key`, taking the maximum of each feed's `id` and of each attribute."""
    hl7_id = f"hl7_{entity}_id"
    csv_id = f"csv_{entity}_id"
    attributes = [name for name in csv_df.columns if name not in ("id", "match_key")]
    combined_df = union_all(
        hl7_df.filter("id != ''").withColumnRenamed("id", hl7_id),
        csv_df.filter("id != ''").withColumnRenamed("id", csv_id),
    )
    merged_df = combined_df.groupBy("match_key").agg(
        *(F.max(name).alias(name) for name in (hl7_id, csv_id, *attributes))
    )
    source_priority = F.concat_ws(
        ">", F.when(F.isnotnull(csv_id), CSV), F.when(F.isnotnull(hl7_id), HL7)
    )
    master_id = hash_key(F.lit(prefix), "match_key").alias(f"mpi_{entity}_id")
    return merged_df.select(
        master_id, hl7_id, csv_id, *attributes, source_priority.alias("source_priority")
    )


def provider_crosswalk(sources: Sources, by_full_name: bool = False) -> DataFrame:
    """Match providers on name and organization, formatted as `LAST|FIRST|org` for HL7 and `NAME|org` for CSV.

    The two formats rarely match. `by_full_name` formats HL7 names as `FIRST LAST` so that they do, which changes
    the master ids of HL7 providers.
    """
    columns_by_field = {
        field: [f"{role}_{field}" for role in CLINICIAN_ROLES]
        for field in ("id", "last_name", "first_name")
    }
    last_name, first_name = (
        F.upper(first_non_empty(*columns_by_field[field]))
        for field in ("last_name", "first_name")
    )
    name_parts = (
        [F.concat_ws(" ", first_name, last_name)]
        if by_full_name
        else [last_name, first_name]
    )
    hl7_df = project(
        sources.segment(
            "PV1",
            "loc_facility",
            *(column for columns in columns_by_field.values() for column in columns),
        ),
        id=first_non_empty(*columns_by_field["id"]),
        match_key=hash_key(*name_parts, "loc_facility", separator="|"),
        provider_name=F.trim(F.concat_ws(", ", last_name, first_name)),
        organization_id="loc_facility",
    )
    csv_df = project(
        sources.extract("providers"),
        "id",
        match_key=hash_key(_name("name"), "organization", separator="|"),
        provider_name=_name("name"),
        organization_id=or_empty("organization"),
    )
    return _build_crosswalk("provider", "PROV:", hl7_df, csv_df)


def facility_crosswalk(sources: Sources) -> DataFrame:
    """Match facilities on uppercased name. All facilities without a name collapse into one row."""
    hl7_df = project(
        sources.segment("PV1", "loc_facility", "loc_description"),
        id="loc_facility",
        match_key=F.md5(_name("loc_description")),
        facility_name=_name("loc_description"),
    )
    csv_df = project(
        sources.extract("organizations"),
        "id",
        match_key=F.md5(_name("name")),
        facility_name=_name("name"),
        city=_name("city"),
        state=_name("state"),
    )
    return _build_crosswalk("facility", "FAC:", hl7_df, csv_df)


def payer_crosswalk(sources: Sources) -> DataFrame:
    """Match payers on uppercased name. HL7 records use the plan, falling back to the company."""
    payer_name = _name(first_non_empty("plan_id_desc", "company_name"))
    hl7_df = project(
        sources.segment(
            "IN1", "plan_id_code", "company_id_code", "plan_id_desc", "company_name"
        ),
        id=first_non_empty("plan_id_code", "company_id_code"),
        match_key=F.md5(payer_name),
        payer_name=payer_name,
    )
    csv_df = project(
        sources.extract("payers"),
        "id",
        match_key=F.md5(_name("name")),
        payer_name=_name("name"),
    )
    return _build_crosswalk("payer", "PAY:", hl7_df, csv_df)


class Directory(NamedTuple):
    table: str
    key: str
    plan: Callable[[Sources], DataFrame]


PROVIDERS = Directory("provider_crosswalk", "mpi_provider_id", provider_crosswalk)
FACILITIES = Directory("facility_crosswalk", "mpi_facility_id", facility_crosswalk)
PAYERS = Directory("payer_crosswalk", "mpi_payer_id", payer_crosswalk)
DIRECTORIES = (PROVIDERS, FACILITIES, PAYERS)
