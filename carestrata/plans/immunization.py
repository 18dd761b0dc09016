"""Immunization coverage metrics and the underlying fact and dimension tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestrata.functions.numbers import rounded_rate
from carestrata.functions.text import UNKNOWN, empty_to_null, or_default
from carestrata.functions.times import (
    parse_compact_timestamp_ntz,
    parse_iso_timestamp_ntz,
    truncate_to_month,
)
from carestrata.operators.lookup import lookup_join, salted_lookup_join
from carestrata.operators.ranking import keep_first_per_key
from carestrata.operators.shape import date_spine, project, union_all
from carestrata.sources.parsed import ARRIVAL_COLUMN, ReadSpec, Sources

READS = ReadSpec(parts=("immunizations",))

# Clinical group and name by CVX vaccine code. Codes are strings, so '08' matches but '8' does not.
VACCINES = {
    "140": ("flu", "Influenza seasonal injectable preservative free"),
    "33": ("ppv", "Pneumococcal polysaccharide vaccine, 23-valent"),
    "133": ("pcv13", "Pneumococcal conjugate PCV 13"),
    "208": ("covid19", "COVID-19 mRNA (30 mcg/0.3mL)"),
    "113": ("td", "Td (adult) 5 Lf tetanus toxoid PF adsorbed"),
    "115": ("tdap", "Tdap"),
    "49": ("hib", "Hib (PRP-OMP)"),
    "62": ("hpv", "HPV quadrivalent"),
    "52": ("hepA_adult", "Hep A adult"),
    "83": ("hepA_ped", "Hep A ped/adol 2 dose"),
    "43": ("hepB_adult", "Hep B adult"),
    "08": ("hepB_ped", "Hep B adolescent/pediatric"),
    "03": ("mmr", "MMR"),
    "21": ("varicella", "Varicella"),
    "10": ("ipv", "IPV"),
    "20": ("dtap", "DTaP"),
    "119": ("rotavirus", "Rotavirus monovalent"),
    "114": ("meningococcal", "Meningococcal MCV4P"),
    "121": ("zoster", "Zoster vaccine live"),
}
OTHER_GROUP = "other"

# Coverage is computed per slice, i.e. per combination of values in these columns.
SLICE_COLUMNS = ("gender", "city", "state", "organization_id", "provider_id")
# Counts of patients, immunizations, and patients' first occurrences: overall, per month and per vaccine group.
COVERAGE_COUNTS = (
    "patients_vaccinated_in_month",
    "events_count",
    "new",
    "new_to_month",
    "new_to_group",
)

IMMUNIZATION_COLUMNS = (
    "patient_id",
    "patient_name",
    "gender",
    "city",
    "state",
    "encounter_id",
    "imm_date",
    "imm_ts",
    "code",
    "code_system",
    "description",
    "organization_id",
    "provider_id",
)


def read_csv_immunizations(sources: Sources) -> DataFrame:
    """Read immunizations from the CSV feed, without patient or encounter details."""
    return project(
        sources.extract("immunizations"),
        ARRIVAL_COLUMN,
        "code",
        "description",
        patient_id="patient",
        encounter_id="encounter",
        imm_date=F.to_date(parse_iso_timestamp_ntz("date_raw")),
    )


def _get_latest_by_id(sources: Sources, entity: str) -> DataFrame:
    return keep_first_per_key(
        sources.extract(entity).filter("id != ''"), ["id"], [F.desc(ARRIVAL_COLUMN)]
    )


def with_patient_details(immunizations: DataFrame, sources: Sources) -> DataFrame:
    full_name = F.trim(F.concat_ws(" ", "first_name", "last_name"))
    patients = project(
        _get_latest_by_id(sources, "patients"),
        "id",
        "gender",
        "city",
        "state",
        patient_name=full_name,
    )
    return salted_lookup_join(immunizations, patients, {"id": "patient_id"})


def with_encounter_details(immunizations: DataFrame, sources: Sources) -> DataFrame:
    encounters = project(
        _get_latest_by_id(sources, "encounters"),
        "id",
        organization_id="organization",
        provider_id="provider",
    )
    return lookup_join(immunizations, encounters, {"id": "encounter_id"})


def union_ccda_immunizations(immunizations: DataFrame, sources: Sources) -> DataFrame:
    """Append C-CDA immunizations and replace all null or empty strings with 'Unknown'.

    C-CDA rows have no patient or encounter details. Their dates are parsed only from values of exactly 8, 12 or 14
    digits.
    """
    ccda_immunizations = project(
        sources.document_rows("immunizations"),
        ARRIVAL_COLUMN,
        "patient_id",
        "code",
        "code_system",
        "description",
        imm_date=F.to_date(
            parse_compact_timestamp_ntz("start_raw", r"\d{8}|\d{12}|\d{14}")
        ),
    )
    combined = union_all(immunizations, ccda_immunizations)
    string_columns = [name for name, dtype in combined.dtypes if dtype == "string"]
    return combined.withColumns(
        {name: or_default(empty_to_null(name), UNKNOWN) for name in string_columns}
    )


def read_base_immunizations(sources: Sources) -> DataFrame:
    """Read CSV and C-CDA immunizations without joining patient or encounter details."""
    return union_ccda_immunizations(read_csv_immunizations(sources), sources)


def immunization_union(sources: Sources) -> DataFrame:
    """Return one row per immunization, with `IMMUNIZATION_COLUMNS` and `arrival`.

    Immunizations have day granularity, so `imm_ts` is always null.
    """
    enriched = with_encounter_details(
        with_patient_details(read_csv_immunizations(sources), sources), sources
    )
    immunizations = union_ccda_immunizations(enriched, sources).withColumn(
        "imm_ts", F.lit(None).cast("timestamp_ntz")
    )
    return immunizations.select(*IMMUNIZATION_COLUMNS, ARRIVAL_COLUMN)


def _map_vaccine_code(values: list[str]) -> Column:
    """Map `code` to its entry in `values`, which must be in `VACCINES` order. Unknown codes map to null."""
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(VACCINES)), F.lit(values)), "code"
    )


def _clinical_group() -> Column:
    return or_default(
        _map_vaccine_code([group for group, _ in VACCINES.values()]), OTHER_GROUP
    )


def dim_vaccine(immunizations: DataFrame) -> DataFrame:
    """Return each observed code with its clinical group and name, using `min(description)` to name unknown codes."""
    observed_codes = immunizations.groupBy("code").agg(
        F.min("description").alias("description")
    )
    vaccine_name = F.coalesce(
        _map_vaccine_code([name for _, name in VACCINES.values()]), "description"
    )
    return project(
        observed_codes,
        "code",
        clinical_group=_clinical_group(),
        vaccine_name=vaccine_name,
    )


def dim_date(immunizations: DataFrame) -> DataFrame:
    """Return one row per day from the earliest to the latest immunization date."""
    return project(
        date_spine(immunizations, "imm_date"),
        "date",
        year=F.year("date"),
        quarter=F.quarter("date"),
        month=F.month("date"),
        month_name=F.monthname("date"),
        day=F.day("date"),
        day_name=F.dayname("date"),
    )


def dim_location(immunizations: DataFrame) -> DataFrame:
    locations = immunizations.select("city", "state").distinct()
    return locations.select(
        F.md5(F.concat_ws("|", "city", "state")).alias("location_key"), "city", "state"
    )


def enrich_immunizations(
    immunizations: DataFrame, vaccines: DataFrame, *extra_columns: str
) -> DataFrame:
    """Drop undated immunizations and add the clinical group and vaccine name from `dim_vaccine`."""
    selected = immunizations.select(
        "patient_id",
        "patient_name",
        *SLICE_COLUMNS,
        "encounter_id",
        "imm_date",
        "code",
        *extra_columns,
    )
    return lookup_join(selected.filter("imm_date IS NOT NULL"), vaccines, ["code"])


def coverage(immunizations: DataFrame) -> DataFrame:
    """Compute coverage for each month, vaccine group and slice with at least one immunization.

    Coverage is the fraction (0 to 1) of the slice's immunized patients who received a vaccine in the group, both for
    the month and to date. To-date counts are running sums of first occurrences, which avoids a range join to later
    months. Immunizations are pre-aggregated to one row per patient, month and group, so each window partition is
    bounded by months times groups, regardless of slice or patient skew.
    """
    return coverage_of_counts(
        coverage_counts(count_immunizations_per_patient(immunizations, F.count("*")))
    )


def count_immunizations_per_patient(
    immunizations: DataFrame, count_expr: Column
) -> DataFrame:
    """Aggregate dated immunizations with `count_expr` by slice, patient, month and vaccine group."""
    group_columns = truncate_to_month("imm_date").alias(
        "month_start"
    ), _clinical_group().alias("clinical_group")
    return (
        immunizations.filter("imm_date IS NOT NULL")
        .groupBy(*SLICE_COLUMNS, "patient_id", *group_columns)
        .agg(count_expr.alias("shots"))
    )


def coverage_counts(per_patient: DataFrame) -> DataFrame:
    """Compute `COVERAGE_COUNTS` by slice, month and group. Counts are additive across disjoint sets of patients."""
    group_columns = ("month_start", "clinical_group")

    def is_first(*partition_columns: str) -> Column:
        return (
            F.row_number().over(
                Window.partitionBy(
                    *SLICE_COLUMNS, "patient_id", *partition_columns
                ).orderBy(*group_columns)
            )
            == 1
        )

    # Apply the window with the fewest partition keys first so that the other windows reuse its shuffle.
    return (
        per_patient.withColumn("new", is_first())
        .withColumns(
            {
                "new_to_month": is_first("month_start"),
                "new_to_group": is_first("clinical_group"),
            }
        )
        .groupBy(*SLICE_COLUMNS, *group_columns)
        .agg(
            F.count("*").alias("patients_vaccinated_in_month"),
            F.sum("shots").alias("events_count"),
            *(
                F.count_if(name).alias(name)
                for name in ("new", "new_to_month", "new_to_group")
            ),
        )
    )


def coverage_of_counts(per_group: DataFrame) -> DataFrame:
    """Compute `coverage` from the output of `coverage_counts`, which must cover complete slices."""
    totals = per_group.withColumn(
        "patients_ever_to_date",
        F.sum("new").over(Window.partitionBy(*SLICE_COLUMNS).orderBy("month_start")),
    ).withColumns(
        {
            "patients_in_month": F.sum("new_to_month").over(
                Window.partitionBy(*SLICE_COLUMNS, "month_start")
            ),
            "patients_vaccinated_ever_to_date": F.sum("new_to_group").over(
                Window.partitionBy(*SLICE_COLUMNS, "clinical_group").orderBy(
                    "month_start"
                )
            ),
        }
    )

    def build_rate_columns(
        numerator: str, denominator: str, name: str
    ) -> tuple[str, str, Column]:
        return (
            numerator,
            denominator,
            rounded_rate(numerator, denominator, per=1, precision=7, scale=6).alias(
                name
            ),
        )

    return totals.select(
        F.year("month_start").alias("year"),
        F.month("month_start").alias("month"),
        "clinical_group",
        *SLICE_COLUMNS,
        *build_rate_columns(
            "patients_vaccinated_in_month", "patients_in_month", "coverage_pct_month"
        ),
        "events_count",
        *build_rate_columns(
            "patients_vaccinated_ever_to_date",
            "patients_ever_to_date",
            "coverage_pct_ever",
        ),
    )
