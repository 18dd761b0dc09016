"""Patient records from all three feeds, combined into one typed table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestrata.functions.numbers import parse_decimal, parse_fraction
from carestrata.functions.text import UNKNOWN, fill_unknown
from carestrata.functions.times import parse_iso_timestamp_ntz
from carestrata.operators.ranking import keep_first_per_key
from carestrata.operators.shape import project, union_all
from carestrata.sources.ccda import DEMOGRAPHICS
from carestrata.sources.parsed import ARRIVAL_COLUMN, CCDA, CSV, HL7, ReadSpec, Sources

READS = ReadSpec(segments=("PID",), parts=(DEMOGRAPHICS,))

# Source precedence for conflicting patient records, highest first.
FEED_PRIORITY = (CSV, HL7, CCDA)


def _lineage_columns(feed: str, table: str, id_column: str) -> dict[str, Column]:
    return {
        "source_system": F.lit(feed),
        "record_source_id": F.concat(F.lit(f"{feed}:{table}|"), id_column),
    }


def silver_patients(sources: Sources) -> DataFrame:
    """Union patient records from all feeds, keeping duplicates. Missing strings are 'Unknown'; other missing values are null."""
    csv_df = project(
        sources.extract("patients"),
        ARRIVAL_COLUMN,
        patient_id="id",
        first_name="first_name",
        last_name="last_name",
        middle=F.lit(UNKNOWN),
        prefix="prefix",
        suffix="suffix",
        maiden="maiden",
        birth_date=parse_iso_timestamp_ntz("birthdate"),
        death_date=parse_iso_timestamp_ntz("deathdate"),
        gender="gender",
        marital_status="marital",
        ethnicity="ethnicity",
        ssn="ssn",
        drivers_license="drivers",
        **{
            name: name
            for name in (
                "passport",
                "birthplace",
                "address",
                "city",
                "state",
                "zip",
                "county",
                "fips",
            )
        },
        lat=parse_decimal("lat", 9, 6),
        lon=parse_decimal("lon", 9, 6),
        healthcare_expenses=parse_decimal("healthcare_expenses", 18, 2),
        healthcare_coverage=parse_fraction("healthcare_coverage", 9, 4),
        income=parse_decimal("income", 18, 2),
        **_lineage_columns(CSV, "patients.csv", "id"),
    )
    pid_columns = (
        "patient_id_list",
        "dob_date",
        "sex",
        "street_1",
        "street_2",
        "postal_code",
    )
    passthrough_columns = ("first_name", "last_name", "city", "state")
    hl7_df = project(
        sources.segment("PID", *pid_columns, *passthrough_columns),
        ARRIVAL_COLUMN,
        *passthrough_columns,
        patient_id="patient_id_list",
        birth_date=F.col("dob_date").cast("timestamp_ntz"),
        gender="sex",
        address=F.concat("street_1", "street_2"),
        zip="postal_code",
        **_lineage_columns(HL7, "PID", "message_id"),
    )
    ccda_df = project(
        sources.document_rows(DEMOGRAPHICS),
        ARRIVAL_COLUMN,
        "city",
        "state",
        patient_id="patient_id_extension",
        first_name="given_name",
        last_name="family_name",
        birth_date=F.col("date_of_birth").cast("timestamp_ntz"),
        gender="gender_code",
        ethnicity="ethnicity_code",
        address="street_address_line",
        zip="postal_code",
        **_lineage_columns(CCDA, "V_PATIENT_DEMOGRAPHICS", "patient_id_extension"),
    )
    patients_df = union_all(csv_df, hl7_df, ccda_df)
    return patients_df.withColumns(
        {
            name: fill_unknown(name)
            for name, dtype in patients_df.dtypes
            if dtype == "string"
        }
    )


def best_record_per_patient(patients_df: DataFrame) -> DataFrame:
    """Keep one `silver_patients` row per known ID, ranked by feed priority, highest `record_source_id`, then latest arrival."""
    priority = F.array_position(F.lit(list(FEED_PRIORITY)), F.col("source_system"))
    identified_df = patients_df.filter(F.col("patient_id") != UNKNOWN)
    return keep_first_per_key(
        identified_df,
        ["patient_id"],
        [priority, F.desc("record_source_id"), F.desc(ARRIVAL_COLUMN)],
    ).drop(ARRIVAL_COLUMN)
