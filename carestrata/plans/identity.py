"""Master patient index (MPI): resolve patient IDs across feeds to one master ID per person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestrata.functions.text import (
    ColumnOrName,
    as_column,
    hash_key,
    is_identified,
    trim_to_null,
)
from carestrata.functions.times import parse_iso_timestamp_ntz
from carestrata.operators.components import connected_components
from carestrata.operators.lookup import lookup_join, salted_lookup_join
from carestrata.operators.ranking import keep_first_per_key
from carestrata.operators.shape import project, union_all
from carestrata.sources.ccda import DEMOGRAPHICS
from carestrata.sources.hl7_fields import component, split_repetitions
from carestrata.sources.parsed import ARRIVAL_COLUMN, CCDA, CSV, HL7, ReadSpec, Sources
from carestrata.storage.scratch import stage

READS = ReadSpec(segments=("PID",), parts=(DEMOGRAPHICS,))

# A patient map is any table with these two columns and `mpi_id`.
SOURCE_KEY = ("source_system", "source_patient_id")


def with_master_id(
    df: DataFrame,
    patient_map: DataFrame | None,
    fallback: ColumnOrName = "source_patient_id",
) -> DataFrame:
    """Set `mpi_id` to the master ID for each row's `SOURCE_KEY`, or to `fallback` if the key is unmapped.

    The row count is preserved: if a source ID maps to multiple master IDs, the smallest is used.
    """
    if patient_map is None:
        return df.withColumn("mpi_id", as_column(fallback))
    master_ids = patient_map.groupBy(*SOURCE_KEY).agg(
        F.min("mpi_id").alias("master_id")
    )
    # A placeholder patient ID can be a hot key. Stage the input so that counting keys does not re-parse the sources.
    mapped = salted_lookup_join(stage(df), master_ids, SOURCE_KEY)
    return mapped.withColumn("mpi_id", F.coalesce("master_id", fallback)).drop(
        "master_id"
    )


def patient_map_from_columns(master_records: DataFrame) -> DataFrame:
    """Unpivot a table with one row per `mpi_id` and per-feed ID columns (e.g. `hl7_patient_id`) into a patient map."""
    feed_by_column = {f"{feed.lower()}_patient_id": feed for feed in (CSV, HL7, CCDA)}
    ids_by_feed = project(
        master_records,
        "mpi_id",
        **{
            feed: name
            for name, feed in feed_by_column.items()
            if name in master_records.columns
        },
    )
    return ids_by_feed.unpivot("mpi_id", None, *SOURCE_KEY).filter(
        "source_patient_id IS NOT NULL"
    )


def extract_identity_records(sources: Sources) -> DataFrame:
    """Extract demographics and identifiers from every record with an identified patient.

    Only the first PID segment of each HL7 message is used.
    """
    csv_records = project(
        sources.extract("patients"),
        ARRIVAL_COLUMN,
        "first_name",
        "last_name",
        source_system=F.lit(CSV),
        source_patient_id="id",
        dob=F.to_date(parse_iso_timestamp_ntz("birthdate")),
        sex="gender",
        street="address",
        postal_code="zip",
        identifiers=F.array("id"),
    )
    passthrough_columns = ("first_name", "last_name", "sex", "postal_code")
    pid_segments = sources.segment("PID", *passthrough_columns, "dob_date", "street_1")
    hl7_records = project(
        pid_segments.filter("file_row_number = first_pid_row"),
        ARRIVAL_COLUMN,
        *passthrough_columns,
        source_system=F.lit(HL7),
        source_patient_id="patient_id",
        dob="dob_date",
        street="street_1",
        identifiers=_parse_identifier_list(),
    )
    ccda_records = project(
        sources.document_rows(DEMOGRAPHICS),
        ARRIVAL_COLUMN,
        "postal_code",
        source_system=F.lit(CCDA),
        source_patient_id="patient_id",
        first_name="given_name",
        last_name="family_name",
        dob="date_of_birth",
        sex="gender_code",
        street="street_address_line",
        identifiers="patient_id_extensions",
    )
    return union_all(csv_records, hl7_records, ccda_records).filter(
        is_identified("source_patient_id")
    )


def _parse_identifier_list() -> Column:
    return F.transform(
        split_repetitions("patient_id_list"),
        lambda identifier: component(identifier, 1),
    )


def clean_identifiers(identifiers: ColumnOrName) -> Column:
    """Trim and deduplicate an array of identifiers, dropping missing and placeholder values."""
    return F.array_distinct(
        F.filter(
            F.transform(identifiers, lambda identifier: F.trim(identifier)),
            is_identified,
        )
    )


def patient_crosswalk(sources: Sources) -> DataFrame:
    """Build a patient map by exact demographic match, using the latest record for each source ID.

    Source IDs share a master ID if name, birth date and sex are all present and equal. The master ID is a hash of
    those fields, so it needs no sequence or stored state. A source ID missing any of them gets its own master ID.
    """
    latest = keep_first_per_key(
        extract_identity_records(sources), SOURCE_KEY, [F.desc(ARRIVAL_COLUMN)]
    )
    latest = latest.withColumns(
        {
            name: F.upper(trim_to_null(name))
            for name in ("first_name", "last_name", "sex")
        }
    )
    match_fields = ("first_name", "last_name", F.col("dob").cast("string"), "sex")
    is_complete = F.isnotnull(F.concat(*match_fields))
    return project(
        latest,
        *SOURCE_KEY,
        mpi_id=F.when(is_complete, hash_key(*match_fields, separator="|")).otherwise(
            hash_key(*SOURCE_KEY, separator="|")
        ),
        match_method=F.when(is_complete, "DEMOGRAPHIC").otherwise("SOURCE_ID"),
        **{name: name for name in ("first_name", "last_name", "dob", "sex")},
    )


def master_patients(patient_map: DataFrame, sources: Sources) -> DataFrame:
    """Return one row per master ID, with its smallest HL7 and CSV IDs and the latest demographics for that CSV ID."""

    def min_source_id(feed: str) -> Column:
        return F.min(F.when(F.col("source_system") == feed, F.col("source_patient_id")))

    ids = patient_map.groupBy("mpi_id").agg(
        min_source_id(HL7).alias("hl7_patient_id"),
        min_source_id(CSV).alias("csv_patient_id"),
    )
    demographics = project(
        keep_first_per_key(
            sources.extract("patients"), ["id"], [F.desc(ARRIVAL_COLUMN)]
        ),
        "id",
        "first_name",
        "last_name",
        dob=F.to_date(parse_iso_timestamp_ntz("birthdate")),
        sex="gender",
        city="city",
        state="state",
    )
    return lookup_join(ids, demographics, {"id": "csv_patient_id"})


def build_identity_clusters(sources: Sources) -> DataFrame:
    """Assign each identifier to a cluster by transitively linking identifiers that appear in the same ID list."""
    id_lists = union_all(
        project(sources.extract("patients"), listed=F.array("id")),
        project(
            sources.segment("PID", "patient_id_list"), listed=_parse_identifier_list()
        ),
        project(sources.document_rows(DEMOGRAPHICS), listed="patient_id_extensions"),
    ).withColumn("listed", clean_identifiers("listed"))
    # Linking each ID to the list's minimum gives the same components as linking all pairs, with only one edge per ID.
    edges = id_lists.withColumn("least", F.array_min("listed")).select(
        "least", F.explode_outer("listed").alias("member")
    )
    clusters = connected_components(edges, "least", "member")
    return project(
        clusters,
        identifier="node",
        cluster_id="component",
        cluster_size="component_size",
    )
