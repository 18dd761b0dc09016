"""Data quality metrics for the source feeds: orphaned foreign keys, malformed messages and late-arriving data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestrata.functions.text import is_identified, matches, or_default, or_empty
from carestrata.functions.times import DAY, truncate_to_month, ntz_to_epoch_seconds
from carestrata.operators.lookup import lookup_join
from carestrata.operators.shape import project, union_all
from carestrata.sources import extracts
from carestrata.sources.feeds import SPLIT_ENTITIES
from carestrata.sources.hl7 import filter_segments
from carestrata.sources.hl7_fields import component, split_line
from carestrata.sources.parsed import ARRIVAL_COLUMN, Sources

# Maps each foreign key column in an extract to the entity it references.
FOREIGN_KEYS = {"patient": "patients", "encounter": "encounters"}
UNSPLIT_CLINICAL_ENTITIES = (
    "devices",
    "imaging_studies",
    "observations",
    "procedures",
    "supplies",
)

SEGMENT_NAME_PATTERN = "[A-Z][A-Z0-9]{2}"


def count_orphan_records(sources: Sources) -> DataFrame:
    """Count rows whose foreign key is blank or has no parent record, per clinical extract and foreign key.

    These rows are included in the measures without their patient or encounter attributes.
    """
    reference_dfs = [_extract_foreign_keys_from_lines(sources.feeds["csv_lines"])]
    for entity in SPLIT_ENTITIES:
        entity_df = sources.extract(entity)
        fk_columns = [name for name in FOREIGN_KEYS if name in entity_df.columns]
        reference_dfs += [
            project(
                entity_df,
                entity=F.lit(entity),
                refers_to=F.lit(name),
                id=or_empty(name),
            )
            for name in fk_columns
        ]
    reference_counts_df = (
        union_all(*reference_dfs).groupBy("entity", "refers_to", "id").count()
    )
    parent_dfs = (
        project(sources.extract(entity), "id", refers_to=F.lit(name))
        for name, entity in FOREIGN_KEYS.items()
    )
    parent_keys_df = (
        union_all(*parent_dfs).distinct().withColumn("described", F.lit(True))
    )

    is_blank = F.col("id") == ""
    is_orphan = ~is_blank & F.isnull("described")
    return (
        lookup_join(reference_counts_df, parent_keys_df, ["refers_to", "id"])
        .groupBy("entity", "refers_to")
        .agg(
            F.sum("count").alias("total_rows"),
            F.sum(F.when(is_blank, F.col("count")).otherwise(0)).alias("blank_rows"),
            F.sum(F.when(is_orphan, F.col("count")).otherwise(0)).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_ids"),
        )
    )


def _extract_foreign_keys_from_lines(lines_df: DataFrame) -> DataFrame:
    """Return foreign keys from the clinical extracts available only as raw lines, splitting them all in one pass."""

    def build_reference(name: str) -> Column:
        field_indexes = F.lit(
            [
                extracts.ENTITY_COLUMNS[entity].index(name)
                for entity in UNSPLIT_CLINICAL_ENTITIES
            ]
        )
        field_index = F.map_from_arrays(
            F.lit(list(UNSPLIT_CLINICAL_ENTITIES)), field_indexes
        )[F.col("entity")]
        return F.struct(
            F.lit(name).alias("refers_to"),
            or_empty(F.get("field_values", field_index)).alias("id"),
        )

    records_df = extracts.split_records(
        extracts.filter_entity_lines(lines_df, *UNSPLIT_CLINICAL_ENTITIES)
    )
    return records_df.select(
        "entity", F.inline(F.array(*map(build_reference, FOREIGN_KEYS)))
    )


def summarize_message_quality(sources: Sources) -> DataFrame:
    """Count messages with each data quality issue, per sending facility (MSH-4) and message type (MSH-9).

    Duplicate messages count as resent, ignoring source file, line endings and empty lines. A line counts as damaged
    if it does not start with a well-formed segment name.
    """
    header_fields = split_line(F.get("lines", 0))
    messages_df = sources.messages.filter("message_row IS NOT NULL")
    flagged_df = project(
        messages_df.withColumn(
            "lines", F.filter("lines", lambda line: ~line.isin("", "NULL"))
        ),
        sending_facility=or_empty(F.get(header_fields, 3)),
        message_type=component(or_empty(F.get(header_fields, 8)), 1),
        content=F.md5(F.array_join("lines", "\n")),
        without_patient=~or_default(is_identified("patient_id"), False),
        with_several_patients=F.array_size(filter_segments("lines", "PID")) > 1,
        with_damaged_lines=F.exists(
            "lines",
            lambda line: ~matches(
                F.substring_index(line, "|", 1), SEGMENT_NAME_PATTERN
            ),
        ),
    )
    flag_columns = ("without_patient", "with_several_patients", "with_damaged_lines")
    return flagged_df.groupBy("sending_facility", "message_type").agg(
        F.count("*").alias("messages"),
        (F.count("*") - F.count_distinct("content")).alias("resent"),
        *(F.count_if(flag).alias(flag) for flag in flag_columns),
    )


def summarize_late_arrivals(
    encounters_df: DataFrame, thresholds: tuple[int, ...] = (30, 90)
) -> DataFrame:
    """Count `silver_encounters` rows loaded after their admission month ended, per feed and month.

    This shows how long a month's measures keep changing. A load at exactly 00:00 on the 1st, as used by monthly
    extracts, is on time. Partial days are rounded up, so 09:00 on the 1st is one day late.
    """
    month = truncate_to_month("admit_ts")
    month_end = F.unix_date(F.add_months(month, 1))
    days_late = F.greatest(
        F.ceil(ntz_to_epoch_seconds(f"{ARRIVAL_COLUMN}.load_ts") / DAY).cast("int")
        - month_end,
        F.lit(0),
    )
    return (
        encounters_df.filter("admit_ts IS NOT NULL")
        .groupBy("source_system", month.alias("month_start"))
        .agg(
            F.count("*").alias("encounters"),
            F.count_if(days_late > 0).alias("late"),
            *(
                F.count_if(days_late > days).alias(f"late_over_{days}d")
                for days in thresholds
            ),
            F.max(days_late).alias("max_days_late"),
        )
    )
