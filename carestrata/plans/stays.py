"""Patient stays: overlapping encounter records merged across feeds and messages so that each admission counts once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestrata.functions.text import is_identified
from carestrata.operators.shape import project
from carestrata.operators.timeline import merge_overlapping_intervals
from carestrata.plans.followup import ENCOUNTER_READS, encounter_union
from carestrata.plans.identity import with_master_id
from carestrata.sources.parsed import CCDA, CSV, HL7, Sources
from carestrata.storage.scratch import stage

READS = ENCOUNTER_READS


def patient_stays(sources: Sources, patient_map: DataFrame | None) -> DataFrame:
    """Return one row per master patient and stay, with start and end timestamps and record counts per feed.

    Encounters that overlap or touch, directly or transitively, are merged regardless of encounter ID or class.
    Records without an admission time or an identified patient are excluded.
    """
    valid_df = encounter_union(sources).filter(
        is_identified("mpi_id") & F.isnotnull("admit_ts")
    )
    intervals_df = project(
        valid_df,
        "source_system",
        source_patient_id="mpi_id",
        stay_start="admit_ts",
        stay_end="discharge_ts",
    )
    feed_filters = {
        f"{feed.lower()}_reports": F.col("source_system") == feed
        for feed in (CSV, HL7, CCDA)
    }
    linked_df = stage(
        with_master_id(intervals_df, patient_map).drop("source_patient_id")
    )
    return merge_overlapping_intervals(
        linked_df,
        ["mpi_id"],
        "stay_start",
        "stay_end",
        {"reports": F.lit(True), **feed_filters},
    )
