"""Streaming jobs that use `incremental` to keep silver tables and measures consistent with a full recompute."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from carestrata.incremental import (
    denominators,
    followup,
    immunization,
    medication_errors,
)
from carestrata.incremental.changes import build_input_deltas
from carestrata.jobs import restatements
from carestrata.session import run_concurrently
from carestrata.sources.feeds import Feeds
from carestrata.sources.parsed import ARRIVAL_COLUMN, Sources
from carestrata.storage.parts import BatchUpdate
from carestrata.storage.warehouse import Tables, Warehouse
from carestrata.streaming.base import StreamJob


class MeasureStream(StreamJob):
    def read(self, table: str) -> DataFrame:
        return self.warehouse.read(table).drop(ARRIVAL_COLUMN)


class EventStream(MeasureStream):
    """Maintains `encounter_union`, `discharge_notifications` and `post_discharge_contacts`."""

    name = "stream_silver_events"
    feeds = ("csv_encounters", "csv_careplans", "hl7_files", "ccda_files")

    def __init__(
        self, warehouse: Warehouse, patient_map: DataFrame | None = None, **options
    ):
        super().__init__(warehouse, **options)
        self._patient_map = patient_map

    def process(self, feeds: Feeds, update: BatchUpdate) -> None:
        followup.update_events(update, self._changes(feeds, update))

    def _changes(self, feeds: Feeds, update: BatchUpdate) -> Tables:
        return build_input_deltas(
            update,
            feeds,
            followup.READS,
            partial(followup.inputs, patient_map=self._patient_map),
        )


class FollowupStream(EventStream):
    """Maintains `followup_flags` and `followup_monthly` in addition to the event tables."""

    name = "stream_followup"

    def process(self, feeds: Feeds, update: BatchUpdate) -> None:
        followup.keep_monthly(update, self._changes(feeds, update))


class DenominatorStream(MeasureStream):
    """Maintains the exact counts in `monthly_denominators`."""

    name = "stream_denominators"
    feeds = ("csv_encounters", "hl7_files", "ccda_files")

    def process(self, feeds: Feeds, update: BatchUpdate) -> None:
        deltas = build_input_deltas(
            update, feeds, denominators.READS, denominators.inputs
        )
        denominators.keep_denominators(update, deltas[denominators.STAYS_TABLE])


class MedicationErrorStream(MeasureStream):
    """Keeps `med_error_fact`, `med_error_rates_monthly` and the denominators current. Needs the rules among `fixed`."""

    name = "stream_medication_errors"
    feeds = (
        "csv_medications",
        "csv_allergies",
        "csv_conditions",
        *DenominatorStream.feeds,
    )

    def process(self, feeds: Feeds, update: BatchUpdate) -> None:
        def build_inputs(sources: Sources) -> Tables:
            return medication_errors.inputs(sources) | denominators.inputs(sources)

        deltas = build_input_deltas(
            update, feeds, medication_errors.READS + denominators.READS, build_inputs
        )
        medication_errors.keep_rates(
            update, deltas, feeds["contraindication_rules"], fact_time=self.run_time
        )


class ImmunizationStream(MeasureStream):
    """Keeps `immunization_enriched` and `immunization_coverage` current.

    Needs `csv_patients` and `csv_encounters` among `fixed`.
    """

    name = "stream_immunization"
    feeds = ("csv_immunizations", "ccda_files")

    def process(self, feeds: Feeds, update: BatchUpdate) -> None:
        delta_df = build_input_deltas(
            update, feeds, immunization.READS, immunization.inputs
        )[immunization.IMMUNIZATIONS_TABLE]
        steps = immunization.keep_coverage, immunization.keep_enriched_shots
        run_concurrently(
            self.warehouse.spark, [partial(step, update, delta_df) for step in steps]
        )


class RestatementStream(MeasureStream):
    """Runs one `restatements.apply_batch` refresh per micro-batch. Requires `restatements.STATIC_INPUTS` in `fixed`."""

    name = "stream_measures"
    feeds = restatements.INPUTS

    def process(self, feeds: Feeds, update: BatchUpdate) -> None:
        restatements.restate(update, feeds, self._fixed or feeds)
