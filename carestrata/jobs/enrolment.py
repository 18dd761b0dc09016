"""Load monthly enrolment by payer."""

from __future__ import annotations

from datetime import date

from carestrata.plans import enrolment
from carestrata.sources.extracts import LINEAGE_COLUMNS
from carestrata.sources.parsed import Sources
from carestrata.storage.scratch import scratch_scope, stage
from carestrata.storage.warehouse import Tables, Warehouse

MEMBER_MONTHS = "payer_member_months"
QUARANTINE = "payer_transitions_quarantine"


def load_member_months(
    sources: Sources, warehouse: Warehouse, run_date: date
) -> Tables:
    """Refresh member months from coverage before `run_date`, and quarantine invalid coverage spans."""
    with scratch_scope(warehouse.spark):
        spans = stage(
            enrolment.validate_coverage_spans(sources.extract("payer_transitions"))
        )
        member_months = enrolment.member_months(
            stage(enrolment.merge_coverage_spans(spans, run_date))
        )
        rejected = spans.filter("reject_reason IS NOT NULL").select(
            *LINEAGE_COLUMNS, "reject_reason"
        )
        return warehouse.overwrite_all(
            {MEMBER_MONTHS: member_months, QUARANTINE: rejected}
        )
