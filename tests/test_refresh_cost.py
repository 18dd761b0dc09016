"""Tests that a refresh avoids work whose cost would grow with the size of the history."""

from __future__ import annotations

from unittest import mock

import pytest

from carestrata.incremental import followup
from carestrata.jobs.deliveries import DeliveryLog
from carestrata.operators.signed import with_sign
from carestrata.plans import followup as plans
from carestrata.storage.parts import NUM_SLOTS, PartitionedTable, BatchUpdate
from tests.builders import extract, hl7_file, make_msh, segment, make_sources
from tests.support import assert_rows, settings_of

pytestmark = pytest.mark.usefixtures("interpreted")


def test_delivery_log_is_read_only_for_redelivered_file_names(spark, warehouse):
    def deliver_files(start: int, end: int) -> tuple[BatchUpdate, DeliveryLog]:
        entries_df = spark.range(start, end).selectExpr(
            "string(id) AS file_name", "TIMESTAMP_NTZ '2024' AS load_ts", "id"
        )
        return (update := BatchUpdate(warehouse, "job")), DeliveryLog(
            update, "log", entries_df
        )

    deliver_files(0, 100)[0].commit()
    with mock.patch.object(
        PartitionedTable, "before", autospec=True, side_effect=PartitionedTable.before
    ) as read_spy:
        assert deliver_files(100, 200)[1].replaced is None
        read_spy.assert_not_called()
        assert_rows(
            deliver_files(99, 200)[1].replaced.select("file_name", "id"), [("99", 99)]
        )
        assert len(read_spy.call_args.args[1].slots) == 1


def test_lookup_filters_slots_above_in_filter_pushdown_threshold(spark, warehouse):
    df = spark.range(5_000).selectExpr(
        "id", f"pmod(xxhash64(id), {NUM_SLOTS}) AS hashed"
    )
    update = BatchUpdate(warehouse, "job")
    update.change("table", df, key=["id"])
    update.commit()

    table = BatchUpdate(warehouse, "job").table("table", df.schema, key=["id"])
    locations = table.places_of(df.filter("id < 1000"))
    with settings_of(spark, {"spark.sql.parquet.pushdown.inFilterThreshold": "10"}):
        assert_rows(
            table.before(locations),
            [tuple(row) for row in df.collect() if row.hashed in locations.slots],
        )


def test_initial_load_checks_only_notified_stays_against_all_encounters_for_readmissions(
    spark, warehouse
):
    days = (f"2024-03-{day:02}" for day in range(1, 29))
    stays = (
        {"id": day, "patient": "P", "start_raw": day, "stop_raw": f"{day}T09:00:00"}
        for day in days
    )
    notification = (
        make_msh(),
        segment("EVN", {1: "A03", 6: "20240305090000"}),
        "PID|1||P",
        segment("PV1", {19: "2024-03-05"}),
    )
    sources = make_sources(
        spark,
        csv_encounters=extract(*stays),
        hl7_files=[hl7_file("a.hl7", *notification)],
    )
    deltas = {name: with_sign(df, 1) for name, df in followup.inputs(sources).items()}
    with mock.patch.object(
        plans, "events_in_next_hours", wraps=plans.events_in_next_hours
    ) as search_spy:
        monthly = followup.keep_monthly(BatchUpdate(warehouse, "job"), deltas)
    # The notified stay has two records: one from the CSV extract and one from the HL7 message.
    assert_rows(
        search_spy.call_args.args[0].select("prior_enc_id"), [("2024-03-05",)] * 2
    )
    assert_rows(monthly.changed.select("disch_notif_cnt", "eligible_cnt"), [(1, 0)])
