"""Tests for incremental measures: changes that span months, and the cost of a small batch on a long history."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from functools import partial

import pytest

from carestrata import Feeds, Warehouse
from carestrata.incremental import (
    denominators,
    followup,
    immunization,
    medication_errors,
)
from carestrata.incremental.changes import build_input_deltas
from carestrata.jobs import restatements
from carestrata.session import run_concurrently
from carestrata.sources.feeds import SCHEMAS
from carestrata.sources.parsed import ReadSpec
from carestrata.storage.parts import BatchUpdate
from tests.brute_force import BruteForce
from tests.brute_force.values import RUN_TIME
from tests.builders import (
    DEFAULT_LOAD_TS,
    make_administration,
    make_ccda_file,
    make_document,
    extract,
    hl7_file,
    make_msh,
    section,
    segment,
    make_sources,
)
from tests.support import (
    assert_rows,
    list_parquet_files,
    stopping_halfway_through_commit,
    stored_files_read,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("interpreted")

MEASURES = (followup, denominators, medication_errors, immunization)
CONTRAINDICATION_RULES = [
    {
        "drug_text_or_code": "Drug1",
        "contra_dx_code": "D1",
        "rule_id": "R1",
        "rule_desc": None,
    }
]


def build_discharge_message(
    patient_id: str, visit_id: str, discharge_ts: datetime
) -> list[str]:
    evn_segment = segment("EVN", {1: "A03", 6: f"{discharge_ts:%Y%m%d%H%M%S}"})
    return [
        make_msh(),
        evn_segment,
        f"PID|1||{patient_id}",
        segment("PV1", {19: visit_id}),
    ]


def generate_edge_case_batch(
    rng: random.Random, batch_id: int, size: int
) -> dict[str, list[dict]]:
    """Generate random records for a few patients near month boundaries.

    The batches include long stays, corrected encounters and replaced documents.
    """

    def random_patient_id():
        return rng.choice(["P1", "P1", "P2", "P3", "P4", "Unknown"])

    def random_ts():
        return datetime(2023, rng.randint(2, 12), 1) + timedelta(
            hours=rng.randint(-60, 60)
        )

    def random_iso_ts():
        return rng.choice([None, *[random_ts().isoformat()] * 15])

    def make_encounter():
        start, stop = sorted([random_ts(), random_ts()])
        stop = rng.choice([stop, start + timedelta(hours=9)]).isoformat()
        ids = {"id": f"V{rng.randrange(12)}", "provider": f"Dr{rng.randrange(3)}"}
        return ids | {
            "start_raw": rng.choice([None, *[start.isoformat()] * 9]),
            "stop_raw": stop,
        }

    def make_order_message():
        placer_id = f"O{rng.randrange(6)}"
        order_ts = rng.choice(["", f"{random_ts():%Y%m%d%H%M%S}"])
        segments = segment(
            "ORC", {2: placer_id, 9: order_ts, 12: random_patient_id()}
        ), segment("OBR", {2: placer_id, 7: order_ts, 25: "X"})
        return [make_msh(), f"PID|1||{random_patient_id()}", rng.choice(segments)]

    def make_ccda_summary():
        def make_entry(code, name):
            effective_time = (
                f'<effectiveTime><low value="{random_ts():%Y%m%d}"/></effectiveTime>'
            )
            return make_administration(
                f'<code code="{code}" displayName="{name}"/>', effective_time
            )

        immunizations = (
            make_entry(rng.choice(["140", "x"]), f"Name{rng.randrange(99)}")
            for _ in range(2)
        )
        medications = (make_entry("", f"Drug{rng.randrange(4)}") for _ in range(2))
        return make_document(
            section("Immunizations", *immunizations),
            section("Medications", *medications),
        )

    row_factories = {
        "csv_encounters": make_encounter,
        "csv_careplans": lambda: {
            "start_raw": random_iso_ts(),
            "description": rng.choice(["Phone", "Diet"]),
        },
        "csv_medications": lambda: {
            "start_raw": random_iso_ts(),
            "description": f"Drug{rng.randrange(4)}",
        },
        "csv_allergies": lambda: {
            "description": f"drug{rng.randrange(9)}",
            "severity1": rng.choice("AB"),
        },
        "csv_conditions": lambda: {"code": f"D{rng.randrange(9)}"},
        "csv_immunizations": lambda: {
            "date_raw": random_iso_ts(),
            "code": rng.choice(["140", "33", "x"]),
            "description": "X",
        },
    }
    load_ts = DEFAULT_LOAD_TS + timedelta(days=batch_id)
    tables = {
        name: extract(
            *({"patient": random_patient_id()} | make_row() for _ in range(size)),
            name=f"{batch_id}.csv",
            load_ts=load_ts,
        )
        for name, make_row in row_factories.items()
    }
    lines = [
        line
        for _ in range(size)
        for line in build_discharge_message(
            random_patient_id(), f"V{rng.randrange(12)}", random_ts()
        )
        + make_order_message()
    ]
    tables["hl7_files"] = [hl7_file(f"{batch_id}.hl7", *lines, load_ts=load_ts)]
    tables["ccda_files"] = [
        make_ccda_file(f"{name}.xml", make_ccda_summary(), load_ts)
        for name in rng.sample("abc", 2)
    ]
    return {
        name: [dict.fromkeys(SCHEMAS[name].names) | row for row in rows]
        for name, rows in tables.items()
    }


def test_incremental_tables_match_brute_force_after_each_batch(spark, warehouse):
    def build_inputs(sources):
        return {
            name: df
            for measure in MEASURES
            for name, df in measure.inputs(sources).items()
        }

    def apply_batch(feeds):
        update = BatchUpdate(warehouse, "job", parts=2)
        deltas = build_input_deltas(
            update,
            feeds,
            sum((measure.READS for measure in MEASURES), ReadSpec()),
            build_inputs,
        )
        steps = [
            lambda: followup.keep_monthly(update, deltas),
            lambda: medication_errors.keep_rates(
                update, deltas, feeds["contraindication_rules"], RUN_TIME
            ),
            lambda: immunization.keep_coverage(
                update, deltas[immunization.IMMUNIZATIONS_TABLE]
            ),
            lambda: immunization.keep_enriched_shots(
                update, deltas[immunization.IMMUNIZATIONS_TABLE]
            ),
        ]
        run_concurrently(spark, steps)
        update.commit()

    rng, history = random.Random(5), {name: [] for name in SCHEMAS} | {
        "contraindication_rules": CONTRAINDICATION_RULES
    }
    for batch_id, size in enumerate([24, 3, 2, 3]):
        batch = generate_edge_case_batch(rng, batch_id, size)
        apply_batch(
            make_sources(
                spark, contraindication_rules=CONTRAINDICATION_RULES, **batch
            ).feeds
        )
        history |= {name: history[name] + rows for name, rows in batch.items()}
        expected = BruteForce(dict(history))
        flags_df = warehouse.read("followup_flags").drop(
            "provider_id", "facility_id", "payer_id"
        )
        assert_rows(flags_df, expected.followup_flags)
        for table, df in warehouse.read_all(
            """followup_monthly monthly_denominators med_error_fact med_error_rates_monthly dim_vaccine
            immunization_enriched immunization_coverage""".split()
        ).items():
            assert_rows(df.drop("arrival"), getattr(expected, table))


def test_event_bytes_read_do_not_grow_with_history(spark, tmp_path):
    def make_monthly_batch(months_ago: int, name: str) -> dict[str, list[dict]]:
        discharge_ts = datetime(
            2024 - months_ago // 12, 12 - months_ago % 12, 10 + len(name)
        )
        patients = [f"P{i}" for i in range(1000)]
        times = {
            "start_raw": (discharge_ts - timedelta(days=1)).isoformat(),
            "stop_raw": discharge_ts.isoformat(),
        }
        contact_ts = (discharge_ts + timedelta(hours=5)).isoformat()
        lines = (
            line
            for patient in patients[::5]
            for line in build_discharge_message(
                patient, f"{patient}-{name}", discharge_ts
            )
        )
        visits = (
            {"id": f"{patient}-{name}", "patient": patient} | times
            for patient in patients
        )
        return {
            "csv_encounters": extract(*visits, name=name),
            "csv_careplans": extract(
                *(
                    {"patient": patient, "start_raw": contact_ts}
                    for patient in patients[::2]
                ),
                name=name,
            ),
            "hl7_files": [hl7_file(f"{name}.hl7", *lines)],
        }

    def apply_batch(warehouse: Warehouse, folder: str) -> None:
        update = BatchUpdate(warehouse, "job")
        feeds = Feeds.from_tables(spark, folder)
        followup.keep_monthly(
            update, build_input_deltas(update, feeds, followup.READS, followup.inputs)
        )
        update.commit()

    def backfill_warehouse(num_months: int) -> Warehouse:
        for month in range(num_months):
            history_dir = write_tables(
                tmp_path / f"history{num_months}",
                make_monthly_batch(month, f"{month:02}"),
                str(month),
            )
        apply_batch(
            warehouse := Warehouse(spark, str(tmp_path / f"warehouses/{num_months}")),
            history_dir,
        )
        return warehouse

    def count_bytes_read(warehouse: Warehouse) -> tuple[int, int]:
        file_sizes = {
            file: size
            for file, size in files_read.items()
            if file.is_relative_to(warehouse.root.path)
        }
        event_bytes = sum(
            size for file, size in file_sizes.items() if "-" in file.parent.name
        )
        return event_bytes, sum(file_sizes.values()) - event_bytes

    warehouses = run_concurrently(
        spark, [partial(backfill_warehouse, num_months) for num_months in (3, 30)]
    )
    batch_dir = write_tables(tmp_path / "batch", make_monthly_batch(0, "latest"))
    files_before = list_parquet_files(tmp_path / "warehouses")
    with stored_files_read() as files_read:
        run_concurrently(
            spark,
            [partial(apply_batch, warehouse, batch_dir) for warehouse in warehouses],
        )

    changed_files = files_before ^ list_parquet_files(tmp_path / "warehouses")
    assert {
        file.parent.name[5:12] for file in changed_files if "-" in file.parent.name
    } == {"2024-12"}
    assert_rows(
        warehouses[1].read("followup_monthly").groupBy("disch_notif_cnt").count(),
        [(200, 29), (400, 1)],
    )
    (short_event_bytes, short_aggregate_bytes), (
        long_event_bytes,
        long_aggregate_bytes,
    ) = map(count_bytes_read, warehouses)
    assert long_event_bytes < 1.05 * short_event_bytes
    assert (
        long_aggregate_bytes - short_aggregate_bytes < 25 * 27_000
    ), "Only the narrow tallies grow, by a few bytes per encounter."


def test_restatements_are_logged_once_and_unchanged_months_are_not_rewritten(
    spark, warehouse
):
    def refresh(batch_id, **tables):
        return restatements.apply_batch(
            make_sources(spark, **tables).feeds,
            make_sources(spark).feeds,
            warehouse,
            batch_id,
        )

    def make_immunizations(*patient_months):
        return extract(
            *(
                {"patient": patient, "date_raw": f"2024-0{month}-05", "code": "140"}
                for patient, month in patient_months
            )
        )

    def make_log_entry(batch_id, month, *counts):
        return batch_id, "immunization_coverage", date(2024, month, 1), *counts

    dose = make_administration('<code code="33"/>', '<effectiveTime value="20240405"/>')
    ccda_file = make_ccda_file("a.xml", make_document(section("Immunizations", dose)))
    first_log = [make_log_entry(1, month, 1, 0, 0, 0) for month in (1, 3, 4)]
    assert_rows(
        refresh(
            1,
            csv_immunizations=make_immunizations(("A", 1), ("A", 3)),
            ccda_files=[ccda_file],
        ),
        first_log,
    )
    january_files = list_parquet_files(
        warehouse.path("immunization_coverage/part=2024-01_0")
    )

    late_batch = {
        "csv_immunizations": make_immunizations(("B", 2)),
        "ccda_files": [
            make_ccda_file("a.xml", "", DEFAULT_LOAD_TS + timedelta(days=1))
        ],
    }
    with stopping_halfway_through_commit("immunization_coverage"):
        refresh(2, **late_batch)
    second_log = [
        make_log_entry(2, 1, 0, 0, 0, 1),
        make_log_entry(2, 2, 1, 0, 0, 0),
        make_log_entry(2, 3, 0, 1, 0, 0),
        make_log_entry(2, 4, 0, 0, 1, 0),
    ]
    assert_rows(refresh(2, **late_batch), second_log)
    files_before_replay = list_parquet_files(warehouse.root.path)
    assert_rows(refresh(2, **late_batch), second_log)
    assert_rows(refresh(1), first_log)
    assert (
        january_files <= files_before_replay == list_parquet_files(warehouse.root.path)
    )
    coverage_df = warehouse.read("immunization_coverage").select(
        "month", "patients_ever_to_date"
    )
    assert_rows(coverage_df, [(1, 1), (2, 2), (3, 2)])

    with pytest.raises(ValueError, match="Refresh 3"):
        refresh(4)
    assert_rows(
        refresh(3),
        third_log := [make_log_entry(3, month, 0, 0, 0, 1) for month in (1, 2, 3)],
    )
    assert_rows(
        warehouse.read(restatements.RESTATEMENT_LOG_TABLE),
        first_log + second_log + third_log,
    )
