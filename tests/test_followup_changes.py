"""Test incremental recomputation of follow-up flags: finding affected encounters and pruning the input history."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta

from carestrata.plans import followup
from tests.support import assert_rows, collect, make_df

START = datetime(2024, 1, 1, tzinfo=UTC)
KEY_COLUMNS = ["mpi_id", "encounter_id"]
SCHEMAS = (
    "admit_ts timestamp, discharge_ts timestamp, provider_id string, facility_id string, payer_id string",
    "notif_ts timestamp",
    "contact_ts timestamp, contact_type string",
)


def at(hours: float) -> datetime:
    return START + timedelta(minutes=round(60 * hours))


def silver(spark, *tables) -> followup.SilverTables:
    keyed_schemas = (
        f"mpi_id string, encounter_id string, {schema}" for schema in SCHEMAS
    )
    return followup.SilverTables(
        *(
            make_df(spark, schema, rows)
            for schema, rows in zip(keyed_schemas, tables, strict=True)
        )
    )


def collect_accountable_flags(tables: followup.SilverTables) -> list[dict]:
    return collect(
        followup.with_attribution(followup.flags_from_silver(tables), tables)
    )


def test_new_admission_and_contact_do_not_recompute_full_history(spark):
    stays = [("P", f"e{n}", at(240 * n), at(240 * n + 100)) for n in range(1000)]
    notifications = [
        (mpi_id, encounter_id, discharge_ts)
        for mpi_id, encounter_id, _, discharge_ts in stays
    ]
    contacts = [("P", None, at(240 * n + 170), followup.OTHER) for n in range(1000)]
    readmission = ("P", "again", at(240 * 5 + 148))
    timely_contact = ("P", None, at(240 * 700 + 101), followup.FOLLOW_UP)
    late_contact = ("P", None, at(240 * 900 + 171), followup.FOLLOW_UP)
    current_tables = silver(
        spark,
        [*stays, readmission],
        notifications,
        [*contacts, timely_contact, late_contact],
    )

    affected_df = followup.find_affected_encounters(
        silver(spark, [readmission], [], [timely_contact, late_contact]), current_tables
    ).distinct()
    assert_rows(affected_df.select("encounter_id"), zip(["again", "e5", "e700"]))
    flag_inputs = followup.select_flag_inputs(
        current_tables.notifications.join(affected_df, KEY_COLUMNS, "semi"),
        current_tables,
    )
    assert_rows(
        flag_inputs.encounters.select("encounter_id"), zip(["again", "e5", "e700"])
    )


def test_incremental_flags_match_full_recompute(spark):
    rng = random.Random(4)

    def make_key():
        return rng.choice(["P", "P", "P", "Q", "Unknown", None]), rng.choice(
            [None, *map(str, range(150))]
        )

    def make_stay():
        admit_hour = rng.uniform(0, 9000)
        return (
            *make_key(),
            at(admit_hour),
            rng.choice([None, *[at(admit_hour + rng.uniform(-5, 90))] * 9]),
            str(admit_hour),
        )

    def make_notification():
        return *make_key(), rng.choice([None, *[at(rng.randrange(0, 9000, 20))] * 9])

    def make_contact():
        return *make_notification(), rng.choice([followup.FOLLOW_UP, followup.OTHER])

    row_factories = make_stay, make_notification, make_contact
    unchanged, inserted, deleted = (
        [[make_row() for _ in range(count)] for make_row in row_factories]
        for count in (400, 25, 9)
    )
    before, after, changes = (
        silver(spark, *map(list.__add__, *tables))
        for tables in ((unchanged, deleted), (unchanged, inserted), (inserted, deleted))
    )
    affected_keys = set(
        map(tuple, followup.find_affected_encounters(changes, after).collect())
    )
    notifications_df = silver(
        spark,
        [],
        [row for row in unchanged[1] + inserted[1] if row[:2] in affected_keys],
        [],
    ).notifications
    unaffected_flags = [
        row
        for row in collect_accountable_flags(before)
        if (row["mpi_id"], row["encounter_id"]) not in affected_keys
    ]
    assert len(unaffected_flags) > 200
    expected_df = followup.with_attribution(followup.flags_from_silver(after), after)
    assert_rows(
        expected_df,
        unaffected_flags
        + collect_accountable_flags(
            followup.select_flag_inputs(notifications_df, after)
        ),
    )
