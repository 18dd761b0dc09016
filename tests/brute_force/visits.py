"""Reference implementations of encounters, readmissions and follow-up, comparing each patient's rows pairwise."""

from __future__ import annotations

from datetime import timedelta
from functools import cached_property

from tests.brute_force.master_data import MasterData
from tests.brute_force.values import (
    HL7,
    ISO,
    RUN_TIME,
    day,
    group_by,
    hours_between,
    format_id_time,
    parse_instant,
    known,
    md5,
    month,
    nulls_last_key,
    trim,
    upper,
    as_utc,
    parse_wall_clock,
)

ENCOUNTER_CLASSES = {
    "I": "INPATIENT",
    "IP": "INPATIENT",
    "O": "OUTPATIENT",
    "OP": "OUTPATIENT",
}
ENCOUNTER_CLASSES |= {"E": "EMERGENCY", "ED": "EMERGENCY", "OBS": "OBSERVATION"}
ENCOUNTER_CLASSES |= {name: name for name in ENCOUNTER_CLASSES.values()}
GENDERS = {
    "M": "MALE",
    "F": "FEMALE",
    "O": "OTHER",
    "NB": "OTHER",
    "NON-BINARY": "OTHER",
}
GENDERS |= {"U": "UNKNOWN", "UNSPECIFIED": "UNKNOWN"}
FOLLOW_UP_KEYWORDS = (
    "PHONE",
    "CALL",
    "OUTREACH",
    "FOLLOWUP",
    "FOLLOW-UP",
    "FOLLOW UP",
    "APPT",
)
ATTRIBUTION_COLUMNS = ("provider_id", "facility_id", "payer_id")


def rows_from_tuples(columns, *batches):
    return [
        dict(zip(columns.split(), values, strict=True))
        for batch in batches
        for values in batch
    ]


def find_readmissions(encounters, patient_column, window_days=30):
    classified = [row for row in encounters if row["class_norm"] != "UNKNOWN"]
    admissions = group_by(
        [row for row in classified if known(row[patient_column]) and row["admit_ts"]],
        patient_column,
    )
    facts = []
    for row in filter(lambda row: row["discharge_ts"], classified):
        start, end = row["discharge_ts"], row["discharge_ts"] + timedelta(
            days=window_days
        )
        readmissions = [
            admission
            for admission in admissions[row[patient_column],]
            if start < admission["admit_ts"] <= end
        ]
        facts.append(_add_flags(row, readmissions))
    return facts


def _add_flags(row, readmissions):
    fact = row | {
        "discharge_date": row["discharge_ts"],
        "origin_class": row["class_norm"],
        "later": readmissions,
    }
    fact["readmitted_in_30days_flag"] = int(bool(readmissions))
    fact["next_admit_ts_any"] = min(
        (admission["admit_ts"] for admission in readmissions), default=None
    )
    for target in set(ENCOUNTER_CLASSES.values()):
        next_admit_ts = min(
            (
                admission["admit_ts"]
                for admission in readmissions
                if admission["class_norm"] == target
            ),
            default=None,
        )
        fact[f"next_admit_ts_to_{target.lower()}"] = next_admit_ts
        fact[f"readmit_30d_to_{target.lower()}"] = int(bool(next_admit_ts))
        for origin in set(ENCOUNTER_CLASSES.values()):
            fact[f"{origin}_to_{target}_readmission_flag".lower()] = int(
                bool(next_admit_ts) and row["class_norm"] == origin
            )
    return fact


def find_early_readmissions(encounters):
    admissions = group_by(
        [row for row in encounters if known(row["mpi_id"]) and row["admit_ts"]],
        "mpi_id",
    )
    results = []
    for patient_id, encounter_id, discharge_ts in group_by(
        encounters, "mpi_id", "encounter_id", "discharge_ts"
    ):
        candidates = [
            row
            for row in admissions[patient_id,]
            if discharge_ts
            and discharge_ts < row["admit_ts"] < discharge_ts + timedelta(days=3)
        ]
        readmissions = [
            row
            for row in candidates
            if hours_between(discharge_ts, row["admit_ts"]) <= 48
        ]
        if readmissions:
            earliest = min(
                readmissions,
                key=lambda row: (row["admit_ts"], nulls_last_key(row["encounter_id"])),
            )
            results.append(
                (
                    patient_id,
                    encounter_id,
                    discharge_ts,
                    len(readmissions),
                    earliest["admit_ts"],
                    earliest["encounter_id"],
                )
            )
    return rows_from_tuples(
        "mpi_id prior_enc_id discharge_ts readmit_count admit_ts readmit_enc_id",
        results,
    )


def find_first_contacts(notifications, get_contacts):
    results = []
    for patient_id, encounter_id, notif_ts in group_by(
        notifications, "mpi_id", "encounter_id", "notif_ts"
    ):
        dated_contacts = [
            (row["contact_ts"], row["contact_type"])
            for row in get_contacts(patient_id)
            if row["contact_ts"]
        ]
        contact_ts, contact_type = min(
            (
                contact
                for contact in dated_contacts
                if notif_ts and contact[0] >= notif_ts
            ),
            default=(None, None),
        )
        hours = contact_ts and hours_between(notif_ts, contact_ts)
        results.append(
            (
                patient_id,
                encounter_id,
                notif_ts,
                contact_ts,
                contact_type,
                hours,
                int(hours is not None and hours <= 48),
            )
        )
    columns = "mpi_id encounter_id notif_ts first_contact_ts first_contact_type hours_to_contact followup_48h_flag"
    return rows_from_tuples(columns, results)


def followup_flags(encounters, notifications, contacts):
    contacts_by_patient = group_by(
        [row for row in contacts if known(row["mpi_id"])], "mpi_id"
    )
    readmitted_keys = {
        (row["mpi_id"], row["prior_enc_id"])
        for row in find_early_readmissions(encounters)
        if row["prior_enc_id"] is not None
    }
    return [
        row
        | {
            "readmit_48h_flag": int(
                (row["mpi_id"], row["encounter_id"]) in readmitted_keys
            )
        }
        for row in find_first_contacts(
            notifications, lambda patient_id: contacts_by_patient[patient_id,]
        )
    ]


def followup_monthly(flags, encounters):
    valid_encounters = [
        row
        for row in encounters
        if known(row["mpi_id"]) and row["encounter_id"] is not None
    ]
    encounters_by_key = group_by(valid_encounters, "mpi_id", "encounter_id")

    def get_attribution(flag):
        def sort_key(row):
            latest_first = nulls_last_key(
                row["admit_ts"] and -row["admit_ts"].timestamp()
            )
            return latest_first, *(
                nulls_last_key(row[name]) for name in ATTRIBUTION_COLUMNS
            )

        match = min(
            encounters_by_key[flag["mpi_id"], flag["encounter_id"]],
            key=sort_key,
            default={},
        )
        return tuple(map(match.get, ATTRIBUTION_COLUMNS))

    results = []
    for (kpi_month, attribution), rows in group_by(
        flags, lambda row: month(row["notif_ts"]), get_attribution
    ).items():
        eligible_flags = [
            row["followup_48h_flag"] for row in rows if not row["readmit_48h_flag"]
        ]
        followup_pct = (
            100 * sum(eligible_flags) / len(eligible_flags) if eligible_flags else None
        )
        results.append(
            (
                kpi_month,
                *attribution,
                len(rows),
                len(eligible_flags),
                sum(eligible_flags),
                followup_pct,
            )
        )
    columns = "kpi_month provider_id facility_id payer_id disch_notif_cnt eligible_cnt followup_48h_cnt followup_48h_pct"
    return rows_from_tuples(columns, results)


def _document_encounter_id(row):
    return row["start_iso"] and f"{row['code']}:{format_id_time(row['start_iso'])}"


class Visits(MasterData):
    @cached_property
    def silver_encounters(self):
        results = []
        for r in self.extract("encounters"):
            timestamps = parse_wall_clock(r["start_raw"], ISO), parse_wall_clock(
                r["stop_raw"], ISO
            )
            results.append(
                (
                    "CSV",
                    r["id"],
                    r["patient"],
                    r["patient"],
                    *timestamps,
                    r["encounterclass"],
                    None,
                    None,
                )
            )
        for r in self.hl7_pv1:
            ids = r["visit_number"], r["patient_id_list"], r["patient_id"]
            timestamps = parse_wall_clock(r["admit_dt_raw"], HL7), parse_wall_clock(
                r["discharge_dt_raw"], HL7
            )
            results.append(
                (
                    "HL7",
                    *ids,
                    *timestamps,
                    r["patient_class"],
                    trim(r["preadmit_number"]),
                    trim(r["loc_facility"]),
                )
            )
        for r in self.ccda_encounters:
            ids = (
                md5(r["document_id"], "|", format_id_time(r["start_iso"])),
                r["patient_id"],
                r["patient_id"],
            )
            results.append(
                ("CCDA", *ids, r["start_iso"], r["stop_iso"], "OUTPATIENT", None, None)
            )
        columns = "source_system encounter_id patient_id own_id admit_ts discharge_ts stated preadmit_number facility_id"
        rows = rows_from_tuples(columns, results)
        for row, source in zip(
            rows, self.extract("encounters") + self.hl7_pv1 + self.ccda_encounters
        ):
            row |= {"load_ts": source["arrival"][0], "visit_code": source.get("code")}
            row["encounter_class"] = row["stated"] and row["stated"].strip(" ").upper()
            row["class_norm"] = ENCOUNTER_CLASSES.get(row["encounter_class"], "UNKNOWN")
            start, end = row["admit_ts"], row["discharge_ts"]
            row["los_days"] = (
                start
                and end
                and (end.replace(second=0) - start.replace(second=0))
                / timedelta(days=1)
            )
        return rows

    @cached_property
    def stream_monthly_denominators(self):
        return [
            {
                "month_start": month_start,
                "members": len(
                    {row["patient_id"] for row in rows if known(row["patient_id"])}
                ),
                "admissions": len({trim(row["encounter_id"]) for row in rows} - {None}),
            }
            for (month_start,), rows in group_by(
                self.silver_encounters, lambda row: month(row["admit_ts"])
            ).items()
            if month_start
        ]

    @cached_property
    def readmission_fact(self):
        return find_readmissions(self.silver_encounters, "patient_id")

    @cached_property
    def readmission_by_visit_code(self):
        facts = [
            r | {"encounter_id": r["visit_code"]} if r["source_system"] == "CSV" else r
            for r in self.readmission_fact
        ]
        results = []
        for (encounter_id,), rows in group_by(facts, "encounter_id").items():
            readmissions = (
                []
                if encounter_id is None
                else [admission for row in rows for admission in row["later"]]
            )
            earliest_per_class = [
                min(group, key=lambda admission: admission["admit_ts"])
                for group in group_by(readmissions, "class_norm").values()
            ]
            results += [_add_flags(row, earliest_per_class) for row in rows]
        return results

    @cached_property
    def readmission_patient_dim(self):
        rows = []
        for patient_id in {row["patient_id"] for row in self.readmission_fact} & set(
            self.best_patient_records
        ):
            row = self.best_patient_records[patient_id]
            birth_date, gender = day(row["birth_date"]), row["gender"].upper()
            row = row | {
                f"dob_{part}": birth_date and getattr(birth_date, part)
                for part in ("year", "month", "day")
            }
            row |= {
                "date_of_birth": birth_date,
                "dob_date_key": birth_date and int(birth_date.strftime("%Y%m%d")),
            }
            row |= {
                "patient_name": f"{row['first_name']} {row['last_name']}",
                "gender_norm": GENDERS.get(gender, gender),
            }
            rows.append(row)
        return rows

    def mapped(self, rows, source_id_column="mpi_id", fallback_column="mpi_id"):
        return [
            r
            | {
                "mpi_id": self.master_ids.get(
                    (r["source_system"], r[source_id_column]), r[fallback_column]
                )
            }
            for r in rows
        ]

    @cached_property
    def readmission_by_master_id(self):
        keys = (lambda row: month(row["discharge_date"]), "origin_class")
        master_id_facts = group_by(
            find_readmissions(
                self.mapped(self.silver_encounters, "own_id", "own_id"), "mpi_id"
            ),
            *keys,
        )
        results = []
        for key, rows in group_by(self.readmission_fact, *keys).items():
            source_count, master_count = (
                sum(row["readmitted_in_30days_flag"] for row in group)
                for group in (rows, master_id_facts[key])
            )
            results.append(
                (
                    *key,
                    len(rows),
                    source_count,
                    master_count,
                    100 * master_count / len(rows),
                )
            )
        columns = """discharge_month origin_class discharges readmitted_by_source_id readmitted_by_master_id
            readmission_pct"""
        return rows_from_tuples(columns, results)

    @cached_property
    def encounter_union(self):
        results = []
        for r in self.extract("encounters"):
            timestamps = (
                parse_instant(r["start_raw"], ISO),
                parse_instant(r["stop_raw"], ISO),
            )
            attribution = (r["provider"], r["payer"])
            results.append(
                (
                    "CSV",
                    r["patient"],
                    r["id"],
                    *timestamps,
                    r["encounterclass"],
                    r["organization"],
                    *attribution,
                )
            )
        for r in self.hl7_pv1:
            timestamps = (r["admit_dt_tz"], r["discharge_dt_tz"])
            attribution = (r["loc_facility"], r["attending_id"], None)
            results.append(
                (
                    "HL7",
                    r["patient_id"],
                    r["visit_number"],
                    *timestamps,
                    r["patient_class"],
                    *attribution,
                )
            )
        for r in self.ccda_encounters:
            timestamps = as_utc(r["start_iso"]), as_utc(r["stop_iso"])
            results.append(
                (
                    "CCDA",
                    r["patient_id"],
                    _document_encounter_id(r),
                    *timestamps,
                    None,
                    None,
                    None,
                    None,
                )
            )
        columns = """source_system mpi_id encounter_id admit_ts discharge_ts encounter_class
            facility_id provider_id payer_id"""
        return rows_from_tuples(columns, results)

    @cached_property
    def discharge_notifications(self):
        visits = group_by(self.hl7_pv1, "filename", "message_row")
        return rows_from_tuples(
            "mpi_id encounter_id notif_ts source_system notif_type",
            [
                (
                    event["patient_id"],
                    visit["visit_number"],
                    event["event_occurred_tz"],
                    "HL7",
                    "HL7_A03",
                )
                for event in self.hl7_evn
                if event["message_row"] and event["event_type_code"].endswith("A03")
                for visit in visits[event["filename"], event["message_row"]]
            ],
            [
                (
                    r["patient_id"],
                    _document_encounter_id(r),
                    as_utc(r["start_iso"]),
                    "CCDA",
                    "CCDA_DISCHARGE_INST",
                )
                for r in self.ccda_plan_of_care
            ],
        )

    @cached_property
    def post_discharge_contacts(self):
        results = []
        for r in self.extract("careplans"):
            contact_type = (
                "FOLLOW_UP"
                if upper(r["reasondescription"] or r["description"])
                in FOLLOW_UP_KEYWORDS
                else "OTHER"
            )
            results.append(
                (
                    r["patient"],
                    r["encounter"],
                    parse_instant(r["start_raw"], ISO),
                    contact_type,
                    "CSV",
                )
            )
        return rows_from_tuples(
            "mpi_id encounter_id contact_ts contact_type source_system", results
        )

    @cached_property
    def readmit_48h(self):
        return find_early_readmissions(self.encounter_union)

    @cached_property
    def followup_flags(self):
        return followup_flags(
            self.encounter_union,
            self.discharge_notifications,
            self.post_discharge_contacts,
        )

    @cached_property
    def followup_any_contact(self):
        return find_first_contacts(
            self.discharge_notifications, lambda _: self.post_discharge_contacts
        )

    @cached_property
    def followup_recent(self):
        cutoff_ts = as_utc(RUN_TIME - timedelta(days=30))
        recent_flags = [
            row
            for row in self.followup_flags
            if row["notif_ts"] and row["notif_ts"] >= cutoff_ts
        ]
        return sorted(
            recent_flags,
            key=lambda r: (
                cutoff_ts - r["notif_ts"],
                nulls_last_key(r["mpi_id"]),
                nulls_last_key(r["encounter_id"]),
            ),
        )

    @cached_property
    def followup_monthly(self):
        return followup_monthly(self.followup_flags, self.encounter_union)

    @cached_property
    def followup_by_master_id(self):
        silver_tables = list(
            map(
                self.mapped,
                (
                    self.encounter_union,
                    self.discharge_notifications,
                    self.post_discharge_contacts,
                ),
            )
        )
        return followup_monthly(followup_flags(*silver_tables), silver_tables[0])
