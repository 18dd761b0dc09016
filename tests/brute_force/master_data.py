"""Reference implementation of patient master data, identity resolution and provider, facility and payer crosswalks."""

from __future__ import annotations

from functools import cached_property

from tests.brute_force.documents import Documents
from tests.brute_force.values import (
    EARLIER_RUN_TIME,
    ISO,
    RUN_TIME,
    day,
    group_by,
    known,
    md5,
    number,
    trim,
    upper,
    parse_wall_clock,
)

PATIENT_TEXT_COLUMNS = """patient_id first_name last_name middle prefix suffix maiden gender marital_status ethnicity ssn
    drivers_license passport birthplace address city state zip county fips source_system record_source_id""".split()
PATIENT_VALUE_COLUMNS = "birth_date death_date lat lon healthcare_expenses healthcare_coverage income".split()


def get_latest_arrival(rows):
    return max(rows, key=lambda row: row["arrival"])


def _to_midnight(date):
    return date and parse_wall_clock(date.isoformat(), ISO)


def _upsert_table_property(source_table, key):
    def build_table(self):
        target = {}
        for run_time, rows in (
            (EARLIER_RUN_TIME, getattr(self.earlier, source_table)),
            (RUN_TIME, getattr(self, source_table)),
        ):
            for row in rows:
                created_at = target.get(row[key], {}).get("created_at", run_time)
                target[row[key]] = row | {
                    "created_at": created_at,
                    "updated_at": run_time,
                }
        return list(target.values())

    return cached_property(build_table)


def _roll_up_records(records, entity, prefix, *attributes):
    rows = []
    for (match_key,), group in group_by(
        [r for r in records if r.get("hl7") or r.get("csv")], "text"
    ).items():
        row = {
            name: max((r[name] for r in group if name in r), default=None)
            for name in ("hl7", "csv", *attributes)
        }
        row |= {
            f"mpi_{entity}_id": md5(prefix, md5(match_key)),
            f"hl7_{entity}_id": row["hl7"],
            f"csv_{entity}_id": row["csv"],
        }
        rows.append(
            row
            | {
                "source_priority": (
                    "CSV>HL7"
                    if row["hl7"] and row["csv"]
                    else "CSV" if row["csv"] else "HL7"
                )
            }
        )
    return rows


class MasterData(Documents):
    @cached_property
    def silver_patient_load(self):
        def build_lineage(source, table, record_id):
            return {
                "source_system": source,
                "record_source_id": (
                    None if record_id is None else f"{source}:{table}|{record_id}"
                ),
            }

        records = []
        for row in self.extract("patients"):
            typed = {
                "birth_date": parse_wall_clock(row["birthdate"], ISO),
                "death_date": parse_wall_clock(row["deathdate"], ISO),
                "healthcare_coverage": number(
                    row["healthcare_coverage"], 9, 4, percent_above_one=True
                ),
                **{name: number(row[name], 9, 6) for name in ("lat", "lon")},
                **{
                    name: number(row[name], 18, 2)
                    for name in ("healthcare_expenses", "income")
                },
            }
            renamed = {
                "patient_id": row["id"],
                "marital_status": row["marital"],
                "drivers_license": row["drivers"],
            }
            records.append(
                row | typed | renamed | build_lineage("CSV", "patients.csv", row["id"])
            )
        for row in self.hl7_pid:
            renamed = {
                "patient_id": row["patient_id_list"],
                "gender": row["sex"],
                "zip": row["postal_code"],
            }
            derived = {
                "birth_date": _to_midnight(row["dob_date"]),
                "address": row["street_1"] + row["street_2"],
            }
            records.append(
                row | renamed | derived | build_lineage("HL7", "PID", row["message_id"])
            )
        for row in self.ccda_demographics:
            renamed = {
                "patient_id": row["patient_id_extension"],
                "first_name": row["given_name"],
                "last_name": row["family_name"],
                "birth_date": _to_midnight(row["date_of_birth"]),
                "gender": row["gender_code"],
                "ethnicity": row["ethnicity_code"],
                "address": row["street_address_line"],
                "zip": row["postal_code"],
            }
            records.append(
                row
                | renamed
                | build_lineage(
                    "CCDA", "V_PATIENT_DEMOGRAPHICS", row["patient_id_extension"]
                )
            )
        return [
            {name: trim(record.get(name)) or "Unknown" for name in PATIENT_TEXT_COLUMNS}
            | {name: record.get(name) for name in (*PATIENT_VALUE_COLUMNS, "arrival")}
            | {"created_at": RUN_TIME, "updated_at": RUN_TIME}
            for record in records
        ]

    @cached_property
    def best_patient_records(self):
        def survivorship_key(row):
            return (
                ["CCDA", "HL7", "CSV"].index(row["source_system"]),
                row["record_source_id"],
                row["arrival"],
            )

        rows_by_patient = group_by(self.silver_patient_load, "patient_id")
        return {
            patient_id: max(rows, key=survivorship_key)
            for (patient_id,), rows in rows_by_patient.items()
            if patient_id != "Unknown"
        }

    @cached_property
    def silver_patient_merge(self):
        target = {}
        for run_time, run in ((EARLIER_RUN_TIME, self.earlier), (RUN_TIME, self)):
            for patient_id, row in run.best_patient_records.items():
                target_row = target.setdefault(
                    patient_id, row | {"created_at": run_time}
                )
                target_row |= {
                    name: row[name]
                    for name in PATIENT_TEXT_COLUMNS + PATIENT_VALUE_COLUMNS
                    if row[name] not in (None, "Unknown")
                }
                target_row["updated_at"] = run_time
        return list(target.values())

    @cached_property
    def patient_crosswalk(self):
        columns = (
            "source_system",
            "source_patient_id",
            "first_name",
            "last_name",
            "dob",
            "sex",
            "arrival",
        )
        pid_segments = [
            rows[0]
            for (_, message_row), rows in group_by(
                self.hl7_pid, "filename", "message_row"
            ).items()
            if message_row
        ]
        records = [
            (
                "CSV",
                r["id"],
                r["first_name"],
                r["last_name"],
                day(parse_wall_clock(r["birthdate"], ISO)),
                r["gender"],
                r["arrival"],
            )
            for r in self.extract("patients")
        ]
        records += [
            (
                "HL7",
                r["patient_id"],
                r["first_name"],
                r["last_name"],
                r["dob_date"],
                r["sex"],
                r["arrival"],
            )
            for r in pid_segments
        ]
        records += [
            (
                "CCDA",
                r["patient_id"],
                r["given_name"],
                r["family_name"],
                r["date_of_birth"],
                r["gender_code"],
                r["arrival"],
            )
            for r in self.ccda_demographics
        ]
        rows = []
        records_with_id = [
            dict(zip(columns, record)) for record in records if known(record[1])
        ]
        for (source, patient_id), group in group_by(
            records_with_id, *columns[:2]
        ).items():
            row = get_latest_arrival(group)
            row |= {
                name: upper(trim(row[name]))
                for name in ("first_name", "last_name", "sex")
            }
            demographics = [row[name] for name in columns[2:6]]
            if all(demographics):
                rows.append(
                    row
                    | {
                        "mpi_id": md5("|".join(map(str, demographics))),
                        "match_method": "DEMOGRAPHIC",
                    }
                )
            else:
                rows.append(
                    row
                    | {
                        "mpi_id": md5(source, "|", patient_id),
                        "match_method": "SOURCE_ID",
                    }
                )
        return rows

    @cached_property
    def master_ids(self):
        return {
            (row["source_system"], row["source_patient_id"]): row["mpi_id"]
            for row in self.patient_crosswalk
        }

    def latest_by_id(self, entity):
        return {
            key: get_latest_arrival(rows)
            for (key,), rows in group_by(self.extract(entity), "id").items()
            if key
        }

    @cached_property
    def master_patients(self):
        patients_by_id = self.latest_by_id("patients")
        rows = []
        for (mpi_id,), group in group_by(self.patient_crosswalk, "mpi_id").items():
            row = {"mpi_id": mpi_id}
            for source in ("hl7", "csv"):
                source_ids = [
                    r["source_patient_id"]
                    for r in group
                    if r["source_system"] == source.upper()
                ]
                row[f"{source}_patient_id"] = min(source_ids, default=None)
            patient = patients_by_id.get(row["csv_patient_id"], {})
            row |= {
                name: patient.get(name)
                for name in ("first_name", "last_name", "city", "state")
            }
            rows.append(
                row
                | {
                    "dob": day(parse_wall_clock(patient.get("birthdate"), ISO)),
                    "sex": patient.get("gender"),
                }
            )
        return rows

    @cached_property
    def patient_identity_clusters(self):
        id_groups = [
            [
                identifier.split("^")[0]
                for identifier in row["patient_id_list"].split("~")
            ]
            for row in self.hl7_pid
        ]
        id_groups += [
            [identifier["extension"] for identifier in document["ids"]]
            for document in self.ccda_identifiers
        ]
        id_groups += [[row["id"]] for row in self.extract("patients")]
        cluster_by_id = {}
        for id_group in id_groups:
            merged = set().union(
                *(
                    cluster_by_id.get(identifier, {identifier})
                    for identifier in map(trim, id_group)
                    if known(identifier)
                )
            )
            cluster_by_id |= dict.fromkeys(merged, merged)
        return [
            {
                "identifier": identifier,
                "cluster_id": min(cluster),
                "cluster_size": len(cluster),
            }
            for identifier, cluster in cluster_by_id.items()
        ]

    def _directory(self, entity):
        return [
            [value or "" for value in row["field_values"]]
            for row in self.csv_bronze_load
            if row["entity"] == entity
        ]

    @cached_property
    def providers(self):
        records = [
            {
                "csv": fields[0],
                "text": f"{fields[2].upper()}|{fields[1]}",
                "provider_name": fields[2].upper(),
                "organization_id": fields[1],
            }
            for fields in self._directory("providers")
        ]
        for row in self.hl7_pv1:
            provider_id, last_name, first_name = (
                row[f"attending_{field}"]
                or row[f"referring_{field}"]
                or row[f"consulting_{field}"]
                or row[f"admitting_{field}"]
                for field in ("id", "last_name", "first_name")
            )
            name = (
                (
                    f"{last_name}, {first_name}"
                    if last_name and first_name
                    else last_name or first_name
                )
                .upper()
                .strip(" ")
            )
            match_key = f"{last_name}|{first_name}|".upper() + row["loc_facility"]
            records.append(
                {
                    "hl7": provider_id,
                    "text": match_key,
                    "provider_name": name,
                    "organization_id": row["loc_facility"],
                }
            )
        return _roll_up_records(
            records, "provider", "PROV:", "provider_name", "organization_id"
        )

    @cached_property
    def facilities(self):
        records = [
            {"hl7": row["loc_facility"], "text": row["loc_description"].upper()}
            for row in self.hl7_pv1
        ]
        records += [
            {
                "csv": fields[0],
                "text": fields[1].upper(),
                "city": fields[3].upper(),
                "state": fields[4].upper(),
            }
            for fields in self._directory("organizations")
        ]
        facility_records = [
            record | {"facility_name": record["text"]} for record in records
        ]
        return _roll_up_records(
            facility_records, "facility", "FAC:", "facility_name", "city", "state"
        )

    @cached_property
    def payers(self):
        records = [
            {"csv": fields[0], "text": fields[1].upper()}
            for fields in self._directory("payers")
        ]
        records += [
            {
                "hl7": row["plan_id_code"] or row["company_id_code"],
                "text": (row["plan_id_desc"] or row["company_name"]).upper(),
            }
            for row in self.hl7_in1
        ]
        return _roll_up_records(
            [record | {"payer_name": record["text"]} for record in records],
            "payer",
            "PAY:",
            "payer_name",
        )

    patient_dim_upsert = _upsert_table_property("master_patients", "mpi_id")
    provider_crosswalk_upsert = _upsert_table_property("providers", "mpi_provider_id")
    facility_crosswalk_upsert = _upsert_table_property("facilities", "mpi_facility_id")
    payer_crosswalk_upsert = _upsert_table_property("payers", "mpi_payer_id")
