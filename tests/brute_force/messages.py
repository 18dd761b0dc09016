"""Plain-Python reference implementation of HL7 file and segment parsing."""

from __future__ import annotations

import re
from functools import cached_property

from tests.brute_force.values import (
    HL7,
    day,
    group_by,
    parse_instant,
    parse_leading_time,
    select_columns,
)

PATIENT = ("patient_id", "patient_id_type", "patient_id_auth", "patient_id_facility")

# Entries are column=field or column=field.component; a trailing "t" parses the field as a UTC timestamp.
FIELD_POSITIONS = {
    "PID": """patient_id_list=3 patient_name_raw=5 last_name=5.1 first_name=5.2 middle_name=5.3 dob_raw=7 dob_ts_tz=7t
        sex=8 address_raw=11 street_1=11.1 street_2=11.2 city=11.3 state=11.4 postal_code=11.5 country=11.6""",
    "EVN": """event_type_code=1 recorded_dt_raw=2 recorded_dt_tz=2t planned_dt_raw=3 planned_dt_tz=3t
        event_reason_code=4 operator_id_raw=5 event_occurred_raw=6 event_occurred_tz=6t event_facility=7""",
    "AL1": """set_id=1 allergy_type_raw=2 allergy_type_code=2.1 allergy_type_desc=2.2 allergen_raw=3 allergen_code=3.1
        allergen_text=3.2 allergen_code_system=3.3 severity_raw=4 severity_code=4.1 severity_desc=4.2 reaction_raw=5
        id_dt_raw=6 id_dt_tz=6t""",
    "PV1": """set_id=1 patient_class=2 assigned_location_raw=3 loc_point_of_care=3.1 loc_room_raw=3.2 loc_facility=3.4
        loc_building=3.7 loc_floor=3.8 loc_description=3.9 admission_type=4 preadmit_number=5 prior_location_raw=6
        prior_point_of_care=6.1 prior_room=6.2 prior_facility=6.4 attending_raw=7 attending_id=7.1
        attending_last_name=7.2 attending_first_name=7.3 referring_raw=8 referring_id=8.1 referring_last_name=8.2
        referring_first_name=8.3 consulting_raw=9 consulting_id=9.1 consulting_last_name=9.2 consulting_first_name=9.3
        hospital_service_raw=10 hospital_service_code=10.1 hospital_service_desc=10.2 vip_indicator=16
        admitting_raw=17 admitting_id=17.1 admitting_last_name=17.2 admitting_first_name=17.3 patient_type=18
        visit_number_raw=19 visit_number=19.1 visit_assigning_authority=19.4 admit_dt_raw=44 admit_dt_tz=44t
        discharge_dt_raw=45 discharge_dt_tz=45t""",
    "IN1": """set_id=1 plan_id_raw=2 plan_id_code=2.1 plan_id_desc=2.2 company_id_raw=3 company_id_code=3.1
        company_id_desc=3.2 company_name=4 company_address_raw=5 company_street_1=5.1 company_street_2=5.2
        company_city=5.3 company_state=5.4 company_postal=5.5 company_contact_person=6 company_phone=7 group_name=9
        plan_type_raw=15 plan_type_code=15.1 plan_type_desc=15.2 insured_name_raw=16 insured_last_name=16.1
        insured_first_name=16.2 insured_middle_name=16.3 insured_relationship=17 insured_dob_raw=18 insured_dob_tz=18t
        insured_address_raw=19 insured_street_1=19.1 insured_street_2=19.2 insured_city=19.3 insured_state=19.4
        insured_postal=19.5 assign_benefits=20 coordination_of_benefits=21 notice_admission_dt_raw=24
        notice_admission_dt_tz=24t""",
    "GT1": """set_id=1 guarantor_name_raw=3 guarantor_last_name=3.1 guarantor_first_name=3.2 guarantor_middle_name=3.3
        guarantor_address_raw=5 guarantor_street_1=5.1 guarantor_street_2=5.2 guarantor_city=5.3 guarantor_state=5.4
        guarantor_postal=5.5 guarantor_phone_home=6 guarantor_phone_business=7 guarantor_dob_raw=8 guarantor_dob_tz=8t
        guarantor_sex=9 guarantor_relationship=11 guarantor_ssn=12""",
    "DG1": """set_id=1 coding_method=2 diagnosis_raw=3 diagnosis_code=3.1 diagnosis_text=3.2 diagnosis_system=3.3
        diagnosis_desc=4 diagnosis_dt_raw=5 diagnosis_dt_tz=5t diagnosis_type=6""",
    "ORC": """order_control=1 placer_order_number=2 filler_order_number=3 order_status=5 transaction_dt_raw=9
        transaction_dt_tz=9t ordering_provider_raw=12 ordering_provider_id=12.1 ordering_provider_last=12.2
        ordering_provider_first=12.3""",
    "OBR": """set_id=1 placer_order_number=2 filler_order_number=3 usi_raw=4 usi_code=4.1 usi_text=4.2 usi_system=4.3
        priority=5 observation_dt_raw=7 observation_dt_tz=7t result_status=25""",
    "OBX": """set_id=1 value_type=2 observation_id_raw=3 observation_id_code=3.1 observation_id_text=3.2
        observation_id_system=3.3 observation_value=5 units_raw=6 units_code=6.1 units_text=6.2 reference_range=7
        abnormal_flags=8 result_status=11 observation_dt_raw=14 observation_dt_tz=14t""",
    "NTE": "set_id=1 source=2 comment=3",
}


def split_part(text, separator, index):
    parts = text.split(separator)
    return parts[index] if index < len(parts) else ""


def _parse_fields(segment_type, line):
    row = {}
    for name, field, component, is_timestamp in re.findall(
        r"(\w+)=(\d+)(?:\.(\d+))?(t?)", FIELD_POSITIONS[segment_type]
    ):
        text = split_part(line, "|", int(field))
        row[name] = (
            parse_instant(text, HL7)
            if is_timestamp
            else split_part(text, "^", int(component) - 1) if component else text
        )
    if segment_type == "PID":
        birth_ts = parse_leading_time(row["dob_raw"], 8)
        row |= {
            "dob_date": day(birth_ts),
            "dob_ts_ntz": parse_leading_time(row["dob_raw"], 14) or birth_ts,
        }
    if segment_type == "AL1":
        reactions = sorted(row["reaction_raw"].split("~"))
        raw_ts = row["id_dt_raw"]
        row |= {"reaction_first": reactions[0], "reaction_list": ", ".join(reactions)}
        row |= {
            "id_dt_ntz": parse_leading_time(
                raw_ts, 14 if re.match(r"\d{14}", raw_ts) else 8
            ),
            "id_dt_date": day(parse_leading_time(raw_ts, 8)),
        }
    if segment_type == "PV1":
        room = row["loc_room_raw"].lstrip("- \t")
        row |= {
            "loc_room": room or None,
            "loc_room_numeric": (
                int(room) if re.fullmatch("[0-9]{1,18}", room) else None
            ),
        }
        row["hospital_service_desc"] = " ".join(
            map(str.capitalize, row["hospital_service_desc"].strip(" ").split(" "))
        )
    return row


def _segment_table_property(segment_type):
    def build_table(self):
        patients = {
            (m["filename"], m["message_row"]): m for m in self.hl7_best_patient_id
        }
        null_patient = dict.fromkeys((*PATIENT, "patient_id_list"))
        return [
            line
            | patients.get((line["filename"], line["message_row"]), null_patient)
            | _parse_fields(segment_type, line["line"])
            for line in self.hl7_bronze_load
            if line["segment_type"] == segment_type
        ]

    return cached_property(build_table)


class Messages:
    def __init__(self, tables):
        self.tables = tables

    @cached_property
    def hl7_bronze_load(self):
        rows = []
        for file in self.tables["hl7_files"]:
            if not file["filename"].endswith((".hl7", ".txt")) or not file["file_text"]:
                continue
            raw_lines = re.split("\r\n|\r|\n", file["file_text"])
            message = {"message_row": None, "message_id": None}
            for line_number, raw_line in enumerate(
                raw_lines if raw_lines[-1] else raw_lines[:-1], 1
            ):
                line = None if raw_line in ("", "NULL") else raw_line
                segment_type = line and line.split("|")[0]
                if segment_type == "MSH":
                    message = {
                        "message_row": line_number,
                        "message_id": split_part(line, "|", 9),
                    }
                lineage = {
                    "file_row_number": line_number,
                    "arrival": (file["load_ts"], file["filename"], line_number),
                }
                rows.append(
                    select_columns(file, "filename", "load_ts")
                    | lineage
                    | message
                    | {"segment_type": segment_type, "line": line}
                )
        return rows

    @cached_property
    def hl7_best_patient_id(self):
        rows = []
        for (_, message_row), lines in group_by(
            self.hl7_bronze_load, "filename", "message_row"
        ).items():
            if message_row is None:
                continue
            row = select_columns(
                lines[0], "filename", "message_row", "message_id"
            ) | dict.fromkeys((*PATIENT, "patient_id_list"))
            pid_segments = [
                line["line"] for line in lines if line["segment_type"] == "PID"
            ]
            if pid_segments:
                row["patient_id_list"] = split_part(pid_segments[0], "|", 3)
                identifiers = row["patient_id_list"].split("~")
                preferred_id = max(
                    identifiers,
                    key=lambda identifier: (
                        split_part(identifier, "^", 4) in ("MR", "PI", "RI"),
                        split_part(identifier, "^", 3),
                    ),
                )
                row |= {
                    name: split_part(preferred_id, "^", index)
                    for name, index in zip(PATIENT, (0, 4, 3, 5))
                }
            rows.append(row)
        return rows

    hl7_pid = _segment_table_property("PID")
    hl7_evn = _segment_table_property("EVN")
    hl7_al1 = _segment_table_property("AL1")
    hl7_pv1 = _segment_table_property("PV1")
    hl7_in1 = _segment_table_property("IN1")
    hl7_gt1 = _segment_table_property("GT1")
    hl7_dg1 = _segment_table_property("DG1")
    hl7_orc = _segment_table_property("ORC")
    hl7_obr = _segment_table_property("OBR")
    hl7_obx = _segment_table_property("OBX")
    hl7_nte = _segment_table_property("NTE")

    @cached_property
    def hl7_order_results(self):
        requests = group_by(self.hl7_obr, "filename", "message_row")
        orders = group_by(
            [o for o in self.hl7_orc if o["transaction_dt_tz"]],
            "placer_order_number",
            "order_control",
        )

        def get_earliest_order(order_number, order_control):
            matches = orders[order_number, order_control] if order_number else []
            return min(
                matches,
                key=lambda order: (order["transaction_dt_tz"], order["arrival"]),
                default={},
            )

        rows = []
        for result in self.hl7_obx:
            message_requests = (
                requests[result["filename"], result["message_row"]]
                if result["message_row"]
                else []
            )
            preceding_requests = [
                request
                for request in message_requests
                if request["file_row_number"] < result["file_row_number"]
            ]
            request = (
                preceding_requests[-1]
                if preceding_requests
                else {"placer_order_number": None, "usi_code": None}
            )
            new_order = get_earliest_order(request["placer_order_number"], "NW")
            ordered_ts = new_order.get("transaction_dt_tz")
            reported_ts = get_earliest_order(request["placer_order_number"], "RE").get(
                "transaction_dt_tz"
            )
            order_fields = {
                "ordering_provider_id": new_order.get("ordering_provider_id"),
                "ordered_ts": ordered_ts,
                "reported_ts": reported_ts,
                "turnaround_seconds": ordered_ts
                and reported_ts
                and int((reported_ts - ordered_ts).total_seconds()),
            }
            rows.append(
                result
                | select_columns(request, "placer_order_number", "usi_code")
                | order_fields
            )
        return rows
