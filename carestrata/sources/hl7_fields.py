"""Map the columns of the eleven segment tables to HL7 v2 fields and components."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from carestrata.functions.reuse import built_once
from carestrata.functions.text import ColumnOrName, empty_to_null, matches, or_empty
from carestrata.functions.times import hl7_instant, parse_prefix_timestamp_ntz


def split_line(line: ColumnOrName) -> Column:
    """Split a segment into fields. Index 0 is the segment type and index n is field n."""
    return F.split(line, r"\|")


def split_repetitions(field: ColumnOrName) -> Column:
    return F.split(field, "~")


def component(field: ColumnOrName, position: int) -> Column:
    """Extract a component by 1-based position. Return '' if it is missing, and null only if the field is null."""
    if position == 1:
        return F.substring_index(field, "^", 1)
    return F.nvl2(
        field, or_empty(F.get(F.split(field, r"\^"), position - 1)), F.lit(None)
    )


class Field(NamedTuple):
    """A column's field and component position within a segment, with an optional conversion function."""

    number: int
    component: int | None = None
    convert: Callable[[Column], Column] | None = None


def _composite_fields(
    raw_column: str, field_number: int, *components: str
) -> dict[str, Field]:
    """Map `raw_column` to the whole field and `components` to its leading components, in order."""
    return {
        raw_column: Field(field_number),
        **{name: Field(field_number, k) for k, name in enumerate(components, 1)},
    }


def _prefixed_fields(
    prefix: str, field_number: int, *components: str
) -> dict[str, Field]:
    return _composite_fields(
        f"{prefix}_raw", field_number, *(f"{prefix}_{name}" for name in components)
    )


def _timestamp_fields(prefix: str, field_number: int) -> dict[str, Field]:
    return {
        f"{prefix}_raw": Field(field_number),
        f"{prefix}_tz": Field(field_number, convert=hl7_instant),
    }


def _person_name_fields(prefix: str, field_number: int) -> dict[str, Field]:
    return _composite_fields(
        f"{prefix}_name_raw",
        field_number,
        *(f"{prefix}_{part}_name" for part in ("last", "first", "middle")),
    )


def _address_fields(prefix: str, field_number: int) -> dict[str, Field]:
    parts = ("street_1", "street_2", "city", "state", "postal")
    return _composite_fields(
        f"{prefix}_address_raw", field_number, *(f"{prefix}_{part}" for part in parts)
    )


def _clinician_fields(role: str, field_number: int) -> dict[str, Field]:
    return {
        f"{role}_{part}": Field(field_number, k)
        for k, part in enumerate(("id", "last_name", "first_name"), 1)
    }


def _parse_leading_date(text: Column) -> Column:
    return F.to_date(parse_prefix_timestamp_ntz(text, 8))


def _parse_birth_time(text: Column) -> Column:
    """Parse a birth timestamp, falling back to the date if the time of day is invalid."""
    return F.coalesce(
        parse_prefix_timestamp_ntz(text, 14), parse_prefix_timestamp_ntz(text, 8)
    )


def _parse_identification_time(text: Column) -> Column:
    return F.when(
        text.rlike(r"\A\d{14}"), parse_prefix_timestamp_ntz(text, 14)
    ).otherwise(parse_prefix_timestamp_ntz(text, 8))


def _min_repetition(text: Column) -> Column:
    return F.array_min(split_repetitions(text))


def _join_sorted_repetitions(text: Column) -> Column:
    return F.array_join(F.sort_array(split_repetitions(text)), ", ")


def _clean_room(text: Column) -> Column:
    return empty_to_null(F.regexp_replace(text, r"\A[-\s]+", ""))


def _parse_room_number(text: Column) -> Column:
    room = _clean_room(text)
    return F.when(matches(room, r"\d{1,18}"), room.try_cast("long"))


def _to_title_case(text: Column) -> Column:
    return F.initcap(F.trim(text))


SEGMENTS: dict[str, dict[str, Field]] = {
    "PID": {
        "patient_id_list": Field(3),
        "patient_name_raw": Field(5),
        "dob_raw": Field(7),
        "sex": Field(8),
        "address_raw": Field(11),
        "last_name": Field(5, 1),
        "first_name": Field(5, 2),
        "middle_name": Field(5, 3),
        "dob_date": Field(7, convert=_parse_leading_date),
        "dob_ts_ntz": Field(7, convert=_parse_birth_time),
        "dob_ts_tz": Field(7, convert=hl7_instant),
        "street_1": Field(11, 1),
        "street_2": Field(11, 2),
        "city": Field(11, 3),
        "state": Field(11, 4),
        "postal_code": Field(11, 5),
        "country": Field(11, 6),
    },
    "EVN": {
        "event_type_code": Field(1),
        **_timestamp_fields("recorded_dt", 2),
        **_timestamp_fields("planned_dt", 3),
        "event_reason_code": Field(4),
        "operator_id_raw": Field(5),
        **_timestamp_fields("event_occurred", 6),
        "event_facility": Field(7),
    },
    "AL1": {
        "set_id": Field(1),
        **_prefixed_fields("allergy_type", 2, "code", "desc"),
        **_prefixed_fields("allergen", 3, "code", "text", "code_system"),
        **_prefixed_fields("severity", 4, "code", "desc"),
        "reaction_raw": Field(5),
        "reaction_first": Field(5, convert=_min_repetition),
        "reaction_list": Field(5, convert=_join_sorted_repetitions),
        **_timestamp_fields("id_dt", 6),
        "id_dt_ntz": Field(6, convert=_parse_identification_time),
        "id_dt_date": Field(6, convert=_parse_leading_date),
    },
    "PV1": {
        "set_id": Field(1),
        "patient_class": Field(2),
        "assigned_location_raw": Field(3),
        "admission_type": Field(4),
        "preadmit_number": Field(5),
        "prior_location_raw": Field(6),
        "attending_raw": Field(7),
        "referring_raw": Field(8),
        "consulting_raw": Field(9),
        "hospital_service_raw": Field(10),
        "vip_indicator": Field(16),
        "admitting_raw": Field(17),
        "patient_type": Field(18),
        "visit_number_raw": Field(19),
        "admit_dt_raw": Field(44),
        "discharge_dt_raw": Field(45),
        "loc_point_of_care": Field(3, 1),
        "loc_room_raw": Field(3, 2),
        "loc_room": Field(3, 2, _clean_room),
        "loc_room_numeric": Field(3, 2, _parse_room_number),
        "loc_facility": Field(3, 4),
        "loc_building": Field(3, 7),
        "loc_floor": Field(3, 8),
        "loc_description": Field(3, 9),
        "prior_point_of_care": Field(6, 1),
        "prior_room": Field(6, 2),
        "prior_facility": Field(6, 4),
        **_clinician_fields("attending", 7),
        **_clinician_fields("referring", 8),
        **_clinician_fields("consulting", 9),
        **_clinician_fields("admitting", 17),
        "hospital_service_code": Field(10, 1),
        "hospital_service_desc": Field(10, 2, _to_title_case),
        "visit_number": Field(19, 1),
        "visit_assigning_authority": Field(19, 4),
        "admit_dt_tz": Field(44, convert=hl7_instant),
        "discharge_dt_tz": Field(45, convert=hl7_instant),
    },
    "IN1": {
        "set_id": Field(1),
        **_prefixed_fields("plan_id", 2, "code", "desc"),
        **_prefixed_fields("company_id", 3, "code", "desc"),
        "company_name": Field(4),
        **_address_fields("company", 5),
        "company_contact_person": Field(6),
        "company_phone": Field(7),
        "group_name": Field(9),
        **_prefixed_fields("plan_type", 15, "code", "desc"),
        **_person_name_fields("insured", 16),
        "insured_relationship": Field(17),
        **_timestamp_fields("insured_dob", 18),
        **_address_fields("insured", 19),
        "assign_benefits": Field(20),
        "coordination_of_benefits": Field(21),
        **_timestamp_fields("notice_admission_dt", 24),
    },
    "GT1": {
        "set_id": Field(1),
        **_person_name_fields("guarantor", 3),
        **_address_fields("guarantor", 5),
        "guarantor_phone_home": Field(6),
        "guarantor_phone_business": Field(7),
        **_timestamp_fields("guarantor_dob", 8),
        "guarantor_sex": Field(9),
        "guarantor_relationship": Field(11),
        "guarantor_ssn": Field(12),
    },
    "DG1": {
        "set_id": Field(1),
        "coding_method": Field(2),
        **_prefixed_fields("diagnosis", 3, "code", "text", "system"),
        "diagnosis_desc": Field(4),
        **_timestamp_fields("diagnosis_dt", 5),
        "diagnosis_type": Field(6),
    },
    "ORC": {
        "order_control": Field(1),
        "placer_order_number": Field(2),
        "filler_order_number": Field(3),
        "order_status": Field(5),
        **_timestamp_fields("transaction_dt", 9),
        **_prefixed_fields("ordering_provider", 12, "id", "last", "first"),
    },
    "OBR": {
        "set_id": Field(1),
        "placer_order_number": Field(2),
        "filler_order_number": Field(3),
        **_prefixed_fields("usi", 4, "code", "text", "system"),
        "priority": Field(5),
        **_timestamp_fields("observation_dt", 7),
        "result_status": Field(25),
    },
    "OBX": {
        "set_id": Field(1),
        "value_type": Field(2),
        **_prefixed_fields("observation_id", 3, "code", "text", "system"),
        "observation_value": Field(5),
        **_prefixed_fields("units", 6, "code", "text"),
        "reference_range": Field(7),
        "abnormal_flags": Field(8),
        "result_status": Field(11),
        **_timestamp_fields("observation_dt", 14),
    },
    "NTE": {"set_id": Field(1), "source": Field(2), "comment": Field(3)},
}

# Field position overrides by layout and segment type. The legacy layout supports reconciliation with older
# warehouses, which read order segments one field early and six other fields from the wrong position.
LAYOUTS: dict[str, dict[str, dict[int, int]]] = {
    "standard": {},
    "legacy": {
        "PV1": {16: 15, 17: 16},
        "IN1": {9: 10},
        "GT1": {12: 14},
        "DG1": {5: 6, 6: 7},
        **{
            kind: {field.number: field.number - 1 for field in SEGMENTS[kind].values()}
            for kind in ("ORC", "OBR", "OBX", "NTE")
        },
    },
}


def build_field_columns(
    kind: str, fields: str, column_names: Iterable[str], layout: str = "standard"
) -> dict[str, Column]:
    """Build the requested columns for segment type `kind` from `fields`, an array column produced by `split_line`."""
    return {
        name: _build_field_column(kind, fields, name, layout) for name in column_names
    }


@built_once
def _build_field_column(kind: str, fields: str, name: str, layout: str) -> Column:
    field = SEGMENTS[kind][name]
    text = or_empty(
        F.get(fields, LAYOUTS[layout].get(kind, {}).get(field.number, field.number))
    )
    if field.component:
        text = component(text, field.component)
    return field.convert(text) if field.convert else text
