"""DuckDB reference queries that compute expected HL7 test results from the feed tables using windows and joins.

Timezone-aware timestamps are represented as naive UTC timestamps.
"""

RAW_LINES = r"""
SELECT filename, file_row_number, split_part(line, '|', 1) || left(line, 0) AS segment_type, line, load_ts
FROM (
    SELECT filename, load_ts, generate_subscripts(texts, 1)::BIGINT AS file_row_number,
           nullif(nullif(unnest(texts), ''), 'NULL') AS line
    FROM (
        SELECT *, regexp_split_to_array(regexp_replace(file_text, '(\r\n|\r|\n)\z', ''), '\r\n|\r|\n') AS texts
        FROM hl7_files
        WHERE file_text <> '' AND (filename LIKE '%.hl7' OR filename LIKE '%.txt')
    )
)"""

# `stamped` assigns each line to its message, `chosen` selects one patient ID per message, and `segments` joins them.
_SEGMENTS_CTE = f"""
WITH stamped AS (
    SELECT *,
           last_value(CASE segment_type WHEN 'MSH' THEN file_row_number END IGNORE NULLS) OVER file AS message_row,
           last_value(CASE segment_type WHEN 'MSH' THEN split_part(line, '|', 10) END IGNORE NULLS) OVER file
               AS message_id
    FROM ({RAW_LINES})
    WINDOW file AS (PARTITION BY filename ORDER BY file_row_number)
), identifiers AS (
    SELECT *, unnest(string_split(id_list, '~')) AS id, generate_subscripts(string_split(id_list, '~'), 1) AS place
    FROM (
        SELECT filename, message_row, split_part(arg_min(line, file_row_number), '|', 4) AS id_list
        FROM stamped WHERE segment_type = 'PID' GROUP BY ALL
    )
), chosen AS (
    SELECT filename, message_row, id_list, split_part(id, '^', 1) AS patient_id,
           split_part(id, '^', 5) AS patient_id_type, split_part(id, '^', 4) AS patient_id_auth,
           split_part(id, '^', 6) AS patient_id_facility
    FROM identifiers
    QUALIFY row_number() OVER (
        PARTITION BY filename, message_row
        ORDER BY patient_id_type IN ('MR', 'PI', 'RI') DESC, patient_id_auth DESC, place
    ) = 1
), segments AS (
    SELECT * FROM stamped LEFT JOIN chosen USING (filename, message_row)
)"""
_PATIENT_COLUMNS = "patient_id, patient_id_type, patient_id_auth, patient_id_facility"


def _field(field_number: int, component: int | None = None) -> str:
    field_expr = f"split_part(line, '|', {field_number + 1})"
    return f"split_part({field_expr}, '^', {component})" if component else field_expr


def _parse_local_timestamp(expr: str) -> str:
    is_valid = rf"regexp_full_match({expr}, '\d{{8}}(\d{{6}}([+-](0\d|1[0-7])[0-5]\d)?)?') AND {expr} >= '0001'"
    return f"CASE WHEN {is_valid} THEN try_strptime(rpad({expr}, 14, '0'), '%Y%m%d%H%M%S') END"


def _parse_utc_timestamp(expr: str) -> str:
    hours, minutes = (
        f"coalesce(try_cast({expr}[{start}:{start + 1}] AS INT), 0)"
        for start in (16, 18)
    )
    return f"{_parse_local_timestamp(expr)} - to_minutes(if({expr}[15] = '-', -1, 1) * ({hours} * 60 + {minutes}))"


def _parse_timestamp_prefix(expr: str, prefix_length: int) -> str:
    return f"CASE WHEN length({expr}) >= {prefix_length} THEN {_parse_local_timestamp(f'left({expr}, {prefix_length})')} END"


def _columns(field_number: int, field_alias: str, *component_aliases: str) -> str:
    """Build a SELECT list for a field and its leading components, skipping any whose alias is '_'."""
    aliased_exprs = [
        (_field(field_number, i or None), alias)
        for i, alias in enumerate((field_alias, *component_aliases))
        if alias != "_"
    ]
    return ", ".join(f'{expr} AS "{alias}"' for expr, alias in aliased_exprs)


def _prefixed_columns(field_number: int, prefix: str, names: str) -> str:
    return _columns(
        field_number,
        *(name if name == "_" else f"{prefix}_{name}" for name in names.split()),
    )


def _field_columns(**field_numbers: int) -> str:
    return ", ".join(
        _columns(field_number, alias) for alias, field_number in field_numbers.items()
    )


def _timestamp_columns(field_number: int, prefix: str) -> str:
    return f"{_field(field_number)} AS {prefix}_raw, {_parse_utc_timestamp(_field(field_number))} AS {prefix}_tz"


def _segment_query(segment_type: str, *columns: str) -> str:
    select_list = ", ".join(
        ("filename, file_row_number, message_id", *columns, _PATIENT_COLUMNS)
    )
    return f"{_SEGMENTS_CTE}\nSELECT {select_list} FROM segments WHERE segment_type = '{segment_type}'"


STAMPED_LINES = f"""{_SEGMENTS_CTE}
SELECT filename, file_row_number, segment_type, line, message_row, message_id FROM stamped"""

BEST_PATIENT_IDS = f"""{_SEGMENTS_CTE}
SELECT filename, message_row, message_id, id_list AS patient_id_list, {_PATIENT_COLUMNS}
FROM segments WHERE segment_type = 'MSH'"""

PATIENTS = _segment_query(
    "PID",
    _field_columns(
        patient_id_list=3, patient_name_raw=5, dob_raw=7, sex=8, address_raw=11
    ),
    _columns(5, "_", "last_name", "first_name", "middle_name"),
    f"({_parse_timestamp_prefix('dob_raw', 8)})::DATE AS dob_date",
    f"coalesce({_parse_timestamp_prefix('dob_raw', 14)}, dob_date) AS dob_ts_ntz",
    f"{_parse_utc_timestamp('dob_raw')} AS dob_ts_tz",
    _columns(
        11, "_", "street_1", "street_2", "city", "state", "postal_code", "country"
    ),
)
EVENTS = _segment_query(
    "EVN",
    _field_columns(event_type_code=1),
    _timestamp_columns(2, "recorded_dt"),
    _timestamp_columns(3, "planned_dt"),
    _field_columns(event_reason_code=4, operator_id_raw=5),
    _timestamp_columns(6, "event_occurred"),
    _field_columns(event_facility=7),
)
ALLERGIES = _segment_query(
    "AL1",
    _field_columns(set_id=1),
    _prefixed_columns(2, "allergy_type", "raw code desc"),
    _prefixed_columns(3, "allergen", "raw code text code_system"),
    _prefixed_columns(4, "severity", "raw code desc"),
    _field_columns(reaction_raw=5),
    "list_min(string_split(reaction_raw, '~')) AS reaction_first",
    "array_to_string(list_sort(string_split(reaction_raw, '~')), ', ') AS reaction_list",
    _timestamp_columns(6, "id_dt"),
    rf"if(regexp_matches(id_dt_raw, '^\d{{14}}'), {_parse_timestamp_prefix('id_dt_raw', 14)}, {_parse_timestamp_prefix('id_dt_raw', 8)})"
    " AS id_dt_ntz",
    f"({_parse_timestamp_prefix('id_dt_raw', 8)})::DATE AS id_dt_date",
    "id_list AS patient_id_list",
)
VISITS = _segment_query(
    "PV1",
    _field_columns(
        set_id=1,
        patient_class=2,
        assigned_location_raw=3,
        admission_type=4,
        preadmit_number=5,
    ),
    _field_columns(
        prior_location_raw=6,
        attending_raw=7,
        referring_raw=8,
        consulting_raw=9,
        hospital_service_raw=10,
    ),
    _field_columns(
        vip_indicator=16, admitting_raw=17, patient_type=18, visit_number_raw=19
    ),
    _field_columns(admit_dt_raw=44, discharge_dt_raw=45),
    _prefixed_columns(3, "loc", "_ point_of_care room_raw"),
    "nullif(ltrim(loc_room_raw, '- \t'), '') AS loc_room",
    r"CASE WHEN regexp_full_match(loc_room, '\d{1,18}') THEN loc_room::BIGINT END AS loc_room_numeric",
    _prefixed_columns(3, "loc", "_ _ _ _ facility _ _ building floor description"),
    _prefixed_columns(6, "prior", "_ point_of_care room _ facility"),
    *(
        _prefixed_columns(field_number, role, "_ id last_name first_name")
        for role, field_number in {
            "attending": 7,
            "referring": 8,
            "consulting": 9,
            "admitting": 17,
        }.items()
    ),
    _columns(10, "_", "hospital_service_code"),
    f"array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN string_split(trim({_field(10, 2)}, ' '), ' ')], ' ')"
    " AS hospital_service_desc",
    _prefixed_columns(19, "visit", "_ number _ _ assigning_authority"),
    f"{_parse_utc_timestamp('admit_dt_raw')} AS admit_dt_tz",
    f"{_parse_utc_timestamp('discharge_dt_raw')} AS discharge_dt_tz",
)
INSURANCE = _segment_query(
    "IN1",
    _field_columns(set_id=1),
    _prefixed_columns(2, "plan_id", "raw code desc"),
    _prefixed_columns(3, "company_id", "raw code desc"),
    _field_columns(company_name=4),
    _prefixed_columns(5, "company", "address_raw street_1 street_2 city state postal"),
    _field_columns(company_contact_person=6, company_phone=7, group_name=9),
    _prefixed_columns(15, "plan_type", "raw code desc"),
    _prefixed_columns(16, "insured", "name_raw last_name first_name middle_name"),
    _field_columns(insured_relationship=17),
    _timestamp_columns(18, "insured_dob"),
    _prefixed_columns(19, "insured", "address_raw street_1 street_2 city state postal"),
    _field_columns(assign_benefits=20, coordination_of_benefits=21),
    _timestamp_columns(24, "notice_admission_dt"),
)
GUARANTORS = _segment_query(
    "GT1",
    _field_columns(set_id=1),
    _prefixed_columns(3, "guarantor", "name_raw last_name first_name middle_name"),
    _prefixed_columns(
        5, "guarantor", "address_raw street_1 street_2 city state postal"
    ),
    _field_columns(guarantor_phone_home=6, guarantor_phone_business=7),
    _timestamp_columns(8, "guarantor_dob"),
    _field_columns(guarantor_sex=9, guarantor_relationship=11, guarantor_ssn=12),
)
DIAGNOSES = _segment_query(
    "DG1",
    _field_columns(set_id=1, coding_method=2),
    _prefixed_columns(3, "diagnosis", "raw code text system"),
    _field_columns(diagnosis_desc=4),
    _timestamp_columns(5, "diagnosis_dt"),
    _field_columns(diagnosis_type=6),
)
ORDERS = _segment_query(
    "ORC",
    _field_columns(
        order_control=1, placer_order_number=2, filler_order_number=3, order_status=5
    ),
    _timestamp_columns(9, "transaction_dt"),
    _prefixed_columns(12, "ordering_provider", "raw id last first"),
)
REQUESTS = _segment_query(
    "OBR",
    _field_columns(set_id=1, placer_order_number=2, filler_order_number=3),
    _prefixed_columns(4, "usi", "raw code text system"),
    _field_columns(priority=5),
    _timestamp_columns(7, "observation_dt"),
    _field_columns(result_status=25),
)
RESULTS = _segment_query(
    "OBX",
    _field_columns(set_id=1, value_type=2),
    _prefixed_columns(3, "observation_id", "raw code text system"),
    _field_columns(observation_value=5),
    _prefixed_columns(6, "units", "raw code text"),
    _field_columns(reference_range=7, abnormal_flags=8, result_status=11),
    _timestamp_columns(14, "observation_dt"),
)
NOTES = _segment_query("NTE", _field_columns(set_id=1, source=2, comment=3))

ORDER_RESULTS = f"""{_SEGMENTS_CTE}, orders AS (
    SELECT *, {_field_columns(control=1, placer=2)}, {_field(12, 1)} AS provider, {_parse_utc_timestamp(_field(9))} AS moment
    FROM segments WHERE segment_type = 'ORC' AND placer <> '' AND moment IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY placer, control ORDER BY moment, load_ts, filename, file_row_number) = 1
), requests AS (
    SELECT filename, message_row, file_row_number, {_field_columns(placer_order_number=2)}, {_field(4, 1)} AS usi_code
    FROM segments WHERE segment_type = 'OBR'
), results AS (
    SELECT *, {_field(3, 1)} AS observation_id_code, {_field_columns(observation_value=5, abnormal_flags=8)}
    FROM segments WHERE segment_type = 'OBX'
)
SELECT r.filename, r.file_row_number, r.patient_id, observation_id_code, observation_value, abnormal_flags,
       placer_order_number, usi_code, placed.provider AS ordering_provider_id, placed.moment AS ordered_ts,
       reported.moment AS reported_ts, date_diff('second', placed.moment, reported.moment) AS turnaround_seconds
FROM results r
ASOF LEFT JOIN requests q
    ON r.filename = q.filename AND r.message_row = q.message_row AND r.file_row_number > q.file_row_number
LEFT JOIN orders placed ON placed.placer = placer_order_number AND placed.control = 'NW'
LEFT JOIN orders reported ON reported.placer = placer_order_number AND reported.control = 'RE'"""

CANCELLED_ORDERS = f"""{_SEGMENTS_CTE}, requests AS (
    SELECT *, {_field_columns(placer=2)}, {_parse_local_timestamp(_field(7))} AS moment
    FROM segments WHERE segment_type = 'OBR' AND upper({_field(25)}) = 'X'
), orders AS (
    SELECT *, {_field_columns(placer=2)}, {_field(12, 1)} AS provider, {_parse_local_timestamp(_field(9))} AS moment
    FROM segments WHERE segment_type = 'ORC' AND placer <> ''
)
SELECT md5(r.placer || 'CANCELLED') AS error_id, md5(coalesce(r.id_list, '')) AS patient_key,
       coalesce(r.moment, o.moment) AS incident_datetime, 'PROCEDURE' AS error_type,
       'ORDER_CANCELLED' AS error_rule_code, o.provider AS ordering_provider_id, 'HL7' AS source_system
FROM requests r LEFT JOIN orders o ON r.placer = o.placer
QUALIFY row_number() OVER (
    PARTITION BY r.placer
    ORDER BY incident_datetime DESC NULLS FIRST, (r.load_ts, r.filename, r.file_row_number) DESC,
             (o.load_ts, o.filename, o.file_row_number) DESC
) = 1"""

STANDARD_ALLERGENS = rf"""
SELECT filename, file_row_number, message_id, patient_id, allergen_code AS iuis_code_text,
       coalesce(
           (SELECT min(m.normalized_display) FROM allergen_map m WHERE lower(m.iuis_code_text) = lower(allergen_code)),
           CASE regexp_replace(lower(allergen_code), '^([a-z]{{3}})\s?([a-z])\s?\d\z', '\1|\2')
               WHEN 'der|f' THEN 'House dust mite (organism)'
               WHEN 'der|p' THEN 'House dust mite (organism)'
               WHEN 'ara|h' THEN 'Peanut (substance)'
               WHEN 'can|f' THEN 'Animal dander (substance)'
               WHEN 'jug|r' THEN 'Tree nut (substance)'
               WHEN 'che|a' THEN 'Tree nut (substance)'
               WHEN 'pen|n' THEN 'Mold (organism)'
               ELSE 'Allergy to substance (finding)'
           END
       ) AS normalized_display
FROM ({ALLERGIES})"""
