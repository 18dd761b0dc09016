"""Reference implementation of the C-CDA tables using DOM traversal."""

from __future__ import annotations

import json
from functools import cached_property
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from tests.brute_force.extracts import Extracts
from tests.brute_force.values import (
    CDA,
    EARLIER_RUN_TIME,
    ISO,
    day,
    group_by,
    parse_leading_time,
    md5,
    select_columns,
    strip,
    parse_wall_clock,
)

V3_NAMESPACE = "urn:hl7-org:v3"
TEXT_FIELDS = (
    "start_raw",
    "stop_raw",
    "description",
    "code_system",
    "code",
    "value",
    "unit",
)
RECORD_TYPES = """medications vitals results problems procedures encounters immunizations functional_status allergies
    plan_of_care social_history""".split()


def find_children(node, name, loose=False):
    nodes = node.childNodes if node else []
    return [
        n
        for n in nodes
        if n.localName == name
        and n.namespaceURI in ((V3_NAMESPACE, None) if loose else (V3_NAMESPACE,))
    ]


def find_child(node, *path, loose=False):
    for name in path:
        node = first(find_children(node, name, loose))
    return node


def find_descendants(node, name, loose=False):
    nodes = node.getElementsByTagNameNS("*", name) if node else []
    return [
        n
        for n in nodes
        if n.namespaceURI in ((V3_NAMESPACE, None) if loose else (V3_NAMESPACE,))
    ]


def find_by_path(node, descendant_name, *child_path):
    nodes = find_descendants(node, descendant_name)
    for name in child_path:
        nodes = [child for parent in nodes for child in find_children(parent, name)]
    return nodes


def first(items):
    return items[0] if items else None


def get_attribute(node, *path):
    node = find_child(node, *path[:-1])
    return node.getAttribute(path[-1]) if node and node.hasAttribute(path[-1]) else None


def _is_text(node):
    return node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE)


def get_direct_text(node, *path):
    node = find_child(node, *path)
    if not node:
        return None
    text = ""
    for child in node.childNodes:
        if child.nodeType == child.ELEMENT_NODE:
            break
        text += child.data if _is_text(child) else ""
    return strip(text)


def _get_nested_text(node):
    return (
        node.data if _is_text(node) else "".join(map(_get_nested_text, node.childNodes))
    )


def _get_cell_texts(row, cell_tag):
    return [
        strip(_get_nested_text(cell))
        for cell in find_children(row, cell_tag, loose=True)
    ]


def parse_narrative(section, description_headers):
    table = first(find_descendants(find_child(section, "text"), "table", loose=True))
    headers, body = _get_cell_texts(
        find_child(table, "thead", "tr", loose=True), "th"
    ), find_child(table, "tbody", loose=True)
    table_rows = [
        _get_cell_texts(row, "td")
        for row in find_children(body or table, "tr", loose=True)
    ]
    if not headers and not body and table_rows:
        headers = table_rows.pop(0)
    headers = [header.lower() for header in headers]

    def get_cell(cells, *header_names):
        index = next(
            (headers.index(name) for name in header_names if name in headers),
            len(cells),
        )
        return cells[index] if index < len(cells) else ""

    rows = []
    for cells in filter(any, table_rows if headers else []):
        code = get_cell(cells, "code", "code / system", "code system")
        has_system = code.startswith("http") and len(code.split()) > 1
        rows.append(
            {
                "start_raw": get_cell(cells, "start", "start date", "start time"),
                "stop_raw": get_cell(cells, "stop", "stop date", "stop time", "end"),
                "description": get_cell(cells, *description_headers),
                "code_system": code.split()[0] if has_system else "",
                "code": code.split()[-1] if has_system else code,
                "value": get_cell(cells, "value", "result", "answer"),
                "unit": get_cell(cells, "unit"),
            }
        )
    return rows


def _find_material(node, name):
    nodes = [node]
    for tag in ("consumable", "manufacturedProduct", "manufacturedMaterial", name):
        nodes = [
            descendant
            for parent in nodes
            for descendant in find_descendants(parent, tag)
        ]
    return first(nodes)


def _parse_times(node, use_value=True):
    start = (
        use_value
        and get_attribute(node, "effectiveTime", "value")
        or get_attribute(node, "effectiveTime", "low", "value")
    )
    return {
        "start_raw": start,
        "stop_raw": get_attribute(node, "effectiveTime", "high", "value"),
    }


def _parse_concept(node, original=False):
    description = get_attribute(node, "displayName") or (
        get_direct_text(node, "originalText") if original else ""
    )
    return {
        "description": description,
        "code_system": get_attribute(node, "codeSystemName"),
        "code": get_attribute(node, "code"),
    }


def _parse_medication(node):
    code_node = _find_material(node, "code")
    row = (
        _parse_concept(code_node, original=True)
        if code_node
        else {"description": get_direct_text(_find_material(node, "name"))}
    )
    row["code_system"] = row.get("code_system") or get_attribute(
        code_node, "codeSystem"
    )
    start, stop = (
        get_attribute(first(find_descendants(node, bound)), "value")
        for bound in ("low", "high")
    )
    return row | {"start_raw": start, "stop_raw": stop}


def _parse_measurement(node):
    quantity = {
        "value": get_attribute(node, "value", "value"),
        "unit": get_attribute(node, "value", "unit"),
    }
    return (
        _parse_times(node)
        | _parse_concept(find_child(node, "code"))
        | quantity
        | {"code_system": "LOINC"}
    )


def _parse_allergy(node):
    entity = first(
        find_by_path(node, "participant", "participantRole", "playingEntity")
    )
    row = _parse_times(
        node, use_value=not find_child(node, "effectiveTime", "low")
    ) | _parse_concept(find_child(entity, "code"), original=True)
    return row | {
        "description": row["description"] or get_direct_text(entity, "name"),
        "code_system": "",
    }


def _parse_planned_activity(node):
    return (
        _parse_times(node)
        | _parse_concept(find_child(node, "code"), original=True)
        | {"code_system": ""}
    )


def _parse_social_history(node):
    value = (
        get_attribute(node, "value", "displayName")
        or get_attribute(node, "value", "code")
        or get_direct_text(node, "value")
    )
    return _parse_planned_activity(node) | {
        "value": value,
        "unit": get_attribute(node, "value", "unit"),
    }


def _extract_domain_rows(root):
    """Return a document's clinical rows, grouped by record type."""
    rows = {record_type: [] for record_type in RECORD_TYPES}

    def add_with_fallback(
        record_type, section, entry_rows, description_headers, use_list_items=True
    ):
        rows[record_type] += entry_rows
        list_items = (
            find_descendants(find_child(section, "text"), "item", loose=True)
            if use_list_items
            else []
        )
        rows[record_type] = (
            rows[record_type]
            or parse_narrative(section, description_headers)
            or [{"description": strip(_get_nested_text(item))} for item in list_items]
        )

    for section in find_by_path(root, "structuredBody", "component", "section"):
        title, entries = (
            get_direct_text(section, "title") or ""
        ).lower(), find_children(section, "entry")
        statements = list(
            filter(
                None,
                (
                    find_child(entry, "act") or find_child(entry, "observation")
                    for entry in entries
                ),
            )
        )
        if title.startswith("medication"):
            administrations = (
                first(find_descendants(entry, "substanceAdministration"))
                for entry in find_descendants(section, "entry")
            )
            rows["medications"] += map(_parse_medication, filter(None, administrations))
        for keyword, record_type in (
            ("result", "results"),
            ("vital", "vitals"),
            ("functional", "functional_status"),
        ):
            if keyword in title:
                rows[record_type] += map(
                    _parse_measurement, find_descendants(section, "observation")
                )
        if "problem" in title:
            rows["problems"] += [
                _parse_times(n, False) | _parse_concept(find_child(n, "value"))
                for n in find_descendants(section, "observation")
            ]
        if "procedure" in title or "surger" in title:
            rows["procedures"] += [
                _parse_times(n) | _parse_concept(find_child(n, "code"), True)
                for n in find_descendants(section, "procedure")
            ]
        if "encounter" in title:
            rows["encounters"] += [
                _parse_times(n, False) | _parse_concept(find_child(n, "code"))
                for n in find_descendants(section, "encounter")
            ]
        if "immunization" in title:
            immunizations = find_descendants(section, "substanceAdministration")
            rows["immunizations"] += [
                _parse_times(n) | _parse_concept(_find_material(n, "code"))
                for n in immunizations
            ]
        if "allerg" in title or strip(get_attribute(section, "code", "code") or "") in (
            "48765-2",
            "29299-5",
        ):
            add_with_fallback(
                "allergies",
                section,
                map(_parse_allergy, statements),
                ("description", "substance", "allergen"),
                False,
            )
        if "plan of care" in title or "care plan" in title or title == "plan":
            add_with_fallback(
                "plan_of_care",
                section,
                map(_parse_planned_activity, statements),
                ("description", "plan", "care plan", "activity"),
            )
        if "social" in title:
            observations = filter(
                None, (find_child(entry, "observation") for entry in entries)
            )
            add_with_fallback(
                "social_history",
                section,
                map(_parse_social_history, observations),
                ("description", "item", "topic"),
            )
    return rows


def _read_document(file_row):
    xml_text = file_row["doc"]
    rejected = file_row | {
        "status": "rejected",
        "patient_id": None,
        "document_id": None,
        "rows": {},
    }
    if not strip(xml_text or ""):
        return rejected | {"reason": "empty input"}
    try:
        root = minidom.parseString(xml_text).documentElement
    except ExpatError:
        return rejected | {"reason": "XML parse failed"}
    if not root.localName.endswith("ClinicalDocument"):
        return rejected | {"reason": "Root element is not ClinicalDocument."}
    id_attributes = ("root", "extension", "assigningAuthorityName")
    patient_ids = [
        {name: get_attribute(node, name) for name in id_attributes}
        for node in find_by_path(root, "recordTarget", "patientRole", "id")
    ]
    candidate_ids = [
        pid["extension"] for pid in patient_ids if pid["assigningAuthorityName"]
    ] + [pid["extension"] for pid in patient_ids]
    return file_row | {
        "status": "parsed",
        "reason": "OK",
        "root": root,
        "ids": patient_ids,
        "patient_id": next(
            filter(
                None,
                [*candidate_ids, patient_ids and patient_ids[0]["root"], md5(xml_text)],
            )
        ),
        "document_id": get_attribute(root, "id", "extension")
        or get_attribute(root, "id", "root")
        or md5(xml_text),
        "patient_ids_all": json.dumps(
            patient_ids, ensure_ascii=False, separators=(",", ":")
        ),
        "rows": _extract_domain_rows(root),
    }


def _domain_table_property(*record_types):
    def build_table(self):
        rows = []
        for document in self.ccda_identifiers:
            for record_type in record_types:
                for entry_no, entry in enumerate(document["rows"][record_type], 1):
                    row = {name: entry.get(name) or "" for name in TEXT_FIELDS}
                    for bound in ("start", "stop"):
                        row[f"{bound}_iso"] = parse_wall_clock(
                            row[f"{bound}_raw"], CDA
                        ) or parse_wall_clock(row[f"{bound}_raw"], ISO)
                    row |= {
                        f"substance_{name}": row[name]
                        for name in ("code", "code_system")
                    }
                    row |= dict.fromkeys(
                        (
                            "reaction_desc",
                            "reaction_code_system",
                            "reaction_code",
                            "severity",
                        ),
                        "",
                    )
                    row |= {
                        "substance_desc": row["description"],
                        "record_type": record_type,
                        "entry_no": entry_no,
                    }
                    row["arrival"] = (
                        document["load_ts"],
                        document["file_name"],
                        entry_no,
                    )
                    rows.append(
                        row
                        | select_columns(
                            document,
                            "file_name",
                            "patient_id",
                            "document_id",
                            "patient_ids_all",
                        )
                    )
        return rows

    return cached_property(build_table)


class Documents(Extracts):
    @cached_property
    def earlier(self):
        """Return the reference results computed from only the rows loaded before the earlier run."""
        source_tables = {
            name: rows
            for name, rows in self.tables.items()
            if name.startswith(("hl7", "ccda", "csv"))
        }
        return type(self)(
            {
                name: [r for r in rows if r["load_ts"] < EARLIER_RUN_TIME]
                for name, rows in source_tables.items()
            }
        )

    @cached_property
    def stream_ccda_ingest(self):
        rows = [
            row
            for row in self.tables["ccda_files"]
            if row["file_name"].endswith(".xml")
        ]
        return [
            (
                row | {"doc_md5": None, "doc_bytes": None}
                if row["doc"] is None
                else row
                | {"doc_md5": md5(row["doc"]), "doc_bytes": len(row["doc"].encode())}
            )
            for row in rows
        ]

    @cached_property
    def ccda_silver_load(self):
        file_groups = group_by(self.stream_ccda_ingest, "file_name").values()
        documents = [
            _read_document(max(rows, key=lambda row: row["load_ts"]))
            for rows in file_groups
        ]
        return [
            doc
            | {
                f"count_{record_type}": len(doc["rows"].get(record_type, []))
                for record_type in RECORD_TYPES
            }
            for doc in documents
        ]

    @cached_property
    def ccda_identifiers(self):
        return [
            document
            for document in self.ccda_silver_load
            if document["status"] == "parsed"
        ]

    @cached_property
    def ccda_sections(self):
        return [
            {
                "file_name": document["file_name"],
                "section_no": section_no,
                "title": get_direct_text(section, "title") or "",
                "section_code": get_attribute(section, "code", "code"),
                "section_code_system": get_attribute(section, "code", "codeSystem"),
                "node": section,
            }
            for document in self.ccda_identifiers
            for section_no, section in enumerate(
                find_by_path(
                    document["root"], "structuredBody", "component", "section"
                ),
                1,
            )
        ]

    @cached_property
    def ccda_narrative_rows(self):
        description_headers = (
            "description",
            "substance",
            "allergen",
            "plan",
            "care plan",
            "activity",
            "item",
            "topic",
        )
        return [
            section | row | {"row_no": row_no}
            for section in self.ccda_sections
            for row_no, row in enumerate(
                parse_narrative(section["node"], description_headers), 1
            )
        ]

    @cached_property
    def ccda_demographics(self):
        rows = []
        for document in self.ccda_identifiers:
            role = find_child(document["root"], "recordTarget", "patientRole")
            telecoms = [
                get_attribute(node, "value") or ""
                for node in find_children(role, "telecom")
            ]
            rows.append(
                {
                    "doc_id": document["file_name"],
                    "street_address_line": get_direct_text(
                        role, "addr", "streetAddressLine"
                    ),
                    "postal_code": get_direct_text(role, "addr", "postalCode"),
                    **{
                        name: get_direct_text(role, "addr", name)
                        for name in ("city", "state", "country")
                    },
                    "phone_raw": first(
                        [value[4:] for value in telecoms if value.startswith("tel:")]
                    ),
                    "email_raw": first(
                        [value[7:] for value in telecoms if value.startswith("mailto:")]
                    ),
                    "date_of_birth": day(
                        parse_leading_time(
                            get_attribute(role, "patient", "birthTime", "value"), 8
                        )
                    ),
                    "gender_code": get_attribute(
                        role, "patient", "administrativeGenderCode", "code"
                    ),
                    "race_code": get_attribute(role, "patient", "raceCode", "code"),
                    "ethnicity_code": get_attribute(
                        role, "patient", "ethnicGroupCode", "code"
                    ),
                    "patient_id_root": get_attribute(role, "id", "root"),
                    "patient_id_extension": get_attribute(role, "id", "extension"),
                    "language_code": get_attribute(
                        role, "patient", "languageCommunication", "languageCode", "code"
                    ),
                    "given_name": get_direct_text(role, "patient", "name", "given"),
                    "family_name": get_direct_text(role, "patient", "name", "family"),
                    "patient_id": document["patient_id"],
                    "arrival": (document["load_ts"], document["file_name"], 0),
                }
            )
        return rows

    ccda_medications = _domain_table_property("medications")
    ccda_observations = _domain_table_property("results", "vitals", "functional_status")
    ccda_problems = _domain_table_property("problems")
    ccda_procedures = _domain_table_property("procedures")
    ccda_encounters = _domain_table_property("encounters")
    ccda_immunizations = _domain_table_property("immunizations")
    ccda_allergies = _domain_table_property("allergies")
    ccda_plan_of_care = _domain_table_property("plan_of_care")
    ccda_social_history = _domain_table_property("social_history")
    all_domain_rows = _domain_table_property(*RECORD_TYPES)

    @cached_property
    def stream_ccda_silver(self):
        groups = group_by(self.all_domain_rows, "file_name", "record_type").values()
        return [rows[0] | {"row_count": len(rows)} for rows in groups]

    @cached_property
    def ccda_reload_by_file(self):
        previous_by_file = {
            document["file_name"]: document
            for document in self.earlier.ccda_silver_load
        }
        return [
            {
                "file_name": document["file_name"],
                "record_type": record_type,
                "rows_before": previous_by_file.get(document["file_name"], {}).get(
                    f"count_{record_type}", 0
                ),
                "rows_after": document[f"count_{record_type}"],
            }
            for document in self.ccda_silver_load
            if document["load_ts"] >= EARLIER_RUN_TIME
            for record_type in RECORD_TYPES
        ]
