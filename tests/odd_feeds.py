"""Small synthetic feeds of edge-case test data, much of it deliberately malformed.

Values are sampled from short lists so that duplicates, ties and exact boundary values occur frequently.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from carestrata.sources.feeds import SCHEMAS
from tests.builders import (
    make_administration,
    make_ccda_file,
    make_csv_file,
    make_document,
    extract,
    hl7_file,
    make_msh,
    section,
    segment,
)
from tests.support import Rows

LOAD_TIMES = [
    datetime(2022, 5, 1),
    datetime(2022, 12, 31, 23, 59, 59),
    datetime(2023, 1, 1),
    datetime(2024, 3, 10, 2, 30),
]

# 2024-03-10 02:30 does not exist in the tests' session time zone.
BASE_TIMES = [
    datetime(2024, 3, 8, 2, 30),
    datetime(2024, 12, 1, 23, 59, 59),
    datetime(1969, 12, 30, 23, 0),
]
TIME_OFFSETS = [timedelta(seconds=s) for s in (0, 0, 1, 1799, 1800, 3600)] + [
    timedelta(hours=h) for h in (-49, -48, 48, 49)
]
TIME_OFFSETS += [timedelta(days=30), timedelta(days=30, seconds=1), timedelta(days=400)]
BAD_TIMES = [
    "",
    "NULL",
    "20240230",
    "2024-13-01",
    "20240101250000",
    "2024-01-01T10:00:60Z",
    " 2024-01-01",
    "2024",
]
BAD_TIMES += [
    "00000101",
    "20240101100000+9900",
    "2024/03/08 02:30:00",
    "202403080230",
    "2024-03-08T02:30",
]

PATIENTS = ["P1", "P1", "P1", "P2", "P2", "p2", " P2", "P3", "Pé", "Unknown", "", " "]
VISITS = ["E1", "E2", "E3", "E4", " E1 ", "e1", ""]
ENCOUNTER_CLASSES = [
    "I",
    "ip",
    " Outpatient ",
    "O",
    "ED",
    "emergency",
    "obs",
    "wellness",
    "",
]
NAMES = ["Sam", "SAM ", "Zoë", "Weiß", "", "Unknown"]
DRUGS = [
    "Aspirin 81 mg",
    "ASPIRIN 81 MG",
    "Penicillin V / aspirin",
    "50% (x.y) syrup",
    "Codeine",
    "aaaa",
    "",
    " ",
]
ALLERGENS = [
    "Aspirin",
    " aspirin ",
    "Penicillin V",
    "Codeine (substance)",
    "(x.y)",
    "%",
    "aa",
    "Der p 1",
    "FELD1",
]
ALLERGENS += ["Der p 10", "(finding)", "Warfarin", ""]
DIAGNOSES = ["DX1", "dx1", " DX1", "DX2", ""]
SEVERITIES = ["Severe", "mod.", "MILD", "Rash", "UNKNOWN", ""]
VACCINES = ["140", "08", "8", "03", "999", ""]
SITES = ["North", "NORTH", "South ", ""]


class _RandomSampler(random.Random):
    def of(self, *values):
        return self.choice(values)

    def nullable(self, values):
        return None if self.random() < 0.1 else self.choice(values)

    def several(self, factory, max_count):
        return [factory() for _ in range(self.randint(0, max_count))]

    def time(self, *formats):
        timestamp = (
            self.choice(BASE_TIMES)
            + self.choice(TIME_OFFSETS)
            + self.of(timedelta(0), self.choice(TIME_OFFSETS))
        )
        return (
            self.choice(BAD_TIMES)
            if self.random() < 0.12
            else timestamp.strftime(self.choice(formats))
        )

    def iso(self):
        iso_format = "%Y-%m-%dT%H:%M:%S"
        return self.nullable(
            [
                self.time(
                    iso_format,
                    iso_format + "Z",
                    iso_format + "+05:30",
                    "%Y-%m-%d %H:%M:%S-08:00",
                    "%Y-%m-%d",
                )
            ]
        )

    def hl7(self):
        return self.time("%Y%m%d%H%M%S", "%Y%m%d%H%M%S", "%Y%m%d%H%M%S-0500", "%Y%m%d")

    def cda(self):
        return self.of(
            self.hl7(),
            self.hl7(),
            self.time("%Y%m%d%H%M", "%Y%m%d%H%M%SZ", "%Y-%m-%dT%H:%M:%S+01:00"),
        )


def _generate_message(rng: _RandomSampler) -> list[str]:
    def random_patient_id():
        return rng.choice(PATIENTS + ["T1", "T2"]) + rng.of(
            "", "", "", "^^^A^MR", "^^^B^PI^F1", "^^^Z^SS", "^^^B^RI"
        )

    def random_pid():
        name = f"{rng.choice(NAMES)}^{rng.choice(NAMES)}"
        birth_date = rng.of(
            "19800229", "19800229", "19800229250000", "198002290830", "1980", ""
        )
        patient_ids = "~".join(
            [random_patient_id(), *rng.several(random_patient_id, 1)]
        )
        return segment(
            "PID",
            {
                3: patient_ids,
                5: name,
                7: birth_date,
                8: rng.of("F", "f", "NB", ""),
                11: "1 Main^ Rear^Town^^01",
            },
        )

    def random_pv1():
        room = rng.of("- 12", "--", "7b", "9" * 19, "")
        location = f"W^{room}^^{rng.of('F1', 'F2', ' ', '')}^^^^^{rng.choice(SITES)}"
        provider_fields = {
            position: rng.of("", "", "D1^Roe^Al", "D2^^Al", "^Poe")
            for position in (7, 8, 9, 17)
        }
        visit_fields = {
            19: rng.choice(VISITS),
            44: rng.hl7(),
            45: rng.hl7(),
            10: "S^ ear-nose  o'NEIL ",
        }
        return segment(
            "PV1",
            {
                2: rng.choice(ENCOUNTER_CLASSES),
                3: location,
                5: rng.of("", " 7 "),
                **provider_fields,
                **visit_fields,
            },
        )

    def random_evn():
        return segment(
            "EVN",
            {1: rng.of("A03", "ADT^A03", "a03", "A01"), 2: rng.hl7(), 6: rng.hl7()},
        )

    def random_al1():
        allergen = f"{rng.choice(ALLERGENS)}^{rng.choice(ALLERGENS)}"
        allergen_type = "^" + rng.of(
            "Drug allergy", "Food", "Miscellaneous contraindication", " "
        )
        reactions = rng.of("", "Rash", "b~A~b", "~Rash")
        return segment(
            "AL1",
            {
                2: allergen_type,
                3: allergen,
                4: "^" + rng.choice(SEVERITIES),
                5: reactions,
                6: rng.hl7(),
            },
        )

    def random_order_segment():
        placer_id = rng.of("PL1", "PL2", "PL3", "PL4", "PL5", "PL6", "")
        return rng.of(
            segment(
                "ORC",
                {
                    1: rng.of("NW", "RE", "CA"),
                    2: placer_id,
                    9: rng.hl7(),
                    12: rng.of("D1", "D2^Poe", ""),
                },
            ),
            segment(
                "OBR",
                {
                    2: placer_id,
                    4: "GLU^Glucose",
                    7: rng.of(rng.hl7(), ""),
                    25: rng.of("X", "x", "F"),
                },
            ),
            segment("OBX", {3: "GLU", 5: "1^2~3", 14: rng.hl7()}),
        )

    def random_other_segment():
        insurance = segment(
            "IN1",
            {
                2: rng.of("", "P1^Gold", "^Gold"),
                3: rng.of("", "C1"),
                4: rng.of("", "Mutual"),
            },
        )
        diagnosis = segment("DG1", {3: rng.choice(DIAGNOSES), 5: rng.hl7()})
        return rng.of(
            insurance,
            diagnosis,
            diagnosis,
            "GT1|1||Doe^Pat",
            "NTE",
            'NTE|1|L|a\t"b"\\T\\記',
            "",
            "NULL",
            "pid|1",
            "MSHX|",
        )

    header = rng.of(make_msh("M1"), make_msh("M2"), make_msh("M2"), "MSH")
    segment_specs = (
        (random_evn, 2),
        (random_pid, 2),
        (random_pv1, 2),
        (random_al1, 2),
        (random_order_segment, 4),
        (random_other_segment, 3),
    )
    return [
        header,
        *(
            line
            for factory, max_count in segment_specs
            for line in rng.several(factory, max_count)
        ),
    ]


def _generate_hl7_files(rng: _RandomSampler) -> Rows:
    files = [
        hl7_file("empty.hl7", ""),
        hl7_file("null.hl7") | {"file_text": None},
        hl7_file("end.txt", "\r\n"),
    ]
    files.append(hl7_file("mixed.hl7", f"{make_msh()}\rPID|1||P1\r\n\n\rNTE|1\n\n"))
    for index in range(30):
        lines = [line for _ in range(3) for line in _generate_message(rng)][
            rng.of(0, 0, 0, 1) :
        ]
        file_name = f"in/{index}" + rng.of(*[".hl7", ".txt"] * 5, ".HL7")
        files.append(
            hl7_file(
                file_name,
                *lines,
                end=rng.of("\n", "\r", "\r\n"),
                load_ts=rng.choice(LOAD_TIMES),
            )
        )
    return files


def _generate_document(rng: _RandomSampler) -> str:
    def random_effective_time():
        low = rng.of(
            f'<low value="{rng.cda()}"/>', f'<low value="{rng.cda()}"/>', "<low/>", ""
        )
        value_attr = rng.of("", "", f' value="{rng.cda()}"', ' value=""')
        return f'<effectiveTime{value_attr}>{low}<high value="{rng.cda()}"/></effectiveTime>'

    def random_code(values, tag="code"):
        attributes = rng.of(
            f'displayName="{rng.choice(values)}" codeSystemName="SET"',
            'displayName="" codeSystem="1.2"',
        )
        original_text = rng.of(
            "",
            f"<originalText>\n {rng.choice(values)}<!-- c --><![CDATA[<b>]]><br/>tail</originalText>",
        )
        return rng.of(
            *[
                f'<{tag} code="{rng.choice(values)}" {attributes}>{original_text}</{tag}>'
            ]
            * 4,
            f"<{tag}/>",
            "",
        )

    def random_observation(inner_xml=""):
        value = rng.of(
            random_code(DIAGNOSES, "value"),
            '<value value="5.0" unit="kg"/>',
            "<value> free text </value>",
        )
        return f"<observation>{random_code(VISITS)}{random_effective_time()}{value}{inner_xml}</observation>"

    def random_act():
        entity = f"<playingEntity>{random_code(ALLERGENS)}<name>{rng.choice(ALLERGENS)}</name></playingEntity>"
        allergen = random_observation(
            f"<participant><participantRole>{entity}</participantRole></participant>"
        )
        return f"<act>{random_code(VISITS)}{random_effective_time()}<entryRelationship>{allergen}</entryRelationship></act>"

    def random_entry():
        material = random_code(DRUGS + VACCINES) + rng.of("", "<name> Codeine </name>")
        nested_statements = (
            f"<{tag}>{random_code(VISITS)}{random_effective_time()}<{tag}/></{tag}>"
            for tag in ("encounter", "procedure")
        )
        statement = rng.of(
            random_act(),
            "<act/>" + random_observation(),
            random_observation(random_observation()),
            *nested_statements,
            "<supply/>",
        )
        return rng.of(
            make_administration(material, random_effective_time()),
            f"<entry>{statement}</entry>",
            f"<entry>{statement}</entry>",
        )

    def random_narrative():
        def render_table_row(tag, cells):
            return (
                "<tr>" + "".join(f"<{tag}>{cell}</{tag}>" for cell in cells) + "</tr>"
            )

        headers = rng.sample(
            [
                "START date",
                "Start",
                "End",
                "Allergen",
                "Plan",
                "Topic",
                "Code",
                "Answer",
                "Unit",
            ],
            5,
        )
        cells = [
            rng.cda(),
            " Pea<content>nut</content> ",
            "http://example.org/cs a 42",
            "http",
            "",
            "Aspirin",
        ]
        rows = "".join(
            rng.several(
                lambda: render_table_row(
                    "td", rng.choices(cells, k=rng.of(0, 2, 5, 6))
                ),
                3,
            )
        )
        thead = f"<thead>{render_table_row('th', headers)}</thead>"
        content = rng.of(
            f"{thead}<tbody>{rows}</tbody>",
            thead + rows,
            render_table_row("td", headers) + rows,
            f"<tbody>{rows}</tbody>",
            "",
        )
        table = rng.of(
            f"<table>{content}</table>",
            f'<paragraph><table xmlns="">{content}</table></paragraph>',
            "",
        )
        items = rng.of(
            "",
            '<list><item> Rest <content>well</content></item><item xmlns=""/></list>',
        )
        return rng.of(
            "", f"<text>{table}{items}</text>", f"<text>{table}{items}</text>"
        )

    def random_section():
        titles = [
            " Medications\n",
            "Home Medications",
            "Medication Allergies",
            "Allergies",
            "Alerts",
            "PLAN",
            "Care Plan",
        ]
        titles += [
            "Social problems",
            "Surgeries and Results",
            "Vital functional signs",
            "Encounters",
            "Immunizations",
        ]
        section_code = rng.of("", "", '<code code=" 48765-2 " codeSystem="2.16"/>')
        subsection = rng.of("", "", "", section("Encounters", random_entry()))
        return section(
            rng.choice(titles),
            section_code,
            random_narrative(),
            *rng.several(random_entry, rng.of(0, 6, 6)),
            subsection,
        )

    def random_patient_id():
        extension_attr = f'extension="{rng.choice(PATIENTS)}"'
        return "<id {}/>".format(
            rng.of(
                extension_attr,
                extension_attr,
                f'{extension_attr} assigningAuthorityName="A &quot;é\\"',
                'root="1.9"',
                "",
            )
        )

    name = f"<name><given>{rng.choice(NAMES)}</given><given>Q</given><family>{rng.choice(NAMES)}</family></name>"
    patient = f'<patient>{name}<administrativeGenderCode code="F"/><birthTime value="19800229083000"/></patient>'
    contact = '<addr><city/></addr><addr><state>MA</state></addr><telecom/><telecom value="mailto:a@example.org"/>'
    patient_role = "".join(rng.several(random_patient_id, 3))
    patient_role += rng.of("", contact, '<telecom value="tel:"/>') + rng.of(
        patient, patient, ""
    )
    document_id = rng.of('<id extension="D1"/>', '<id root="1.3" extension=""/>', "")
    return make_document(
        *rng.several(random_section, 9), role=patient_role, own_id=document_id
    )


def _generate_ccda_files(rng: _RandomSampler) -> Rows:
    encounter_section = section(
        "Encounters", '<entry><encounter><code code="E1"/></encounter></entry>'
    )
    base_doc = make_document(encounter_section)
    prefixed_doc = (
        base_doc.replace("<", "<v3:")
        .replace("<v3:/", "</v3:")
        .replace("xmlns=", "xmlns:v3=")
    )
    edge_cases = [
        None,
        "",
        " \n",
        "<a><b",
        "<Other/>",
        "<MyClinicalDocument/>",
        base_doc.replace("xmlns", "lang"),
        prefixed_doc,
    ]
    edge_cases += [
        '<?xml version="1.0" encoding="ISO-8859-1"?>' + base_doc.replace("P1", "Pé"),
        base_doc + "<more/>",
    ]
    files = [
        make_ccda_file(f"special/{index}.xml", doc)
        for index, doc in enumerate(edge_cases)
    ]
    files.append(make_ccda_file("other.XML", base_doc))
    for index in range(36):
        for load_ts in rng.sample(LOAD_TIMES, rng.of(1, 1, 2, 3)):
            doc = (
                _generate_document(rng)
                if rng.random() < 0.9
                else rng.choice(edge_cases)
            )
            files.append(make_ccda_file(f"docs/{index}.xml", doc, load_ts))
    return files


def _generate_coverage_spans() -> list[str]:
    dates = [
        "",
        "NULL",
        "2023-02-30",
        "2022-12-31T23:00:00Z",
        "2023-03-01",
        "2024-02-29",
        "2025-01-01",
        "9999-12-31",
    ]
    field_choices = (
        ["P1", "P1", "P2", "p2", "P3", "", "Unknown"],
        [""],
        dates,
        dates,
        ["A", "A", "B", "NULL"],
    )
    rng = random.Random(2)
    return [",".join(map(rng.choice, field_choices)) for _ in range(60)]


def _generate_csv_lines(rng: _RandomSampler) -> Rows:
    def line(*values, width):
        field_choices = [
            *values,
            "",
            "NULL",
            '"NULL"',
            '"a,""b"""',
            ' "x',
            '"q"tail"',
            " pad\t",
            '""',
            "é",
        ]
        return ",".join(rng.choices(field_choices, k=width)) + rng.of(
            *[""] * 8, ',"open, ""quote', ',"'
        )

    def data(*values, width):
        return [
            line(*values, width=rng.of(width, width, width, 2, width + 1))
            for _ in range(12)
        ] + [None, "", " \t"]

    return [
        *make_csv_file(
            "a/observations.csv",
            "header",
            *data("1", width=9),
            '"' + 'long ""text"", ' * 3000 + '",,,,,,,,',
        ),
        *make_csv_file(
            "a/allergies.csv",
            'code, Patient ,"START",SEVERITY1,CODE',
            *data("P1", width=5),
        ),
        *make_csv_file("b/allergies.csv", *data("P1", width=5), first_row=2),
        *make_csv_file("c/allergies.csv", None, "P1,2"),
        *make_csv_file(
            "spans/payer_transitions.csv", "header", *_generate_coverage_spans()
        ),
        *make_csv_file("a/Patients.csv", "header", "skipped"),
        *make_csv_file("a/old_payers.csv", "header", "skipped"),
        *make_csv_file("a/payers.csv.csv", "header", "skipped"),
        *make_csv_file(
            "payers.csv",
            "header",
            *data("Gold", "mutual", "C2", width=2),
            load_ts=LOAD_TIMES[0],
        ),
        *make_csv_file(
            "a/organizations.csv",
            "header",
            *data("North", "O1", "south ", width=5),
            load_ts=LOAD_TIMES[1],
        ),
        *make_csv_file(
            "b/organizations.csv", "header", *data("North", "O2", width=5), "O3"
        ),
        *make_csv_file(
            "a/providers.csv",
            "header",
            *data("F1", "D9", width=3),
            "D8,F1,Roe|Al",
            "D7",
        ),
    ]


def _generate_extracts(rng: _RandomSampler) -> dict[str, Rows]:
    def rows(rows_per_file, **columns):
        def random_row():
            return {
                name: values() if callable(values) else rng.nullable(values)
                for name, values in columns.items()
            }

        source_files = (
            (f"drop{index}/file.csv", load_ts)
            for index, load_ts in enumerate(reversed(LOAD_TIMES))
        )
        return [
            r
            for name, load_ts in source_files
            for r in extract(
                *(random_row() for _ in range(rows_per_file)),
                name=name,
                load_ts=load_ts,
            )
        ]

    numeric_strings = [
        "1",
        "1.00005",
        "+37.005",
        "-2.0000005",
        "999.9999995",
        "0.99995",
        "52,000",
        ".5",
        "1e3",
        "9" * 40,
        " 1",
        "",
    ]
    clinical_columns = {"patient": PATIENTS, "encounter": VISITS, "start_raw": rng.iso}
    reasons = ["Phone", "follow up", "FOLLOW-UP", "Phone call", "APPT\n", " ", ""]
    return {
        "csv_patients": rows(
            6,
            id=PATIENTS,
            birthdate=["1980-02-29", "1980-02-29T23:30:00-05:00", "1981-02-29", ""],
            gender=["F", " f", "male", "Non-Binary", "x", ""],
            **dict.fromkeys(("first_name", "last_name"), NAMES),
            **dict.fromkeys(("city", "state", "marital"), SITES),
            **dict.fromkeys(("lat", "income", "healthcare_coverage"), numeric_strings),
        ),
        "csv_encounters": rows(
            40,
            **clinical_columns,
            id=VISITS,
            stop_raw=rng.iso,
            encounterclass=ENCOUNTER_CLASSES,
            code=VACCINES,
            **dict.fromkeys(("organization", "provider", "payer"), SITES),
        ),
        "csv_allergies": rows(
            15,
            **clinical_columns,
            **dict.fromkeys(("code", "description"), ALLERGENS),
            **dict.fromkeys(
                ("allergy_type", "category"),
                ["Medication", "seafood", "ENV", "other", " "],
            ),
            **dict.fromkeys(("description1", "severity1"), SEVERITIES),
        ),
        "csv_medications": rows(
            20, **clinical_columns, code=["1", "2", "3", ""], description=DRUGS
        ),
        "csv_conditions": rows(4, **clinical_columns, code=DIAGNOSES),
        "csv_careplans": rows(
            20, **clinical_columns, description=reasons, reasondescription=reasons
        ),
        "csv_immunizations": rows(
            30, **clinical_columns, date_raw=rng.iso, code=VACCINES, description=NAMES
        ),
        "contraindication_rules": rows(
            6,
            drug_text_or_code=["Aspirin", "aspirin", "1", "%", "e ", " ", ""],
            contra_dx_code=DIAGNOSES,
            rule_id=["R1", "R2"],
        ),
        "allergen_map": rows(
            4,
            iuis_code_text=ALLERGENS,
            normalized_display=NAMES,
            standard_system=SITES,
            standard_code=VISITS,
        ),
    }


def generate_edge_case_tables(seed: int = 1) -> dict[str, Rows]:
    """Generate all feed tables, filling missing columns with None so that every row matches its schema."""
    rng = _RandomSampler(seed)
    tables = {
        "hl7_files": _generate_hl7_files(rng),
        "ccda_files": _generate_ccda_files(rng),
        "csv_lines": _generate_csv_lines(rng),
        **_generate_extracts(rng),
    }
    return {
        table_name: [
            {column: row.get(column) for column in SCHEMAS[table_name].names}
            for row in rows
        ]
        for table_name, rows in tables.items()
    }
