"""Reference implementation of medication errors (nested-loop joins) and immunization coverage (distinct counts)."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import cached_property

from tests.brute_force.allergies import Allergies
from tests.brute_force.values import (
    CDA,
    HL7,
    ISO,
    RUN_TIME,
    day,
    distinct,
    group_by,
    known,
    md5,
    month,
    nulls_last_key,
    select_columns,
    safe_divide,
    trim,
    parse_wall_clock,
)
from tests.brute_force.visits import rows_from_tuples

DIMENSION_COLUMNS = ("gender", "city", "state", "organization_id", "provider_id")

# CVX code, clinical group and name.
VACCINES = """
    140 flu Influenza seasonal injectable preservative free
    33 ppv Pneumococcal polysaccharide vaccine, 23-valent
    133 pcv13 Pneumococcal conjugate PCV 13
    208 covid19 COVID-19 mRNA (30 mcg/0.3mL)
    113 td Td (adult) 5 Lf tetanus toxoid PF adsorbed
    115 tdap Tdap
    49 hib Hib (PRP-OMP)
    62 hpv HPV quadrivalent
    52 hepA_adult Hep A adult
    83 hepA_ped Hep A ped/adol 2 dose
    43 hepB_adult Hep B adult
    08 hepB_ped Hep B adolescent/pediatric
    03 mmr MMR
    21 varicella Varicella
    10 ipv IPV
    20 dtap DTaP
    119 rotavirus Rotavirus monovalent
    114 meningococcal Meningococcal MCV4P
    121 zoster Zoster vaccine live
"""


def _latest_first_key(row):
    """Return a sort key that orders by incident time descending, nulls first."""
    incident_time = row["incident_datetime"]
    return (1, RUN_TIME - incident_time) if incident_time else (0, timedelta(0))


def _deduplicate_errors(matches, *tiebreak_columns):
    return [
        min(
            rows,
            key=lambda row: (
                _latest_first_key(row),
                *(nulls_last_key(row[name]) for name in tiebreak_columns),
            ),
        )
        | {"match_count": len(rows)}
        for rows in group_by(matches, "error_id").values()
    ]


class Medications(Allergies):
    @cached_property
    def med_unified_inputs(self):
        rows = []

        def add_input(
            input_name,
            patient_id,
            term,
            reaction=None,
            severity=None,
            start=None,
            end=None,
        ):
            if input_name != "allergy" or trim(term):
                rows.append(
                    (
                        input_name,
                        md5(patient_id) if known(patient_id) else None,
                        *map(trim, (term, reaction, severity)),
                        start,
                        end,
                    )
                )

        for r in self.extract("medications"):
            add_input(
                "medication",
                r["patient"],
                f"{r['code'] or ''} {r['description'] or ''}",
                start=parse_wall_clock(r["start_raw"], ISO),
            )
        for r in self.ccda_medications:
            add_input(
                "medication",
                r["patient_id"],
                f"{r['code']} {r['description']}",
                start=r["start_iso"],
            )
        for r in self.extract("allergies"):
            add_input(
                "allergy",
                r["patient"],
                r["description"],
                r["description1"],
                r["severity1"],
            )
        for r in self.hl7_al1:
            add_input(
                "allergy",
                r["patient_id_list"],
                r["allergen_text"],
                r["reaction_first"],
                r["severity_desc"],
            )
        for r in self.ccda_allergies:
            add_input("allergy", r["patient_id"], r["substance_desc"])
        for r in self.extract("conditions"):
            add_input("diagnosis", r["patient"], r["code"])
        for r in self.ccda_problems:
            add_input("diagnosis", r["patient_id"], r["code"])
        for r in self.hl7_dg1:
            add_input("diagnosis", r["patient_id_list"], r["diagnosis_code"])
        for r in self.silver_encounters:
            add_input(
                "encounter",
                r["patient_id"],
                r["encounter_id"],
                start=r["admit_ts"],
                end=r["discharge_ts"],
            )
        return rows_from_tuples(
            "input_name patient_key term reaction severity start_dt end_dt", rows
        )

    @cached_property
    def _inputs(self):
        return group_by(
            [
                row
                for row in self.med_unified_inputs
                if row["patient_key"] and row["term"]
            ],
            "input_name",
            "patient_key",
        )

    @cached_property
    def _prescriptions(self):
        rows = [
            row
            for (input_name, _), group in self._inputs.items()
            if input_name == "medication"
            for row in group
        ]
        return [
            row
            | {
                "incident_datetime": row["start_dt"],
                "error_type": "MEDICATION",
                "source_system": "UNIFIED",
            }
            for row in rows
        ]

    @cached_property
    def med_error_drug_allergy(self):
        matches = []
        for prescription in self._prescriptions:
            patient_key = prescription["patient_key"]
            drug_term = prescription["term"].upper()
            for allergy in self._inputs["allergy", patient_key]:
                if allergy["term"].upper() in drug_term:
                    error_id = md5(
                        patient_key,
                        drug_term,
                        allergy["term"].lower(),
                        allergy["reaction"],
                        allergy["severity"],
                    )
                    error = {
                        "error_id": error_id,
                        "error_rule_code": "DRUG_ALLERGY_CONFLICT",
                    }
                    matches.append(
                        prescription
                        | select_columns(allergy, "reaction", "severity")
                        | error
                    )
        return _deduplicate_errors(matches, "reaction", "severity")

    @cached_property
    def med_error_contraindication(self):
        rules = [
            r
            for r in self.tables["contraindication_rules"]
            if trim(r["drug_text_or_code"]) and trim(r["contra_dx_code"])
        ]
        matches = [
            prescription
            | {
                "error_id": md5(
                    prescription["patient_key"],
                    prescription["term"].upper(),
                    rule["contra_dx_code"],
                    "CONTRA",
                )
            }
            | {"error_rule_code": rule["rule_id"], "condition_code": diagnosis["term"]}
            for prescription in self._prescriptions
            for rule in rules
            if rule["drug_text_or_code"] in prescription["term"]
            for diagnosis in self._inputs["diagnosis", prescription["patient_key"]]
            if diagnosis["term"].lower() == rule["contra_dx_code"].lower()
        ]
        return _deduplicate_errors(matches, "error_rule_code", "condition_code")

    @cached_property
    def med_error_order_cancelled(self):
        orders = group_by(
            [order for order in self.hl7_orc if order["placer_order_number"]],
            "placer_order_number",
        )
        cancellations = [
            {
                "error_id": md5(request["placer_order_number"], "CANCELLED"),
                "patient_key": md5(request["patient_id_list"]),
                "incident_datetime": parse_wall_clock(
                    request["observation_dt_raw"], HL7
                )
                or parse_wall_clock(order.get("transaction_dt_raw"), HL7),
                "error_type": "PROCEDURE",
                "error_rule_code": "ORDER_CANCELLED",
                "ordering_provider_id": order.get("ordering_provider_id"),
                "source_system": "HL7",
                "arrivals": (request["arrival"], order.get("arrival", ())),
            }
            for request in self.hl7_obr
            if request["result_status"].upper() == "X"
            for order in orders[request["placer_order_number"],] or [{}]
        ]
        return _deduplicate_errors(
            sorted(cancellations, key=lambda row: row["arrivals"], reverse=True)
        )

    @cached_property
    def med_error_fact(self):
        tolerance, rows = timedelta(hours=48), []
        for error in (
            self.med_error_drug_allergy
            + self.med_error_contraindication
            + self.med_error_order_cancelled
        ):
            incident_time = error["incident_datetime"]
            candidates = [
                (abs(encounter["start_dt"] - incident_time), encounter["term"])
                for encounter in self._inputs["encounter", error["patient_key"]]
                if incident_time and encounter["start_dt"]
                if encounter["start_dt"] - tolerance
                <= incident_time
                <= (encounter["end_dt"] or encounter["start_dt"]) + tolerance
            ]
            defaults = {
                name: "UNKNOWN"
                for name in ("severity", "reaction", "ordering_provider_id")
                if error.get(name) is None
            }
            encounter_link = {
                "encounter_key": min(candidates)[1] if candidates else None
            }
            horizon_flag = {
                "in_horizon": bool(incident_time)
                and datetime(2008, 1, 1) <= incident_time <= RUN_TIME
            }
            rows.append(
                {"condition_code": None}
                | error
                | defaults
                | encounter_link
                | horizon_flag
            )
        return rows

    @cached_property
    def med_error_rates_monthly(self):
        encounters = [
            row
            for row in self.med_unified_inputs
            if row["input_name"] == "encounter" and row["start_dt"]
        ]
        encounters_by_month = group_by(encounters, lambda row: month(row["start_dt"]))
        rows = []
        for key, errors in group_by(
            self.med_error_fact, lambda row: month(row["incident_datetime"])
        ).items():
            denominators = [
                (
                    distinct(encounters_by_month[key], name)
                    if encounters_by_month[key]
                    else None
                )
                for name in ("patient_key", "term")
            ]
            rows.append(
                (
                    *key,
                    len(errors),
                    *denominators,
                    *(1000 * len(errors) / n if n else 0.0 for n in denominators),
                )
            )
        columns = "month_start med_error_events members encounters med_errors_per_1000 med_errors_per_1000_encounters"
        return rows_from_tuples(columns, rows)

    @cached_property
    def immunization_union(self):
        patients_by_id = self.latest_by_id("patients")
        encounters_by_id = self.latest_by_id("encounters")
        immunizations = []
        for r in self.extract("immunizations"):
            patient = patients_by_id.get(r["patient"], {})
            encounter = encounters_by_id.get(r["encounter"], {})
            immunization = (
                patient
                | r
                | {"patient_id": r["patient"], "encounter_id": r["encounter"]}
            )
            immunization["patient_name"] = trim(
                f"{patient.get('first_name') or ''} {patient.get('last_name') or ''}"
            )
            immunization |= {
                "organization_id": encounter.get("organization"),
                "provider_id": encounter.get("provider"),
            }
            immunizations.append(
                immunization | {"imm_date": day(parse_wall_clock(r["date_raw"], ISO))}
            )
        for r in self.ccda_immunizations:
            immunizations.append(
                r
                | {
                    "imm_date": (
                        day(parse_wall_clock(r["start_raw"], CDA))
                        if r["start_raw"].isdigit()
                        else None
                    )
                }
            )
        text_columns = (
            "patient_id",
            "patient_name",
            "encounter_id",
            "code",
            "code_system",
            "description",
            *DIMENSION_COLUMNS,
        )
        return [
            {name: row.get(name) or "Unknown" for name in text_columns}
            | {"imm_date": row["imm_date"], "imm_ts": None}
            for row in immunizations
        ]

    @cached_property
    def dim_vaccine(self):
        vaccines_by_code = {
            line.split()[0]: line.split(maxsplit=2)
            for line in VACCINES.strip().splitlines()
        }
        return rows_from_tuples(
            "code clinical_group vaccine_name",
            [
                vaccines_by_code.get(
                    code, (code, "other", min(row["description"] for row in rows))
                )
                for (code,), rows in group_by(self.immunization_union, "code").items()
            ],
        )

    @cached_property
    def dim_date(self):
        dates = sorted(row["imm_date"] for row in self.immunization_enriched)
        date_spine = (
            [
                dates[0] + timedelta(days=n)
                for n in range((dates[-1] - dates[0]).days + 1)
            ]
            if dates
            else []
        )
        return rows_from_tuples(
            "date year quarter month month_name day day_name",
            [
                (
                    d,
                    d.year,
                    (d.month + 2) // 3,
                    d.month,
                    d.ctime()[4:7],
                    d.day,
                    d.ctime()[:3],
                )
                for d in date_spine
            ],
        )

    @cached_property
    def dim_location(self):
        locations = group_by(self.immunization_union, "city", "state")
        return rows_from_tuples(
            "location_key city state",
            [(md5("|".join(location)), *location) for location in locations],
        )

    @cached_property
    def immunization_enriched(self):
        vaccines_by_code = {row["code"]: row for row in self.dim_vaccine}
        return [
            row | vaccines_by_code[row["code"]]
            for row in self.immunization_union
            if row["imm_date"]
        ]

    @cached_property
    def immunization_coverage(self):
        rows = []
        for cohort, events in group_by(
            self.immunization_enriched, *DIMENSION_COLUMNS
        ).items():
            events = [event | {"start": month(event["imm_date"])} for event in events]
            for (month_start, clinical_group), group_events in group_by(
                events, "start", "clinical_group"
            ).items():
                metrics = []
                for period_events in (
                    [e for e in events if e["start"] == month_start],
                    [e for e in events if e["start"] <= month_start],
                ):
                    vaccinated_count = distinct(
                        [
                            event
                            for event in period_events
                            if event["clinical_group"] == clinical_group
                        ],
                        "patient_id",
                    )
                    patient_count = distinct(period_events, "patient_id")
                    metrics += [
                        vaccinated_count,
                        patient_count,
                        safe_divide(vaccinated_count, patient_count, 6),
                    ]
                rows.append(
                    (
                        month_start.year,
                        month_start.month,
                        clinical_group,
                        *cohort,
                        len(group_events),
                        *metrics,
                    )
                )
        columns = """year month clinical_group gender city state organization_id provider_id events_count
            patients_vaccinated_in_month patients_in_month coverage_pct_month
            patients_vaccinated_ever_to_date patients_ever_to_date coverage_pct_ever"""
        return rows_from_tuples(columns, rows)
