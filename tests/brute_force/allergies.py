"""Reference implementations of the allergy and adverse event tables."""

from __future__ import annotations

import re
from collections import Counter
from functools import cached_property

from tests.brute_force.values import (
    HL7,
    ISO,
    RUN_TIME,
    distinct,
    group_by,
    lower,
    month,
    nulls_last_key,
    safe_divide,
    trim,
    upper,
    parse_wall_clock,
)
from tests.brute_force.visits import Visits, rows_from_tuples

# Maps each allergen abbreviation to its group and standard name.
SPECIES = {
    "derf": ("house dust mite", "House dust mite (organism)"),
    "derp": ("house dust mite", "House dust mite (organism)"),
    "arah": ("peanut", "Peanut (substance)"),
    "canf": ("animal dander", "Animal dander (substance)"),
    "feld": ("animal dander", None),
    "jugr": ("tree nut", "Tree nut (substance)"),
    "chea": ("tree nut", "Tree nut (substance)"),
    "penn": ("mold", "Mold (organism)"),
}
DRUG_CATEGORIES = ("DRUG ALLERGY", "MEDICATION", "MISCELLANEOUS CONTRAINDICATION")
PROXY_DRUGS = (
    "AMOXICILLIN PENICILLIN IBUPROFEN ASPIRIN METFORMIN LISINOPRIL ATORVASTATIN".split()
)
SEVERITIES = ("SEVERE", "MODERATE", "MILD")


def _lookup_species(code):
    match = re.fullmatch(r"([a-z]{3})\s?([a-z])\s?[0-9]", lower(code) or "")
    return SPECIES.get(match and match[1] + match[2], (None, None))


def _strip_semantic_tag(name):
    return name and re.sub(
        r"\s*\((substance|organism|finding)\)\s*", "", name, flags=re.IGNORECASE
    )


def _parse_timestamp_digits(text):
    digits = "".join(char for char in text or "" if char in "0123456789")
    return parse_wall_clock(digits, HL7) if len(digits) == 14 else None


def _is_drug(row, drug_names):
    return (
        upper(row["category"]) in DRUG_CATEGORIES
        or upper(row["standard_display"]) in drug_names
    )


def _event_month(row):
    return month(row["event_dt"])


def _count_by_severity(rows):
    return [
        sum(row["severity_bkt"] == severity for row in rows) for severity in SEVERITIES
    ]


def _rank_by_frequency(agents):
    return enumerate(
        sorted(Counter(agents).items(), key=lambda item: (-item[1], item[0])), 1
    )


def normalized(row):
    if row["source_system"] == "CCDA":
        display_fields = {
            "standard_display": row["display_raw"],
            "display_group": row["group_raw"] or "SUBSTANCE",
        }
        return row | display_fields | {"category": "UNKNOWN", "severity": "UNKNOWN"}
    display = _strip_semantic_tag(lower(row["display_raw"]))
    category = row["category_raw"] or "unknown"
    category_keywords = (
        ("medic", "medication"),
        ("drug", "medication"),
        ("food", "food"),
        ("env", "environment"),
    )
    severity = lower(row["severity_raw"]) or ""
    severity_prefixes = zip(("sev", "mod", "mild"), SEVERITIES)
    return row | {
        "standard_display": display,
        "display_group": _lookup_species(row["display_raw"])[0] or display,
        "category": next(
            (name for keyword, name in category_keywords if keyword in category),
            category,
        ),
        "severity": next(
            (name for prefix, name in severity_prefixes if severity.startswith(prefix)),
            "UNKNOWN",
        ),
    }


def silver_allergy(conformed_rows):
    groups = group_by(
        conformed_rows, "mpi_id", "code", "event_dt", "source_system"
    ).values()
    return [normalized(min(rows, key=lambda row: row["arrival"])) for rows in groups]


def ade_events(silver_rows):
    events = []
    for row in filter(lambda row: row["event_dt"], silver_rows):
        agent = next(
            name
            for name in (
                row["standard_display"],
                row["display_group"],
                row["code"],
                "UNKNOWN",
            )
            if name is not None
        )
        is_drug = int(_is_drug(row, [*PROXY_DRUGS, "WARFARIN", "CODEINE"]))
        events.append(
            row
            | {
                "agent_norm": _strip_semantic_tag(agent.upper()),
                "is_drug_event": is_drug,
                "severity_bkt": row["severity"],
            }
        )
    return [
        min(
            rows,
            key=lambda row: (
                RUN_TIME - row["event_dt"],
                nulls_last_key(row["code"]),
                row["source_system"],
            ),
        )
        for rows in group_by(
            events, "mpi_id", lambda row: row["event_dt"].date(), "agent_norm"
        ).values()
    ]


def ade_rates(silver_rows):
    rows_by_month = group_by(silver_rows, _event_month)
    records = []
    for key, rows in group_by(ade_events(silver_rows), _event_month).items():
        counts = distinct(
            [row for row in rows if row["is_drug_event"]], "agent_norm"
        ), distinct(rows, "agent_norm")
        member_count = distinct(rows_by_month[key], "mpi_id")
        records.append(
            (
                *key,
                *counts,
                member_count,
                *(safe_divide(100 * count, member_count, 2) for count in counts),
            )
        )
    return rows_from_tuples(
        "period_month ade_events_drug ade_events_all members_obs ade_per_100_drug ade_per_100_all",
        records,
    )


class Allergies(Visits):
    @cached_property
    def allergy_feeds_conformed(self):
        records = []
        for r in self.hl7_al1:
            patient_id = r["patient_id"]
            code = trim(r["allergen_code"])
            ids = (
                "MPI-UNKNOWN" if patient_id is None else f"MPI-HL7-{patient_id}",
                patient_id,
                patient_id,
            )
            text_fields = (
                trim(r["allergen_text"]) or code,
                None,
                lower(trim(r["allergy_type_desc"])),
                trim(r["severity_desc"]),
            )
            reaction = trim(r["reaction_first"]) or trim(r["reaction_raw"])
            records.append(
                (
                    "HL7",
                    r["arrival"],
                    *ids,
                    r["id_dt_ntz"],
                    code,
                    *text_fields,
                    reaction,
                )
            )
        for r in self.extract("allergies"):
            patient_id = r["patient"]
            event_dt = parse_wall_clock(r["start_raw"], ISO) or _parse_timestamp_digits(
                r["start_raw"]
            )
            ids = (
                None if patient_id is None else f"MPI-CSV-{patient_id}",
                patient_id,
                patient_id,
            )
            text_fields = (
                trim(r["description"]),
                None,
                lower(trim(r["allergy_type"]) or trim(r["category"])),
                None,
                None,
            )
            records.append(
                ("CSV", r["arrival"], *ids, event_dt, trim(r["code"]), *text_fields)
            )
        for r in self.ccda_allergies:
            ids = (
                trim(r["patient_id"]) or "MPI-CCDA-UNKNOWN",
                r["patient_id"],
                r["document_id"],
            )
            text_fields = (
                trim(r["substance_desc"]),
                trim(r["substance_code_system"]),
                None,
                None,
                None,
            )
            records.append(
                (
                    "CCDA",
                    r["arrival"],
                    *ids,
                    _parse_timestamp_digits(r["start_raw"]),
                    r["substance_code"],
                    *text_fields,
                )
            )
        columns = """source_system arrival mpi_id own_id patient_source_id event_dt code display_raw group_raw
            category_raw severity_raw reaction_text"""
        return rows_from_tuples(columns, records)

    @cached_property
    def silver_allergy(self):
        return silver_allergy(self.allergy_feeds_conformed)

    def _mapping(self, code):
        entries = [
            entry
            for entry in self.tables["allergen_map"]
            if code is not None and lower(entry["iuis_code_text"]) == code.lower()
            if entry["normalized_display"] is not None
        ]
        sort_columns = ("normalized_display", "standard_system", "standard_code")
        return min(
            entries,
            key=lambda entry: [nulls_last_key(entry[name]) for name in sort_columns],
            default=None,
        )

    @cached_property
    def allergen_standardize(self):
        rows = []
        for row in self.hl7_al1:
            code = row["allergen_code"]
            fallback = {
                "normalized_display": _lookup_species(code)[1]
                or "Allergy to substance (finding)"
            }
            rows.append(
                row | (self._mapping(code) or fallback) | {"iuis_code_text": code}
            )
        return rows

    @cached_property
    def allergy_star(self):
        rows = []
        for row in self.silver_allergy:
            fallback = {
                "standard_system": None,
                "standard_code": row["code"],
                "normalized_display": row["standard_display"],
            }
            mapping = self._mapping(row["code"]) or fallback
            rows.append(
                row | mapping | {"standard_display": mapping["normalized_display"]}
            )
        return rows

    @cached_property
    def dim_allergen(self):
        allergens = group_by(
            self.allergy_star,
            "standard_system",
            "standard_code",
            "standard_display",
            "category",
        )
        return [rows[0] | {"is_active": True} for rows in allergens.values()]

    @cached_property
    def allergy_normalized(self):
        return [
            normalized(row)
            for row in self.allergy_feeds_conformed
            if row["source_system"] != "CCDA"
        ]

    @cached_property
    def dq_ade_proxy(self):
        return [
            row
            for row in self.silver_allergy
            if row["event_dt"] and _is_drug(row, PROXY_DRUGS)
        ]

    @cached_property
    def ade_events(self):
        return ade_events(self.silver_allergy)

    @cached_property
    def ade_drug_events(self):
        return [row for row in self.ade_events if row["is_drug_event"]]

    @cached_property
    def ade_rate_monthly(self):
        return ade_rates(self.silver_allergy)

    @cached_property
    def ade_rate_by_master_id(self):
        return ade_rates(
            silver_allergy(self.mapped(self.allergy_feeds_conformed, "own_id"))
        )

    @cached_property
    def ade_patient_history(self):
        records = []
        for key, rows in group_by(self.ade_drug_events, "mpi_id").items():
            dates = sorted(row["event_dt"].date() for row in rows)
            counts = len(rows), *_count_by_severity(rows), distinct(rows, "agent_norm")
            records.append(
                (*key, dates[0], dates[-1], *counts, (RUN_TIME.date() - dates[-1]).days)
            )
        columns = """mpi_id first_ade_date last_ade_date total_ade_events total_severe_ade total_moderate_ade
            total_mild_ade distinct_agents days_since_last_ade"""
        return rows_from_tuples(columns, records)

    @cached_property
    def ade_patient_month(self):
        return rows_from_tuples(
            "mpi_id period_month ade_events_drug ade_events_all severe_events moderate_events mild_events",
            [
                (
                    *key,
                    sum(row["is_drug_event"] for row in rows),
                    len(rows),
                    *_count_by_severity(rows),
                )
                for key, rows in group_by(
                    self.ade_events, "mpi_id", _event_month
                ).items()
            ],
        )

    @cached_property
    def ade_top_agents(self):
        ranked = _rank_by_frequency(row["agent_norm"] for row in self.ade_drug_events)
        return rows_from_tuples(
            "drug_name number_of_events agent_rank",
            [(*agent, rank) for rank, agent in ranked if rank <= 100],
        )

    @cached_property
    def ade_patient_top_agents(self):
        return rows_from_tuples(
            "mpi_id agent_norm event_count rn",
            [
                (*key, *agent, rank)
                for key, rows in group_by(self.ade_drug_events, "mpi_id").items()
                for rank, agent in _rank_by_frequency(row["agent_norm"] for row in rows)
                if rank <= 5
            ],
        )

    @cached_property
    def ade_monthly_mix(self):
        return rows_from_tuples(
            "period_month bucket mix event_count",
            [
                (*key, dimension, len(rows))
                for dimension, column in (
                    ("source", "source_system"),
                    ("severity", "severity_bkt"),
                )
                for key, rows in group_by(self.ade_events, _event_month, column).items()
            ],
        )

    @cached_property
    def ade_summary(self):
        rates_by_month = {row["period_month"]: row for row in self.ade_rate_monthly}
        agents_by_patient = group_by(
            [row for row in self.ade_patient_top_agents if row["mpi_id"] is not None],
            "mpi_id",
        )
        return [
            history
            | rates_by_month[month(history["last_ade_date"])]
            | {
                "top_agent": agent.get("agent_norm"),
                "top_agent_event_count": agent.get("event_count"),
            }
            for history in sorted(
                self.ade_patient_history, key=lambda row: nulls_last_key(row["mpi_id"])
            )
            for agent in agents_by_patient[history["mpi_id"],] or [{}]
        ]
