"""Reference implementations of the data quality reports, KPI scorecard and refresh row counts."""

from __future__ import annotations

import math
import re
from calendar import monthrange
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from functools import cached_property

from tests.brute_force.medications import Medications
from tests.brute_force.messages import split_part
from tests.brute_force.values import (
    CDA,
    HL7,
    ISO,
    RUN_TIME,
    day,
    distinct,
    group_by,
    parse_instant,
    known,
    month,
    trim,
    parse_wall_clock,
)
from tests.brute_force.visits import rows_from_tuples

REFRESHED_TABLES = {
    "bronze": "hl7_bronze_load csv_bronze_load",
    "silver": """ccda_silver_load silver_patient_load silver_encounters encounter_union discharge_notifications
        post_discharge_contacts silver_allergy immunization_union""",
    "gold": """readmission_fact readmission_patient_dim followup_flags followup_monthly ade_events ade_rate_monthly
        med_error_fact med_error_rates_monthly dim_vaccine dim_date dim_location immunization_coverage""",
}

# Key columns of each monthly measure tracked in the restatement log.
RESTATEMENT_KEYS = {
    "followup_monthly": "kpi_month provider_id facility_id payer_id",
    "med_error_rates_monthly": "month_start",
    "immunization_coverage": "year month clinical_group gender city state organization_id provider_id",
}


def _alias_property(name):
    return property(lambda self: getattr(self, name))


class Reports(Medications):
    """Compute expected results from raw tables (lists of dicts), exposing each as an attribute named after its query."""

    ccda_validate = _alias_property("ccda_silver_load")
    followup_first_contact = _alias_property("followup_flags")
    monthly_denominators = _alias_property("stream_monthly_denominators")
    stream_hl7_ingest = _alias_property("hl7_bronze_load")
    stream_followup_refresh = _alias_property("followup_monthly")
    stream_med_error_refresh = _alias_property("med_error_rates_monthly")
    stream_immunization_refresh = _alias_property("immunization_coverage")

    @cached_property
    def stream_silver_events(self):
        tables = (
            ("encounter", self.encounter_union, "admit_ts", "encounter_class"),
            ("notification", self.discharge_notifications, "notif_ts", "notif_type"),
            ("contact", self.post_discharge_contacts, "contact_ts", "contact_type"),
        )
        return [
            row
            | {
                "silver_table": name,
                "event_ts": row[ts_column],
                "end_ts": row.get("discharge_ts"),
                "event_type": row[type_column],
            }
            for name, rows, ts_column, type_column in tables
            for row in rows
        ]

    @cached_property
    def dq_missing_values(self):
        by_feed = group_by(self.silver_allergy, "source_system")
        checks = [
            (f"allergy_undated_{feed.lower()}", by_feed[feed,], "event_dt", None)
            for feed in ("CSV", "HL7", "CCDA")
        ]
        checks += [
            (
                "facility_name_blank",
                self.facility_crosswalk_upsert,
                "facility_name",
                "",
            ),
            ("error_unlinked", self.med_error_fact, "encounter_key", None),
            ("error_severity_unknown", self.med_error_fact, "severity", "UNKNOWN"),
            ("error_reaction_unknown", self.med_error_fact, "reaction", "UNKNOWN"),
            (
                "error_provider_unknown",
                self.med_error_fact,
                "ordering_provider_id",
                "UNKNOWN",
            ),
        ]
        results = [
            (name, len(rows), sum(row[column] == missing_value for row in rows))
            for name, rows, column, missing_value in checks
        ]
        return rows_from_tuples("check_name total_rows missing_rows", results)

    @cached_property
    def dq_duplicate_keys(self):
        keys = {
            "med_error_fact": "error_id",
            "facility_crosswalk_upsert": "facility_name",
            "ccda_medications": "file_name start_raw stop_raw description code_system code",
            "silver_encounters": "source_system encounter_id",
        }
        results = []
        for name, columns in keys.items():
            sizes = [
                len(rows)
                for rows in group_by(getattr(self, name), *columns.split()).values()
            ]
            results.append(
                (
                    name,
                    sum(sizes),
                    len(sizes),
                    sum(size > 1 for size in sizes),
                    max(sizes, default=0),
                )
            )
        return rows_from_tuples(
            "table_name total_rows distinct_keys duplicate_groups largest_group",
            results,
        )

    @cached_property
    def dq_feed_profile(self):
        results = []
        for name, column in (
            ("silver_encounters", "admit_ts"),
            ("ade_events", "event_dt"),
            ("med_error_fact", "incident_datetime"),
        ):
            for (feed,), rows in group_by(getattr(self, name), "source_system").items():
                timestamps = [row[column] for row in rows if row[column]]
                latest_months = sorted(set(map(month, timestamps)))[-12:]
                counts = sum(ts > RUN_TIME for ts in timestamps), sum(
                    month(ts) in latest_months for ts in timestamps
                )
                results.append(
                    (
                        name,
                        feed,
                        len(rows),
                        min(timestamps, default=None),
                        max(timestamps, default=None),
                        *counts,
                    )
                )
        return rows_from_tuples(
            "table_name source_system row_count min_ts max_ts future_rows rows_latest_12_months",
            results,
        )

    @cached_property
    def dq_coverage_checks(self):
        rows = self.immunization_coverage
        return [
            {
                "rows_total": len(rows),
                "rows_lt_1": sum(row["coverage_pct_month"] < 1 for row in rows),
                "rows_eq_1": sum(row["coverage_pct_month"] == 1 for row in rows),
                "rows_over_denominator": 0,
                "rows_small_denominator": sum(
                    row["patients_in_month"] <= 3 for row in rows
                ),
            }
        ]

    @cached_property
    def dq_orphan_records(self):
        parsed_entities = (
            "encounters",
            "allergies",
            "medications",
            "conditions",
            "careplans",
            "immunizations",
        )
        tables = {entity: self.extract(entity) for entity in parsed_entities}
        results = []
        for entity, patient_index in dict(
            devices=2, imaging_studies=2, observations=1, procedures=2, supplies=1
        ).items():
            lines = [
                row["field_values"]
                for row in self.csv_bronze_load
                if row["entity"] == entity
            ]
            tables[entity] = [
                {
                    "patient": values[patient_index],
                    "encounter": values[patient_index + 1],
                }
                for values in lines
            ]
        for entity, rows in tables.items():
            for parent in ("patient", "encounter")[
                : 1 if entity == "encounters" else 2
            ]:
                foreign_keys, parents_by_id = [
                    row[parent] for row in rows
                ], self.latest_by_id(f"{parent}s")
                orphans = [
                    key for key in foreign_keys if key and key not in parents_by_id
                ]
                results.append(
                    (
                        entity,
                        parent,
                        len(foreign_keys),
                        sum(not key for key in foreign_keys),
                        len(orphans),
                        len(set(orphans)),
                    )
                )
        return rows_from_tuples(
            "entity refers_to total_rows blank_rows orphan_rows orphan_ids",
            [row for row in results if row[2]],
        )

    @cached_property
    def dq_hl7_messages(self):
        lines_by_message = group_by(self.hl7_bronze_load, "filename", "message_row")
        messages = []
        for message in self.hl7_best_patient_id:
            message_lines = [
                line
                for line in lines_by_message[
                    message["filename"], message["message_row"]
                ]
                if line["line"]
            ]
            segment_types = [line["segment_type"] for line in message_lines]
            group_key = split_part(message_lines[0]["line"], "|", 3), split_part(
                split_part(message_lines[0]["line"], "|", 8), "^", 0
            )
            is_malformed = any(
                not re.fullmatch("[A-Z][A-Z0-9]{2}", segment_type)
                for segment_type in segment_types
            )
            error_flags = (
                not known(message["patient_id"]),
                segment_types.count("PID") > 1,
                is_malformed,
            )
            messages.append(
                {
                    "sender": group_key,
                    "text": tuple(line["line"] for line in message_lines),
                    "faults": error_flags,
                }
            )
        return rows_from_tuples(
            "sending_facility message_type messages resent without_patient with_several_patients with_damaged_lines",
            [
                (
                    *group_key,
                    len(rows),
                    len(rows) - distinct(rows, "text"),
                    *map(sum, zip(*(r["faults"] for r in rows))),
                )
                for (group_key,), rows in group_by(messages, "sender").items()
            ],
        )

    @cached_property
    def dq_feed_lateness(self):
        dated_encounters = [row for row in self.silver_encounters if row["admit_ts"]]
        results = []
        for (feed, month_start), rows in group_by(
            dated_encounters, "source_system", lambda row: month(row["admit_ts"])
        ).items():
            next_month_start = month(month_start + timedelta(days=31))
            load_dates = [
                (row["load_ts"] - timedelta(seconds=1)).date() for row in rows
            ]
            delays = [
                max(0, (load_date - next_month_start).days + 1)
                for load_date in load_dates
            ]
            results.append(
                (
                    feed,
                    month_start,
                    len(rows),
                    *(sum(d > threshold for d in delays) for threshold in (0, 30, 90)),
                    max(delays),
                )
            )
        return rows_from_tuples(
            "source_system month_start encounters late late_over_30d late_over_90d max_days_late",
            results,
        )

    @cached_property
    def patient_stays(self):
        intervals, stays = [], []
        for row in self.encounter_union:
            if row["admit_ts"] and known(row["mpi_id"]):
                patient_id = self.master_ids.get(
                    (row["source_system"], row["mpi_id"]), row["mpi_id"]
                )
                end = max(row["admit_ts"], row["discharge_ts"] or row["admit_ts"])
                intervals.append(
                    (patient_id, row["admit_ts"], end, row["source_system"])
                )
        for patient_id, start, end, feed in sorted(intervals):
            if (
                not stays
                or stays[-1]["mpi_id"] != patient_id
                or stays[-1]["stay_end"] < start
            ):
                stays.append(
                    defaultdict(int, mpi_id=patient_id, stay_start=start, stay_end=end)
                )
            stays[-1]["stay_end"] = max(end, stays[-1]["stay_end"])
            for count_column in ("reports", f"{feed.lower()}_reports"):
                stays[-1][count_column] += 1
        return stays

    @cached_property
    def silver_observations(self):
        obx_columns = "patient_id observation_dt_raw observation_id_code observation_id_text observation_value units_code"
        valid_csv_rows = [
            row for row in self.csv_checked_read if not row["reject_reason"]
        ]
        feeds = [
            ("HL7", HL7, self.hl7_obx, obx_columns),
            (
                "CCDA",
                CDA,
                self.ccda_observations,
                "patient_id start_raw code description value unit",
            ),
            (
                "CSV",
                ISO,
                valid_csv_rows,
                "patient date_raw code description value units",
            ),
        ]
        observations_by_key = defaultdict(list)
        for feed, pattern, rows, columns in feeds:
            for patient_id, raw_ts, *raw_fields in (
                map(row.get, columns.split()) for row in rows
            ):
                code, description, value, unit = map(trim, raw_fields)
                observed_ts = parse_instant(raw_ts, pattern) or (
                    parse_instant(raw_ts, ISO) if feed == "CCDA" else None
                )
                if observed_ts and code and known(patient_id):
                    master_id = self.master_ids.get((feed, patient_id), patient_id)
                    observations_by_key[
                        master_id, observed_ts, code, value, unit
                    ].append((feed, description))
        results = []
        for key, rows in observations_by_key.items():
            value = (
                float(key[3])
                if re.fullmatch(r"[+-]?\d+(\.\d+)?", key[3] or "", re.ASCII)
                else math.inf
            )
            feeds, descriptions = zip(*rows)
            min_description = min(filter(None, descriptions), default=None)
            results.append(
                (
                    *key,
                    value if math.isfinite(value) else None,
                    min_description,
                    sorted(set(feeds)),
                    len(rows),
                )
            )
        return rows_from_tuples(
            "mpi_id observed_ts code value_text unit value_num description source_systems reports",
            results,
        )

    @cached_property
    def allergy_mart_refresh(self):
        allergen_columns = (
            "standard_system",
            "standard_code",
            "standard_display",
            "category",
        )
        initial_run = type(self)(self.tables | self.earlier.tables)
        before, after = (
            group_by(run.allergy_star, *allergen_columns) for run in (initial_run, self)
        )
        results = [
            (*key, True, len(before[key]), len(after[key])) for key in {*before, *after}
        ]
        return rows_from_tuples(
            f"{' '.join(allergen_columns)} is_active facts_before facts_after", results
        )

    @cached_property
    def kpi_scorecard_monthly(self):
        columns = """discharges readmission_pct followup_eligible followup_48h_pct ade_per_100_drug
            med_errors_per_1000 shots"""
        scorecard = defaultdict(lambda: dict.fromkeys(columns.split()))
        for (month_start,), rows in group_by(
            self.readmission_fact, lambda row: month(row["discharge_date"])
        ).items():
            readmitted_count = sum(row["readmitted_in_30days_flag"] for row in rows)
            scorecard[month_start] |= {
                "discharges": len(rows),
                "readmission_pct": 100 * readmitted_count / len(rows),
            }
        for (month_start,), rows in group_by(
            self.followup_monthly, "kpi_month"
        ).items():
            eligible_count, followup_count = (
                sum(row[name] for row in rows)
                for name in ("eligible_cnt", "followup_48h_cnt")
            )
            scorecard[month_start] |= {
                "followup_eligible": eligible_count,
                "followup_48h_pct": (
                    100 * followup_count / eligible_count if eligible_count else None
                ),
            }
        for row in self.ade_rate_monthly:
            scorecard[row["period_month"]]["ade_per_100_drug"] = row["ade_per_100_drug"]
        for row in self.med_error_rates_monthly:
            scorecard[row["month_start"]]["med_errors_per_1000"] = row[
                "med_errors_per_1000"
            ]
        for key, rows in group_by(self.immunization_coverage, "year", "month").items():
            scorecard[date(*key, 1)]["shots"] = sum(row["events_count"] for row in rows)
        return [
            row | {"month_start": month_start}
            for month_start, row in scorecard.items()
            if month_start
        ]

    @cached_property
    def warehouse_full_refresh(self):
        results = [
            (name, layer, len(getattr(self, name)))
            for layer, names in REFRESHED_TABLES.items()
            for name in names.split()
        ]
        return rows_from_tuples("table_name layer row_count", results)

    @cached_property
    def payer_member_months(self):
        coverage = defaultdict(set)
        for row in group_by(self.csv_bronze_load, "entity")["payer_transitions",]:
            patient_id, _, start_raw, end_raw, payer_id = (
                None if text in ("", "NULL") else text
                for text in row["field_values"][:5]
            )
            start_date = day(parse_wall_clock(start_raw, ISO))
            end_date = day(parse_wall_clock(end_raw, ISO)) if end_raw else date.max
            if (
                start_date
                and end_date
                and not {patient_id, payer_id} & {None, "Unknown"}
            ):
                for ordinal in range(
                    start_date.toordinal(),
                    min(end_date.toordinal() + 1, RUN_TIME.toordinal()),
                ):
                    coverage[payer_id, date.fromordinal(ordinal).replace(day=1)].add(
                        (patient_id, ordinal)
                    )
        results = [
            (
                payer_id,
                month_start,
                len(dict(member_days)),
                len(member_days),
                len(member_days) / monthrange(month_start.year, month_start.month)[1],
            )
            for (payer_id, month_start), member_days in coverage.items()
        ]
        return rows_from_tuples(
            "payer_id month_start members member_days member_months", results
        )

    @cached_property
    def kpi_restatement_log(self):
        results, published = [], defaultdict(dict)
        for refresh_no, cutoff_ts in enumerate(
            [datetime(2024, 12, 2), RUN_TIME, datetime.max], 1
        ):
            snapshot = {
                name: [
                    row for row in rows if row.get("load_ts", datetime.min) < cutoff_ts
                ]
                for name, rows in self.tables.items()
            }
            lookup_tables = {
                name: self.tables[name] for name in ("csv_patients", "csv_encounters")
            }
            runs = [type(self)(snapshot)] * 2 + [type(self)(snapshot | lookup_tables)]
            for (table, key_columns), run in zip(RESTATEMENT_KEYS.items(), runs):
                old = published[table]
                new = dict(group_by(getattr(run, table), *key_columns.split()))
                counts_by_month = defaultdict(Counter)
                for key in {*old, *new}:
                    change_type = (
                        0
                        if key not in old
                        else 2 if key not in new else 1 if old[key] != new[key] else 3
                    )
                    counts_by_month[
                        date(*key[:2], 1) if key_columns.startswith("year") else key[0]
                    ][change_type] += 1
                results += [
                    (refresh_no, table, month_start, *(counts[i] for i in range(4)))
                    for month_start, counts in counts_by_month.items()
                ]
                published[table] = new
        columns = "refresh_no table_name month_start rows_inserted rows_updated rows_deleted rows_unchanged"
        return rows_from_tuples(columns, results)
