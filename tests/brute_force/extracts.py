"""Reference implementation of the CSV tables using a character-by-character parser."""

from __future__ import annotations

from functools import cached_property

from tests.brute_force.messages import Messages
from tests.brute_force.values import strip

COLUMN_COUNTS = {
    "allergies": 15,
    "careplans": 9,
    "claims": 31,
    "claims_transactions": 33,
    "conditions": 6,
    "devices": 7,
    "encounters": 15,
    "imaging_studies": 13,
    "immunizations": 6,
    "medications": 13,
    "observations": 9,
    "organizations": 11,
    "patients": 27,
    "payers": 22,
    "payer_transitions": 8,
    "procedures": 9,
    "providers": 13,
    "supplies": 6,
}


def split_line(line, delimiter=","):
    """Return the stripped fields of a CSV line and whether it has an unclosed quote."""
    if not line:
        return [], False
    fields = [""]
    in_quotes = False
    at_field_start = True
    i = 0
    while i < len(line):
        character = line[i]
        was_at_field_start = at_field_start
        at_field_start = False
        if in_quotes and line[i : i + 2] == '""':
            fields[-1] += '"'
            i += 1
        elif character == '"' and (in_quotes or was_at_field_start):
            in_quotes = not in_quotes
        elif character == delimiter and not in_quotes:
            fields.append("")
            at_field_start = True
        else:
            fields[-1] += character
        i += 1
    return [strip(field) for field in fields], in_quotes


class Extracts(Messages):
    def extract(self, entity):
        rows = self.tables[f"csv_{entity}"]
        return [
            row
            | {"arrival": (row["load_ts"], row["src_filename"], row["src_row_number"])}
            for row in rows
        ]

    def _lines(self, entity):
        return [
            row
            for row in self.tables["csv_lines"]
            if row["src_filename"].split("/")[-1] == f"{entity}.csv"
        ]

    def _data_lines(self, entity):
        return [row for row in self._lines(entity) if row["src_row_number"] > 1]

    @cached_property
    def csv_bronze_load(self):
        rows = []
        for entity, column_count in COLUMN_COUNTS.items():
            for row in self._data_lines(entity):
                fields, _ = split_line(row["raw_line"])
                values = (fields + [None] * column_count)[:column_count]
                rows.append(
                    row
                    | {
                        "entity": entity,
                        "field_count": len(fields),
                        "field_values": values,
                    }
                )
        return rows

    @cached_property
    def csv_checked_read(self):
        columns = "date_raw patient encounter category code description value units value_type".split()
        rows = []
        for row in self._data_lines("observations"):
            fields, has_unclosed_quote = split_line(row["raw_line"])
            reject_checks = {
                "empty": not strip(row["raw_line"] or ""),
                "open_quote": has_unclosed_quote,
                "field_count": len(fields) != 9,
            }
            reason = next(
                (name for name, failed in reject_checks.items() if failed), None
            )
            values = {
                name: None if field in ("", "NULL") else field
                for name, field in zip(columns, fields)
            }
            rows.append(
                row
                | {"reject_reason": reason}
                | (dict.fromkeys(columns) if reason else values | {"raw_line": None})
            )
        return rows

    @cached_property
    def allergy_extract_conform(self):
        column_to_header = {
            name: name
            for name in ("patient", "code", "description", "category", "severity")
        }
        column_to_header |= {
            "start_raw": "start",
            "allergy_type": "type",
            "code_system": "system",
        }
        headers = {
            row["src_filename"]: row["raw_line"]
            for row in self._lines("allergies")
            if row["src_row_number"] == 1
        }
        rows = []
        for row in self._data_lines("allergies"):
            values_by_header = {}
            for name, value in zip(
                split_line(headers.get(row["src_filename"]))[0],
                split_line(row["raw_line"])[0],
            ):
                values_by_header.setdefault(name.lower(), value)
            rows.append(
                row
                | {
                    column: values_by_header.get(header)
                    for column, header in column_to_header.items()
                }
            )
        return rows
