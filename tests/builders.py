"""Test data builders for raw feed rows. All people, IDs and clinical details in the tests are synthetic."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from carestrata import Feeds, Sources
from carestrata.sources.feeds import SCHEMAS
from tests.support import Rows, make_df

DEFAULT_LOAD_TS = datetime(2024, 6, 1)


def segment(segment_type: str, fields: dict[int, str]) -> str:
    """Build an HL7 segment from a mapping of field positions to values."""
    return "|".join(
        [
            segment_type,
            *(
                fields.get(position, "")
                for position in range(1, max(fields, default=0) + 1)
            ),
        ]
    )


def make_msh(message_id: str = "M1") -> str:
    return f"MSH|^~\\&|APP|HOSP|||20240103100000||ADT^A03|{message_id}|P|2.5"


def hl7_file(
    name: str, *lines: str, end: str = "\n", load_ts: datetime = DEFAULT_LOAD_TS
) -> dict:
    return {"filename": name, "file_text": end.join(lines), "load_ts": load_ts}


def section(title: str, *content: str) -> str:
    return f"<component><section><title>{title}</title>{''.join(content)}</section></component>"


def make_document(
    *sections: str,
    role: str = '<id root="1.2" extension="P1"/>',
    own_id: str = '<id extension="D1"/>',
) -> str:
    header = f"{own_id}<recordTarget><patientRole>{role}</patientRole></recordTarget>"
    body = (
        f"<component><structuredBody>{''.join(sections)}</structuredBody></component>"
    )
    return f'<ClinicalDocument xmlns="urn:hl7-org:v3">{header}{body}</ClinicalDocument>'


def make_administration(material: str, effective_time: str = "") -> str:
    """Build a C-CDA medication or immunization entry."""
    product = f"<manufacturedProduct><manufacturedMaterial>{material}</manufacturedMaterial></manufacturedProduct>"
    return f"<entry><substanceAdministration>{effective_time}<consumable>{product}</consumable></substanceAdministration></entry>"


def make_ccda_file(
    name: str, doc: str | None, load_ts: datetime = DEFAULT_LOAD_TS
) -> dict:
    return {"file_name": name, "doc": doc, "load_ts": load_ts}


def extract(
    *rows: dict, name: str = "drop/extract.csv", load_ts: datetime = DEFAULT_LOAD_TS
) -> Rows:
    """Build parsed CSV extract rows with lineage columns. Omitted columns default to null."""
    return [
        {"src_filename": name, "src_row_number": n, "load_ts": load_ts} | row
        for n, row in enumerate(rows, 2)
    ]


def make_csv_file(
    name: str,
    *lines: str | None,
    load_ts: datetime = DEFAULT_LOAD_TS,
    first_row: int = 1,
) -> Rows:
    return [
        {
            "src_filename": name,
            "src_row_number": row_number,
            "raw_line": line,
            "load_ts": load_ts,
        }
        for row_number, line in enumerate(lines, first_row)
    ]


def make_sources(spark: SparkSession, **tables: Rows) -> Sources:
    return Sources(
        Feeds.from_frames(
            spark,
            {
                name: make_df(spark, SCHEMAS[name], rows)
                for name, rows in tables.items()
            },
        )
    )
