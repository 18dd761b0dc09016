"""Compare the HL7 queries with their equivalent SQL statements run in DuckDB."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql.types import TimestampType

from carestrata.functions.times import utc_wall_clock
from carestrata.queries import allergies, hl7, hl7_sql, medication_errors, streams
from tests.support import assert_rows

STATEMENTS = {
    hl7.hl7_bronze_load: hl7_sql.STAMPED_LINES,
    hl7.hl7_best_patient_id: hl7_sql.BEST_PATIENT_IDS,
    hl7.hl7_pid: hl7_sql.PATIENTS,
    hl7.hl7_evn: hl7_sql.EVENTS,
    hl7.hl7_al1: hl7_sql.ALLERGIES,
    hl7.hl7_pv1: hl7_sql.VISITS,
    hl7.hl7_in1: hl7_sql.INSURANCE,
    hl7.hl7_gt1: hl7_sql.GUARANTORS,
    hl7.hl7_dg1: hl7_sql.DIAGNOSES,
    hl7.hl7_orc: hl7_sql.ORDERS,
    hl7.hl7_obr: hl7_sql.REQUESTS,
    hl7.hl7_obx: hl7_sql.RESULTS,
    hl7.hl7_nte: hl7_sql.NOTES,
    hl7.hl7_order_results: hl7_sql.ORDER_RESULTS,
    streams.stream_hl7_ingest: hl7_sql.RAW_LINES,
    medication_errors.med_error_order_cancelled: hl7_sql.CANCELLED_ORDERS,
    allergies.allergen_standardize: hl7_sql.STANDARD_ALLERGENS,
}


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(spark, data_root, query):
    folder = data_root / "sf0.01"
    with duckdb.connect() as connection:
        for table in ("hl7_files", "allergen_map"):
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        relation = connection.sql(STATEMENTS[query])
        columns = relation.columns
        expected = relation.fetchall()

    result_df = query(spark, str(folder))
    timestamp_columns = [
        field.name
        for field in result_df.schema
        if isinstance(field.dataType, TimestampType)
    ]
    assert expected and result_df.columns == columns
    assert_rows(
        result_df.withColumns(
            {name: utc_wall_clock(name) for name in timestamp_columns}
        ),
        expected,
    )
