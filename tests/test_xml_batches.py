"""Jobs send XML to Python in small Arrow batches, even in a default session or a streaming query's clone of it."""

from __future__ import annotations

from pkgutil import resolve_name

import pyarrow as pa
import pytest

from carestrata.session import ARROW_BATCH_SETTING
from carestrata.sources import xml_paths
from tests.builders import make_ccda_file, make_document
from tests.support import write_tables

DOCUMENT_COUNT = 150
QUERIES = [
    "medication_errors.med_error_rates_monthly",
    "medication_errors.med_error_fact",
    "streams.stream_med_error_refresh",
    "reports.dq_missing_values",
    "followup.followup_by_master_id",
    "followup.followup_monthly",
    "readmission.readmission_fact",
    "streams.stream_followup_refresh",
    "documents.ccda_silver_load",
    "followup.readmit_48h",
    "documents.ccda_demographics",
]


@pytest.fixture(scope="module")
def large_documents(tmp_path_factory) -> str:
    # Synthetic test data: documents without sections, padded to 100 KB each.
    files = [
        make_ccda_file(f"{i}.xml", make_document() + " " * 100_000)
        for i in range(DOCUMENT_COUNT)
    ]
    return write_tables(tmp_path_factory.mktemp("large"), {"ccda_files": files})


@pytest.mark.parametrize("query", QUERIES)
def test_all_documents_are_sent_in_arrow_batches_under_5_mib(
    spark, large_documents, monkeypatch, query
):
    project_xml = xml_paths.project_xml
    batch_sizes = []

    def get_batch_sizes(batches):
        return (
            pa.record_batch({"rows": [batch.num_rows], "size": [batch.nbytes]})
            for batch in batches
        )

    def record_sizes_and_abort(xml_df, *args):
        project_xml(xml_df, *args)
        batch_sizes.extend(
            xml_df.mapInArrow(get_batch_sizes, "rows long, size long").collect()
        )
        raise InterruptedError("stopped for the test")

    monkeypatch.setattr(xml_paths, "project_xml", record_sizes_and_abort)
    default_session = spark.newSession()
    default_session.conf.unset(ARROW_BATCH_SETTING)
    with pytest.raises(Exception, match="stopped for the test"):
        resolve_name(f"carestrata.queries.{query}")(default_session, large_documents)
    assert sum(batch.rows for batch in batch_sizes) == DOCUMENT_COUNT
    assert max(batch.size for batch in batch_sizes) < 5 << 20
