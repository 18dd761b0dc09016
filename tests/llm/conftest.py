from __future__ import annotations

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> dict[int, dict]:
    """Return the sample documents keyed by doc_id."""
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    }
