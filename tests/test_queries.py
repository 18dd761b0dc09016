"""Compare every exact query with its brute-force implementation on sample and edge-case feeds."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from carestrata.queries.catalog import all_queries
from tests.brute_force import BruteForce
from tests.brute_force.values import group_by
from tests.shapes import assert_table_contract
from tests.support import assert_same_rows, collect, read_tables

QUERIES = all_queries()
ORDERED_QUERIES = {"ade_summary", "followup_recent"}

# These queries have no single correct result, so separate tests check them against bounds.
APPROXIMATE_QUERIES = {
    "monthly_members_approx",
    "length_of_stay_quantiles",
    "readmission_risk_model",
    "patient_match_confidence",
}


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def feeds(request, data_root, odd, odd_dir) -> tuple[str, BruteForce]:
    if request.param == "odd":
        return odd_dir, odd
    folder = data_root / request.param
    return str(folder), BruteForce(read_tables(folder))


@pytest.fixture(scope="module")
def results(request, spark, feeds):
    """Yield a future for each selected query, running them concurrently because small jobs are mostly idle."""

    def run_query(name: str):
        result_df = QUERIES[name](spark, feeds[0])
        return result_df.dtypes, collect(result_df)

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in dict.fromkeys(query_names)}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(set(QUERIES) - APPROXIMATE_QUERIES))
def test_query_matches_brute_force(feeds, results, name):
    dtypes, rows = results[name].result()
    assert_table_contract(name, dtypes, rows)
    columns = [column for column, _ in dtypes]
    expected = getattr(feeds[1], name)
    assert expected, "The feeds must give this query something to find."
    if "allergen_sk" in columns:
        # Surrogate key values are arbitrary, but must map one-to-one to allergens.
        natural_key = (
            "standard_system",
            "standard_code",
            "standard_display",
            "category",
        )
        assert (
            len(group_by(rows, "allergen_sk"))
            == len(group_by(rows, *natural_key))
            == len(group_by(rows, "allergen_sk", *natural_key))
        )
        columns.remove("allergen_sk")
    if "first_run_sk" in columns:
        assert all(
            row["first_run_sk"] == (row["allergen_sk"] if row["facts_before"] else None)
            for row in rows
        )
        sorted_rows = sorted(rows, key=lambda row: row["allergen_sk"])
        assert sorted_rows[0]["allergen_sk"] > 0 and sorted_rows == sorted(
            sorted_rows, key=lambda row: not row["first_run_sk"]
        )
        columns.remove("first_run_sk")
    assert_same_rows(columns, rows, expected, ordered=name in ORDERED_QUERIES)
