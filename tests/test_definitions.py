"""Check that every deterministic query matches its reference SQL definition."""

from pathlib import Path

import pyarrow as pa
import pytest

import kintrace
from kintrace.catalogue import discover_queries
from kintrace.dates import STANDARD_DATES
from kintrace.definitions import render_sql_definition
from kintrace.plans.queries import PAST_QUARTER
from tests.ahead import precompute_results
from tests.comparison import assert_same_table, run_sql

QUERIES = discover_queries()
SQL_NAMES = {file.stem for file in Path(kintrace.__file__).parent.glob("*/sql/*.sql")}
SQL_NAME_BY_QUERY = {
    name: name.removeprefix("stream_")
    for name in QUERIES
    if name.removeprefix("stream_") in SQL_NAMES
} | {
    "line_list_past_period": "contact_line_list",
    "stream_worker_caseloads": "patients_held",
}

# Columns that may differ from run to run.
NONDETERMINISTIC_COLUMNS = {
    "stream_distinct_observations": ["obs_id"],
}


@pytest.fixture(scope="module")
def result_of(request, spark, mixed_folder):
    """Yield a function that returns a query's result by name."""
    session = spark.newSession()
    # DST skips midnight once a year in this zone, which exposes accidental conversions from local time to instants.
    session.conf.set("spark.sql.session.timeZone", "America/Santiago")

    def run_query(name: str) -> pa.Table:
        return (
            QUERIES[name](session, mixed_folder)
            .drop(*NONDETERMINISTIC_COLUMNS.get(name, []))
            .toArrow()
        )

    yield from precompute_results(request, run_query)


@pytest.mark.parametrize("name", SQL_NAME_BY_QUERY)
def test_query_matches_sql_definition(result_of, mixed_folder, name):
    dates = PAST_QUARTER if name == "line_list_past_period" else STANDARD_DATES
    expected = run_sql(
        render_sql_definition(SQL_NAME_BY_QUERY[name], dates), mixed_folder
    )
    assert expected.num_rows > 0
    assert_same_table(result_of(name), expected)
