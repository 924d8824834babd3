"""Check each query that has a SQL statement against DuckDB's result for that statement."""

from pathlib import Path

import pytest

import playstrata
from playstrata.cli import QUERY_PACKAGES, discover_queries
from playstrata.statements import load_statement
from tests.comparison import assert_matches_sql

QUERIES = discover_queries()
PACKAGE_BY_QUERY = {
    path.stem: package
    for package in QUERY_PACKAGES
    for path in Path(playstrata.__file__).parent.glob(f"{package}/sql/*.sql")
}


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", sorted(PACKAGE_BY_QUERY))
def test_query_matches_reference_sql(spark, request, name, tables):
    input_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        QUERIES[name](spark, input_dir),
        load_statement(PACKAGE_BY_QUERY[name], name),
        input_dir,
    )
