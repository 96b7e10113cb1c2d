"""Check Spark queries that have a SQL equivalent against DuckDB's results."""

from importlib.resources import files

import duckdb
import pytest

from lettermend.queries import get_duckdb_sql, reports, streams, triage
from tests.support import TABLES, assert_same_rows

QUERY_NAMES = sorted(
    path.name.removesuffix(".sql")
    for path in (files("lettermend.queries") / "sql").iterdir()
)
QUERIES = vars(reports) | vars(streams) | vars(triage)


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_query_matches_duckdb(spark, tables, name):
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.read_parquet(f"{tables.folder}/{table}.parquet").create_view(table)
        expected = conn.sql(get_duckdb_sql(name)).to_arrow_table()
    actual = QUERIES[name](spark, tables.folder)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected.to_pylist())
