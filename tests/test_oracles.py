"""Every folder query against its DuckDB statement, on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import pytest

from tessera.plans import catalog, expected_sql, expected_sql_names

from helpers import assert_same_rows, data_dir, duckdb_rows, rows_of

NAMES = expected_sql_names()


def test_every_statement_has_a_query():
    for name in NAMES:
        assert callable(getattr(catalog, name, None)), name


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_statement(spark, name, scale):
    folder = data_dir(scale)
    df = getattr(catalog, name)(spark, folder)
    cols, want = duckdb_rows(expected_sql(name), folder)
    assert df.columns == cols
    assert_same_rows(rows_of(df), want)
