"""Assertion helpers for comparing results against expected rows and reference SQL."""

import duckdb
import pytest
from pyspark.sql import DataFrame

from credlens.schemas import SCHEMAS


def collect_rows(result):
    return [
        tuple(row)
        for row in (result.collect() if isinstance(result, DataFrame) else result)
    ]


def _sort_key(row):
    return [
        (value is None, "" if isinstance(value, float) else str(value)) for value in row
    ]


def assert_same_rows(actual, expected, ordered=False):
    """Assert that the rows match, including duplicates. Floats are compared with a tolerance."""
    actual = collect_rows(actual)
    expected = collect_rows(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = tuple(
                (
                    pytest.approx(value, rel=1e-9, abs=1e-12)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            )
            assert (
                actual_row == approx_row
            ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def run_in_duckdb(statement, folder):
    """Run a SQL statement against a table folder and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        relation = connection.sql(statement)
        return relation.columns, relation.fetchall()


def assert_matches_sql(result_df, statement, folder):
    """Assert that columns and rows match DuckDB's. A top-level ORDER BY also checks row order."""
    columns, expected = run_in_duckdb(statement, folder)
    assert result_df.columns == columns
    assert_same_rows(result_df, expected, ordered="\nORDER BY" in statement)


def assert_warehouse_matches_model(warehouse, model):
    """Assert that records and child rows match the model, with unique, non-null child ids."""
    assert_same_rows(warehouse["records"], model.records.values())
    for name, expected in model.children.items():
        rows = collect_rows(warehouse[name])
        assert_same_rows([row[1:] for row in rows], expected)
        assert len({row[0] for row in rows} - {None}) == len(rows)
