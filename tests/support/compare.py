"""Helpers for comparing results as multisets of rows and inspecting query plans."""

from collections import Counter

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tests.support.rows import INPUT_COLUMNS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in INPUT_COLUMNS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def to_tuples(rows) -> list[tuple]:
    """Convert the rows of a DataFrame, Arrow table or list to plain tuples."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = rows.to_pylist()
    return [tuple(row.values() if isinstance(row, dict) else row) for row in rows]


def to_multiset(rows) -> Counter:
    """Return the rows as a multiset, ignoring order but preserving duplicates."""
    return Counter(to_tuples(rows))


def assert_same_table(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, comparing doubles with a tolerance."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if field.type != pa.float64()
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        values = expected[field.name].to_pylist()
        if field.type == pa.float64():
            values = [value and pytest.approx(value, rel=1e-9) for value in values]
        assert actual[field.name].to_pylist() == values, field.name


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan; after ``collect``, this is the final adaptive (AQE) plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
