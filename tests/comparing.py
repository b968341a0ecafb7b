"""Helpers for comparing results as multisets of rows, ignoring order."""

from __future__ import annotations

from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from dimweave.jobs.inputs import TABLE_SCHEMAS, table_path


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(query).to_arrow_table()


def count_rows(rows: DataFrame | pa.Table | list[tuple]) -> Counter:
    """Count the occurrences of each row. Doubles are rounded to 12 significant digits."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*[column.to_pylist() for column in rows.columns])
    return Counter(tuple(map(_to_hashable, row)) for row in rows)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list
) -> None:
    """Assert that the rows match, including duplicates, and show sample differences if not."""
    actual_counts = count_rows(actual)
    expected_counts = count_rows(expected)
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not (extra or missing), (
        f"{len(extra)} extra rows, such as {str(extra[:3])[:900]}; "
        f"{len(missing)} missing, such as {str(missing[:3])[:900]}"
    )


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the result of ``query``."""
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def _to_hashable(value: object) -> object:
    if isinstance(value, float):
        return float(f"{value:.12g}")
    if isinstance(value, dict):
        return tuple(map(_to_hashable, value.values()))
    return (
        tuple(map(_to_hashable, value)) if isinstance(value, (list, tuple)) else value
    )
