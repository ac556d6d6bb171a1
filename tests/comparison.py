"""Test helpers for comparing Spark results with their SQL definitions and looking up rows."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from tallyhouse.definitions import build_definition_sql, prepend_definitions


def run_sql(source_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the exports in ``source_dir``."""
    with duckdb.connect() as connection:
        for file in Path(source_dir).glob("*.parquet"):
            connection.sql(
                f"CREATE VIEW {file.stem} AS SELECT * FROM read_parquet('{file}')"
            )
        return connection.sql(sql).to_arrow_table()


def query_reference_rows(source_dir: str, sql: str) -> list[dict]:
    """Run a query that may reference any defined dataset and return its rows as dicts."""
    return run_sql(source_dir, prepend_definitions(sql)).to_pylist()


def load_reference_table(source_dir: str, dataset: str) -> pa.Table:
    """Compute a dataset's expected rows from its SQL definition."""
    return run_sql(source_dir, build_definition_sql(dataset))


def assert_matches_definition(result: DataFrame, dataset: str, source_dir: str) -> None:
    """Assert that ``result`` has the same schema and rows as the SQL definition of ``dataset``."""
    assert_tables_equal(result.toArrow(), load_reference_table(source_dir, dataset))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and tiny floating-point errors."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} != {expected_row}"


def row_multiset(df: DataFrame) -> Counter:
    """Collect rows as tuples and count the occurrences of each."""
    return Counter(map(tuple, df.collect()))


def rows_by_key(df: DataFrame, *keys: str) -> dict[object, Row]:
    """Collect rows into a dict keyed by one column, or by a tuple for a composite key."""
    rows = df.collect()
    return {
        row[keys[0]] if len(keys) == 1 else tuple(row[c] for c in keys): row
        for row in rows
    }


def collect_as_map(df: DataFrame, key_column: str, value_column: str) -> dict:
    """Collect a dict that maps ``key_column`` to ``value_column``."""
    return dict(df.select(key_column, value_column).collect())


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-14)
    return got == wanted
