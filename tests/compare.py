"""Helpers for comparing Spark and DuckDB results over the same Parquet tables."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            if path.stem in sql:
                conn.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return conn.sql(sql).to_arrow_table()


def to_row_multiset(table: pa.Table | DataFrame) -> Counter:
    """Return the rows as a multiset of tuples, with floats rounded to 12 significant digits."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    rows = zip(*(column.to_pylist() for column in table.columns))
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    actual_rows = to_row_multiset(actual)
    expected_rows = to_row_multiset(expected)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not (
        extra or missing
    ), f"{len(extra)} unexpected, like {extra[:3]}; {len(missing)} missing, like {missing[:3]}"


def assert_matches_sql(
    result: pa.Table | DataFrame, data_dir: str | Path, sql: str
) -> None:
    """Assert that ``result`` has the same columns, types and rows as the DuckDB query's result."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(data_dir, sql)
    actual_schema, expected_schema = (
        [(f.name, str(f.type)) for f in table.schema] for table in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"columns {actual_schema} instead of {expected_schema}"
    assert_same_rows(actual, expected)


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.12g}")
    return repr(value) if isinstance(value, (list, dict)) else value
