"""Helpers for comparing Spark results against reference SQL run in DuckDB."""

import math
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb

from bordereau.book import TABLE_SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def run_sql(statement, folder):
    """Run a SQL statement on a book in DuckDB and return Spark-style dtypes and the rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        result = connection.sql(statement)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, spark_types, strict=True)), result.fetchall()


def assert_matches_sql(spark, query, statement, folder):
    """Assert that the query and SQL statement return the same columns, types and rows on a book."""
    with ThreadPoolExecutor(1) as executor:
        sql_future = executor.submit(run_sql, statement, folder)
        actual_df = query(spark, folder)
        actual = actual_df.collect()
    expected_dtypes, expected = sql_future.result()
    assert actual_df.dtypes == expected_dtypes
    assert_same_rows(actual, expected)


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, counting duplicates and tolerating float rounding."""
    assert len(actual) == len(expected)
    if Counter(map(tuple, actual)) == Counter(map(tuple, expected)):
        return
    for actual_row, expected_row in zip(
        _sort_rows(actual), _sort_rows(expected), strict=True
    ):
        assert all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def _sort_rows(rows):
    def sort_key(value):
        return value is None, (
            float(f"{value:.6g}") if isinstance(value, float) else value
        )

    return sorted(map(tuple, rows), key=lambda row: [sort_key(value) for value in row])
