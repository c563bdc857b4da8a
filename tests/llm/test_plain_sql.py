"""Tests that corpus queries expressible in SQL exactly match their reference SQL in DuckDB."""

from importlib.resources import files

import duckdb
import pytest

from bordereau.llm import queries
from tests.comparing import assert_same_rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_overlap, "benchmark_overlap"),
        (queries.near_duplicate_groups, "near_duplicate_groups"),
        (queries.mix_sources, "source_targets"),
    ],
)
def test_query_matches_reference_sql(spark, sample_book, query, statement):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_book}/{table}.parquet").create_view(table)
        result = connection.sql(
            (files("bordereau.llm") / "sql" / f"{statement}.sql").read_text()
        )
        columns = result.columns
        expected = result.fetchall()
    assert_same_rows(query(spark, sample_book).select(columns).collect(), expected)
