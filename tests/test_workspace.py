"""Tests for the lifecycle of working tables in the shared scratch directory."""

import pytest

from bordereau.sources.workspace import materialize, materialize_result, working_tables


def test_scope_cleans_up_only_its_own_tables(spark, stored_tables):
    before_df = materialize(spark.range(3), "before")
    with working_tables():
        outer_df = materialize(before_df, "outer")
        with working_tables():
            materialize(outer_df, "inner")
        assert stored_tables() == ["before", "outer"]
        materialize(outer_df, "later")
    assert materialize(before_df, "after").count() == 3
    assert stored_tables() == ["after", "before"]


def test_result_outlives_intermediate_tables_until_enclosing_scope_exits(
    spark, stored_tables
):
    def compute():
        return materialize(spark.range(5), "step").filter("id > 2")

    with working_tables():
        result_df = materialize_result(spark, compute, "result")
        assert stored_tables() == ["result"]
        assert sorted(row.id for row in result_df.collect()) == [3, 4]
    assert stored_tables() == []


def test_materialize_result_cleans_up_tables_on_failure(spark, stored_tables):
    def compute():
        materialize(spark.range(5), "step")
        raise ValueError("stopped")

    with pytest.raises(ValueError, match="stopped"):
        materialize_result(spark, compute, "result")
    assert stored_tables() == []
