"""Tests for the generic operators, using brute-force reference implementations."""

import random
from itertools import pairwise

import pytest

from bordereau.operators import components, joins
from bordereau.operators.rows import (
    constant_frame,
    explode_matches,
    filter_without_pushdown,
)
from bordereau.operators.windows import fill_gaps, top_per_group
from bordereau.sources.schemas import BANDS
from tests.books import to_frame
from tests.comparing import assert_same_rows
from tests.plans import explain, settings

EDGE_SCHEMA = {"source": "bigint", "target": "bigint"}
NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_constant_frame_has_declared_schema_even_when_empty(spark):
    schema = {"name": "string", "amount": "decimal(9,2)"}
    empty_df = constant_frame(spark, schema)
    assert (dict(empty_df.dtypes), empty_df.count()) == (schema, 0)
    assert_same_rows(constant_frame(spark, schema, [(None, 1)]).collect(), [(None, 1)])


def test_filter_without_pushdown_matches_where(spark):
    df = to_frame(spark, [(1,), (2,), (2,), (None,)], {"n": "bigint"})
    assert (
        filter_without_pushdown(df, "n > 1").collect() == df.filter("n > 1").collect()
    )


def test_explode_matches_rejects_separator_in_condition_names(spark):
    with pytest.raises(ValueError, match="free of ';'"):
        explode_matches(spark.range(1), {"a;b": "true"}, "name")


def test_range_join_returns_all_matching_bands(spark):
    rng = random.Random(0)
    amounts = [
        -(2**63),
        -1,
        0,
        1,
        2**63 - 1,
        *(rng.randint(-9, 99) ** 3 for _ in range(200)),
    ]
    bands = [(str(i), *rng.choices([*amounts[1:], None], k=2)) for i in range(40)]

    def match_bands(amount):
        return [b for b in bands if None not in (amount, *b) and b[1] <= amount <= b[2]]

    rows = [(amount,) for amount in [*amounts, None]]
    expected = [
        (*row, *band) for row in rows for band in match_bands(*row) or [(None,) * 3]
    ]
    df = to_frame(spark, rows, {"amount": "bigint"})
    joined = joins.range_join(df, "amount", to_frame(spark, bands, BANDS))
    assert_same_rows(joined.collect(), expected)
    assert "NestedLoop" not in explain(joined)


@pytest.mark.parametrize("limit", [None, "BROADCAST_MAX_ROWS", "BROADCAST_MAX_BYTES"])
def test_lookup_join_broadcasts_only_small_tables(spark, monkeypatch, limit):
    if limit:
        monkeypatch.setattr(joins, limit, 2)
    df = to_frame(spark, [("a",), ("b",), (None,)], {"code": "string"})
    lookup = to_frame(
        spark, [("a", "1"), ("a", "1"), (None, "2")], {"k": "string", "v": "string"}
    )
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        joined = joins.lookup_join(df, "code", lookup, "value")
        assert ("BroadcastHashJoin" in explain(joined)) == (limit is None)
        assert_same_rows(
            joined.collect(), [("a", "1"), ("a", "1"), ("b", None), (None, None)]
        )


def test_range_join_applies_broadcast_limit_after_bucketing_bands(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", 50)
    df = to_frame(spark, [(5,)], {"amount": "bigint"})
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        joined = joins.range_join(
            df, "amount", to_frame(spark, [("wide", 0, 10**12)], BANDS)
        )
        assert "Broadcast" not in explain(joined)


def test_top_per_group_limits_rows_before_shuffle(spark):
    top = top_per_group(
        spark.range(1000).selectExpr("id % 2 AS odd", "id"), ["odd"], "id DESC", 2
    )
    assert "row_number(), 2, Partial" in explain(top)
    assert_same_rows(
        top.collect(), [(0, 998, 1), (0, 996, 2), (1, 999, 1), (1, 997, 2)]
    )


def test_fills_leading_trailing_and_interior_gaps(spark):
    schema = {"key": "string", "step": "bigint", "amount": "bigint"}
    series = to_frame(spark, [("a", 1, 5), ("a", 3, 7), (None, 2, 9)], schema)
    expected = [
        ("a", 1, 5),
        ("a", 2, 0),
        ("a", 3, 7),
        (None, 1, 0),
        (None, 2, 9),
        (None, 3, 0),
    ]
    assert_same_rows(fill_gaps(series, ["key"], "step", 1, 3).collect(), expected)


def test_connected_components_match_bfs_in_few_iterations(spark, monkeypatch):
    rng = random.Random(0)
    chain = list(pairwise(range(2000)))
    star = [(5000, leaf) for leaf in range(3000, 7000)]
    random_edges = [(-rng.randint(1, 900), -rng.randint(1, 900)) for _ in range(500)]
    edges = [
        *chain,
        *chain[:9],
        *star,
        *random_edges,
        (2**63 - 1, -(2**63)),
        (9000, 9000),
    ]

    merge_calls = []
    original_merge = components._merge_neighbours
    monkeypatch.setattr(
        components,
        "_merge_neighbours",
        lambda *a: merge_calls.append(1) or original_merge(*a),
    )
    nodes_by_component = {}
    edges_df = to_frame(spark, [*edges, (9001, None)], EDGE_SCHEMA)
    for node, component in components.connected_components(edges_df).collect():
        nodes_by_component.setdefault(component, []).append(node)

    assert sorted(map(sorted, nodes_by_component.values())) == brute_force_components(
        edges
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())
    assert len(merge_calls) <= 9


def test_long_chain_converges_to_single_component(spark):
    chain = spark.range(100_000).selectExpr("id", "id + 1 AS next")
    (component,) = (
        components.connected_components(chain).groupBy("component").count().collect()
    )
    assert component["count"] == 100_001


def brute_force_components(edges):
    neighbours = {}
    for a, b in edges:
        if a != b:
            neighbours.setdefault(a, set()).add(b)
            neighbours.setdefault(b, set()).add(a)
    groups = []
    while neighbours:
        visited, frontier = set(), {next(iter(neighbours))}
        while frontier:
            visited |= frontier
            frontier = (
                set().union(*(neighbours.pop(node) for node in frontier)) - visited
            )
        groups.append(sorted(visited))
    return sorted(groups)
