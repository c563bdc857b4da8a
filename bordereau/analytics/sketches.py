"""Approximate aggregations that shuffle mergeable per-task sketches instead of rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from bordereau.functions.sql import array_literal
from bordereau.operators.rows import (
    add_columns,
    unpivot,
    filter_without_pushdown,
    summarize,
)
from bordereau.plans.staging import IS_CLAIM

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
_DISTINCT_PRECISION = 14
# A percentile's rank error is at most the row count divided by this value.
_RANK_ACCURACY = 5_000
# A frequent item's count error is at most 3.5 times the row count divided by this value.
_MAX_TRACKED_ITEMS = 10_000
# Per-task sketches are first merged in this many groups, so no single task merges them all.
_MERGE_GROUPS = 256


def estimate_distinct_counts(fact: DataFrame) -> DataFrame:
    """Estimate distinct policy and claim counts by state and year, by state, and overall.

    Subtotals merge the state-year sketches, so an ID that appears in several groups counts once.
    """
    id_cols = {"policy_count": "policy_id", "claim_count": "claim_id"}
    # Prefix every ID because sketches ignore empty strings, which are valid IDs.
    sketch_aggs = {
        name: f"hll_sketch_agg(concat('#', {column}), {_DISTINCT_PRECISION})"
        for name, column in id_cols.items()
    }
    state_year_sketches = summarize(
        fact, ["st", "year"], row_count="count(*)", **sketch_aggs
    )
    return summarize(
        add_columns(
            state_year_sketches, level="explode(array('state_year', 'state', 'all'))"
        ),
        [
            "level",
            "if(level = 'all', NULL, st) AS st",
            "if(level = 'state_year', year, NULL) AS year",
        ],
        row_count="sum(row_count)",
        **{name: f"hll_sketch_estimate(hll_union_agg({name}))" for name in id_cols},
    )


def loss_percentiles(
    fact: DataFrame, percents: Sequence[int] = (50, 75, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of positive incurred loss by subline and accident year."""
    fractions = array_literal(percent / 100 for percent in percents)
    aggregated = summarize(
        filter_without_pushdown(fact.filter(IS_CLAIM), "tl_inc_indem > 0"),
        ["sub", "acc_year"],
        claim_rows="count(*)",
        amounts=f"percentile_approx(tl_inc_indem, {fractions}, {_RANK_ACCURACY})",
    )
    percentile_exprs = {
        percent: f"amounts[{index}]" for index, percent in enumerate(percents)
    }
    return unpivot(aggregated, percentile_exprs, "pct", "amount").selectExpr(
        "sub", "acc_year", "pct", "claim_rows", "amount"
    )


def claim_concentrations(
    fact: DataFrame,
    columns: Sequence[str] = ("policy_id", "class", "terr"),
    min_share: float = 0.005,
) -> DataFrame:
    """Find the values of each column that occur in at least ``min_share`` of the claim rows.

    There are no false negatives, but values below the threshold may be included if they are
    within the sketch's error bound.
    """
    cutoff = min_share - 3.5 / _MAX_TRACKED_ITEMS
    if cutoff * _MAX_TRACKED_ITEMS < 3.5:
        raise ValueError(
            f"a share of {min_share} is too small to tell from the sketch's error"
        )
    values = unpivot(
        fact.filter(IS_CLAIM), {name: name for name in columns}, "column_name", "value"
    )
    partial_sketches = summarize(
        add_columns(values, merge_group=f"spark_partition_id() % {_MERGE_GROUPS}"),
        ["column_name", "merge_group"],
        n="count(*)",
        sketch=f"approx_top_k_accumulate(value, {_MAX_TRACKED_ITEMS})",
    )
    merged = summarize(
        partial_sketches,
        ["column_name"],
        n="sum(n)",
        sketch=f"approx_top_k_combine(sketch, {_MAX_TRACKED_ITEMS})",
    )
    candidates = f"inline(approx_top_k_estimate(sketch, {math.ceil(1 / cutoff)}))"
    frequent_items = merged.selectExpr(
        "column_name", "n", f"{candidates} AS (value, claim_rows)"
    )
    return frequent_items.filter(
        f"value IS NOT NULL AND claim_rows >= n * {cutoff}D"
    ).drop("n")
