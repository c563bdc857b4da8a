"""Validate manually maintained code maps and band sets before they are used in joins."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from bordereau.functions.sql import literal, total
from bordereau.operators.rows import (
    constant_frame,
    add_columns,
    unpivot,
    summarize,
    union_all,
)
from bordereau.operators.windows import over
from bordereau.quality.checks import ERROR, PASS, WARN
from bordereau.quality.portfolio import STANDARD_LIMITS, Limits, assess_reconciliation

_LOOKUP_KEY = ("kind", "lookup")
_ERROR_COLUMNS = (
    "null_keys",
    "null_values",
    "repeated_keys",
    "bad_ranges",
    "overlap_count",
)


def audit_lookups(code_maps_df: DataFrame, band_sets_df: DataFrame) -> DataFrame:
    """Count issues per code map and band set. Gaps are warnings; all other issues are errors."""
    codes_df = code_maps_df.selectExpr(
        "'code' AS kind",
        "map_name AS lookup",
        "raw_code AS key",
        "isnull(mapped_code) AS no_value",
    )
    bands_df = band_sets_df.selectExpr(
        "'band' AS kind",
        "set_name AS lookup",
        "band AS key",
        "isnull(band_min) AS no_value",
        "band_min IS NULL OR coalesce(band_min > band_max, false) AS bad_range",
        "band_min",
        "band_max",
    )
    key_stats_df = summarize(
        union_all([codes_df, bands_df]),
        [*_LOOKUP_KEY, "key"],
        row_count="count(*)",
        null_keys="count_if(key IS NULL)",
        null_values="count_if(no_value)",
        repeated_keys="if(count(key) > 1, 1, 0)",
        bad_ranges="count_if(bad_range)",
    )
    stats_df = union_all(
        [key_stats_df, _overlaps_and_gaps(bands_df.filter("NOT bad_range"))]
    )
    count_exprs = {
        name: total(name) for name in ("row_count", *_ERROR_COLUMNS, "gap_count")
    }
    status_expr = f"""CASE WHEN {" + ".join(_ERROR_COLUMNS)} > 0 THEN {literal(ERROR)}
                      WHEN gap_count > 0 THEN {literal(WARN)} ELSE {literal(PASS)} END"""
    return add_columns(
        summarize(stats_df, _LOOKUP_KEY, **count_exprs), status=status_expr
    )


def _overlaps_and_gaps(ranges_df: DataFrame) -> DataFrame:
    """For each range, count overlaps with earlier ranges and flag whether a gap precedes it.

    A sweep line over the sorted endpoints counts overlapping pairs without a self-join.
    """
    endpoints_df = unpivot(
        ranges_df, {1: "band_min", -1: "band_max"}, "change", "amount"
    )
    sweep_window = over(_LOOKUP_KEY, "amount, change DESC")
    running_window = over(_LOOKUP_KEY, "amount, change DESC ROWS UNBOUNDED PRECEDING")
    sweep_df = add_columns(
        endpoints_df.filter("amount IS NOT NULL"),
        open=f"sum(change) {running_window}",
        previous=f"CAST(lag(amount) {sweep_window} AS DECIMAL(20))",
    )
    return sweep_df.filter("change = 1").selectExpr(
        *_LOOKUP_KEY,
        "open - 1 AS overlap_count",
        "if(open = 1 AND amount > previous + 1, 1, 0) AS gap_count",
    )


def check_lookup_fanout(
    fact_df: DataFrame,
    code_maps_df: DataFrame,
    code_columns: Mapping[str, str],
    limits: Limits = STANDARD_LIMITS,
) -> DataFrame:
    """Compute the row count and premium each lookup join would produce, and reconcile the premium.

    ``code_columns`` maps each code map name to its fact column. The fact table is aggregated by
    code and weighted by the number of lookup matches, so the fan-out is never materialized.
    """
    keys = ["map_name", "raw_code"]
    code_totals_df = summarize(
        unpivot(fact_df, code_columns, *keys), keys, n="count(*)", wprem=total("wprem")
    )
    key_counts_df = summarize(code_maps_df, keys, listings="count(*)")
    map_names_df = constant_frame(
        fact_df.sparkSession, {"map_name": "string"}, [(name,) for name in code_columns]
    )
    totals_df = summarize(
        union_all([code_totals_df.join(key_counts_df, keys, "left"), map_names_df]),
        ["map_name"],
        src_rows=total("n"),
        mart_rows=total("n * coalesce(listings, 1)"),
        src_wprem="sum(wprem)",
        mart_wprem="sum(wprem * coalesce(listings, 1))",
    )
    return assess_reconciliation(totals_df, limits)
