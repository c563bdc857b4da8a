"""Metric time series, gap-filled to include periods with no activity."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from bordereau.functions.dates import month_number, month_start, period_start
from bordereau.functions.sql import array_literal, literal, rate, total
from bordereau.metrics.breakdowns import measure
from bordereau.metrics.definitions import (
    ALL_METRICS,
    DIMENSIONS,
    GRAINS,
    TIME_DIMENSIONS,
    validate_names,
)
from bordereau.operators.rows import add_columns, summarize
from bordereau.operators.windows import fill_gaps, over


def aggregate_on_calendar(
    fact: DataFrame,
    days: DataFrame,
    time_dimension: str = "eval_date",
    dimension_values: Mapping[str, Sequence[object]] | None = None,
    metrics: Sequence[str] = ALL_METRICS,
    grain: str = "day",
) -> DataFrame:
    """Aggregate the metrics by ``date_<grain>`` for every period overlapping the calendar ``days``.

    Each period gets a row for every combination of ``dimension_values``. In an empty period the
    transaction count is 0 and the sums are null.
    """
    dimension_values = dimension_values or {}
    validate_names([time_dimension], TIME_DIMENSIONS, "time dimension")
    validate_names(dimension_values, DIMENSIONS, "dimension")
    validate_names([grain], GRAINS, "grain")
    period_col = f"date_{grain}"

    spine = days.selectExpr(
        f"{period_start('date_day', literal(grain))} AS {period_col}"
    ).distinct()
    for dimension, values in dimension_values.items():
        spine = add_columns(spine, **{dimension: f"explode({array_literal(values)})"})
    group_by = [
        f"{period_start(time_dimension, literal(grain))} AS {period_col}",
        *dimension_values,
    ]
    joined = spine.join(
        measure(fact, group_by, metrics), [period_col, *dimension_values], "left"
    )
    return joined.fillna(0, [name for name in metrics if name == "transaction_count"])


def running_premium(
    fact: DataFrame, group_by: Sequence[str], years: range
) -> DataFrame:
    """Return monthly written premium per group over ``years``, with running totals and growth."""
    validate_names(group_by, DIMENSIONS, "dimension")
    first_month, last_month = -11, 12 * len(years)
    # Rows outside the period contribute zero, but their group must still appear in the output.
    in_period = f"month_no >= {first_month} AND month_no <= {last_month}"
    with_month = add_columns(
        fact, month_no=month_number("policy_eff_date", years.start)
    )
    monthly = summarize(
        with_month,
        [*group_by, f"if({in_period}, month_no, {first_month}) AS step"],
        written_premium=total(f"if({in_period}, wprem, 0)"),
    )
    running_totals = add_columns(
        fill_gaps(monthly, group_by, "step", first_month, last_month),
        year_to_date=f"sum(written_premium) {over([*group_by, 'ceil(step / 12)'], 'step')}",
        trailing_year=f"sum(written_premium) {over(group_by, 'step ROWS 11 PRECEDING')}",
        prior_year=f"lag(written_premium, 12) {over(group_by, 'step')}",
    )
    return running_totals.filter("step >= 1").selectExpr(
        *group_by,
        f"{month_start('step', years.start)} AS month_start",
        "written_premium",
        "year_to_date",
        "trailing_year",
        "prior_year",
        f"{rate('written_premium - prior_year', 'prior_year')} AS growth",
    )
