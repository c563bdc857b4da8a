"""Earned premium by calendar period, computed by revaluing every row at each period end."""

import calendar
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from bordereau.functions.dates import month_number, month_start
from bordereau.functions.money import decimal_from_parts, prorate
from bordereau.functions.sql import array_literal, rate, total
from bordereau.operators.rows import constant_frame, add_columns, summarize, union_all
from bordereau.operators.windows import fill_gaps, over
from bordereau.plans.staging import IS_CLAIM
from bordereau.plans.vocabulary import SUBLINES


def monthly_earnings(fact: DataFrame, years: range) -> DataFrame:
    """Return written premium, earned premium and unearned reserve by subline and month end."""
    sublines = constant_frame(
        fact.sparkSession, {"sub": "string"}, [(sub,) for sub in SUBLINES]
    )
    period_totals = summarize(
        _explode_periods(fact, years, months=1),
        ["sub", "period"],
        **_premium_aggregations(),
    )
    return _cumulative_totals(
        union_all([period_totals, sublines]), ["sub"], 12 * len(years)
    ).selectExpr(
        "sub",
        f"last_day({month_start('period', years.start)}) AS month_end",
        "written AS written_in_month",
        "earned AS earned_in_month",
        "earned_to_date",
        "written_to_date - earned_to_date AS unearned",
    )


def calendar_year_results(
    fact: DataFrame, group_cols: Sequence[str], years: range
) -> DataFrame:
    """Return calendar-year earned premium, accident-year losses and loss ratio for each group."""
    is_claim_in_range = (
        f"{IS_CLAIM} AND acc_year >= {years.start} AND acc_year < {years.stop}"
    )
    accident_period = f"if({is_claim_in_range}, acc_year - {years.start} + 1, 0)"
    period_totals = summarize(
        _explode_periods(fact, years, months=12, once_more=True),
        [*group_cols, f"coalesce(period, {accident_period}) AS period"],
        **_premium_aggregations(),
        claim_rows="count_if(period IS NULL)",
        incurred="sum(if(period IS NULL, tl_inc_indem, 0))",
        incurred_alae="sum(if(period IS NULL, i_alae, 0))",
    )
    return _cumulative_totals(period_totals, group_cols, len(years)).selectExpr(
        *group_cols,
        f"{years.start} + period - 1 AS calendar_year",
        "earned AS earned_premium",
        "claim_rows",
        "incurred",
        "incurred_alae",
        f"{rate('incurred', 'earned')} AS loss_ratio",
    )


def _explode_periods(
    fact: DataFrame, years: range, months: int, once_more: bool = False
) -> DataFrame:
    """Explode each row into one per ``period`` of its term, with days ``elapsed`` at period end.

    Periods are ``months`` months long and numbered from 1; period 0 covers all earlier dates.
    ``once_more`` adds a copy of each row with a null period, for amounts not earned over the term.
    """
    period_ends = [date(years.start - 1, 12, 31)] + [
        date(year, month, calendar.monthrange(year, month)[1])
        for year in years
        for month in range(months, 13, months)
    ]

    def period_expr(date_expr: str) -> str:
        return f"greatest(CAST(ceil({month_number(date_expr, years.start)} / {months}) AS INT), 0)"

    terms = add_columns(
        fact, term="greatest(datediff(policy_exp_date, policy_eff_date), 1)"
    )
    period_ranges = add_columns(
        terms,
        first=period_expr("policy_eff_date"),
        last=period_expr("date_add(policy_eff_date, term)"),
        is_valued="isnotnull(wprem) AND isnotnull(policy_eff_date) AND isnotnull(policy_exp_date)",
    )
    max_period = len(period_ends) - 1
    period_array = f"if(is_valued AND first <= {max_period}, sequence(first, least(last, {max_period})), NULL)"
    if once_more:
        period_array = (
            f"concat(coalesce({period_array}, array()), array(CAST(NULL AS INT)))"
        )
    return add_columns(
        add_columns(period_ranges, period=f"explode({period_array})"),
        elapsed=f"datediff(get({array_literal(period_ends)}, period), policy_eff_date)",
    )


def _premium_aggregations() -> dict[str, str]:
    """Return per-period aggregate expressions for written, fully earned and prorated premium.

    Prorated amounts use the same rounding as the fact table.
    """
    units, thousandths = prorate("wprem", "elapsed", "term")
    return {
        "written": "sum(if(period = first, wprem, 0))",
        "finished": "sum(if(period = last, wprem, 0))",
        "units": f"sum(if(period < last, {units}, 0))",
        "thousandths": f"sum(if(period < last, {thousandths}, 0))",
    }


def _cumulative_totals(
    df: DataFrame, group_cols: Sequence[str], num_periods: int
) -> DataFrame:
    """Return totals by group for periods 1 onward, with per-period and cumulative premium."""
    aggs = {
        name: total(name) for name in df.columns if name not in (*group_cols, "period")
    }
    totals = summarize(df, [*group_cols, "coalesce(period, 0) AS period"], **aggs)
    window = over(group_cols, "period")
    cumulative = add_columns(
        fill_gaps(totals, group_cols, "period", 0, num_periods),
        written_to_date=f"sum(written) {window}",
        earned_to_date=decimal_from_parts(
            f"sum(finished) {window} + units", "thousandths"
        ),
    )
    earned = add_columns(
        cumulative, earned=f"earned_to_date - lag(earned_to_date) {window}"
    )
    return earned.filter("period > 0")
