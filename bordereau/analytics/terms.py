"""Policy term reports: totals, in-force counts and renewal retention."""

from datetime import date

from pyspark.sql import DataFrame

from bordereau.functions.sql import literal, ratio, total
from bordereau.operators.rows import (
    constant_frame,
    add_columns,
    unpivot,
    filter_without_pushdown,
    summarize,
)
from bordereau.operators.windows import fill_gaps, over
from bordereau.plans.calendar import Calendar
from bordereau.plans.vocabulary import SUBLINES

TERM_COLUMNS = ("policy_id", "policy_eff_date", "policy_exp_date")
TERM_KEY = (*TERM_COLUMNS, "sub", "cov")

_BLOCK_DAYS = 256


def term_totals(fact: DataFrame) -> DataFrame:
    """Aggregate the fact table to one row per policy term, subline and coverage.

    Feeds repeat a term's premium on each of its claim rows. ``reported_premium`` sums every
    row, as the metrics do; ``term_premium`` sums the distinct amounts.
    """
    valid_rows = filter_without_pushdown(
        fact, " AND ".join(f"{name} IS NOT NULL" for name in TERM_COLUMNS)
    )
    # Explode each row into a record keyed by premium and, if it has a claim, one keyed by claim ID.
    # A single aggregation then deduplicates both and spreads a skewed term across many tasks.
    exploded = add_columns(
        valid_rows,
        is_row="explode(if(claim_id IS NULL, array(true), array(true, false)))",
    )
    dimension_aggs = {name: f"min({name})" for name in ("st", "class", "top")}
    deduplicated = summarize(
        exploded,
        [
            *TERM_KEY,
            "if(is_row, wprem, NULL) AS premium",
            "if(is_row, NULL, claim_id) AS claim",
        ],
        **dimension_aggs,
        n="count_if(is_row)",
        incurred="sum(if(is_row, tl_inc_indem, NULL))",
    )
    return summarize(
        deduplicated,
        TERM_KEY,
        **dimension_aggs,
        row_count="sum(n)",
        reported_premium=total("premium * n"),
        term_premium=total("premium"),
        claim_count="count(claim)",
        incurred=total("incurred"),
    )


def in_force_counts(fact: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the exact count of distinct policies in force on each calendar day, by subline.

    Each policy's terms are trimmed to remove overlaps, and the count is a running sum of start
    (+1) and end (-1) events. Keeping only the longest term per start day limits skew: even a
    master policy has at most one term per calendar day.
    """
    num_days = len(calendar)
    intervals = add_columns(
        fact.filter("policy_id IS NOT NULL"),
        start=f"greatest({calendar.day_number('policy_eff_date')}, 0)",
        stop=f"least({calendar.day_number('policy_exp_date')}, {num_days})",
    )
    in_range = filter_without_pushdown(
        intervals, "policy_eff_date < policy_exp_date AND start < stop"
    )
    longest_terms = summarize(in_range, ["sub", "policy_id", "start"], stop="max(stop)")

    preceding_window = over(
        ["sub", "policy_id"], "start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    trimmed = add_columns(
        longest_terms, new_start=f"greatest(start, max(stop) {preceding_window})"
    )
    events = unpivot(
        trimmed.filter("new_start < stop"),
        {1: "new_start", -1: "stop"},
        "change",
        "day",
    )

    seed_rows = constant_frame(
        fact.sparkSession,
        {"sub": "string", "day": "int", "change": "int"},
        [(sub, 0, 0) for sub in SUBLINES],
    )
    changes = (
        events.filter(f"day < {num_days}")
        .selectExpr(*seed_rows.columns)
        .union(seed_rows)
    )
    daily_changes = summarize(changes, ["sub", "day"], change="sum(change)")
    return fill_gaps(daily_changes, ["sub"], "day", 0, num_days - 1).selectExpr(
        "sub",
        f"{calendar.day_at('day')} AS date_day",
        f"sum(change) {over(['sub'], 'day')} AS policy_count",
    )


def retention_by_month(fact: DataFrame, as_of: date, grace_days: int = 30) -> DataFrame:
    """Return the renewal rate by expiry month for terms expiring on or before ``as_of``.

    A term is renewed if a later term of the same policy starts within ``grace_days`` of its
    expiry, so only the latest start on or before its deadline matters. The window that finds it
    is partitioned by policy and time bucket, which spreads a master policy across many tasks.
    """
    valid_rows = filter_without_pushdown(
        fact, "policy_id IS NOT NULL AND policy_eff_date < policy_exp_date"
    )
    terms = add_columns(
        valid_rows.selectExpr(*TERM_COLUMNS).distinct(),
        start="unix_date(policy_eff_date)",
        deadline=f"unix_date(policy_exp_date) + {grace_days}",
    )
    lookback_days = 2 * grace_days
    events = add_columns(
        unpivot(terms, {False: "start", True: "deadline"}, "is_deadline", "day"),
        block=f"explode(sequence(day DIV {_BLOCK_DAYS},"
        f" if(is_deadline, day, day + {lookback_days}) DIV {_BLOCK_DAYS}))",
    )
    last_start = (
        f"max(if(is_deadline, NULL, day)) {over(['policy_id', 'block'], 'day')}"
    )
    expired = add_columns(events, last_start=last_start).filter(
        f"is_deadline AND policy_exp_date <= {literal(as_of)}"
    )
    monthly_counts = summarize(
        expired,
        ["trunc(policy_exp_date, 'month') AS expiry_month"],
        expiring_terms="count(*)",
        renewed_terms=f"count_if(last_start > start AND last_start >= day - {lookback_days})",
    )
    return add_columns(
        monthly_counts, retention=ratio("renewed_terms", "expiring_terms")
    )
