"""Claim-level change tracking across consecutive submissions."""

from pyspark.sql import DataFrame

from bordereau.history.deliveries import SUBMISSION_KEY
from bordereau.operators.joins import broadcast_if_small
from bordereau.operators.rows import add_columns, unpivot, summarize
from bordereau.operators.windows import over
from bordereau.plans.staging import IS_CLAIM

CLAIM_KEY = ("carrier_code", "claim_id")


def detect_claim_changes(history: DataFrame, register: DataFrame) -> DataFrame:
    """Return claims that are NEW, DROPPED or CHANGED in value since the carrier's prior submission.

    Submissions come from the register because an empty submission has no rows in the history.
    Each row's amounts are added to its own submission and subtracted from the next, so a single
    aggregation finds all changes without a self-join.
    """
    submissions = add_columns(
        register.selectExpr(*SUBMISSION_KEY).distinct(),
        prior_eval_date=f"lag(eval_date) {over(['carrier_code'], 'eval_date')}",
    )
    comparison_dates = unpivot(
        submissions, {1: "eval_date", -1: "prior_eval_date"}, "side", "valued_at"
    )
    claims = history.filter(IS_CLAIM).withColumnRenamed("eval_date", "valued_at")
    changes = summarize(
        claims.join(
            broadcast_if_small(comparison_dates), ["carrier_code", "valued_at"]
        ),
        [*SUBMISSION_KEY, "claim_id", "prior_eval_date"],
        movement="CASE WHEN min(side) = 1 THEN 'NEW' WHEN max(side) = -1 THEN 'DROPPED'"
        " ELSE 'CHANGED' END",
        paid_change="sum(side * tl_paid_indem)",
        incurred_change="sum(side * tl_inc_indem)",
    )
    return changes.filter(
        "movement != 'CHANGED' OR paid_change != 0 OR incurred_change != 0"
    )


def status_periods(history: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of claim status, using evaluation dates as validity bounds.

    Claims are first aggregated to one row per submission to bound the window partition size.
    """
    snapshots = summarize(
        history.filter(IS_CLAIM),
        [*CLAIM_KEY, "eval_date"],
        claim_status="max_by(claim_status, record_id)",
    )
    ordered_window = over(CLAIM_KEY, "eval_date")
    unbounded_window = over(
        CLAIM_KEY, "eval_date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    numbered = add_columns(
        snapshots,
        position=f"row_number() {ordered_window}",
        previous=f"lag(claim_status) {ordered_window}",
        seen=f"count(*) {unbounded_window}",
    )
    return numbered.filter(
        "position = 1 OR claim_status IS DISTINCT FROM previous"
    ).selectExpr(
        *CLAIM_KEY,
        f"row_number() {ordered_window} AS version",
        "claim_status",
        "eval_date AS valid_from",
        f"lead(eval_date) {ordered_window} AS valid_to",
        f"coalesce(lead(position) {ordered_window}, seen + 1) - position AS observations",
    )
