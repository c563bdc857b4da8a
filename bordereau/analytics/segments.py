"""Loss ratios and loss costs by segment of the book."""

from pyspark.sql import DataFrame

from bordereau.functions.sql import rate, total
from bordereau.metrics.breakdowns import measure
from bordereau.operators.rows import add_columns, summarize
from bordereau.operators.windows import over
from bordereau.quality.portfolio import STANDARD_LIMITS, Limits

_EXPOSURE_METRICS = (
    "exposure",
    "weighted_exposure",
    "total_incurred_indemnity",
    "incurred_alae",
    "total_paid_ulae",
    "total_incurred_ulae",
)
_COSTS = ("total_incurred_indemnity", "incurred_alae", "total_incurred_ulae")


def segment_loss_ratios(fact: DataFrame, limits: Limits = STANDARD_LIMITS) -> DataFrame:
    """Return loss ratios by state and class, checked against ``limits``, plus statewide ratios."""
    segments = summarize(
        fact,
        ["st", "class"],
        earned_premium=total("prem"),
        incurred=total("tl_inc_indem"),
        incurred_alae=total("i_alae"),
        claim_rows="count(claim_id)",
    )
    state_window = over(["st"])
    return add_columns(
        segments,
        loss_ratio=rate("incurred", "earned_premium"),
        loss_alae_ratio=rate("incurred + incurred_alae", "earned_premium"),
        state_loss_ratio=rate(
            f"sum(incurred) {state_window}", f"sum(earned_premium) {state_window}"
        ),
        verdict=f"""CASE WHEN {limits.loss_ratio_low("incurred", "earned_premium")} THEN 'LOW'
                         WHEN {limits.loss_ratio_high("incurred", "earned_premium")} THEN 'HIGH'
                         WHEN earned_premium > 0 THEN 'OK' END""",
    )


def loss_costs(fact: DataFrame) -> DataFrame:
    """Return incurred loss and expense per exposure unit, by class and exposure base."""
    total_cost = " + ".join(f"coalesce({name}, 0)" for name in _COSTS)
    totals = measure(fact, ["class", "exp_base"], _EXPOSURE_METRICS)
    return add_columns(totals, loss_cost=rate(total_cost, "exposure"))
