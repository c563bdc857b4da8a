"""Build loss development triangles from year-end submissions and estimate ultimate losses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bordereau.functions.sql import ratio
from bordereau.operators.rows import add_columns, filter_without_pushdown, summarize
from bordereau.operators.windows import over
from bordereau.plans.staging import IS_CLAIM

ORIGIN_KEY = ("carrier_code", "acc_year")
CELL_KEY = (*ORIGIN_KEY, "dev_months")

IS_YEAR_END = "month(eval_date) = 12 AND day(eval_date) = 31"


def triangle(history: DataFrame) -> DataFrame:
    """Aggregate cumulative losses and claim counts by carrier, accident year and age in months."""
    year_end_claims = history.filter(f"{IS_CLAIM} AND {IS_YEAR_END}")
    claims_with_age = add_columns(
        year_end_claims, dev_months="12 * (year(eval_date) - acc_year + 1)"
    )
    claim_totals = summarize(
        filter_without_pushdown(claims_with_age, "dev_months > 0"),
        [*CELL_KEY, "claim_id"],
        paid="sum(tl_paid_indem)",
        incurred="sum(tl_inc_indem)",
        incurred_alae="sum(i_alae)",
        is_open="bool_or(claim_status IN ('O', 'R'))",
    )
    triangle_cells = summarize(
        claim_totals,
        CELL_KEY,
        paid="sum(paid)",
        incurred="sum(incurred)",
        incurred_alae="sum(incurred_alae)",
        claim_count="count(*)",
        open_count="count_if(is_open)",
    )
    prior_year_window = over(
        ORIGIN_KEY, "dev_months RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING"
    )
    return add_columns(
        triangle_cells,
        paid_in_year=f"paid - coalesce(sum(paid) {prior_year_window}, 0)",
    )


def estimate_ultimate_losses(triangle_cells: DataFrame) -> DataFrame:
    """Project each accident year's latest incurred loss to ultimate by the chain-ladder method.

    Each age-to-age factor is the volume-weighted growth in incurred loss over the next year. It
    defaults to 1 unless the totals at both ages are positive. No tail factor is applied.
    """
    next_year_window = over(
        ORIGIN_KEY, "dev_months RANGE BETWEEN 12 FOLLOWING AND 12 FOLLOWING"
    )
    with_next_incurred = add_columns(
        triangle_cells.repartition("carrier_code"),
        next_incurred=f"sum(incurred) {next_year_window}",
        is_latest=f"dev_months = max(dev_months) {over(ORIGIN_KEY)}",
    )
    age_window = over(["carrier_code", "dev_months"])
    with_age_totals = add_columns(
        with_next_incurred,
        before=f"sum(if(next_incurred IS NULL, NULL, incurred)) {age_window}",
        after=f"sum(next_incurred) {age_window}",
        carries_factor=f"acc_year = min(acc_year) {age_window}",
    )
    # Assign the factor to one row per development age so the cumulative product includes it once.
    factor = f"if(carries_factor AND before > 0 AND after > 0, {ratio('after', 'before')}, 1)"
    cumulative_window = Window.partitionBy("carrier_code").orderBy(F.desc("dev_months"))
    with_factors = with_age_totals.withColumn(
        "to_ultimate", F.product(F.expr(factor)).over(cumulative_window)
    )
    return with_factors.filter("is_latest").selectExpr(
        *CELL_KEY,
        "paid AS latest_paid",
        "incurred AS latest_incurred",
        "to_ultimate",
        "incurred * to_ultimate AS ultimate",
    )
