"""Claims reports: severity, reporting lag and audit sampling."""

from pyspark.sql import DataFrame

from bordereau.functions.sql import ratio
from bordereau.operators.rows import (
    constant_frame,
    add_columns,
    filter_without_pushdown,
    summarize,
)
from bordereau.operators.windows import over, top_per_group
from bordereau.plans.lookups import STANDARD_LOOKUPS, BandLookup
from bordereau.plans.staging import IS_CLAIM
from bordereau.plans.vocabulary import EXPENSE_ONLY_SIZE
from bordereau.sources.schemas import BANDS
from bordereau.sources.workspace import checkpoint


def size_distribution(
    fact: DataFrame, bands: BandLookup = STANDARD_LOOKUPS.loss_bands
) -> DataFrame:
    """Return the size-of-loss distribution by subline, with each band's limited average severity.

    Claims in or below a band count in full and larger claims are capped at its upper bound, so
    the limited average can be computed from running totals over the bands.
    """
    spark = fact.sparkSession
    band_totals = summarize(
        filter_without_pushdown(fact.filter(IS_CLAIM), "sol IS NOT NULL"),
        ["sub", "sol"],
        claim_rows="count(*)",
        incurred="sum(tl_inc_indem)",
        incurred_alae="sum(i_alae)",
    )
    expense_only = constant_frame(spark, BANDS, [(EXPENSE_ONLY_SIZE, 0, 0)])
    band_limits = expense_only.union(bands.closed(spark)).selectExpr(
        "band", "band_max AS band_top"
    )
    cumulative = add_columns(
        # With plain equality, Spark would push a not-null filter to the scan and recompute sol.
        band_totals.join(
            band_limits, band_totals["sol"].eqNullSafe(band_limits["band"])
        ),
        all_rows=f"sum(claim_rows) {over(['sub'])}",
        rows_within=f"sum(claim_rows) {over(['sub'], 'band_top')}",
        incurred_within=f"sum(incurred) {over(['sub'], 'band_top')}",
    )
    capped_loss = (
        "incurred_within + CAST(band_top AS DOUBLE) * (all_rows - rows_within)"
    )
    return cumulative.selectExpr(
        *band_totals.columns,
        f"{ratio('rows_within', 'all_rows')} AS cumulative_share",
        "band_top",
        f"{ratio(capped_loss, 'all_rows')} AS limited_average",
    )


def top_claims(fact: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` claims by incurred loss for each state and accident year."""
    group_cols = ["st", "acc_year"]
    aggs = {
        "row_count": "count(*)",
        "paid": "sum(tl_paid_indem)",
        "incurred": "sum(tl_inc_indem)",
    }
    claims = summarize(fact.filter(IS_CLAIM), [*group_cols, "claim_id"], **aggs)
    largest = top_per_group(
        claims, group_cols, "incurred DESC, claim_id", count, rank="claim_rank"
    )
    return largest.selectExpr(*group_cols, "claim_rank", "claim_id", *aggs)


def reporting_lag_stats(policies: DataFrame) -> DataFrame:
    """Summarize the days from accident to report by subline, coverage and accident year.

    Takes the policies layer because the fact table has no accident date. Percentiles are exact
    and are computed from a histogram of lags, which avoids sorting the claims.
    """
    group_cols = ["sub", "cov", "acc_year"]
    claims = add_columns(
        policies.filter(IS_CLAIM), delay="datediff(rpt_date, acc_date)"
    )
    histogram = summarize(
        filter_without_pushdown(claims, "delay IS NOT NULL"),
        [*group_cols, "delay"],
        n="count(*)",
        usable="count_if(delay >= 0)",
        after_eval="count_if(rpt_date > eval_date)",
    )
    cumulative = add_columns(
        histogram,
        so_far=f"sum(usable) {over(group_cols, 'delay')}",
        in_all=f"sum(usable) {over(group_cols)}",
    )

    def percentile_expr(percent: int) -> str:
        return (
            f"min(if(usable > 0 AND 100 * so_far >= {percent} * in_all, delay, NULL))"
        )

    return summarize(
        cumulative,
        group_cols,
        claim_rows="sum(n)",
        negative_lags="sum(n - usable)",
        after_eval="sum(after_eval)",
        mean_lag=ratio("sum(delay * usable)", "sum(usable)"),
        median_lag=percentile_expr(50),
        p90_lag=percentile_expr(90),
        max_lag=percentile_expr(100),
    )


def stratified_sample(fact: DataFrame, size: int = 50, seed: int = 0) -> DataFrame:
    """Sample up to ``size`` claims per subline and size-of-loss band, with sampling weights.

    Selects the claims with the smallest seeded hash, so sampling is uniform within each stratum
    and does not depend on row order, partitioning or task retries.
    """
    stratum_cols = ["sub", "sol"]
    population = checkpoint(
        fact.filter(IS_CLAIM).selectExpr(*stratum_cols, "claim_id").distinct()
    )
    sample = top_per_group(
        population, stratum_cols, f"xxhash64({seed:d}, claim_id), claim_id", size
    )
    # A struct join key is null-safe: null fields compare equal, unlike null columns.
    join_key = f"struct({', '.join(stratum_cols)}) AS stratum"
    stratum_sizes = summarize(population, [join_key], stratum_size="count(*)")
    weight = ratio("stratum_size", f"least(stratum_size, {size})")
    joined = sample.selectExpr("*", join_key).join(stratum_sizes, "stratum")
    return joined.selectExpr(
        *stratum_cols, "claim_id", "stratum_size", f"{weight} AS weight"
    )
