"""Portfolio-level checks on the fact table."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from decimal import Decimal

from pyspark.sql import DataFrame

from bordereau.functions.sql import literal, named, ratio, total
from bordereau.operators.rows import add_columns, summarize, union_all
from bordereau.plans.flags import ORPHAN_CLAIM
from bordereau.quality.checks import ERROR, PASS, WARN, Check


@dataclass(frozen=True)
class Limits:
    """Thresholds for the portfolio checks.

    The methods return SQL predicates that compare exact products rather than ratios, so rounding
    cannot change the result for a total that is exactly at a threshold.
    """

    premium_tolerance: Decimal = Decimal("0.001")
    min_loss_ratio: Decimal = Decimal("0.2")
    max_loss_ratio: Decimal = Decimal("2.0")
    max_negative_share: Decimal = Decimal("0.05")

    def __post_init__(self) -> None:
        if not all(isinstance(limit, Decimal | int) for limit in astuple(self)):
            raise TypeError(f"limits must be exact numbers: {self}")

    def premium_differs(self, before: str, after: str) -> str:
        """Return a predicate for a positive total changing by at least the tolerance."""
        tolerance_expr = f"{before} * {literal(self.premium_tolerance)}"
        return f"({before} > 0 AND abs({before} - {after}) >= {tolerance_expr})"

    def loss_ratio_low(self, incurred: str, earned: str) -> str:
        """Return a predicate for positive earned premium with a loss ratio below the minimum."""
        return (
            f"({earned} > 0 AND {incurred} < {earned} * {literal(self.min_loss_ratio)})"
        )

    def loss_ratio_high(self, incurred: str, earned: str) -> str:
        """Return a predicate for positive earned premium with a loss ratio above the maximum."""
        return (
            f"({earned} > 0 AND {incurred} > {earned} * {literal(self.max_loss_ratio)})"
        )

    def loss_ratio_warns(self, incurred: str, earned: str) -> str:
        """Return a predicate for an out-of-range loss ratio, treating null as false."""
        low = self.loss_ratio_low(incurred, earned)
        high = self.loss_ratio_high(incurred, earned)
        return f"coalesce({low} OR {high}, false)"

    def too_many_negative(self, negative_count: str, claim_count: str) -> str:
        """Return a predicate for the share of negative claims exceeding the threshold."""
        return (
            f"({negative_count} > {claim_count} * {literal(self.max_negative_share)})"
        )


STANDARD_LIMITS = Limits()

PORTFOLIO = "portfolio"

# Expressions summed for the checks, over the line-filtered source and the fact table respectively.
SOURCE_SUMS = {"src_wprem": "coalesce(wprem, 0)"}
FACT_SUMS = {
    "mart_wprem": "coalesce(wprem, 0)",
    "total_prem": "coalesce(prem, 0)",
    "total_inc": "coalesce(tl_inc_indem, 0)",
    "total_claims": "if(claim_id IS NULL, 0, 1)",
    "neg_count": "if(tl_inc_indem < 0, 1, 0)",
    "orphan_count": f"if({ORPHAN_CLAIM}, 1, 0)",
}

# The metric reported by each portfolio-level check.
_MEASURES = {
    "reconcile_premium": ratio("abs(src_wprem - mart_wprem)", "src_wprem"),
    "check_loss_ratio": ratio("total_inc", "total_prem"),
    "check_negative_incurred": ratio("100 * neg_count", "total_claims"),
}


def portfolio_checks(limits: Limits = STANDARD_LIMITS) -> list[Check]:
    """Build the four aggregate checks on ``SOURCE_SUMS`` and ``FACT_SUMS``."""
    failure_exprs = {
        ("reconcile_premium", ERROR): limits.premium_differs("src_wprem", "mart_wprem"),
        ("check_loss_ratio", WARN): limits.loss_ratio_warns("total_inc", "total_prem"),
        ("check_negative_incurred", WARN): limits.too_many_negative(
            "neg_count", "total_claims"
        ),
        ("check_orphan_claims", WARN): "orphan_count",
    }
    return [
        Check(PORTFOLIO, "*", kind, f"CAST({expr} AS BIGINT)", severity)
        for (kind, severity), expr in failure_exprs.items()
    ]


def portfolio_figures(
    fact_df: DataFrame, by: Sequence[str] = (), limits: Limits = STANDARD_LIMITS
) -> DataFrame:
    """Compute per-group metrics for the loss-ratio, negative-incurred and orphan-claim checks."""
    count_cols = "total_claims", "neg_count", "orphan_count"
    counts = {name: total(FACT_SUMS[name]) for name in count_cols}
    sums = {name: f"sum({FACT_SUMS[name]})" for name in ("total_prem", "total_inc")}
    metrics = {
        "loss_ratio": _MEASURES["check_loss_ratio"],
        "loss_ratio_warns": limits.loss_ratio_warns("total_inc", "total_prem"),
        "total_claims": "total_claims",
        "neg_count": "neg_count",
        "negative_warns": limits.too_many_negative("neg_count", "total_claims"),
        "orphan_count": "orphan_count",
    }
    return summarize(fact_df, by, **sums, **counts).selectExpr(
        *by, *sums, *named(metrics)
    )


def loss_ratio_check(fact_df: DataFrame, limits: Limits = STANDARD_LIMITS) -> DataFrame:
    """Return one row, with a warning status if the loss ratio is out of range."""
    return portfolio_figures(fact_df, limits=limits).selectExpr(
        "total_prem", "total_inc", "loss_ratio", _status_expr("loss_ratio_warns", WARN)
    )


def negative_incurred_check(
    fact_df: DataFrame, limits: Limits = STANDARD_LIMITS
) -> DataFrame:
    """Return one row, with a warning status if too many claims have negative incurred loss."""
    return portfolio_figures(fact_df, limits=limits).selectExpr(
        "neg_count",
        "total_claims",
        f"{_MEASURES['check_negative_incurred']} AS neg_pct",
        _status_expr("negative_warns", WARN),
    )


def orphan_claims(fact_df: DataFrame) -> DataFrame:
    """Return the claim rows with no premium. Each counts as a warning."""
    return fact_df.filter(ORPHAN_CLAIM).selectExpr(
        "policy_id", "claim_id", "wprem", "tl_inc_indem"
    )


def premium_reconciliation(
    gl_df: DataFrame, fact_df: DataFrame, limits: Limits = STANDARD_LIMITS
) -> DataFrame:
    """Return one row, with an error status if written premium does not reconcile across layers."""
    totals_df = _totals(gl_df, fact_df).select("src_wprem", "mart_wprem")
    reason_expr = f"if(status = {literal(ERROR)}, 'WPREM_RECONCILIATION_FAILED', NULL)"
    return add_columns(
        assess_reconciliation(totals_df, limits), failure_reason=reason_expr
    )


def assess_reconciliation(
    totals_df: DataFrame, limits: Limits = STANDARD_LIMITS
) -> DataFrame:
    """Compare ``src_wprem`` to ``mart_wprem``, adding ``diff_pct`` (a fraction) and ``status``."""
    return totals_df.selectExpr(
        "*",
        f"{_MEASURES['reconcile_premium']} AS diff_pct",
        _status_expr(limits.premium_differs("src_wprem", "mart_wprem"), ERROR),
    )


def portfolio_violations(
    gl_df: DataFrame, fact_df: DataFrame, checks: Sequence[Check]
) -> DataFrame:
    """Return one row per orphan claim, plus one with a ``measure`` for each other failed check."""

    def build_select_exprs(check: Check, **extra_exprs: str) -> list[str]:
        metadata = {
            "layer": check.layer,
            "column_name": check.column,
            "kind": check.kind,
        }
        metadata["severity"] = check.severity
        return named(
            {name: literal(value) for name, value in metadata.items()} | extra_exprs
        )

    (orphan_check,) = (check for check in checks if check.kind not in _MEASURES)
    orphans_df = orphan_claims(fact_df).selectExpr(
        "policy_id",
        "claim_id",
        *build_select_exprs(orphan_check, bad_value="CAST(wprem AS STRING)"),
    )
    check_exprs = [
        build_select_exprs(check, measure=_MEASURES[check.kind], failures=check.selects)
        for check in checks
        if check.kind in _MEASURES
    ]
    structs = ", ".join(f"struct({', '.join(exprs)})" for exprs in check_exprs)
    failed_df = (
        _totals(gl_df, fact_df)
        .selectExpr(f"inline(array({structs}))")
        .filter("failures > 0")
    )
    return union_all([orphans_df, failed_df.drop("failures")])


def _totals(gl_df: DataFrame, fact_df: DataFrame) -> DataFrame:
    amounts_df = union_all(
        [gl_df.selectExpr(*named(SOURCE_SUMS)), fact_df.selectExpr(*named(FACT_SUMS))]
    )
    return summarize(
        amounts_df, **{name: f"sum({name})" for name in amounts_df.columns}
    )


def _status_expr(failure_condition: str, severity: str) -> str:
    return f"if({failure_condition}, {literal(severity)}, {literal(PASS)}) AS status"
