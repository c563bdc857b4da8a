"""Enrichment layers that add policy, claim and loss-size columns, preserving all input columns."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from bordereau.functions.codes import territory
from bordereau.functions.money import earned_premium, round_to_units
from bordereau.functions.sql import literal, one_of
from bordereau.operators.rows import add_columns, split_codegen_method
from bordereau.plans.layouts import EXPOSURE_COLUMNS
from bordereau.plans.lookups import STANDARD_LOOKUPS, Lookups
from bordereau.plans.staging import IS_CLAIM
from bordereau.plans.vocabulary import EXPENSE_ONLY_SIZE

EARNED_PREMIUM = earned_premium(
    "wprem", "policy_eff_date", "policy_exp_date", "eval_date"
)


def _claim_amount(*parts: str) -> str:
    """Return SQL that sums ``parts`` (nulls as 0) and rounds the total. Null on non-claim rows."""
    amount = " + ".join(f"coalesce({part}, 0)" for part in parts)
    return f"if({IS_CLAIM}, {round_to_units(amount)}, NULL)"


INCURRED_INDEMNITY = _claim_amount("pd_indem", "case_rsv", "-recovery_amt")


def with_policy_columns(
    gl_df: DataFrame, lookups: Lookups = STANDARD_LOOKUPS
) -> DataFrame:
    """Add subline, coverage, size band, territory, periods, exposure and earned premium."""
    missing_cols = {
        name: f"CAST(NULL AS {data_type})"
        for name, data_type in EXPOSURE_COLUMNS.items()
        if name not in gl_df.columns
    }
    policies_df = add_columns(
        add_columns(split_codegen_method(gl_df), **missing_cols),
        terr=territory("zip_cd"),
        mcg="CAST(NULL AS STRING)",
        year="year(policy_eff_date)",
        qtr="quarter(policy_eff_date)",
        acc_year="year(acc_date)",
        acc_qtr="quarter(acc_date)",
        rep_year="year(rpt_date)",
        rep_qtr="quarter(rpt_date)",
        exp_ind="coalesce(expo, wexpo) IS NOT NULL",
        prem=EARNED_PREMIUM,
    )
    policies_df = lookups.subline.apply(policies_df, "asl_normalized", into="sub")
    policies_df = lookups.coverage.apply(policies_df, "asl_normalized", into="cov")
    return lookups.policy_bands.apply(policies_df, "wprem", into="policy_size_band")


def with_claim_columns(
    policies_df: DataFrame,
    lookups: Lookups = STANDARD_LOOKUPS,
    ulae_carriers: Collection[str] = (),
) -> DataFrame:
    """Add loss and expense amounts, occurrence counts and claim status.

    Feeds have no status date, so the report date is used as a proxy. Missing unallocated expense
    (ULAE) defaults to 0 for ``ulae_carriers``, which report it, and is null for other carriers.
    """

    def build_ulae_expr(amount_col: str) -> str:
        if not ulae_carriers or amount_col not in policies_df.columns:
            return "CAST(NULL AS BIGINT)"
        return f"if({one_of('carrier_code', ulae_carriers)}, {_claim_amount(amount_col)}, NULL)"

    claims_df = add_columns(
        policies_df,
        tl_paid_indem=_claim_amount("pd_indem"),
        tl_inc_indem=INCURRED_INDEMNITY,
        p_alae=_claim_amount("p_alae_raw"),
        i_alae=_claim_amount("i_alae_raw"),
        tl_paid_ulae=build_ulae_expr("p_ulae_raw"),
        tl_inc_ulae=build_ulae_expr("i_ulae_raw"),
        status_date=f"if({IS_CLAIM}, rpt_date, NULL)",
        i_occs=f"if({IS_CLAIM}, 1, NULL)",
        p_occs=f"if({IS_CLAIM} AND pd_indem > 0, 1, NULL)",
    )
    return lookups.claim_status.apply(claims_df, "clm_status_raw", into="claim_status")


def with_loss_size(
    claims_df: DataFrame, lookups: Lookups = STANDARD_LOOKUPS
) -> DataFrame:
    """Add ``sol``: the size band of a positive incurred loss, or '0' for expense-only claims."""
    losses_df = add_columns(claims_df, _loss="if(tl_inc_indem > 0, tl_inc_indem, NULL)")
    banded_df = lookups.loss_bands.apply(losses_df, "_loss", into="_band")
    size_expr = (
        f"if(tl_inc_indem = 0 AND i_alae > 0, {literal(EXPENSE_ONLY_SIZE)}, _band)"
    )
    return banded_df.selectExpr("* EXCEPT (_loss, _band)", f"{size_expr} AS sol")
