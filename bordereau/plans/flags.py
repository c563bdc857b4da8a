"""Data quality flags, which mark suspect rows without dropping them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from bordereau.functions.sql import concat_true_flags
from bordereau.operators.rows import add_columns, split_codegen_method
from bordereau.plans.staging import IS_CLAIM

# Earned premium may exceed written premium by 0.1 percent before it counts as over-earned.
OVER_EARNED = "prem > wprem * 1.001"
ORPHAN_CLAIM = f"{IS_CLAIM} AND coalesce(wprem, 0) = 0"

# The standard flags, in the order they appear in qc_flag.
QUALITY_FLAGS = {
    "MISSING_STATE": "state IS NULL",
    "MISSING_YEAR": "policy_eff_date IS NULL",
    "MISSING_CLASS": "prem > 0 AND class_cd IS NULL",
    "EARNED_GT_WRITTEN": OVER_EARNED,
    "NEGATIVE_INCURRED": "tl_inc_indem < 0",
    "LOSS_BEFORE_INCEPTION": "cov = 'OCC' AND acc_date < policy_eff_date",
    "CLAIM_BEFORE_INCEPTION": "cov = 'CM' AND rpt_date < policy_eff_date",
    "STATUS_DATE_PROXY": IS_CLAIM,
    "LOSS_ON_ZERO_PREM": ORPHAN_CLAIM,
}


def with_flags(
    enriched_df: DataFrame, flags: Mapping[str, str] = QUALITY_FLAGS
) -> DataFrame:
    """Add ``qc_flag``: the names of the matching flags joined by ';', or null if none match."""
    return add_columns(
        split_codegen_method(enriched_df), qc_flag=concat_true_flags(flags)
    )
