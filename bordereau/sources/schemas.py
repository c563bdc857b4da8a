"""Explicit schemas for all input and published tables. Schema inference is never used."""

from collections.abc import Mapping

Schema = Mapping[str, str]
"""Ordered mapping of column names to Spark SQL types."""


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


# The 23-column layout most carriers use. Each row has a policy term's premium and optional claim.
STANDARD_FEED: Schema = {
    "pol_nbr": "string",
    "insrd_name": "string",
    "insrd_addr_1": "string",
    "insrd_city": "string",
    "insrd_st": "string",
    "insrd_zip": "decimal(38,0)",
    "eff_dt": "string",
    "exp_dt": "string",
    "asl": "decimal(38,1)",
    "class_cd": "decimal(38,0)",
    "wrt_prem": "decimal(38,0)",
    "ern_prem": "string",
    "pol_type": "string",
    "claim_nbr": "string",
    "acc_dt": "string",
    "rpt_dt": "string",
    "clm_status": "string",
    "loss_type": "string",
    "pd_indem": "decimal(38,1)",
    "case_rsv": "decimal(38,1)",
    "pd_alae": "decimal(38,1)",
    "total_alae": "decimal(38,1)",
    "recovery_amt": "decimal(38,1)",
}

# A feed that also reports locations, claimants, exposure and unallocated expense.
EXPOSURE_FEED: Schema = {
    "policy_no": "bigint",
    "prior_policy_no": "bigint",
    "location_no": "bigint",
    "claim_no": "bigint",
    "claimant_no": "bigint",
    "named_insured": "string",
    "risk_state": "string",
    "postal_code": "string",
    "stmt_line": "string",
    "class_code": "string",
    "inception_date": "date",
    "expiry_date": "date",
    "policy_form": "string",
    "premium_amt": "decimal(18,2)",
    "exposure_basis": "string",
    "earned_units": "decimal(18,0)",
    "written_units": "decimal(18,0)",
    "loss_date": "date",
    "reported_at": "timestamp_ntz",
    "file_status": "string",
    "loss_cause": "string",
    "paid_loss": "decimal(18,2)",
    "loss_reserve": "decimal(18,2)",
    "recovered": "decimal(18,2)",
    "alae_paid": "decimal(18,2)",
    "alae_incurred": "decimal(18,2)",
    "ulae_paid": "decimal(18,2)",
    "ulae_incurred": "decimal(18,2)",
}

CSV_LINES: Schema = {"file_name": "string", "line_no": "bigint", "line_text": "string"}

DELIVERIES: Schema = {
    "delivery_id": "bigint",
    "carrier_code": "string",
    "eval_date": "date",
    "received_at": "timestamp_ntz",
}

DELIVERY_ROWS: Schema = {
    "record_id": "bigint",
    "delivery_id": "bigint",
    "sent_at": "timestamp_ntz",
    **STANDARD_FEED,
}

CODE_MAPS: Schema = {
    "map_name": "string",
    "raw_code": "string",
    "mapped_code": "string",
}

BANDS: Schema = {"band": "string", "band_min": "bigint", "band_max": "bigint"}

BAND_SETS: Schema = {"set_name": "string", "applies_to": "string", **BANDS}

# Named sets of overrides for the standard lookups, and the accepted values for each set.
OWN_LOOKUPS: Schema = {
    "set_name": "string",
    "lookup": "string",
    "code": "string",
    "mapped_code": "string",
    "band_min": "bigint",
    "band_max": "bigint",
}

ACCEPTED_RESULTS: Schema = {"lookup": "string", "value": "string"}

OWN_ACCEPTED: Schema = {"set_name": "string", **ACCEPTED_RESULTS}

# The 43 columns of the published general-liability transaction table.
FACT: Schema = {
    "carrier_code": "string",
    "submission_id": "string",
    "eval_date": "date",
    "policy_id": "string",
    "location_id": "string",
    "claim_id": "string",
    "claimant_id": "string",
    "policy_eff_date": "date",
    "policy_exp_date": "date",
    "policy_size_band": "string",
    "st": "string",
    "sub": "string",
    "terr": "string",
    "zip_cd": "string",
    "mcg": "string",
    "class": "string",
    "year": "int",
    "qtr": "int",
    "acc_year": "int",
    "acc_qtr": "int",
    "rep_year": "int",
    "rep_qtr": "int",
    "top": "string",
    "cov": "string",
    "exp_ind": "boolean",
    "exp_base": "string",
    "tol": "string",
    "sol": "string",
    "claim_status": "string",
    "status_date": "date",
    "wprem": "bigint",
    "prem": "decimal(38,3)",
    "expo": "decimal(38,0)",
    "wexpo": "decimal(38,0)",
    "tl_paid_indem": "bigint",
    "tl_inc_indem": "bigint",
    "p_alae": "bigint",
    "i_alae": "bigint",
    "tl_paid_ulae": "bigint",
    "tl_inc_ulae": "bigint",
    "p_occs": "int",
    "i_occs": "int",
    "qc_flag": "string",
}

HISTORY: Schema = {"record_id": "bigint", "delivery_id": "bigint", **FACT}

_CHECK: Schema = dict.fromkeys(["layer", "column_name", "kind", "severity"], "string")

CHECK_REPORT: Schema = {**_CHECK, "failures": "bigint", "status": "string"}

VIOLATIONS: Schema = {
    **_CHECK,
    "policy_id": "string",
    "claim_id": "string",
    "lookup_code": "string",
    "bad_value": "string",
    "measure": "double",
}

HOURLY_COUNTS: Schema = {
    "carrier_code": "string",
    "hour_start": "timestamp_ntz",
    "row_count": "bigint",
    "bad_dates": "bigint",
    "missing_keys": "bigint",
    "bad_premiums": "bigint",
    "missing_states": "bigint",
    "alert": "boolean",
}

LATEST_CLAIMS: Schema = {
    "carrier_code": "string",
    "claim_id": "string",
    "eval_date": "date",
    "received_at": "timestamp_ntz",
    "delivery_id": "bigint",
    "policy_id": "string",
    "claim_status": "string",
    "row_count": "bigint",
    "paid": "bigint",
    "incurred": "bigint",
}
