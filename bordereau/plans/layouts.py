"""Column mappings from each raw feed layout to the staging schema used by downstream layers."""

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from bordereau.functions.codes import (
    five_character_code,
    leading_digits,
    line_code,
    state_code,
    normalize_code,
    without_null_token,
)
from bordereau.functions.dates import (
    CLAIM_DATE_FORMATS,
    POLICY_DATE_FORMATS,
    parse_date,
)
from bordereau.functions.money import round_to_units
from bordereau.functions.sql import one_of
from bordereau.sources.schemas import EXPOSURE_FEED, STANDARD_FEED, Schema

# Every staged feed has these columns; unmapped columns are null.
STAGED_COLUMNS: Schema = {
    "policy_id": "string",
    "claim_id": "string",
    "location_id": "string",
    "claimant_id": "string",
    "state": "string",
    "zip_cd": "string",
    "asl_normalized": "string",
    "class_cd": "string",
    "policy_eff_date": "date",
    "policy_exp_date": "date",
    "acc_date": "date",
    "rpt_date": "date",
    "top": "string",
    "clm_status_raw": "string",
    "tol": "string",
    "wprem": "bigint",
    "pd_indem": "decimal(38,2)",
    "case_rsv": "decimal(38,2)",
    "recovery_amt": "decimal(38,2)",
    "p_alae_raw": "decimal(38,2)",
    "i_alae_raw": "decimal(38,2)",
}

# Optional columns, present only in feeds that report unallocated expense or exposure.
ULAE_COLUMNS: Schema = {"p_ulae_raw": "decimal(38,2)", "i_ulae_raw": "decimal(38,2)"}
EXPOSURE_COLUMNS: Schema = {
    "exp_base": "string",
    "expo": "decimal(38,0)",
    "wexpo": "decimal(38,0)",
}

_ALL_COLUMNS = {**STAGED_COLUMNS, **ULAE_COLUMNS, **EXPOSURE_COLUMNS}


@dataclass(frozen=True)
class FeedLayout:
    """A raw feed's schema and its mapping to the staged columns.

    ``mapping`` defines staged columns as SQL over the raw columns and must not reference the PII
    columns in ``personal``. If the raw line code is a number with one decimal place, ``line_column``
    may name it: unlike filters on the normalized code, filters on it can be pushed down to the scan.
    """

    schema: Schema
    mapping: Mapping[str, str]
    personal: Sequence[str] = ()
    line_column: str | None = None

    def __post_init__(self) -> None:
        if unknown_cols := self.mapping.keys() - _ALL_COLUMNS.keys():
            raise ValueError(f"not staged columns: {sorted(unknown_cols)}")
        mapping_sql = " ".join(self.mapping.values())
        for name in self.personal:
            if re.search(rf"\b{re.escape(name)}\b", mapping_sql, re.IGNORECASE):
                raise ValueError(f"{name} holds personal data and cannot be staged")

    @classmethod
    def from_json(cls, text: str) -> "FeedLayout":
        """Parse a layout from a JSON object with the same field names."""
        return cls(**json.loads(text))

    @property
    def staged_columns(self) -> dict[str, str]:
        """SQL expressions for the staged columns, in schema order and cast to their staging types."""
        return {
            name: f"CAST({self.mapping.get(name, 'NULL')} AS {data_type})"
            for name, data_type in _ALL_COLUMNS.items()
            if name in STAGED_COLUMNS or name in self.mapping
        }

    def raw_line_filter(self, lines: Sequence[str]) -> str | None:
        """Return a raw-column predicate matching exactly ``lines``, or None if there is none."""
        if self.line_column and all(
            re.fullmatch("[1-9][0-9]+", line) for line in lines
        ):
            return one_of(
                self.line_column, (Decimal(line).scaleb(-1) for line in lines)
            )
        return None

    @property
    def impersonal_columns(self) -> list[str]:
        """The non-PII raw columns, which may appear in outputs."""
        return [name for name in self.schema if name not in self.personal]


STANDARD_LAYOUT = FeedLayout(
    schema=STANDARD_FEED,
    mapping={
        "policy_id": "pol_nbr",
        "claim_id": without_null_token("claim_nbr"),
        "state": state_code("insrd_st"),
        "zip_cd": five_character_code("insrd_zip"),
        "asl_normalized": line_code("asl"),
        "class_cd": five_character_code("class_cd"),
        "policy_eff_date": parse_date("eff_dt", POLICY_DATE_FORMATS),
        "policy_exp_date": parse_date("exp_dt", POLICY_DATE_FORMATS),
        "acc_date": parse_date(without_null_token("acc_dt"), CLAIM_DATE_FORMATS),
        "rpt_date": parse_date(without_null_token("rpt_dt"), CLAIM_DATE_FORMATS),
        "top": normalize_code("pol_type"),
        "clm_status_raw": normalize_code(without_null_token("clm_status")),
        "tol": without_null_token("loss_type"),
        "wprem": "wrt_prem",
        "pd_indem": "pd_indem",
        "case_rsv": "case_rsv",
        "recovery_amt": "recovery_amt",
        "p_alae_raw": "pd_alae",
        "i_alae_raw": "total_alae",
    },
    personal=("insrd_name", "insrd_addr_1", "insrd_city"),
    line_column="asl",
)

EXPOSURE_LAYOUT = FeedLayout(
    schema=EXPOSURE_FEED,
    mapping={
        "policy_id": "policy_no",
        "claim_id": "claim_no",
        "location_id": "location_no",
        "claimant_id": "claimant_no",
        "state": state_code("risk_state"),
        "zip_cd": five_character_code(leading_digits("postal_code")),
        "asl_normalized": line_code("stmt_line"),
        "class_cd": five_character_code(leading_digits("class_code")),
        "policy_eff_date": "inception_date",
        "policy_exp_date": "expiry_date",
        "acc_date": "loss_date",
        "rpt_date": "reported_at",
        "top": normalize_code("policy_form"),
        "clm_status_raw": normalize_code(without_null_token("file_status")),
        "tol": without_null_token("loss_cause"),
        "wprem": round_to_units("premium_amt"),
        "pd_indem": "paid_loss",
        "case_rsv": "loss_reserve",
        "recovery_amt": "recovered",
        "p_alae_raw": "alae_paid",
        "i_alae_raw": "alae_incurred",
        "p_ulae_raw": "ulae_paid",
        "i_ulae_raw": "ulae_incurred",
        "exp_base": "exposure_basis",
        "expo": "earned_units",
        "wexpo": "written_units",
    },
    personal=("named_insured",),
)

LAYOUTS = {"standard": STANDARD_LAYOUT, "exposure": EXPOSURE_LAYOUT}
