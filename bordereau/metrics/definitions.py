"""Metric and dimension definitions for the fact table."""

from collections.abc import Collection, Iterable

# Maps each sum metric to its source column in the fact table.
SUMMED_COLUMNS = {
    "written_premium": "wprem",
    "earned_premium": "prem",
    "exposure": "expo",
    "weighted_exposure": "wexpo",
    "total_paid_indemnity": "tl_paid_indem",
    "total_incurred_indemnity": "tl_inc_indem",
    "paid_alae": "p_alae",
    "incurred_alae": "i_alae",
    "total_paid_ulae": "tl_paid_ulae",
    "total_incurred_ulae": "tl_inc_ulae",
    "paid_occurrences": "p_occs",
    "incurred_occurrences": "i_occs",
}

# All metrics are additive, so they can always be rolled up to a coarser grain.
METRICS = {
    "transaction_count": "count(*)",
    **{name: f"sum({column})" for name, column in SUMMED_COLUMNS.items()},
}
ALL_METRICS = tuple(METRICS)

CATEGORICAL_DIMENSIONS = (
    "carrier_code",
    "policy_size_band",
    "st",
    "sub",
    "class",
    "cov",
    "sol",
    "claim_status",
)
TIME_DIMENSIONS = ("eval_date", "policy_eff_date", "policy_exp_date", "status_date")
GRAINS = ("day", "week", "month", "quarter", "year")

ENTITIES = {
    "policy": "policy_id",
    "submission": "submission_id",
    "location": "location_id",
    "claim": "claim_id",
    "claimant": "claimant_id",
}

# "year" is the policy year: the year of the effective date, as a number.
DIMENSIONS = (*CATEGORICAL_DIMENSIONS, *TIME_DIMENSIONS, *ENTITIES.values(), "year")


def validate_names(names: Iterable[str], allowed: Collection[str], kind: str) -> None:
    """Raise ``ValueError`` if any name is not in ``allowed``."""
    for name in names:
        if name not in allowed:
            raise ValueError(
                f"unknown {kind} {name!r}; choose from {', '.join(allowed)}"
            )
