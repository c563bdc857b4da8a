"""Build fact rows from the delivery register and raw delivery rows.

A delivery is a full snapshot of a carrier's book as of an evaluation date. A submission may be
delivered several times, and sender retries can produce exact duplicate records.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from bordereau.functions.sql import named
from bordereau.operators.joins import broadcast_if_small
from bordereau.operators.rows import add_columns, summarize
from bordereau.operators.windows import over, top_per_group
from bordereau.plans.enrichment import EARNED_PREMIUM
from bordereau.plans.fact import fact_from_gl
from bordereau.plans.lookups import STANDARD_LOOKUPS, Lookups
from bordereau.plans.staging import standardize, standardize_gl
from bordereau.plans.submission import STAMP_COLUMNS, SUBMISSION_ID
from bordereau.quality.screening import FACT_QUARANTINE_RULES, STAGING_QUARANTINE_RULES
from bordereau.sources.schemas import HISTORY

SUBMISSION_KEY = ("carrier_code", "eval_date")
RECORD_KEY = ("record_id", "delivery_id")

_LATEST_FIRST = "received_at DESC, delivery_id DESC"


def current_deliveries(register: DataFrame) -> DataFrame:
    """Return the latest received delivery for each submission, breaking ties by highest ID."""
    return top_per_group(register, SUBMISSION_KEY, _LATEST_FIRST, 1).drop("rank")


def superseded_deliveries(register: DataFrame) -> DataFrame:
    """Return superseded deliveries, each with the ``current_delivery_id`` that replaces it."""
    current_id_expr = f"first(delivery_id) {over(SUBMISSION_KEY, _LATEST_FIRST)}"
    return add_columns(register, current_delivery_id=current_id_expr).filter(
        "delivery_id != current_delivery_id"
    )


def join_delivery_metadata(
    delivery_rows: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Inner join rows to the given deliveries, adding submission columns and receipt time."""
    metadata = add_columns(deliveries, submission_id=SUBMISSION_ID)
    return delivery_rows.join(broadcast_if_small(metadata), "delivery_id")


def build_delivery_facts(
    delivery_rows: DataFrame,
    deliveries: DataFrame,
    columns: Iterable[str] = tuple(HISTORY),
    lookups: Lookups = STANDARD_LOOKUPS,
) -> DataFrame:
    """Build deduplicated fact rows for the deliveries, selecting ``record_id`` and ``columns``.

    Deduplication requires a shuffle, so request only the columns you need.
    """
    staged_gl = standardize_gl(
        join_delivery_metadata(delivery_rows, deliveries),
        keep=[*RECORD_KEY, *STAMP_COLUMNS],
    )
    facts = fact_from_gl(staged_gl, lookups, keep=RECORD_KEY)
    return facts.selectExpr(*dict.fromkeys(["record_id", *columns])).distinct()


def validate_deliveries(delivery_rows: DataFrame, register: DataFrame) -> DataFrame:
    """Run the error-level row checks and return the outcome for each delivery.

    Only the latest passing delivery of each submission is marked ``publishable``.
    """
    staged = standardize(
        join_delivery_metadata(delivery_rows, register), keep=[*RECORD_KEY, "eval_date"]
    )
    error_flags = {
        "bad_staged": _sql_or(STAGING_QUARANTINE_RULES.values()),
        "bad_fact": _sql_or(FACT_QUARANTINE_RULES.values()),
    }
    records = (
        add_columns(staged, prem=EARNED_PREMIUM)
        .selectExpr(*RECORD_KEY, *named(error_flags))
        .distinct()
    )
    counts = summarize(
        records,
        ["delivery_id"],
        row_count="count(*)",
        staged_errors="count_if(bad_staged)",
        fact_errors="count_if(bad_fact)",
    )
    outcomes = add_columns(
        register.join(counts, "delivery_id", "left").fillna(0),
        outcome="""CASE WHEN row_count = 0 THEN 'empty'
                        WHEN staged_errors > 0 THEN 'staging_error'
                        WHEN fact_errors > 0 THEN 'fact_error' ELSE 'passed' END""",
    )
    is_latest = f"row_number() {over([*SUBMISSION_KEY, 'outcome'], _LATEST_FIRST)} = 1"
    return add_columns(
        outcomes, publishable=f"outcome = 'passed' AND {is_latest}"
    ).drop("received_at")


def _sql_or(conditions: Iterable[str]) -> str:
    return " OR ".join(f"({condition})" for condition in conditions)
