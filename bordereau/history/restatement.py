"""Restate the stored history after lookup updates and summarize the changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from bordereau.functions.sql import literal, one_of, total
from bordereau.history.deliveries import RECORD_KEY, SUBMISSION_KEY
from bordereau.history.store import (
    DeliveryCounts,
    LedgerEntry,
    HistoryStore,
    read_history,
    stage_records,
)
from bordereau.operators.rows import summarize
from bordereau.plans.fact import fact_from_gl
from bordereau.plans.lookups import Lookups
from bordereau.sources.workspace import materialize

# Fact columns that depend on a lookup.
RESTATED_COLUMNS = ("sub", "cov", "policy_size_band", "claim_status", "sol", "qc_flag")


def restate(delivery_rows: DataFrame, path: str, lookups: Lookups) -> DataFrame:
    """Rebuild each stored submission from ``delivery_rows`` using the given lookups.

    A submission is left unchanged if a lookup join would fan out any of its records, or if some
    are missing from ``delivery_rows``. If interrupted, rerun the same call to finish.

    Returns row counts and amount totals by submission, column, old value and new value.
    """
    spark = delivery_rows.sparkSession
    history_store = HistoryStore(spark, path)
    active_entries = [
        entry for entry in history_store.entries.values() if not entry.withdrawn
    ]
    delivery_counts = DeliveryCounts(delivery_rows, active_entries)
    fanout_ids = _find_fanout_deliveries(delivery_rows, active_entries, lookups)
    entries_to_restate = [
        new
        for old, new in zip(
            active_entries, map(delivery_counts.counted, active_entries), strict=True
        )
        if new.n_records >= old.n_records and old.delivery_id not in fanout_ids
    ]
    values_struct = f"struct({', '.join(RESTATED_COLUMNS)})"
    snapshot_columns = [
        *RECORD_KEY,
        *SUBMISSION_KEY,
        "wprem",
        "tl_inc_indem",
        f"{values_struct} AS old",
    ]
    old_df = materialize(
        read_history(spark, path).selectExpr(*snapshot_columns), "before-restatement"
    )
    history_store.store(delivery_rows, entries_to_restate, delivery_counts, lookups)

    new_df = read_history(spark, path).selectExpr(
        "record_id", f"{values_struct} AS new"
    )
    is_restated = (
        one_of("delivery_id", [entry.delivery_id for entry in entries_to_restate])
        if entries_to_restate
        else "false"
    )
    return _aggregate_changes(old_df.join(new_df, "record_id", "left"), is_restated)


def _find_fanout_deliveries(
    delivery_rows: DataFrame, entries: Sequence[LedgerEntry], lookups: Lookups
) -> set[int]:
    """Return the IDs of deliveries whose row count increases after the lookup joins."""
    if all(lookup.matches_once for lookup in lookups):
        return set()
    staged = stage_records(delivery_rows, entries)
    staged_counts, fact_counts = (
        dict(df.groupBy("delivery_id").count().collect())
        for df in (staged, fact_from_gl(staged, lookups, keep=RECORD_KEY))
    )
    return {
        delivery_id
        for delivery_id, count in staged_counts.items()
        if fact_counts[delivery_id] > count
    }


def _aggregate_changes(records: DataFrame, is_restated: str) -> DataFrame:
    """Aggregate row counts and amounts by submission, column, old value and new value.

    Records are pre-aggregated by their combination of values, so only the totals are unpivoted.
    """
    pre_aggregated = summarize(
        records,
        [*SUBMISSION_KEY, f"{is_restated} AS restated", "old", "new"],
        row_count="count(*)",
        written_premium=total("wprem"),
        incurred=total("tl_inc_indem"),
    )
    stack_args = ", ".join(
        f"{literal(name)}, old.{name}, new.{name}" for name in RESTATED_COLUMNS
    )
    unpivot_expr = f"stack({len(RESTATED_COLUMNS)}, {stack_args}) AS (column_name, old_value, new_value)"
    return summarize(
        pre_aggregated.selectExpr("*", unpivot_expr),
        [*SUBMISSION_KEY, "column_name", "old_value", "new_value", "restated"],
        **{
            name: f"sum({name})"
            for name in ("row_count", "written_premium", "incurred")
        },
    )
