"""Reconcile fact tables as multisets of rows, since they have no primary key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from bordereau.functions.sql import fingerprint, named, total
from bordereau.history.deliveries import build_delivery_facts, superseded_deliveries
from bordereau.operators.joins import broadcast_if_small
from bordereau.operators.rows import unpivot, summarize
from bordereau.sources.schemas import FACT

_AMOUNT_COLUMNS = ("wprem", "tl_inc_indem")


def compare_facts(
    old_df: DataFrame, new_df: DataFrame, columns: Sequence[str] = tuple(FACT)
) -> DataFrame:
    """Compare two tables on ``columns``, returning one row of match counts and amount deltas."""
    hash_exprs = fingerprint(columns)
    old_hashed = old_df.selectExpr(
        *named(hash_exprs), *_AMOUNT_COLUMNS, "false AS is_new"
    )
    new_hashed = new_df.selectExpr(
        *named(hash_exprs), *_AMOUNT_COLUMNS, "true AS is_new"
    )
    return _compare_sides(old_hashed.union(new_hashed), list(hash_exprs), by=())


def compare_redeliveries(delivery_rows: DataFrame, register: DataFrame) -> DataFrame:
    """Compare each superseded delivery with its replacement, as in :func:`compare_facts`."""
    delivery_pairs = superseded_deliveries(register).selectExpr(
        "delivery_id AS old_id", "current_delivery_id"
    )
    id_columns = {False: "old_id", True: "current_delivery_id"}
    unpivoted_pairs = unpivot(delivery_pairs, id_columns, "is_new", "delivery_id")
    deliveries = register.join(unpivoted_pairs, "delivery_id", "semi")

    hash_exprs = fingerprint(FACT)
    facts = build_delivery_facts(
        delivery_rows, deliveries, ["delivery_id", *named(hash_exprs), *_AMOUNT_COLUMNS]
    )
    tagged_rows = facts.join(broadcast_if_small(unpivoted_pairs), "delivery_id")
    diffs = delivery_pairs.join(
        _compare_sides(tagged_rows, list(hash_exprs), by=["old_id"]), "old_id", "left"
    )
    return diffs.fillna(0).withColumnRenamed("old_id", "delivery_id")


def _compare_sides(
    tagged_rows: DataFrame, hash_columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute match counts and amount deltas between the old and new rows of each group.

    A row that occurs a times on one side and b times on the other counts as min(a, b) matches.
    """
    totals_by_hash = summarize(
        tagged_rows,
        [*by, *hash_columns],
        before="count_if(NOT is_new)",
        after="count_if(is_new)",
        wprem_change="sum(if(is_new, wprem, -wprem))",
        incurred_change="sum(if(is_new, tl_inc_indem, -tl_inc_indem))",
    )
    return summarize(
        totals_by_hash,
        by,
        matching_rows=total("least(before, after)"),
        only_old=total("greatest(before - after, 0)"),
        only_new=total("greatest(after - before, 0)"),
        wprem_change=total("wprem_change"),
        incurred_change=total("incurred_change"),
    )
