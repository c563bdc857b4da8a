"""Streaming jobs for delivery rows.

Rows can arrive months late and retries at any time, so no watermark is used to drop late data or
evict state. Rows may also arrive before their delivery is registered, so aggregates are stored per
delivery and rejoined to the delivery register on every micro-batch and at startup.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bordereau.functions.sql import one_of
from bordereau.history.deliveries import RECORD_KEY
from bordereau.operators.joins import broadcast_if_small
from bordereau.operators.rows import constant_frame, add_columns, summarize, union_all
from bordereau.plans.enrichment import with_claim_columns
from bordereau.plans.staging import IS_CLAIM, standardize, standardize_gl
from bordereau.sources.files import exists
from bordereau.sources.schemas import DELIVERIES, LATEST_CLAIMS
from bordereau.sources.tables import read_stored, read_table, replace_partitions
from bordereau.streaming.sinks import Destination
from bordereau.streaming.state import state_on_disk
from bordereau.streaming.tables import UpsertTable, RecordTable

_ROW_COUNTS = {
    "row_count": "count(*)",
    "bad_dates": "count_if(policy_eff_date IS NULL OR policy_exp_date IS NULL)",
    "missing_keys": "count_if(policy_id IS NULL OR asl_normalized IS NULL)",
    "bad_premiums": "count_if(wprem IS NULL OR wprem < 0)",
    "missing_states": "count_if(state IS NULL)",
}
_UNREGISTERED = "carrier_code IS NULL"


def land_records(rows: DataFrame, destination: Destination) -> StreamingQuery:
    """Append records to the landing table, deduplicating any that are resent."""

    def append_batch(batch_df: DataFrame, _batch_id: int) -> None:
        RecordTable(
            batch_df.sparkSession, destination.table, dict(batch_df.dtypes)
        ).add(batch_df)

    return destination.writer(rows, "append").foreachBatch(append_batch).start()


def monitor_quality(
    rows: DataFrame, register: str, destination: Destination
) -> StreamingQuery:
    """Maintain invalid row counts by carrier and hour sent. Unregistered rows have a null carrier.

    The table is partitioned by ``month``, and only partitions whose counts change are overwritten.
    """
    # Unlike date_trunc, this does not depend on the session time zone.
    hour_start = "timestampadd(HOUR, hour(sent_at), CAST(CAST(sent_at AS DATE) AS TIMESTAMP_NTZ))"
    key_cols = ["delivery_id", "hour_start"]
    staged_df = standardize(rows, keep=["delivery_id", f"{hour_start} AS hour_start"])
    counts_df = summarize(staged_df, key_cols, **_ROW_COUNTS)
    spark = rows.sparkSession
    path = f"{destination.table}/_by_delivery"
    counts_table = UpsertTable(
        spark, path, dict(counts_df.dtypes), key_cols, "row_count DESC", "hour_start"
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_table.merge(batch_df, batch_id)
        _publish_hourly_counts(counts_table.read(), register, destination.table)

    if exists(spark, path):
        _publish_hourly_counts(counts_table.read(), register, destination.table)
    with state_on_disk(spark):
        return (
            destination.writer(counts_df, "update").foreachBatch(upsert_batch).start()
        )


def track_claims(
    rows: DataFrame, register: str, destination: Destination
) -> StreamingQuery:
    """Upsert each claim's status and amounts from the latest delivery that contains it.

    Claim records are deduplicated on landing, and the claims in each micro-batch are reaggregated
    per delivery. Regardless of arrival order, the latest delivery takes precedence, then the
    highest row count. Totals of unregistered deliveries are stored but hidden until registration.
    """
    claims_df = with_claim_columns(
        standardize_gl(rows, keep=RECORD_KEY).filter(IS_CLAIM)
    ).selectExpr(
        *RECORD_KEY,
        "claim_id",
        "policy_id",
        "claim_status",
        "tl_paid_indem",
        "tl_inc_indem",
    )
    spark = rows.sparkSession
    landing_table = RecordTable(
        spark, f"{destination.table}/_landed/records", dict(claims_df.dtypes)
    )
    claims_table = _claims_table(spark, destination.table)
    empty_df = constant_frame(spark, LATEST_CLAIMS)

    def join_register(totals_df: DataFrame) -> DataFrame:
        register_df = read_table(spark, register, DELIVERIES)
        register_df = broadcast_if_small(
            register_df.selectExpr("delivery_id", "struct(*) AS entry")
        )
        fill_exprs = {
            name: f"coalesce({name}, entry.{name}) AS {name}" for name in DELIVERIES
        }
        joined_df = totals_df.join(register_df, "delivery_id", "left")
        return joined_df.selectExpr(
            *(fill_exprs.get(name, name) for name in LATEST_CLAIMS)
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        key_cols = ["delivery_id", "claim_id"]
        totals_df = summarize(
            landing_table.add(batch_df).join(
                batch_df.select(*key_cols).distinct(), key_cols, "semi"
            ),
            key_cols,
            policy_id="max_by(policy_id, record_id)",
            claim_status="max_by(claim_status, record_id)",
            row_count="count(*)",
            paid="sum(tl_paid_indem)",
            incurred="sum(tl_inc_indem)",
        )
        claims_table.merge(
            union_all([empty_df, totals_df]), batch_id, join_register, _UNREGISTERED
        )

    if exists(spark, destination.table):
        claims_table.merge(empty_df, None, join_register, _UNREGISTERED)
    return destination.writer(claims_df, "append").foreachBatch(upsert_batch).start()


def read_claims(spark: SparkSession, path: str) -> DataFrame:
    """Read the table maintained by :func:`track_claims`, excluding unregistered deliveries."""
    return _claims_table(spark, path).read().filter(f"NOT ({_UNREGISTERED})")


def _claims_table(spark: SparkSession, path: str) -> UpsertTable:
    merge_key = ["carrier_code", "claim_id", f"if({_UNREGISTERED}, delivery_id, NULL)"]
    order_by = "eval_date DESC, received_at DESC, delivery_id DESC, row_count DESC"
    return UpsertTable(
        spark, path, LATEST_CLAIMS, merge_key, order_by, bucket_by="claim_id"
    )


def _publish_hourly_counts(
    delivery_counts_df: DataFrame, register: str, table: str
) -> None:
    """Overwrite the month partitions whose hourly counts changed. The others stay readable."""
    spark = delivery_counts_df.sparkSession
    register_df = broadcast_if_small(read_table(spark, register, DELIVERIES))
    hourly_df = add_columns(
        summarize(
            delivery_counts_df.join(register_df, "delivery_id", "left"),
            ["carrier_code", "hour_start"],
            **{name: f"sum({name})" for name in _ROW_COUNTS},
        ),
        alert="bad_dates + missing_keys + bad_premiums > 0",
        month="trunc(CAST(hour_start AS DATE), 'MONTH')",
    )
    changed_df = hourly_df.subtract(read_stored(spark, table, dict(hourly_df.dtypes)))
    if changed_months := [
        month for (month,) in changed_df.select("month").distinct().collect()
    ]:
        overwrite_df = hourly_df.filter(one_of("month", changed_months)).hint(
            "rebalance", "month"
        )
        replace_partitions(overwrite_df, table, ["month"])
