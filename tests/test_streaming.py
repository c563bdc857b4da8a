"""Tests that streaming results match batch results across micro-batch boundaries and restarts."""

import random
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from bordereau.book import TABLE_SCHEMAS
from bordereau.plans.fact import Layers
from bordereau.plans.staging import Feed
from bordereau.sources.fact_table import read_fact
from bordereau.sources.schemas import DELIVERIES, DELIVERY_ROWS
from bordereau.streaming import tables
from bordereau.streaming.arrivals import read_arrivals
from bordereau.streaming.deliveries import (
    land_records,
    monitor_quality,
    read_claims,
    track_claims,
)
from bordereau.streaming.feeds import append_fact, keep_metrics
from bordereau.streaming.sinks import Destination
from tests.books import claim, policy, to_frame, write_rows
from tests.comparing import assert_same_rows
from tests.plans import settings


def read_plain(spark, path):
    return spark.read.parquet(path)


def adapt_layers_job(job):
    return lambda rows, _register, destination: job(Layers([Feed(rows)]), destination)


def landing(rows, _register, destination):
    return land_records(rows, destination)


# Query name -> (source table, streaming job, result reader).
STREAM_CASES = {
    "stream_gl_fact": ("carrier_b_feed", adapt_layers_job(append_fact), read_fact),
    "stream_metrics": ("carrier_b_feed", adapt_layers_job(keep_metrics), read_plain),
    "stream_dedupe_records": ("delivery_rows", landing, read_plain),
    "stream_check_monitor": ("delivery_rows", monitor_quality, read_plain),
    "stream_claim_upsert": ("delivery_rows", track_claims, read_claims),
}


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def destination(tmp_path):
    return Destination(f"{tmp_path}/table", f"{tmp_path}/checkpoint")


def delete_last_commit(checkpoint_dir):
    """Delete the latest checkpoint commit to simulate a crash just after the last batch write."""
    last_commit = max(
        (checkpoint_dir / "commits").glob("[0-9]*"), key=lambda commit: int(commit.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def register_delivery(base_dir, delivery_id):
    """Register a delivery for carrier X, using `delivery_id` as the month it was received."""
    entry = (delivery_id, "X", date(2024, 12, 31), datetime(2025, delivery_id, 1))
    write_rows(base_dir / "register" / f"{delivery_id}.parquet", [entry], DELIVERIES)


def write_delivery_to_inbox(base_dir, delivery_id, *claim_ids):
    sent_at = datetime(2025, delivery_id, 1)
    rows = [
        claim(
            record_id=10 * delivery_id + i,
            delivery_id=delivery_id,
            sent_at=sent_at,
            claim_nbr=claim_id,
        )
        for i, claim_id in enumerate(claim_ids)
    ]
    write_rows(base_dir / "inbox" / ".arriving", rows, DELIVERY_ROWS)
    (base_dir / "inbox" / ".arriving").rename(
        base_dir / "inbox" / f"{delivery_id}.parquet"
    )


def delivered(base_dir, delivery_id, *claim_ids):
    register_delivery(base_dir, delivery_id)
    write_delivery_to_inbox(base_dir, delivery_id, *claim_ids)


def start_claim_tracking(spark, base_dir, destination):
    stream_df = read_arrivals(spark, f"{base_dir}/inbox", DELIVERY_ROWS)
    return track_claims(stream_df, f"{base_dir}/register", destination)


def read_tracked_claims(spark, destination):
    return (
        read_claims(spark, destination.table)
        .select("claim_id", "delivery_id")
        .collect()
    )


def test_restart_after_partial_write_recovers_all_claims(
    spark, tmp_path, destination, monkeypatch
):
    original_replace_table = tables.replace_table

    def write_partial_segment(rows, segment_path):
        original_replace_table(rows.filter("claim_id = 'both'"), segment_path)
        if segment_path.endswith("segment-1"):
            raise InterruptedError

    delivered(tmp_path, 1, "early", "both")
    start_claim_tracking(spark, tmp_path, destination).awaitTermination()
    delivered(tmp_path, 2, "both", "late")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(tables, "replace_table", write_partial_segment)
        start_claim_tracking(spark, tmp_path, destination).awaitTermination()
    start_claim_tracking(spark, tmp_path, destination).awaitTermination()
    assert_same_rows(
        read_tracked_claims(spark, destination),
        [("early", 1), ("both", 2), ("late", 2)],
    )


def test_claims_arriving_before_delivery_registration_are_retained(
    spark, tmp_path, destination
):
    delivered(tmp_path, 1, "first")
    write_delivery_to_inbox(tmp_path, 2, "second")
    write_delivery_to_inbox(tmp_path, 3, "first", "second")
    start_claim_tracking(spark, tmp_path, destination).awaitTermination()
    assert_same_rows(read_tracked_claims(spark, destination), [("first", 1)])
    initial_files = set(tmp_path.glob("table/segment-0/*"))

    register_delivery(tmp_path, 2)
    start_claim_tracking(spark, tmp_path, destination).awaitTermination()
    assert_same_rows(
        read_tracked_claims(spark, destination), [("first", 1), ("second", 2)]
    )

    delivered(tmp_path, 4, "second")
    register_delivery(tmp_path, 3)
    start_claim_tracking(spark, tmp_path, destination).awaitTermination()
    assert_same_rows(
        read_tracked_claims(spark, destination), [("first", 3), ("second", 4)]
    )
    assert initial_files == set(tmp_path.glob("table/segment-0/*"))


def test_quality_monitor_overwrites_only_changed_month_partitions(
    spark, tmp_path, destination
):
    def run_monitor():
        stream_df = read_arrivals(spark, f"{tmp_path}/inbox", DELIVERY_ROWS)
        monitor_quality(
            stream_df, f"{tmp_path}/register", destination
        ).awaitTermination()
        return (
            read_plain(spark, destination.table)
            .select("carrier_code", "row_count")
            .collect()
        )

    delivered(tmp_path, 1, "a")
    write_delivery_to_inbox(tmp_path, 2, "a", "b")
    assert_same_rows(run_monitor(), [("X", 1), (None, 2)])
    january_files = set(tmp_path.glob("table/month=2025-01-01/*"))
    register_delivery(tmp_path, 2)
    assert_same_rows(run_monitor(), [("X", 1), ("X", 2)])
    assert set(tmp_path.glob("table/month=2025-01-01/*")) == january_files != set()


def test_failed_batch_preserves_previous_totals(spark, tmp_path, destination):
    def run_metrics_batch(file_stem, row):
        write_rows(tmp_path / "inbox" / f"{file_stem}.parquet", [row])
        stream_df = read_arrivals(
            spark, f"{tmp_path}/inbox", TABLE_SCHEMAS["carrier_b_feed"]
        )
        keep_metrics(Layers([Feed(stream_df)]), destination).awaitTermination()

    run_metrics_batch("sound", policy())
    with pytest.raises(StreamingQueryException):
        run_metrics_batch("oversized", policy(wrt_prem=10**20))
    assert [
        row.written_premium for row in read_plain(spark, destination.table).collect()
    ] == [1000]


def test_uncommitted_files_from_killed_run_do_not_create_duplicates(spark, tmp_path):
    schema = {"record_id": "bigint", "delivery_id": "bigint"}
    uncommitted_file = (
        tmp_path / "_temporary/0/task_1_0001_m_000000/delivery_id=1/part-0.parquet"
    )
    write_rows(uncommitted_file, [(7,)], {"record_id": "bigint"})
    landed_df = tables.RecordTable(spark, str(tmp_path), schema).add(
        to_frame(spark, [(7, 1)], schema)
    )
    assert_same_rows(landed_df.collect(), [(7, 1)])


def test_upsert_reuses_old_segments_without_data_loss(spark, tmp_path):
    schema = {"key": "bigint", "version": "bigint"}
    table = tables.UpsertTable(
        spark, str(tmp_path), schema, ["key"], "version DESC", "key", 2
    )
    table.merge(to_frame(spark, [(key, 0) for key in range(20)], schema), 0)
    for batch_id in (1, 2, 3, 3, 4):
        table.merge(to_frame(spark, [(batch_id, 1), (0, -1)], schema), batch_id)
    assert_same_rows(
        table.read().collect(), [(key, int(1 <= key <= 4)) for key in range(20)]
    )
    assert len(list(tmp_path.iterdir())) == 3


def test_running_stream_picks_up_newly_registered_deliveries(spark, tmp_path):
    destination = Destination(
        f"{tmp_path}/table", f"{tmp_path}/checkpoint", "100 milliseconds"
    )
    original_conf = spark.conf.getAll
    delivered(tmp_path, 1, "first")
    query = start_claim_tracking(spark, tmp_path, destination)
    try:
        query.processAllAvailable()
        delivered(tmp_path, 2, "second")
        while query.lastProgress["batchId"] < 1:
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        read_tracked_claims(spark, destination), [("first", 1), ("second", 2)]
    )
    assert spark.conf.getAll == original_conf
