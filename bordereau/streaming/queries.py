"""Predefined queries that stream all available rows of a book's table and return the output."""

from pyspark.sql import DataFrame, SparkSession

from bordereau.book import TABLE_SCHEMAS, Book
from bordereau.plans.fact import Layers
from bordereau.plans.staging import Feed
from bordereau.sources.fact_table import read_fact
from bordereau.sources.schemas import DELIVERY_ROWS, HOURLY_COUNTS
from bordereau.sources.tables import read_stored
from bordereau.sources.workspace import scratch_path
from bordereau.streaming.arrivals import read_arrivals
from bordereau.streaming.deliveries import (
    land_records,
    monitor_quality,
    read_claims,
    track_claims,
)
from bordereau.streaming.feeds import append_fact, keep_metrics
from bordereau.streaming.sinks import Destination


def stream_gl_fact(spark: SparkSession, book_dir: str) -> DataFrame:
    """Stream the main feed into the fact table and return the table."""
    destination = _create_destination(spark)
    append_fact(
        _read_feed_stream(Book(spark, book_dir)), destination
    ).awaitTermination()
    return read_fact(spark, destination.table)


def stream_metrics(spark: SparkSession, book_dir: str) -> DataFrame:
    """Stream the main feed and return all metrics by state, subline and policy year."""
    destination = _create_destination(spark)
    keep_metrics(
        _read_feed_stream(Book(spark, book_dir)), destination
    ).awaitTermination()
    return spark.read.parquet(destination.table)


def stream_dedupe_records(spark: SparkSession, book_dir: str) -> DataFrame:
    """Stream delivery rows, deduplicate sender retries and return the key fields."""
    destination = _create_destination(spark)
    land_records(
        _read_table_stream(Book(spark, book_dir), "delivery_rows"), destination
    ).awaitTermination()
    return read_stored(spark, destination.table, DELIVERY_ROWS).selectExpr(
        "record_id", "delivery_id", "sent_at", "pol_nbr", "claim_nbr", "wrt_prem"
    )


def stream_check_monitor(spark: SparkSession, book_dir: str) -> DataFrame:
    """Stream delivery rows and return hourly counts of invalid rows per carrier."""
    book = Book(spark, book_dir)
    destination = _create_destination(spark)
    stream_df = _read_table_stream(book, "delivery_rows")
    monitor_quality(stream_df, book.path("deliveries"), destination).awaitTermination()
    return read_stored(spark, destination.table, HOURLY_COUNTS)


def stream_claim_upsert(spark: SparkSession, book_dir: str) -> DataFrame:
    """Upsert claims from streamed delivery rows and return their latest status and amounts."""
    book = Book(spark, book_dir)
    destination = _create_destination(spark)
    stream_df = _read_table_stream(book, "delivery_rows")
    track_claims(stream_df, book.path("deliveries"), destination).awaitTermination()
    return read_claims(spark, destination.table).drop("received_at")


def _read_table_stream(book: Book, table: str) -> DataFrame:
    return read_arrivals(book.spark, book.path(table), TABLE_SCHEMAS[table])


def _read_feed_stream(book: Book) -> Layers:
    return Layers([Feed(_read_table_stream(book, "carrier_b_feed"))])


def _create_destination(spark: SparkSession) -> Destination:
    run_dir = scratch_path(spark, "stream")
    return Destination(table=f"{run_dir}/table", checkpoint=f"{run_dir}/checkpoint")
