"""CLI commands that incrementally update tables from a stream of Parquet files."""

from argparse import Namespace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bordereau.cli.options import (
    BUILD_INPUTS,
    REGISTER,
    TARGET,
    Command,
    build_layers_from_args,
    option,
    required_option,
)
from bordereau.plans.fact import Layers
from bordereau.sources.schemas import DELIVERY_ROWS
from bordereau.streaming.arrivals import read_arrivals
from bordereau.streaming.deliveries import land_records, monitor_quality, track_claims
from bordereau.streaming.feeds import append_fact, keep_metrics
from bordereau.streaming.sinks import Destination


def stream_fact(spark: SparkSession, args: Namespace) -> None:
    """Append incoming feed rows to the fact table."""
    append_fact(
        _build_streaming_layers(spark, args), _destination(args)
    ).awaitTermination()


def stream_metrics(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update metrics by state, subline and policy year."""
    keep_metrics(
        _build_streaming_layers(spark, args), _destination(args)
    ).awaitTermination()


def stream_records(spark: SparkSession, args: Namespace) -> None:
    """Ingest and deduplicate delivery records."""
    land_records(
        _read_delivery_stream(spark, args), _destination(args)
    ).awaitTermination()


def stream_monitor(spark: SparkSession, args: Namespace) -> None:
    """Maintain hourly counts of invalid delivery rows per carrier."""
    delivery_rows = _read_delivery_stream(spark, args)
    monitor_quality(delivery_rows, args.register, _destination(args)).awaitTermination()


def stream_claims(spark: SparkSession, args: Namespace) -> None:
    """Track the latest status and amounts of each claim in the delivery stream."""
    delivery_rows = _read_delivery_stream(spark, args)
    track_claims(delivery_rows, args.register, _destination(args)).awaitTermination()


def _build_streaming_layers(spark: SparkSession, args: Namespace) -> Layers:
    return build_layers_from_args(
        spark, args, partial(read_arrivals, files_per_batch=args.files_per_batch)
    )


def _read_delivery_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_arrivals(spark, args.rows, DELIVERY_ROWS, args.files_per_batch)


def _destination(args: Namespace) -> Destination:
    return Destination(args.target, args.checkpoint, args.interval)


_ROWS = required_option("--rows", "the folder in which the deliveries' rows arrive")
_STREAM_OPTIONS = (
    TARGET,
    required_option(
        "--checkpoint", "the shared folder that records this stream's progress"
    ),
    option("--interval", "such as '5 minutes', to run until stopped and not just once"),
    option("--files-per-batch", "the most files to take at a time", type=int),
)

COMMANDS = (
    Command(stream_fact, [*BUILD_INPUTS, *_STREAM_OPTIONS]),
    Command(stream_metrics, [*BUILD_INPUTS, *_STREAM_OPTIONS]),
    Command(stream_records, [_ROWS, *_STREAM_OPTIONS]),
    Command(stream_monitor, [_ROWS, REGISTER, *_STREAM_OPTIONS]),
    Command(stream_claims, [_ROWS, REGISTER, *_STREAM_OPTIONS]),
)
