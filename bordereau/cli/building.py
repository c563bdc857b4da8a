"""Commands that load and publish tables."""

from argparse import Namespace
from datetime import date

from pyspark.sql import SparkSession

from bordereau.cli.options import (
    BUILD_INPUTS,
    CHECKING,
    EVAL_DATE,
    FEED,
    LOOKUPS,
    QUARANTINE,
    REGISTER,
    TARGET,
    Command,
    iso_date,
    build_layers_from_args,
    resolve_lookups,
    load_single_feed,
    option,
    required_option,
)
from bordereau.cli.printing import OUTPUT, output_result, print_report, print_table
from bordereau.history import restatement, store
from bordereau.jobs.build import publish_calendar, publish_fact, publish_valuations
from bordereau.jobs.gated import (
    SUMMARY_SCHEMA,
    build_and_check,
    build_with_gates,
    has_error,
)
from bordereau.jobs.loading import build_from_csv, load_csv_feed, load_user_lookups
from bordereau.jobs.quarantine import build_with_quarantine
from bordereau.plans.submission import Submission
from bordereau.sources.schemas import CHECK_REPORT, DELIVERIES, DELIVERY_ROWS
from bordereau.sources.tables import read_table


def build(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the fact table from one or more feeds, without running checks."""
    publish_fact(build_layers_from_args(spark, args), args.target)


def gated_build(spark: SparkSession, args: Namespace) -> bool:
    """Build the fact table layer by layer and stop at the first failed error-level check."""
    layers = build_layers_from_args(spark, args)
    outcomes = build_with_gates(layers, args.target, args.settings, args.store_failures)
    print_table(list(SUMMARY_SCHEMA), [outcome.summary() for outcome in outcomes])
    if failed_checks := [row for outcome in outcomes for row in outcome.failed]:
        print()
        print_table(list(CHECK_REPORT), failed_checks)
    return has_error(outcomes)


def checked_build(spark: SparkSession, args: Namespace) -> bool:
    """Overwrite the fact table unconditionally, then run all checks and report the results."""
    layers = build_layers_from_args(spark, args)
    return print_report(
        build_and_check(layers, args.target, args.settings, args.store_failures)
    )


def quarantine_build(spark: SparkSession, args: Namespace) -> None:
    """Build the fact table from a feed's valid rows and quarantine the rest with reasons."""
    feed = load_single_feed(spark, args)
    build_with_quarantine(
        feed, args.target, args.quarantine, resolve_lookups(spark, args)
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Value a feed at several dates and overwrite only those submissions in the fact table."""
    feed = load_single_feed(spark, args)
    publish_valuations(feed, args.eval_dates, args.target, resolve_lookups(spark, args))


def load_csv(spark: SparkSession, args: Namespace) -> None:
    """Load a directory of CSV files into a landing table and quarantine malformed lines."""
    load_csv_feed(spark, args.source, args.target, args.quarantine)


def build_csv(spark: SparkSession, args: Namespace) -> None:
    """Build the fact table directly from a directory of CSV files."""
    submission = Submission(args.carrier, args.eval_date)
    lookups = resolve_lookups(spark, args)
    build_from_csv(
        spark, args.source, submission, args.target, args.quarantine, lookups
    )


def load_lookups(spark: SparkSession, args: Namespace) -> bool:
    """Store user-maintained code maps and band sets, and report validation failures."""
    return print_report(
        load_user_lookups(spark, args.code_maps, args.band_sets, args.target)
    )


def calendar(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the daily calendar table."""
    publish_calendar(spark, args.today or date.today(), args.target)


def apply_deliveries(spark: SparkSession, args: Namespace) -> None:
    """Update the submission history with the registered deliveries."""
    delivery_rows = read_table(spark, args.rows, DELIVERY_ROWS)
    deliveries = read_table(spark, args.register, DELIVERIES)
    lookups = resolve_lookups(spark, args)
    store.apply_deliveries(
        delivery_rows, deliveries, args.target, lookups, args.reapply, args.gated
    )


def restate(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the submission history with different lookups and report the changes."""
    delivery_rows = read_table(spark, args.rows, DELIVERY_ROWS)
    output_result(
        restatement.restate(delivery_rows, args.target, resolve_lookups(spark, args)),
        args,
    )


_DELIVERY_ROWS = required_option("--rows", "the table of the deliveries' rows")
_CSV_FOLDER = required_option("--source", "the folder of CSV files")

COMMANDS = (
    Command(build, [*BUILD_INPUTS, TARGET]),
    Command(gated_build, [*BUILD_INPUTS, TARGET, *CHECKING]),
    Command(checked_build, [*BUILD_INPUTS, TARGET, *CHECKING]),
    Command(quarantine_build, [*BUILD_INPUTS, TARGET, QUARANTINE]),
    Command(
        backfill,
        [
            FEED,
            required_option("--eval-dates", "the dates", nargs="+", type=iso_date),
            *LOOKUPS,
            TARGET,
        ],
    ),
    Command(load_csv, [_CSV_FOLDER, TARGET, QUARANTINE]),
    Command(
        build_csv,
        [
            _CSV_FOLDER,
            required_option("--carrier", "its code"),
            EVAL_DATE,
            *LOOKUPS,
            TARGET,
            QUARANTINE,
        ],
    ),
    Command(
        load_lookups,
        [
            required_option(
                "--code-maps", "a table of map_name, raw_code, mapped_code"
            ),
            required_option(
                "--band-sets",
                "a table of set_name, applies_to, band, band_min, band_max",
            ),
            required_option("--target", "the folder for the two tables"),
        ],
    ),
    Command(
        calendar,
        [option("--today", "another day than the clock's", type=iso_date), TARGET],
    ),
    Command(
        apply_deliveries,
        [
            REGISTER,
            _DELIVERY_ROWS,
            option(
                "--gated", "pass over deliveries that fail a check", action="store_true"
            ),
            option("--reapply", "rewrite stored deliveries too", action="store_true"),
            *LOOKUPS,
            TARGET,
        ],
    ),
    Command(restate, [_DELIVERY_ROWS, *LOOKUPS, TARGET, *OUTPUT]),
)
