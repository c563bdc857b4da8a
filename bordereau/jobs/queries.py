"""Predefined queries that run a publishing job on a book and write to a new scratch directory."""

from collections.abc import Mapping, Sequence
from datetime import date
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from bordereau.book import Book
from bordereau.jobs.audit import store_violations
from bordereau.jobs.build import publish_calendar, publish_fact, publish_valuations
from bordereau.jobs.gated import (
    SUMMARY_SCHEMA,
    LayerOutcome,
    build_and_check,
    build_with_gates,
    check_builds,
)
from bordereau.jobs.loading import build_from_csv, load_csv_feed, load_user_lookups
from bordereau.jobs.quarantine import build_with_quarantine
from bordereau.operators.rows import constant_frame
from bordereau.plans.fact import Layers
from bordereau.plans.submission import Submission
from bordereau.quality.screening import ScreenedFeed
from bordereau.quality.settings import Settings
from bordereau.quality.suite import Suite
from bordereau.sources.csv_feed import rejected_lines
from bordereau.sources.schemas import CHECK_REPORT, VIOLATIONS
from bordereau.sources.tables import read_published
from bordereau.sources.workspace import scratch_path

REVALUATION_DATE = date(2026, 3, 31)
QUARTER_ENDS = (
    date(2025, 3, 31),
    date(2025, 6, 30),
    date(2025, 9, 30),
    date(2025, 12, 31),
)
SAMPLE_SETTINGS = ("wide", "early", "products")


def build_gl_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the main carrier's general-liability transaction table."""
    return publish_fact(Book(spark, folder).layers(), scratch_path(spark, "fact"))


def revalue_submission(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the same feed valued a quarter later: more premium is earned, no claim is cut off."""
    return publish_fact(
        Book(spark, folder, REVALUATION_DATE).layers(), scratch_path(spark, "fact")
    )


def multi_carrier_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Publish one fact table for two carriers whose feeds have different schemas."""
    return publish_fact(
        Book(spark, folder).combined_layers(), scratch_path(spark, "fact")
    )


def backfill_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill one fact table with the main feed valued at four quarter ends."""
    feed = Book(spark, folder).carrier_b()
    return publish_valuations(feed, QUARTER_ENDS, scratch_path(spark, "fact"))


def gated_build(spark: SparkSession, folder: str) -> DataFrame:
    """Return each layer's outcome for two gated builds: the raw feed, then only its valid rows."""
    feed = Book(spark, folder).carrier_b()
    target = scratch_path(spark, "fact")
    rows = [
        (attempt, *outcome.summary())
        for attempt, source in enumerate([feed, ScreenedFeed.of(feed)], 1)
        for outcome in build_with_gates(Layers([source]), target)
    ]
    return constant_frame(spark, {"attempt": "int", **SUMMARY_SCHEMA}, rows)


def build_with_own_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Run a gated build of the valid rows per custom lookup set and return all check outcomes."""
    book = Book(spark, folder)
    feeds = [ScreenedFeed.of(book.carrier_b())]
    builds = {}
    layers = {}
    for (name,) in book.table("own_lookups").select("set_name").distinct().collect():
        layers[name] = Layers(feeds, book.lookups(name))
    for name, outcomes in check_builds(layers).items():
        builds[name] = build_with_gates(
            layers[name], scratch_path(spark, "fact"), checked=outcomes
        )
    return _check_outcomes_to_df(spark, "set_name", builds)


def build_with_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Run a gated build with each of three sample settings files and return all check outcomes."""
    layers, builds = Book(spark, folder).layers(), {}
    for name in SAMPLE_SETTINGS:
        settings_file = files(__package__) / "settings" / f"{name}.json"
        settings = Settings.from_json(settings_file.read_text(encoding="utf-8"))
        builds[name] = build_with_gates(layers, scratch_path(spark, "fact"), settings)
    return _check_outcomes_to_df(spark, "run_name", builds)


def quarantine_build(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the valid feed rows, quarantine the rest, and return each row's outcome."""
    feed = Book(spark, folder).carrier_b()
    run_dir = scratch_path(spark, "quarantine-build")
    screened_df = build_with_quarantine(
        feed, f"{run_dir}/fact", f"{run_dir}/quarantine"
    )
    return screened_df.selectExpr(
        "policy_id", "claim_id", "asl_normalized", "wprem", "prem", "outcome", "reasons"
    )


def store_check_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Publish an audit table of the rows that fail a staging or fact check."""
    layers = Book(spark, folder).layers()
    target = scratch_path(spark, "violations")
    violations_df = store_violations(
        Suite(layers), layers.fact, target, ["staged", "fact"]
    )
    return violations_df.drop("lookup_code", "measure")


def store_all_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Build from all rows with the branch's lookups and publish the violations of all 68 checks."""
    book = Book(spark, folder)
    run_dir = scratch_path(spark, "checked-build")
    layers = Layers([book.carrier_b()], book.lookups("branch"))
    build_and_check(layers, f"{run_dir}/fact", audit=f"{run_dir}/violations")
    return read_published(spark, f"{run_dir}/violations", VIOLATIONS)


def load_feed_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load the third carrier's CSVs into a typed landing table, quarantining malformed lines."""
    source = Book(spark, folder).path("carrier_c_lines")
    run_dir = scratch_path(spark, "csv-load")
    return load_csv_feed(spark, source, f"{run_dir}/landing", f"{run_dir}/quarantine")


def csv_to_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the third carrier's fact table directly from its CSV files."""
    source = Book(spark, folder).path("carrier_c_lines")
    run_dir = scratch_path(spark, "csv-build")
    submission = Submission("CARRIER_C")
    return build_from_csv(
        spark, source, submission, f"{run_dir}/fact", f"{run_dir}/quarantine"
    )


def csv_reject_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the third carrier's rejected records and the reasons, omitting their contents."""
    rejected_df = rejected_lines(Book(spark, folder).table("carrier_c_lines"))
    return rejected_df.filter("line_no != 1").drop("line_text")


def load_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Load the user's code maps and band sets and return any validation issues."""
    book = Book(spark, folder)
    target = scratch_path(spark, "lookups")
    return load_user_lookups(
        spark, book.path("code_maps"), book.path("band_sets"), target
    )


def build_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the daily calendar, using the latest delivery date as today."""
    deliveries_df = Book(spark, folder).table("deliveries")
    (today,) = deliveries_df.selectExpr("CAST(max(received_at) AS DATE)").first()
    return publish_calendar(spark, today, scratch_path(spark, "calendar"))


def _check_outcomes_to_df(
    spark: SparkSession, label_column: str, builds: Mapping[str, Sequence[LayerOutcome]]
) -> DataFrame:
    rows = [
        (name, *check, outcomes[-1].stored_rows)
        for name, outcomes in builds.items()
        for outcome in outcomes
        for check in outcome.report
    ]
    return constant_frame(
        spark, {label_column: "string", **CHECK_REPORT, "fact_rows": "bigint"}, rows
    )
