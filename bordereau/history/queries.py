"""Predefined queries over a book's deliveries."""

from pyspark.sql import DataFrame, SparkSession

from bordereau.book import Book
from bordereau.history import claims, development
from bordereau.history.deliveries import (
    SUBMISSION_KEY,
    current_deliveries,
    build_delivery_facts,
    validate_deliveries,
)
from bordereau.history.parity import compare_redeliveries
from bordereau.history.restatement import restate
from bordereau.history.store import apply_deliveries
from bordereau.metrics.breakdowns import measure
from bordereau.metrics.definitions import SUMMED_COLUMNS
from bordereau.quality.portfolio import portfolio_figures
from bordereau.sources.workspace import scratch_path

_LOSS_COLUMNS = ("claim_id", "tl_paid_indem", "tl_inc_indem")


def replace_submissions(spark: SparkSession, book_dir: str) -> DataFrame:
    """Write and return the fact history, keeping only each submission's current delivery."""
    book = Book(spark, book_dir)
    target_path = scratch_path(spark, "history")
    return apply_deliveries(
        book.table("delivery_rows"), book.table("deliveries"), target_path
    )


def gate_deliveries(spark: SparkSession, book_dir: str) -> DataFrame:
    """Run the error-level checks on each delivery and flag the publishable ones."""
    book = Book(spark, book_dir)
    return validate_deliveries(book.table("delivery_rows"), book.table("deliveries"))


def gated_history(spark: SparkSession, book_dir: str) -> DataFrame:
    """Write and return the fact history, never replacing a valid delivery with an invalid one."""
    book = Book(spark, book_dir)
    target_path = scratch_path(spark, "history")
    delivery_rows = book.table("delivery_rows")
    return apply_deliveries(
        delivery_rows, book.table("deliveries"), target_path, gated=True
    )


def restate_history(spark: SparkSession, book_dir: str) -> DataFrame:
    """Restate the history with home office lookups and summarize reclassified rows and amounts."""
    book = Book(spark, book_dir)
    target_path = scratch_path(spark, "history")
    delivery_rows = book.table("delivery_rows")
    apply_deliveries(delivery_rows, book.table("deliveries"), target_path)
    return restate(delivery_rows, target_path, book.lookups("home_office"))


def fact_parity(spark: SparkSession, book_dir: str) -> DataFrame:
    """Compare the fact rows of each superseded delivery with those of its replacement."""
    book = Book(spark, book_dir)
    return compare_redeliveries(book.table("delivery_rows"), book.table("deliveries"))


def metrics_by_submission(spark: SparkSession, book_dir: str) -> DataFrame:
    """Compute all metrics per submission to show each book's growth across evaluation dates."""
    history = _derive_history(
        Book(spark, book_dir), "submission_id", *SUMMED_COLUMNS.values()
    )
    return measure(history, [*SUBMISSION_KEY, "submission_id"])


def check_submissions(spark: SparkSession, book_dir: str) -> DataFrame:
    """Run the loss-ratio, negative-incurred and orphan-claim checks on every submission."""
    history = _derive_history(
        Book(spark, book_dir), "wprem", "prem", "claim_id", "tl_inc_indem"
    )
    return portfolio_figures(history, by=SUBMISSION_KEY)


def claim_movement(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return claims that were added, dropped or changed in value between successive submissions."""
    book = Book(spark, book_dir)
    return claims.detect_claim_changes(
        _derive_history(book, *_LOSS_COLUMNS), book.table("deliveries")
    )


def claim_status_history(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return each claim's status history as observed in successive submissions."""
    return claims.status_periods(
        _derive_history(Book(spark, book_dir), "claim_id", "claim_status")
    )


def loss_triangle(spark: SparkSession, book_dir: str) -> DataFrame:
    """Build paid and incurred development triangles by carrier and accident year."""
    history = _derive_history(
        Book(spark, book_dir), *_LOSS_COLUMNS, "i_alae", "acc_year", "claim_status"
    )
    return development.triangle(history)


def chain_ladder(spark: SparkSession, book_dir: str) -> DataFrame:
    """Project each accident year's ultimate loss from the incurred triangle."""
    return development.estimate_ultimate_losses(loss_triangle(spark, book_dir))


def _derive_history(book: Book, *columns: str) -> DataFrame:
    """Derive the requested history columns from current deliveries without persisting them."""
    deliveries = current_deliveries(book.table("deliveries"))
    return build_delivery_facts(
        book.table("delivery_rows"), deliveries, [*SUBMISSION_KEY, *columns]
    )
