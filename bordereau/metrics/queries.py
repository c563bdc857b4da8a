"""Predefined metric queries for a book of business."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bordereau.book import Book
from bordereau.metrics import breakdowns, series
from bordereau.metrics.request import Between, MetricRequest, OneOf
from bordereau.operators.rows import with_pushdown_barrier
from bordereau.plans.calendar import Calendar, reporting_years
from bordereau.plans.vocabulary import CLAIM_STATUSES

RECENT_OCCURRENCE_BUSINESS = MetricRequest(
    group_by=("st", "class", "policy_size_band"),
    filters=(
        OneOf("st", ("CA", "NY", "TX")),
        OneOf("cov", ("OCC",)),
        Between("policy_eff_date", date(2023, 1, 1), date(2025, 12, 31)),
    ),
)

DAILY_CLAIM_METRICS = (
    "transaction_count",
    "total_paid_indemnity",
    "total_incurred_indemnity",
    "incurred_alae",
    "paid_occurrences",
)


def metrics_subline_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return all metrics by subline and policy year."""
    return MetricRequest(group_by=("sub", "year")).answer(Book(spark, folder).fact())


def metrics_filtered(spark: SparkSession, folder: str) -> DataFrame:
    """Return all metrics for recent CA, NY and TX occurrence policies, by state, class and size."""
    fact = with_pushdown_barrier(Book(spark, folder).fact(), "policy_eff_date")
    return RECENT_OCCURRENCE_BUSINESS.answer(fact)


def metrics_by_policy(spark: SparkSession, folder: str) -> DataFrame:
    """Return all metrics by policy, across all policy terms."""
    return MetricRequest(group_by=("policy_id",)).answer(Book(spark, folder).fact())


def metrics_by_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Return both carriers' metrics by each of the eight categorical dimensions."""
    return breakdowns.aggregate_by_dimension(Book(spark, folder).combined_layers().fact)


def metrics_by_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return all metrics by each of the four time dimensions, at every grain from day to year."""
    return breakdowns.aggregate_by_period(Book(spark, folder).fact())


def metrics_by_entity(spark: SparkSession, folder: str) -> DataFrame:
    """Return all metrics for each claim, claimant and location of both carriers."""
    fact = Book(spark, folder).combined_layers().fact
    return breakdowns.aggregate_by_entity(fact, ("claim", "claimant", "location"))


def metrics_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Return all metrics by carrier, state, subline, coverage and policy year, with subtotals."""
    fact = Book(spark, folder).combined_layers().fact
    return breakdowns.cube(fact, ("carrier_code", "st", "sub", "cov", "year"))


def metrics_on_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return claim metrics by status for every calendar day, including days without claims."""
    book = Book(spark, folder)
    days = Calendar.around(book.eval_date).days(spark)
    statuses = {"claim_status": CLAIM_STATUSES}
    return series.aggregate_on_calendar(
        book.fact(), days, "status_date", statuses, DAILY_CLAIM_METRICS
    )


def metrics_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly written premium by state with year-to-date, trailing and prior-year values."""
    book = Book(spark, folder)
    return series.running_premium(book.fact(), ["st"], reporting_years(book.eval_date))
