"""Predefined underwriting and claims reports for a book of business."""

from pyspark.sql import DataFrame, SparkSession

from bordereau.analytics import accounts, claims, earning, segments, sketches, terms
from bordereau.book import Book
from bordereau.plans.calendar import Calendar, reporting_years
from bordereau.plans.fact import Layers


def policy_terms(spark: SparkSession, book_dir: str) -> DataFrame:
    """Aggregate the fact table by policy term, deduplicating premium repeated on claim rows."""
    return terms.term_totals(Book(spark, book_dir).fact())


def policies_in_force(spark: SparkSession, book_dir: str) -> DataFrame:
    """Count the policies in force on each calendar day, by subline."""
    book = Book(spark, book_dir)
    return terms.in_force_counts(book.fact(), Calendar.around(book.eval_date))


def renewal_retention(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return the renewal rate of expiring terms, by expiry month."""
    book = Book(spark, book_dir)
    return terms.retention_by_month(book.fact(), book.eval_date)


def renewal_chains(spark: SparkSession, book_dir: str) -> DataFrame:
    """Group carrier A's policies, which are renumbered at each renewal, into accounts."""
    return accounts.policy_accounts(Book(spark, book_dir).carrier_a().rows)


def earned_by_month(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return ten years of monthly earned premium and unearned premium reserve, by subline."""
    book = Book(spark, book_dir)
    return earning.monthly_earnings(book.fact(), reporting_years(book.eval_date))


def accident_year_results(spark: SparkSession, book_dir: str) -> DataFrame:
    """Compare calendar-year earned premium with accident-year losses, by state."""
    book = Book(spark, book_dir)
    return earning.calendar_year_results(
        book.fact(), ["st"], reporting_years(book.eval_date)
    )


def loss_ratio_by_segment(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return loss ratios by state and class, flagging those outside the portfolio limits."""
    return segments.segment_loss_ratios(Book(spark, book_dir).fact())


def loss_cost_by_exposure(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return loss and expense per exposure unit by class, for the carrier that reports exposure."""
    return segments.loss_costs(Layers([Book(spark, book_dir).carrier_a()]).fact)


def size_of_loss_distribution(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return the size-of-loss distribution and limited average severities, by subline."""
    return claims.size_distribution(Book(spark, book_dir).fact())


def largest_claims(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return the ten largest claims for each state and accident year."""
    return claims.top_claims(Book(spark, book_dir).fact())


def report_lag(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return claim reporting lag statistics by subline, coverage and accident year."""
    return claims.reporting_lag_stats(Book(spark, book_dir).layers().policies)


def audit_sample(spark: SparkSession, book_dir: str) -> DataFrame:
    """Return a reproducible random sample of claims, stratified by subline and size of loss."""
    return claims.stratified_sample(Book(spark, book_dir).fact())


def approx_entity_counts(spark: SparkSession, book_dir: str) -> DataFrame:
    """Estimate distinct policy and claim counts by state and policy year, with subtotals."""
    return sketches.estimate_distinct_counts(Book(spark, book_dir).fact())


def approx_loss_quantiles(spark: SparkSession, book_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of claim size by subline and accident year."""
    return sketches.loss_percentiles(Book(spark, book_dir).fact())


def approx_concentrations(spark: SparkSession, book_dir: str) -> DataFrame:
    """Estimate which policies, classes and territories account for at least 0.5% of claims."""
    return sketches.claim_concentrations(Book(spark, book_dir).fact())
