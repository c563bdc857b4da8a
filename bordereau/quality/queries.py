"""Predefined data quality and profiling queries for a book of business."""

from pyspark.sql import DataFrame, SparkSession

from bordereau.book import Book
from bordereau.functions.dates import CLAIM_DATE_FORMATS, POLICY_DATE_FORMATS
from bordereau.plans.user_lookups import CODE_MAPS
from bordereau.quality import portfolio, profiles, suite
from bordereau.quality.checks import count_failing_values, run_checks, unique
from bordereau.quality.lookup_audit import check_lookup_fanout
from bordereau.sources.fact_table import replace_fact
from bordereau.sources.workspace import scratch_path


def run_check_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Run all 68 checks on the lookups, pipeline layers and stored fact table."""
    layers = Book(spark, folder).layers()
    return suite.run_suite(
        layers, replace_fact(layers.fact, scratch_path(spark, "fact"))
    )


def check_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Run the 12 checks on the staged feed."""
    layers = Book(spark, folder).layers()
    return run_checks((layers.staged, suite.staged_checks(layers.carriers)))


def check_intermediate(spark: SparkSession, folder: str) -> DataFrame:
    """Run the 17 checks on the layers between staging and the fact table."""
    return run_checks(*suite.Suite(Book(spark, folder).layers()).intermediate_batches())


def check_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Run the 16 column checks on the fact table."""
    return run_checks((Book(spark, folder).fact(), suite.FACT_CHECKS))


def reconcile_premium(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile written premium between the general-liability layer and the stored fact table."""
    layers = Book(spark, folder).layers()
    stored_fact = replace_fact(layers.fact, scratch_path(spark, "fact"))
    return portfolio.premium_reconciliation(layers.gl, stored_fact)


def check_loss_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the portfolio loss ratio and check that it is within the expected range."""
    return portfolio.loss_ratio_check(Book(spark, folder).fact())


def check_negative_incurred(spark: SparkSession, folder: str) -> DataFrame:
    """Check the share of claim rows with negative incurred loss against its threshold."""
    return portfolio.negative_incurred_check(Book(spark, folder).fact())


def check_orphan_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Find claims booked against zero or missing premium."""
    return portfolio.orphan_claims(Book(spark, folder).fact())


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate policy and claim IDs in the general-liability layer."""
    checks = [unique("gl", "policy_id"), unique("gl", "claim_id")]
    return count_failing_values(Book(spark, folder).layers().gl, checks)


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows for each unknown policy type and claim status, by carrier."""
    checks = [
        suite.STAGED_ROW_CHECKS["BAD_TYPE"],
        suite.STAGED_ROW_CHECKS["BAD_STATUS"],
    ]
    staged = Book(spark, folder).combined_layers().staged
    return count_failing_values(staged, checks, by=["carrier_code"])


def check_expressions(spark: SparkSession, folder: str) -> DataFrame:
    """Find staged rows with inconsistent premiums or dates, once per violated rule."""
    violations = suite.find_inconsistencies(Book(spark, folder).carrier_b().staged())
    date_columns = ("policy_eff_date", "policy_exp_date", "acc_date", "rpt_date")
    return violations.selectExpr(
        "rule_name", "policy_id", "claim_id", *date_columns, "wprem", "prem"
    )


def reconcile_after_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether duplicate keys in any user-supplied code map would inflate written premium."""
    book = Book(spark, folder)
    code_columns = {code_map.name: code_map.code for code_map in CODE_MAPS}
    return check_lookup_fanout(book.fact(), book.table("code_maps"), code_columns)


def profile_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Profile missing values, distinct counts and string lengths for every raw column."""
    return profiles.column_profile(Book(spark, folder).carrier_b().rows)


def profile_date_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Count total and parseable values per pattern in each raw date column."""
    formats = {
        "eff_dt": POLICY_DATE_FORMATS,
        "exp_dt": POLICY_DATE_FORMATS,
        "acc_dt": CLAIM_DATE_FORMATS,
        "rpt_dt": CLAIM_DATE_FORMATS,
    }
    return profiles.date_form_profile(Book(spark, folder).carrier_b().rows, formats)


def line_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the rows and premium that the general-liability filter keeps and drops."""
    return profiles.line_profile(Book(spark, folder).combined_layers().staged)


def layer_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute row, claim and premium totals for the six layer views across both carriers."""
    return profiles.control_totals(Book(spark, folder).combined_layers())


def qc_flag_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize row counts and amounts by quality flag, carrier and policy year."""
    return profiles.flag_profile(Book(spark, folder).combined_layers().fact)


def find_repeated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate feed rows and the excess premium and loss they add."""
    return profiles.duplicate_row_profile(Book(spark, folder).carrier_b())
