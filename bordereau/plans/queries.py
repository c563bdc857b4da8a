"""Predefined queries for inspecting each layer between a book's feeds and its fact table."""

from pyspark.sql import DataFrame, SparkSession

from bordereau.book import Book
from bordereau.plans.enrichment import EARNED_PREMIUM
from bordereau.plans.fact import Layers
from bordereau.plans.user_lookups import CODE_MAPS, apply_code_maps, band_distribution

_ROW = ("policy_id", "claim_id")
_TERM = ("policy_id", "policy_eff_date", "policy_exp_date")


def parse_feed_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the policy and claim dates of each feed row. Unparseable dates become null."""
    return (
        Book(spark, folder)
        .carrier_b()
        .staged()
        .selectExpr(*_TERM, "acc_date", "rpt_date")
    )


def stage_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize the main feed's column names, codes, dates and amounts, and drop PII."""
    return Book(spark, folder).layers().expose("staged")


def stage_carrier_a(spark: SparkSession, folder: str) -> DataFrame:
    """Map the second carrier's column names and types to the standard staging schema."""
    return Layers([Book(spark, folder).carrier_a()]).expose("staged")


def union_carriers(spark: SparkSession, folder: str) -> DataFrame:
    """Union the staged rows of both carriers."""
    return Book(spark, folder).combined_layers().staged


def filter_gl(spark: SparkSession, folder: str) -> DataFrame:
    """Filter the staged rows to the general-liability (GL) lines."""
    return Book(spark, folder).layers().expose("gl")


def earn_premium(spark: SparkSession, folder: str) -> DataFrame:
    """Calculate each row's earned premium as of the evaluation date, for all lines of business."""
    staged_df = Book(spark, folder).carrier_b().staged()
    return staged_df.selectExpr(*_TERM, "wprem", f"{EARNED_PREMIUM} AS prem")


def enrich_policies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each GL row's subline, coverage, territory, periods, size band and earned amounts."""
    df = Book(spark, folder).layers().expose("policies")
    code_cols = ("asl_normalized", "wprem", "sub", "cov", "terr")
    period_cols = ("year", "qtr", "acc_year", "acc_qtr", "rep_year", "rep_qtr")
    expo_cols = ("exp_ind", "mcg", "exp_base", "expo", "wexpo")
    return df.selectExpr(
        *_ROW, *code_cols, *period_cols, "prem", "policy_size_band", *expo_cols
    )


def enrich_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Return each GL row's losses, expenses, claim status and occurrence counts."""
    df = Book(spark, folder).layers().expose("claims")
    loss_cols = (
        "tl_paid_indem",
        "tl_inc_indem",
        "p_alae",
        "i_alae",
        "tl_paid_ulae",
        "tl_inc_ulae",
    )
    return df.selectExpr(
        *_ROW, *loss_cols, "claim_status", "status_date", "i_occs", "p_occs"
    )


def size_of_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Return each GL row's size-of-loss band and the amounts it is derived from."""
    df = Book(spark, folder).layers().expose("sol")
    return df.selectExpr(*_ROW, "tl_inc_indem", "i_alae", "sol")


def qc_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return the data quality flags for each GL row."""
    df = Book(spark, folder).layers().expose("flags")
    return df.selectExpr(*_ROW, "policy_eff_date", "wprem", "qc_flag")


def lookup_code_maps(spark: SparkSession, folder: str) -> DataFrame:
    """Return fact rows with class group, loss kind and state zone from user-defined code maps."""
    book = Book(spark, folder)
    cols = [
        column for code_map in CODE_MAPS for column in (code_map.code, code_map.into)
    ]
    return apply_code_maps(book.fact(), book.table("code_maps")).selectExpr(
        *_ROW, *cols, "wprem"
    )


def band_by_table(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate premiums and losses by band for each user-defined band set."""
    book = Book(spark, folder)
    return band_distribution(book.fact(), book.table("band_sets"))
