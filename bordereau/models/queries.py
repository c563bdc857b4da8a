"""Predefined queries that fit a model to a book and return its results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bordereau.analytics.terms import term_totals
from bordereau.book import Book
from bordereau.models.anomalies import score_anomalies
from bordereau.models.claim_costs import score_claim_frequency, score_claim_severity
from bordereau.models.relativities import minimum_bias_factors
from bordereau.models.territories import rating_zones

# Models are trained on data before this date and score data from this date onwards.
TRAINING_CUTOFF = date(2023, 1, 1)


def rating_relativities(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate territory and class loss-ratio relativities, each controlling for the other."""
    return minimum_bias_factors(Book(spark, folder).fact())


def territory_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster territories into five rating zones by claim frequency and severity."""
    return rating_zones(Book(spark, folder).fact())


def claim_frequency_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train on policy terms before the cutoff and predict claim probability for later terms."""
    return score_claim_frequency(
        term_totals(Book(spark, folder).fact()), TRAINING_CUTOFF
    )


def claim_severity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train on older closed claims and predict severity for newer claims, including open ones."""
    return score_claim_severity(Book(spark, folder).fact(), TRAINING_CUTOFF.year)


def claim_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rank claims by how anomalous their amount, expense and delay are for their class and cause."""
    return score_anomalies(Book(spark, folder).layers().claims)
