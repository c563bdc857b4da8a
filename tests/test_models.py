"""Tests for the models, using brute-force reference implementations and holdout data."""

import math
from collections import defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest

from bordereau.analytics.terms import TERM_KEY, term_totals
from bordereau.book import Book
from bordereau.models import queries
from bordereau.models.anomalies import score_anomalies
from bordereau.models.claim_costs import score_claim_frequency, score_claim_severity
from bordereau.models.relativities import minimum_bias_factors
from bordereau.models.territories import rating_zones
from bordereau.plans.fact import Layers
from bordereau.sources.schemas import FACT
from tests.books import claim, policy, to_frame, write_book
from tests.comparing import assert_same_rows

CUTOFF = queries.TRAINING_CUTOFF


def to_pandas(df):
    return pd.DataFrame(df.collect(), columns=df.columns)


@pytest.mark.parametrize("book", ["sample_book", "awkward_book"])
def test_relativities_match_reference_implementation(spark, request, book):
    book_dir = request.getfixturevalue(book)
    cells = defaultdict(lambda: [0, 0])
    for row in Book(spark, book_dir).fact().collect():
        if None not in (row.terr, row["class"], row.prem) and row.prem > 0:
            cells[row.terr, row["class"]][0] += row.prem
            cells[row.terr, row["class"]][1] += row.tl_inc_indem or 0
    expected = balance(
        {key: (premium, max(loss, 0)) for key, (premium, loss) in cells.items()}
    )
    assert_same_rows(queries.rating_relativities(spark, book_dir).collect(), expected)


def balance(cells):
    loss_ratio = sum(loss for _, loss in cells.values()) / float(
        sum(p for p, _ in cells.values())
    )
    factors = [defaultdict(lambda: 1.0), defaultdict(lambda: 1.0)]
    rows = {}
    for axis, dimension in [(0, "terr"), (1, "class")] * 20:
        totals = defaultdict(lambda: np.zeros(3, object))
        for key, (premium, loss) in cells.items():
            expected_loss = (
                float(premium) * loss_ratio * factors[1 - axis][key[1 - axis]]
            )
            totals[key[axis]] += np.array([premium, loss, expected_loss], object)
        for level, (premium, loss, expected_loss) in totals.items():
            factors[axis][level] = loss / expected_loss if expected_loss else 1.0
            rows[dimension, level] = (
                dimension,
                level,
                premium,
                loss,
                factors[axis][level],
            )
    return list(rows.values())


def test_relativities_default_to_one_without_losses(spark, tmp_path):
    book_dir = write_book(tmp_path, carrier_b_feed=[policy(), policy(class_cd=7)])
    assert [
        row.factor for row in queries.rating_relativities(spark, book_dir).collect()
    ] == [1] * 3


def test_zones_are_compact_and_assigned_by_nearest_centroid(spark, sample_book):
    clusters = to_pandas(queries.territory_clusters(spark, sample_book)).set_index(
        "terr"
    )
    fact = to_pandas(Book(spark, sample_book).fact().select("terr", "tl_inc_indem"))
    severities = np.log1p(fact.tl_inc_indem.clip(lower=0)).groupby(fact.terr)
    expected = pd.concat(
        [severities.count() / severities.size(), severities.mean()], axis=1
    )
    features = clusters.sort_index()[["claim_share", "log_severity"]]
    assert np.allclose(features, expected[severities.count() >= 5])

    features /= features.std()
    centroids = features.groupby(clusters.zone).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert list(distances.argmin(axis=1) + 1) == list(clusters.sort_index().zone)
    assert (
        distances.min(axis=1).sum()
        <= ((features - features.mean()) ** 2).to_numpy().sum() / 2
    )


def test_identical_territories_share_a_zone(spark):
    losses = {"100": 10, "200": 10, "300": 9000}
    rows = [
        {"terr": terr, "claim_id": "C", "tl_inc_indem": loss}
        for terr, loss in losses.items()
    ]
    zones = rating_zones(to_frame(spark, rows * 5, FACT)).select("terr", "zone")
    assert_same_rows(zones.collect(), [("100", 1), ("200", 1), ("300", 2)])


def test_frequency_model_beats_mean_baseline_on_holdout(spark, sample_book):
    terms = to_pandas(term_totals(Book(spark, sample_book).fact()))
    scored = to_pandas(queries.claim_frequency_model(spark, sample_book))
    train_terms = terms[terms.policy_eff_date < CUTOFF]
    assert len(scored) == len(terms) - len(train_terms)

    mature = scored[scored.policy_eff_date < date(2025, 1, 1)]
    n_pos = mature.has_claim.sum()
    n_neg = (~mature.has_claim).sum()
    concordant_pairs = (
        mature.probability.rank()[mature.has_claim].sum() - n_pos * (n_pos + 1) / 2
    )

    def log_loss(probability):
        return -np.log(np.where(mature.has_claim, probability, 1 - probability)).mean()

    assert concordant_pairs / (n_pos * n_neg) >= 0.7
    assert log_loss(mature.probability) < 0.95 * log_loss(
        (train_terms.claim_count > 0).mean()
    )


def test_severity_model_beats_mean_baseline_on_holdout(spark, sample_book):
    def get_settled(df):
        return df[(df.claim_status == "C") & (df.tl_inc_indem > 0)]

    claims = to_pandas(Book(spark, sample_book).fact().where("claim_id IS NOT NULL"))
    scored = to_pandas(queries.claim_severity_model(spark, sample_book))
    assert len(scored) == (claims.rep_year >= CUTOFF.year).sum()

    baseline = np.log(
        get_settled(claims[claims.rep_year < CUTOFF.year]).tl_inc_indem
    ).mean()
    actual = np.log(get_settled(scored).tl_inc_indem)
    predicted = get_settled(scored).predicted_log
    assert np.linalg.norm(actual - predicted) <= 0.85 * np.linalg.norm(
        actual - baseline
    )


def test_predictions_have_no_target_leakage(spark, awkward_book):
    fact = Book(spark, awkward_book).fact()
    terms = term_totals(fact)

    def perturb(df, condition, column):
        perturbed_expr = f"if({condition}, 7, {column}) AS {column}"
        return df.selectExpr(f"* EXCEPT ({column})", perturbed_expr)

    def predict_frequency(df):
        return (
            score_claim_frequency(df, CUTOFF).select(*TERM_KEY, "probability").collect()
        )

    def predict_severity(df):
        return (
            score_claim_severity(df, CUTOFF.year)
            .select("claim_id", "predicted_log")
            .collect()
        )

    base_frequency = predict_frequency(terms)
    base_severity = predict_severity(fact)
    assert all(0 < row.probability < 1 for row in base_frequency)
    assert all(math.isfinite(row.predicted_log) for row in base_severity)
    term_holdout = f"policy_eff_date >= '{CUTOFF}'"
    claim_holdout = f"rep_year >= {CUTOFF.year}"
    assert_same_rows(
        predict_frequency(perturb(terms, term_holdout, "claim_count")), base_frequency
    )
    assert_same_rows(
        predict_severity(perturb(fact, claim_holdout, "tl_inc_indem")), base_severity
    )


def test_models_score_without_training_data(spark, tmp_path):
    book_dir = write_book(tmp_path, carrier_b_feed=[claim()])
    assert queries.claim_frequency_model(spark, book_dir).first().probability == 0.5
    assert math.isfinite(
        queries.claim_severity_model(spark, book_dir).first().predicted_log
    )


def test_injected_booking_errors_rank_in_top_ten(spark, sample_book):
    typical = {"pd_indem": 30_000, "total_alae": 5_000}
    injected = [
        claim(claim_nbr="amount", pd_indem=300_000_000, total_alae=50_000_000),
        claim(claim_nbr="expense", pd_indem=30_000, total_alae=5_000_000),
        claim(claim_nbr="delay", **typical, rpt_dt="2014-04-01"),
        claim(claim_nbr="ordinary", **typical),
    ]
    feed = Book(spark, sample_book).carrier_b()
    layers = Layers([feed.with_rows(feed.rows.union(to_frame(spark, injected)))])
    scores = to_pandas(score_anomalies(layers.claims)).set_index("claim_id")
    for signal in ("amount", "expense", "delay"):
        assert scores.main_signal[signal] == signal
        assert scores.anomaly_rank[signal] <= 10
    assert scores.anomaly_rank["ordinary"] > len(scores) / 2


def test_expense_and_payment_errors_rank_in_top_one_percent(spark, sample_book):
    huge = 900_000_000
    typical = {"pd_indem": 30_000, "total_alae": 5_000}
    anomalies = [
        claim(claim_nbr="expense alone", total_alae=huge),
        claim(claim_nbr="paid expense", **typical, pd_alae=huge),
        claim(
            claim_nbr="offset payment",
            pd_indem=huge,
            case_rsv=30_000 - huge,
            total_alae=5_000,
        ),
    ]
    injected = to_frame(
        spark, [*anomalies, claim(claim_nbr="ordinary", total_alae=5_000)]
    )
    feed = Book(spark, sample_book).carrier_b()
    scores = to_pandas(
        score_anomalies(Layers([feed.with_rows(feed.rows.union(injected))]).claims)
    )
    relative_ranks = scores.set_index("claim_id").anomaly_rank / len(scores)
    assert all(relative_ranks[anomaly["claim_nbr"]] <= 0.01 for anomaly in anomalies)
    assert relative_ranks["ordinary"] > 0.25


def test_rating_models_handle_high_territory_cardinality(spark):
    fact = spark.range(10_001 * 5).selectExpr(
        "CAST(id % 10001 AS STRING) AS terr",
        "CAST(id % 3 AS STRING) AS class",
        "'C' AS claim_id",
        "100.0 AS prem",
        "id % 10001 AS tl_inc_indem",
    )
    zones = to_pandas(rating_zones(fact)).zone
    assert (len(zones), set(zones)) == (10_001, {1, 2, 3, 4, 5})
    assert minimum_bias_factors(fact, sweeps=1).count() == 10_001 + 3


def test_all_claims_are_scored_and_ranked_by_anomaly_score(spark, awkward_book):
    scores = to_pandas(queries.claim_anomaly_scores(spark, awkward_book))
    claim_ids = to_pandas(Book(spark, awkward_book).fact()).claim_id.dropna()
    assert set(scores.claim_id) == set(claim_ids)
    assert np.isfinite(scores.score).all()
    assert list(scores.anomaly_rank) == list(
        scores.score.rank(method="min", ascending=False)
    )
