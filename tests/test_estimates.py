"""Tests for sketches and audit sampling against exact results computed with pandas."""

import pandas as pd
import pytest

from bordereau.analytics import queries
from bordereau.analytics.claims import stratified_sample
from bordereau.analytics.sketches import claim_concentrations
from bordereau.book import Book
from tests.comparing import assert_same_rows

NO_STATE = "(none)"
NO_YEAR = -1
NO_SIZE = "(none)"
_NULL_SENTINELS = {"st": NO_STATE, "year": NO_YEAR, "acc_year": NO_YEAR, "sol": NO_SIZE}


def to_pandas(df):
    return pd.DataFrame(df.collect(), columns=df.columns).fillna(_NULL_SENTINELS)


@pytest.fixture(scope="module", params=["large_book", "awkward_book"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def fact(spark, folder):
    columns = [
        "policy_id",
        "claim_id",
        "class",
        "terr",
        "sub",
        "tl_inc_indem",
        *_NULL_SENTINELS,
    ]
    return to_pandas(Book(spark, folder).fact().select(columns))


def test_distinct_counts_are_within_five_percent(spark, folder, fact):
    groups = {("all", NO_STATE, NO_YEAR): fact}
    groups |= {("state", st, NO_YEAR): rows for st, rows in fact.groupby("st")}
    groups |= {("state_year", *key): rows for key, rows in fact.groupby(["st", "year"])}
    for estimate in to_pandas(queries.approx_entity_counts(spark, folder)).itertuples():
        rows = groups.pop((estimate.level, estimate.st, estimate.year))
        assert estimate.row_count == len(rows)
        assert estimate.policy_count == pytest.approx(
            rows.policy_id.nunique(), rel=0.05
        )
        assert estimate.claim_count == pytest.approx(rows.claim_id.nunique(), rel=0.05)
    assert not groups


def test_percentiles_are_observed_values_within_rank_tolerance(spark, folder, fact):
    groups = fact[fact.tl_inc_indem > 0].groupby(["sub", "acc_year"]).tl_inc_indem
    estimates = to_pandas(queries.approx_loss_quantiles(spark, folder))
    assert len(estimates) == 5 * groups.ngroups
    for estimate in estimates.itertuples():
        losses = groups.get_group((estimate.sub, estimate.acc_year))
        min_rank = (losses < estimate.amount).sum() + 1
        max_rank = (losses <= estimate.amount).sum()
        target_rank = len(losses) * estimate.pct / 100
        tolerance = len(losses) / 1000 + 1
        assert estimate.claim_rows == len(losses)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= target_rank <= max_rank + tolerance


def test_concentrations_include_all_heavy_hitters(spark, folder, fact):
    claims = fact[fact.claim_id.notna()]
    results = queries.approx_concentrations(spark, folder).collect()
    for column in ("policy_id", "class", "terr"):
        estimates = {
            row.value: row.claim_rows for row in results if row.column_name == column
        }
        exact_counts = claims[column].value_counts()
        assert (
            set(exact_counts[exact_counts >= 0.005 * len(claims)].index)
            <= estimates.keys()
        )
        for value, estimate in estimates.items():
            assert exact_counts[value] >= 0.004 * len(claims)
            assert abs(estimate - exact_counts[value]) <= 0.001 * len(claims)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    claims = spark.range(400_000).selectExpr(
        "'C' AS claim_id",
        """CASE WHEN id % 1000 < 330 THEN 'master' WHEN id % 1000 < 335 THEN 'borderline'
                WHEN id % 1000 < 338 THEN 'minor' WHEN id % 1000 < 900 THEN string(id)
           END AS policy_id""",
    )
    estimates = dict(
        claim_concentrations(claims, ["policy_id"]).drop("column_name").collect()
    )
    assert estimates == pytest.approx({"master": 132_000, "borderline": 2_000}, abs=400)


def test_audit_sample_is_uniform_within_each_stratum(spark, folder, fact):
    strata = fact[fact.claim_id.notna()].groupby(["sub", "sol"]).claim_id
    samples = to_pandas(queries.audit_sample(spark, folder)).groupby(["sub", "sol"])
    assert samples.ngroups == strata.ngroups
    ranks = []
    for key, sample in samples:
        members = sorted(set(strata.get_group(key)))
        assert len(sample) == sample.claim_id.nunique() == min(50, len(members))
        assert set(sample.stratum_size) == {len(members)}
        assert sample.weight.sum() == pytest.approx(len(members))
        ranks += [
            (members.index(claim_id) + 0.5) / len(members)
            for claim_id in sample.claim_id
        ]
    assert sum(ranks) / len(ranks) == pytest.approx(0.5, abs=0.05)


def test_sample_depends_on_seed_but_not_row_order_or_duplicates(spark, sample_book):
    fact = Book(spark, sample_book).fact()
    sample = stratified_sample(fact, size=5).collect()
    assert_same_rows(
        stratified_sample(fact.union(fact).repartition(7), size=5).collect(), sample
    )
    assert set(stratified_sample(fact, size=5, seed=1).collect()) != set(sample)
