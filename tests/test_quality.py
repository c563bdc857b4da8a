"""Tests for passing and failing cases of each type of data quality check."""

from dataclasses import replace

import pytest

from bordereau.plans.fact import Layers
from bordereau.plans.lookups import STANDARD_LOOKUPS
from bordereau.plans.staging import Feed
from bordereau.quality import checks, portfolio
from bordereau.quality.lookup_audit import audit_lookups
from bordereau.quality.suite import run_suite
from bordereau.sources.schemas import BAND_SETS, CODE_MAPS, FACT
from tests.books import claim, policy, to_frame
from tests.comparing import assert_same_rows

VALID_ROWS = [policy(), claim(pd_indem=1000)]


@pytest.fixture
def table(spark):
    rows = [("a", 1), ("a", -1), ("x", -1), ("x", 2), ("y", None), (None, 3), (None, 4)]
    return to_frame(spark, rows, {"code": "string", "amount": "bigint"})


def test_checks_count_failing_rows_or_values_within_scope(table):
    cases = {
        checks.not_null("all", "code"): (2, "error"),
        checks.unique("all", "code", checks.WARN): (2, "warn"),
        checks.accepted_values("all", "code", ["a"]): (2, "error"),
        checks.expression("all", "amount", "amount > 0"): (2, "error"),
        checks.not_null("some", "code", scope="amount < 3"): (0, "pass"),
        checks.unique("some", "code", scope="amount > 0"): (0, "pass"),
        checks.accepted_values("some", "code", ["a", "x"], scope="amount != 0"): (
            0,
            "pass",
        ),
        checks.expression("some", "amount", "amount > 0", scope="code = 'y'"): (
            0,
            "pass",
        ),
    }
    expected = [
        (c.layer, c.column, c.kind, c.severity, *result) for c, result in cases.items()
    ]
    assert_same_rows(checks.run_checks((table, list(cases))).collect(), expected)


def test_violations_list_each_failed_check_per_row(table):
    rules = [
        checks.accepted_values("t", "code", ["a", "y"]),
        checks.expression("t", "amount", "amount > 0"),
    ]
    df = checks.violations(table, rules, keep=["code"]).select(
        "code", "column_name", "bad_value"
    )
    expected = [("x", "code", "x")] * 2 + [("x", "amount", "-1"), ("a", "amount", "-1")]
    assert_same_rows(df.collect(), expected)


def test_misconfigured_checks_are_rejected(table):
    with pytest.raises(ValueError, match="severity"):
        checks.not_null("t", "code", "fatal")
    with pytest.raises(ValueError, match="uniqueness"):
        checks.violations(table, [checks.unique("t", "code")], keep=[])


@pytest.mark.parametrize(
    ("source", "stored", "status"),
    [
        ([100_000, None], [99_901], "pass"),
        ([100_000], [99_900], "error"),
        ([100_000], [100_000, 100], "error"),
        ([100_000], [], "pass"),
        ([0], [5], "pass"),
        ([-100], [5], "pass"),
    ],
)
def test_premium_reconciliation_enforces_tolerance(spark, source, stored, status):
    gl, fact = (
        to_frame(spark, [{"wprem": n} for n in side], FACT) for side in (source, stored)
    )
    result = portfolio.premium_reconciliation(gl, fact).first()
    assert (result.status, result.failure_reason is None) == (status, status == "pass")


@pytest.mark.parametrize(
    ("earned", "incurred", "status"),
    [
        (1000, 199, "warn"),
        (1000, 200, "pass"),
        (1000, 2000, "pass"),
        (1000, 2001, "warn"),
    ]
    + [(1000, None, "warn"), (0, 5, "pass"), (-1000, 5, "pass")],
)
def test_loss_ratio_bounds_are_inclusive(spark, earned, incurred, status):
    fact = to_frame(spark, [{"prem": earned, "tl_inc_indem": incurred}], FACT)
    assert portfolio.loss_ratio_check(fact).first().status == status


@pytest.mark.parametrize(("negative", "status"), [(5, "pass"), (6, "warn")])
def test_negative_incurred_check_warns_above_five_percent(spark, negative, status):
    rows = [
        {"claim_id": "C", "tl_inc_indem": -1 if i < negative else 0} for i in range(100)
    ]
    result = portfolio.negative_incurred_check(
        to_frame(spark, [*rows, {}], FACT)
    ).first()
    assert (result.neg_pct, result.status) == (negative, status)


def get_failed_checks(layers, stored_fact=None):
    report = run_suite(layers, stored_fact).collect()
    assert (
        len({(row.layer, row.column_name, row.kind) for row in report})
        == len(report)
        == 68
    )
    return {
        (row.layer, row.column_name, row.kind) for row in report if row.status != "pass"
    }


def test_valid_build_passes_all_checks(spark):
    assert get_failed_checks(Layers([Feed(to_frame(spark, VALID_ROWS))])) == set()


def test_suite_detects_invalid_lookup_and_downstream_failures(spark):
    subline = replace(
        STANDARD_LOOKUPS.subline, contents=[("171", "GL-PO"), ("171", "AUTO")]
    )
    layers = Layers(
        [Feed(to_frame(spark, VALID_ROWS))], replace(STANDARD_LOOKUPS, subline=subline)
    )
    assert get_failed_checks(layers) == {
        ("asl_to_subline", "asl_normalized", "unique"),
        ("asl_to_subline", "subline", "accepted_values"),
        ("policies", "sub", "accepted_values"),
        ("fact", "sub", "accepted_values"),
        ("portfolio", "*", "reconcile_premium"),
    }


def test_suite_detects_missing_rows_in_stored_fact(spark):
    layers = Layers([Feed(to_frame(spark, VALID_ROWS))])
    stored_fact = layers.fact.filter("claim_id IS NOT NULL")
    assert get_failed_checks(layers, stored_fact) == {
        ("portfolio", "*", "reconcile_premium")
    }


def test_band_sets_are_audited_for_overlaps_and_gaps(spark):
    ranges = {
        "sound": [(0, 9), (10, None)],
        "gappy": [(0, 9), (11, 20), (30, 40)],
        "tangled": [(0, None), (5, 10), (10, 12), (20, 30), (9, 1)],
    }
    rows = [
        (name, "loss", str(band), *band)
        for name, bands in ranges.items()
        for band in bands
    ]
    audit = audit_lookups(
        to_frame(spark, [], CODE_MAPS), to_frame(spark, rows, BAND_SETS)
    )
    assert_same_rows(
        audit.select(
            "lookup", "bad_ranges", "overlap_count", "gap_count", "status"
        ).collect(),
        [
            ("sound", 0, 0, 0, "pass"),
            ("gappy", 0, 0, 2, "warn"),
            ("tangled", 1, 4, 0, "error"),
        ],
    )
