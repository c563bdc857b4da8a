"""Tests for analytics reports against hand-calculated results."""

from datetime import date, timedelta
from decimal import Decimal

from bordereau.analytics.accounts import policy_accounts
from bordereau.analytics.claims import size_distribution, top_claims
from bordereau.analytics.earning import monthly_earnings
from bordereau.analytics.terms import in_force_counts, retention_by_month, term_totals
from bordereau.book import Book
from bordereau.plans.calendar import Calendar, reporting_years
from bordereau.sources.schemas import EXPOSURE_FEED, FACT
from tests.books import to_frame
from tests.comparing import assert_same_rows

NEW_YEAR = date(2024, 1, 1)


def term(policy_id, start_offset, end_offset, **overrides):
    """Build a fact row with policy dates given as day offsets from 2024-01-01."""
    offsets = {"policy_eff_date": start_offset, "policy_exp_date": end_offset}
    dates = {name: NEW_YEAR + timedelta(offset) for name, offset in offsets.items()}
    return {"policy_id": policy_id, "sub": "GL-PO", "cov": "OCC", **dates, **overrides}


def test_term_totals_deduplicate_premium_and_include_endorsements(spark):
    rows = [
        term("P", 0, 366, wprem=1000, claim_id="A", tl_inc_indem=5, st="TX"),
        term("P", 0, 366, wprem=1000, claim_id="B", tl_inc_indem=7, st="CA"),
        term("P", 0, 366, wprem=None, claim_id="B", tl_inc_indem=7),
        term("P", 0, 366, wprem=-200),
    ]
    (totals,) = term_totals(to_frame(spark, rows, FACT)).collect()
    assert (totals.row_count, totals.reported_premium, totals.term_premium) == (
        4,
        1800,
        800,
    )
    assert (totals.claim_count, totals.incurred, totals.st) == (2, 19, "CA")


def test_policy_with_overlapping_terms_is_counted_once(spark):
    rows = [
        term("A", -9, 2),
        term("A", 1, 3),
        term("A", 1, 2),
        term("A", 4, 99),
        term("B", 2, 5),
    ]
    rows += [term("C", 3, 3), term("D", 4, 1), term(None, 0, 9)]
    counts = in_force_counts(
        to_frame(spark, rows, FACT), Calendar(NEW_YEAR, date(2024, 1, 6))
    )
    daily_counts = counts.orderBy("sub", "date_day").collect()
    assert [row.policy_count for row in daily_counts] == [0] * 6 + [1, 1, 2, 1, 2, 1]


def test_renewals_match_within_thirty_days_of_any_expiry_date(spark):
    expiries = range(-300, 0)
    gaps = (-31, -30, 0, 30, 31)
    rows = [
        term(f"{expiry}/{gap}", start_offset, end_offset)
        for expiry in expiries
        for gap in gaps
        for start_offset, end_offset in [(expiry - 365, expiry), (expiry + gap, 999)]
    ]
    rows.append(term("short, and no renewal of itself", -20, -10))
    months = retention_by_month(to_frame(spark, rows, FACT), as_of=NEW_YEAR).collect()
    assert sum(month.expiring_terms for month in months) == 5 * len(expiries) + 1
    assert sum(month.renewed_terms for month in months) == 3 * len(expiries)


def test_premium_is_earned_pro_rata_by_month(spark):
    fact = to_frame(spark, [term("P", 20, 80, wprem=100)], FACT)
    months = (
        monthly_earnings(fact, range(2024, 2025))
        .filter("sub = 'GL-PO'")
        .orderBy("month_end")
    )
    assert [
        (m.written_in_month, m.earned_in_month, m.unearned) for m in months.take(4)
    ] == [
        (100, Decimal("16.667"), Decimal("83.333")),
        (0, Decimal("48.333"), 35),
        (0, 35, 0),
        (0, 0, 0),
    ]


def test_monthly_earnings_reconcile_with_fact_earned_premium(spark, awkward_book):
    book = Book(spark, awkward_book)
    months = monthly_earnings(book.fact(), reporting_years(book.eval_date))
    closing_df = months.filter(months.month_end == book.eval_date).select(
        "sub", "earned_to_date"
    )
    assert_same_rows(
        closing_df.collect(), book.fact().groupBy("sub").sum("prem").collect()
    )


def test_losses_are_capped_at_each_band_in_numeric_order(spark):
    losses = {"0": 0, "2": 6_000, "10": 3_000_000}
    rows = [
        term("P", 0, 1, claim_id="C", sol=sol, tl_inc_indem=n)
        for sol, n in losses.items()
    ]
    bands = size_distribution(to_frame(spark, rows, FACT))
    assert_same_rows(
        bands.select("sol", "cumulative_share", "limited_average").collect(),
        [("0", 1 / 3, 0.0), ("2", 2 / 3, 16_000 / 3), ("10", 1.0, 1_002_000.0)],
    )


def test_top_claims_ranks_by_total_loss_and_breaks_ties_by_id(spark):
    losses = [("b", 5), ("b", 5), ("a", 10), ("B", 10), ("c", 9), (None, 99)]
    rows = [{"claim_id": claim_id, "tl_inc_indem": loss} for claim_id, loss in losses]
    ranked_df = top_claims(to_frame(spark, rows, FACT), count=3).select(
        "claim_rank", "claim_id"
    )
    assert_same_rows(ranked_df.collect(), [(1, "B"), (2, "a"), (3, "b")])


def test_unknown_prior_policy_number_does_not_link_policies(spark):
    links = [
        (1, 99, 7),
        (2, 99, 7),
        (3, 4, 7),
        (4, 5, 7),
        (5, 3, 8),
        (6, 6, None),
        (None, 1, 9),
    ]
    rows = [
        {"policy_no": a, "prior_policy_no": b, "claim_no": claim}
        for a, b, claim in links
    ]
    accounts = policy_accounts(to_frame(spark, rows, EXPOSURE_FEED)).drop(
        "first_inception"
    )
    cycle_rows = [(policy_no, 3, 3, 2) for policy_no in (3, 4, 5)]
    assert_same_rows(
        accounts.collect(), [(1, 1, 1, 1), (2, 2, 1, 1), *cycle_rows, (6, 6, 1, 0)]
    )
