"""Tests for the feed-to-fact pipeline against hand-calculated results."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import ArithmeticException

from bordereau.book import Book
from bordereau.plans.fact import VIEW_NAMES, Layers
from bordereau.plans.layouts import STANDARD_LAYOUT, FeedLayout
from bordereau.plans.lookups import STANDARD_LOOKUPS, Lookups, read_lookups
from bordereau.plans.staging import Feed
from bordereau.plans.submission import Submission
from bordereau.sources.schemas import FACT
from tests.books import claim, policy, to_frame
from tests.comparing import assert_same_rows

CASES = {
    "expired policy": (
        policy(),
        {"prem": 1000, "sub": "GL-PO", "cov": "OCC", "terr": "941"}
        | {"i_occs": None, "qc_flag": None},
    ),
    "half-earned, with untidy codes": (
        policy(
            eff_dt="07/01/2025",
            exp_dt="07-01-2026",
            wrt_prem=12000,
            insrd_zip=501,
            class_cd=42,
        ),
        {
            "prem": Decimal("6016.438"),
            "zip_cd": "00501",
            "terr": "005",
            "class": "00042",
        },
    ),
    "bottom of a size band": (
        policy(wrt_prem=5001, asl="18.2"),
        {"policy_size_band": "SMALL", "sub": "GL-PC", "cov": "CM"},
    ),
    "future policy needs no class yet": (
        policy(eff_dt="2026-02-01", exp_dt="2027-02-01", wrt_prem=5000, class_cd=None),
        {"prem": 0, "policy_size_band": "MICRO", "qc_flag": None},
    ),
    "no state or class": (
        policy(insrd_st="nan", class_cd=None),
        {"st": None, "qc_flag": "MISSING_STATE;MISSING_CLASS"},
    ),
    "no start": (
        policy(eff_dt="n/a"),
        {"prem": None, "year": None, "qc_flag": "MISSING_YEAR"},
    ),
    "no end": (policy(exp_dt="02/30/2025"), {"prem": None, "qc_flag": None}),
    "empty term starting today": (
        policy(eff_dt="2025-12-31", exp_dt="2025-12-31"),
        {"prem": 0},
    ),
    "inverted term": (policy(exp_dt="2023-12-01"), {"prem": 1000}),
    "return premium": (
        policy(wrt_prem=-1000),
        {"prem": -1000, "policy_size_band": None, "qc_flag": "EARNED_GT_WRITTEN"},
    ),
    "premium above every band": (policy(wrt_prem=10**9), {"policy_size_band": None}),
    "open claim": (
        claim(pd_indem="2500.5", case_rsv=2500, pd_alae="10.5", total_alae="20.4"),
        {
            "tl_paid_indem": 2501,
            "tl_inc_indem": 5001,
            "sol": "2",
            "p_alae": 11,
            "i_alae": 20,
        }
        | {"claim_status": "O", "status_date": date(2024, 4, 1), "tl_inc_ulae": None},
    ),
    "over-recovered claim": (
        claim(pd_indem=100, recovery_amt="102.5"),
        {
            "tl_inc_indem": -3,
            "sol": None,
            "qc_flag": "NEGATIVE_INCURRED;STATUS_DATE_PROXY",
        },
    ),
    "expense-only claim": (
        claim(total_alae=50, clm_status=" clsd "),
        {"sol": "0", "claim_status": "C", "i_occs": 1, "p_occs": None},
    ),
    "payment that rounds to nothing": (
        claim(pd_indem="0.4", total_alae="0.4"),
        {"tl_paid_indem": 0, "p_occs": 1, "sol": None},
    ),
    "early loss on no premium, rounded once": (
        claim(acc_dt="2023-12-31", wrt_prem=0, pd_indem="2499.5", case_rsv="2500.5"),
        {"tl_inc_indem": 5000, "sol": "1"}
        | {"qc_flag": "LOSS_BEFORE_INCEPTION;STATUS_DATE_PROXY;LOSS_ON_ZERO_PREM"},
    ),
    "early report on claims-made cover": (
        claim(asl="17.2", acc_dt="2023-11-01", rpt_dt="2023-12-01", case_rsv=3_000_001),
        {"sol": "11", "qc_flag": "CLAIM_BEFORE_INCEPTION;STATUS_DATE_PROXY"},
    ),
    "claim fields without a claim": (
        policy(acc_dt="2023-06-01", clm_status="OPEN", pd_indem=9),
        {
            "claim_status": "O",
            "acc_qtr": 2,
            "sol": None,
            "qc_flag": "LOSS_BEFORE_INCEPTION",
        },
    ),
}


def build_layers(spark, rows, lookups=STANDARD_LOOKUPS):
    return Layers([Feed(to_frame(spark, rows))], lookups)


@pytest.fixture(scope="module")
def facts(spark):
    fact = build_layers(
        spark, [row | {"pol_nbr": name} for name, (row, _) in CASES.items()]
    ).fact
    assert fact.dtypes == list(FACT.items())
    return {row.policy_id: row for row in fact.collect()}


@pytest.mark.parametrize("name", CASES)
def test_fact_row_matches_expected_values(facts, name):
    _, expected = CASES[name]
    assert {column: facts[name][column] for column in expected} == expected


def test_filters_out_only_non_gl_rows(spark):
    rows = [policy(), policy(), {"asl": "18.1"}, policy(asl="17.3"), policy(asl=None)]
    layers = build_layers(spark, rows)
    assert (layers.staged.count(), layers.gl.count(), layers.fact.count()) == (5, 3, 3)


@pytest.mark.parametrize(
    "row", [policy(wrt_prem=2**63), claim(pd_indem=2**62, case_rsv=2**62)]
)
def test_amount_overflowing_bigint_raises(spark, row):
    with pytest.raises(ArithmeticException):
        build_layers(spark, [row]).fact.collect()


def test_views_preserve_upstream_columns_and_exclude_pii(spark):
    build_layers(spark, [claim()]).expose_all()
    upstream_columns = set()
    for view in VIEW_NAMES.values():
        row = spark.sql(f"SELECT * FROM {view}").first().asDict()
        assert upstream_columns <= row.keys()
        assert not {policy()[name] for name in STANDARD_LAYOUT.personal} & set(
            row.values()
        )
        upstream_columns = set(row)


def test_new_carrier_requires_only_a_layout(spark):
    schema = {"number": "bigint", "line": "string", "price": "bigint"}
    mapping = {"policy_id": "number", "asl_normalized": "line", "wprem": "price * 2"}
    raw_df = to_frame(spark, [(7, "182", 4000), (8, "050", 1)], schema)
    feed = Feed(
        raw_df, Submission("NEW", date(2024, 6, 30)), FeedLayout(schema, mapping)
    )
    (row,) = (
        Layers([feed])
        .fact.select("submission_id", "policy_id", "policy_size_band")
        .collect()
    )
    assert tuple(row) == ("NEW_20240630", "7", "SMALL")


@pytest.mark.parametrize(
    "mapping", [{"policy_id": "upper(INSRD_NAME)"}, {"colour": "pol_type"}]
)
def test_layout_rejects_mapping_with_pii_or_unknown_columns(mapping):
    with pytest.raises(ValueError, match="staged"):
        replace(STANDARD_LAYOUT, mapping=mapping)


def test_submission_requires_carrier_and_valid_date():
    with pytest.raises(ValueError, match="carrier"):
        Submission("")
    with pytest.raises(TypeError, match="date"):
        Submission(eval_date="2025-02-30")


def test_expression_and_join_lookups_are_equivalent(spark, awkward_book):
    feeds = [Book(spark, awkward_book).carrier_b()]
    tables = Lookups(
        *(
            replace(lookup, contents=lookup.to_frame(spark))
            for lookup in STANDARD_LOOKUPS
        )
    )
    assert_same_rows(Layers(feeds, tables).fact.collect(), Layers(feeds).fact.collect())


def test_lookups_can_be_overridden_from_csv_files(spark, tmp_path):
    (tmp_path / "claim_status_codes.csv").write_text(
        "raw_status,status_code\nOPEN,007\n"
    )
    band_lines = "".join(f"B{i},{i * 100},{i * 100 + 99}\n" for i in range(100))
    (tmp_path / "policy_size_bands.csv").write_text(
        f"band,band_min,band_max\n{band_lines}"
    )
    row = build_layers(
        spark, [claim()], read_lookups(spark, str(tmp_path))
    ).fact.first()
    assert (row.claim_status, row.policy_size_band, row.sub) == ("007", "B10", "GL-PO")
    with pytest.raises(FileNotFoundError):
        read_lookups(spark, f"{tmp_path}/misspelt")


def test_overlapping_bands_fan_out_matching_rows(spark):
    bands = replace(
        STANDARD_LOOKUPS.policy_bands, contents=[("A", 0, 1000), ("B", 1000, None)]
    )
    lookups = replace(STANDARD_LOOKUPS, policy_bands=bands)
    fact = build_layers(spark, [policy(), policy(wrt_prem=1001)], lookups).fact
    banded_rows = fact.select("wprem", "policy_size_band").collect()
    assert_same_rows(banded_rows, [(1000, "A"), (1000, "B"), (1001, "B")])
