"""Tests for the built-in queries against hand-calculated results on a small book of business."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from bordereau.catalog import discover_queries
from tests.books import claim, policy, write_book
from tests.comparing import assert_same_rows

A, B = "CARRIER_A", "CARRIER_B"
END_22, END_23, END_24 = (date(year, 12, 31) for year in (2022, 2023, 2024))

MAIN_FEED_ROWS = [
    *[claim(pd_indem=100, case_rsv=200, total_alae=50)] * 2,
    claim(claim_nbr="C2", class_cd=7, wrt_prem=200, pd_indem=900, rpt_dt="03/11/2024"),
    claim(claim_nbr="C3", class_cd=7, wrt_prem=0, rpt_dt="2024-02-29"),
    # A 365-day policy term, with 184 days in 2023.
    policy(
        insrd_st=" ",
        asl="18.2",
        wrt_prem=7300,
        eff_dt="2023-06-30",
        exp_dt="2024-06-29",
    ),
    policy(asl="5.2", wrt_prem=9, eff_dt="2024-13-01"),
]
EXPOSURE_ROW = {
    "policy_no": 11,
    "location_no": 2,
    "claim_no": 5,
    "claimant_no": 9,
    "risk_state": " ny",
    "postal_code": " 501-1234",
    "stmt_line": "181",
    "class_code": "42x",
    "inception_date": date(2024, 1, 1),
    "expiry_date": date(2025, 1, 1),
    "premium_amt": "499.50",
    "exposure_basis": "AREA",
    "earned_units": 40,
    "written_units": 50,
    "reported_at": datetime(2024, 5, 5, 23, 59),
    "paid_loss": 100,
    "alae_incurred": 15,
    "ulae_incurred": 5,
}
DELIVERY_REGISTER = [
    (1, "X", END_22, datetime(2023, 1, 9)),
    (2, "X", END_23, datetime(2024, 1, 9)),
    (3, "X", END_23, datetime(2024, 2, 9)),
    (4, "X", END_24, datetime(2025, 1, 9)),
    (5, "X", END_22, datetime(2023, 1, 1)),
]
# (delivery ID, claim ID, status, paid, reserve, field overrides). Delivery 3 supersedes delivery 2.
CLAIM_RECORDS = [
    (1, "K", "OPEN", 10, 90, {}),
    (1, "L", "OPEN", 0, 5, {}),
    (2, "K", "OPEN", 999, 0, {}),
    (3, "K", "CLSD", 120, 0, {"pol_type": "UMB"}),
    (4, "K", "CLSD", 120, 0, {"wrt_prem": -1000}),
    (4, "L", "OPEN", 3, 4, {}),
]

# Query name -> (filter predicate, select expressions, expected rows).
WORKED_EXAMPLES = {
    "loss_triangle": (
        "true",
        "acc_year, dev_months, paid, incurred, claim_count, open_count, paid_in_year",
        [(2022, 12, 10, 105, 2, 2, 10), (2022, 24, 120, 120, 1, 0, 110)]
        + [(2022, 36, 123, 127, 2, 1, 3)],
    ),
    "claim_movement": (
        "true",
        "eval_date, claim_id, prior_eval_date, movement, paid_change, incurred_change",
        [
            (END_22, "K", None, "NEW", 10, 100),
            (END_22, "L", None, "NEW", 0, 5),
            (END_23, "K", END_22, "CHANGED", 110, 20),
            (END_23, "L", END_22, "DROPPED", 0, -5),
            (END_24, "L", END_23, "NEW", 3, 7),
        ],
    ),
    "claim_status_history": (
        "true",
        "claim_id, version, claim_status, valid_from, valid_to, observations",
        [("K", 1, "O", END_22, END_23, 1), ("K", 2, "C", END_23, None, 2)]
        + [("L", 1, "O", END_22, None, 2)],
    ),
    "gate_deliveries": (
        "true",
        "delivery_id, row_count, staged_errors, fact_errors, outcome, publishable",
        [
            (1, 2, 0, 0, "passed", True),
            (2, 1, 0, 0, "passed", True),
            (3, 1, 1, 0, "staging_error", False),
            (4, 2, 0, 1, "fact_error", False),
            (5, 0, 0, 0, "empty", False),
        ],
    ),
    "stage_carrier_a": (
        "true",
        "policy_id, claimant_id, state, zip_cd, class_cd, asl_normalized, rpt_date, wprem, expo",
        [("11", "9", "NY", "00501", "00042", "181", date(2024, 5, 5), 500, 40)]
        + [(None, None, None, None, None, "1710", None, None, None)],
    ),
    "accident_year_results": (
        "earned_premium != 0 OR claim_rows > 0",
        "st, calendar_year, earned_premium, claim_rows, incurred, incurred_alae, loss_ratio",
        [("CA", 2024, Decimal("2193.990"), 4, 1500, 100, 1500 / 2193.99)]
        + [("CA", 2025, Decimal("6.010"), 0, 0, 0, 0.0)]
        + [(None, 2023, 3680, 0, 0, 0, 0.0), (None, 2024, 3620, 0, 0, 0, 0.0)],
    ),
    "loss_ratio_by_segment": (
        "true",
        "st, class, loss_ratio, loss_alae_ratio, state_loss_ratio, verdict",
        [
            ("CA", "10010", 0.3, 0.35, 15 / 22, "OK"),
            ("CA", "00007", 4.5, 4.5, 15 / 22, "HIGH"),
        ]
        + [(None, "10010", 0.0, 0.0, 0.0, "LOW")],
    ),
    "loss_cost_by_exposure": (
        "true",
        "*",
        [("00042", "AREA", 40, 50, 100, 15, 0, 5, 3.0)],
    ),
    "report_lag": ("true", "*", [("GL-PO", "OCC", 2024, 4, 1, 0, 24.0, 31, 31, 31)]),
    "metrics_cube": (
        "level IN (23, 31)",
        "level, st, transaction_count, written_premium, exposure",
        [(31, None, 6, 10_000, 40), (23, "CA", 4, 2200, None)]
        + [(23, "NY", 1, 500, 40), (23, None, 1, 7300, None)],
    ),
    "metrics_by_dimension": (
        "dimension IN ('sub', 'sol')",
        "value, transaction_count, total_incurred_indemnity, paid_occurrences",
        [
            ("GL-PO", 4, 1500, 3),
            ("GL-PC", 2, 100, 1),
            ("1", 4, 1600, 4),
            (None, 2, 0, None),
        ],
    ),
    "metrics_by_time": (
        "time_dimension = 'status_date' AND grain IN ('week', 'quarter')",
        "period_start, transaction_count",
        [
            (date(2024, 2, 26), 1),
            (date(2024, 3, 11), 1),
            (date(2024, 4, 1), 2),
            (None, 1),
        ]
        + [(date(2024, 1, 1), 2), (date(2024, 4, 1), 2), (None, 1)],
    ),
    "metrics_by_entity": (
        "entity = 'location' OR entity_id IN ('C1', '9')",
        "carrier_code, entity, entity_id, transaction_count, total_paid_indemnity",
        [(A, "location", "2", 1, 100), (B, "location", None, 5, 1100)]
        + [(A, "claimant", "9", 1, 100), (B, "claim", "C1", 2, 200)],
    ),
    "metrics_running_totals": (
        "st IS NULL AND month_start IN (DATE'2023-07-01', DATE'2024-05-01', DATE'2024-06-01')",
        "month(month_start), written_premium, year_to_date, trailing_year, prior_year, growth",
        [
            (7, 0, 7300, 7300, 0, None),
            (5, 0, 0, 7300, 0, None),
            (6, 0, 0, 0, 7300, -1.0),
        ],
    ),
    "band_by_table": (
        "true",
        "applies_to, matched, band, row_count, total_amount",
        [("premium", True, "low", 3, 2200), ("premium", True, "high", 3, 9300)]
        + [("premium", False, None, 1, 0), ("loss", True, "big", 1, 900)]
        + [("loss", False, None, 2, 600)],
    ),
    "lookup_code_maps": (
        "true",
        "claim_id, mcg, state_zone",
        [("C1", None, "WEST")] * 2
        + [
            (claim_id, group, "WEST")
            for claim_id in ("C2", "C3")
            for group in ("G1", "G2")
        ]
        + [(None, None, None)],
    ),
    "reconcile_after_lookup": (
        "true",
        "*",
        [("class_group", 5, 7, 9500, 9700, 200 / 9500, "error")]
        + [
            (name, 5, 5, 9500, 9500, 0.0, "pass")
            for name in ("loss_kind", "state_zone")
        ],
    ),
    "profile_feed": (
        "column_name IN ('insrd_st', 'claim_nbr', 'pd_indem')",
        "*",
        [("insrd_st", 6, 0, 0, 1, 2, 2), ("claim_nbr", 6, 0, 2, 0, 4, 4)]
        + [("pd_indem", 6, 3, 0, 0, 2, None)],
    ),
    "profile_date_forms": (
        "column_name IN ('eff_dt', 'rpt_dt')",
        "shape, row_count, parsed_count, first_date",
        [
            ("9999-99-99", 6, 5, date(2023, 6, 30)),
            ("9999-99-99", 3, 3, date(2024, 2, 29)),
        ]
        + [("99/99/9999", 1, 1, date(2024, 3, 11)), (None, 2, 0, None)],
    ),
    "line_filter_audit": (
        "true",
        "*",
        [(B, "171", True, 4, 4, 2200, 4 / 6), (B, "182", True, 1, 0, 7300, 1 / 6)]
        + [(B, "52", False, 1, 0, 9, 1 / 6)]
        + [(A, "181", True, 1, 1, 500, 0.5), (A, "1710", False, 1, 0, 0, 0.5)],
    ),
    "qc_flag_summary": (
        f"carrier_code = '{B}'",
        "year, flag, row_count, row_share, written_premium, total_incurred_indemnity",
        [(2024, "STATUS_DATE_PROXY", 4, 1.0, 2200, 1500)]
        + [
            (2024, "LOSS_ON_ZERO_PREM", 1, 0.25, 0, 0),
            (2023, "MISSING_STATE", 1, 1.0, 7300, None),
        ],
    ),
    "find_repeated_rows": ("true", "*", [("P1", "C1", 2, 1000, 300)]),
    "layer_control_totals": (
        "layer IN ('staged', 'flags')",
        "*",
        [
            ("staged", "staged_transactions", 8, 5, 10_009),
            ("flags", "gl_flagged", 6, 5, 10_000),
        ],
    ),
}


@pytest.fixture(scope="module")
def worked_book(tmp_path_factory):
    records = [
        claim(
            record_id=i, delivery_id=delivery_id, claim_nbr=claim_id, clm_status=status
        )
        | {"pd_indem": paid, "case_rsv": reserve, "acc_dt": "2022-05-01", **overrides}
        for i, (delivery_id, claim_id, status, paid, reserve, overrides) in enumerate(
            CLAIM_RECORDS
        )
    ]
    return write_book(
        tmp_path_factory.mktemp("worked"),
        carrier_b_feed=MAIN_FEED_ROWS,
        carrier_a_feed=[EXPOSURE_ROW, {"stmt_line": "17.10"}],
        deliveries=DELIVERY_REGISTER,
        delivery_rows=[*records, records[0]],
        code_maps=[("class_group", "00007", group) for group in ("G1", "G2")]
        + [("state_zone", "CA", "WEST"), ("state_zone", None, "NOWHERE")],
        band_sets=[
            ("s", "premium", "low", 1, 1000),
            ("s", "premium", "high", 1000, None),
        ]
        + [("s", "loss", "big", 301, None)],
    )


@pytest.mark.parametrize("name", WORKED_EXAMPLES)
def test_query_matches_hand_calculated_result(spark, worked_book, name):
    predicate, select_exprs, expected = WORKED_EXAMPLES[name]
    result_df = discover_queries()[name](spark, worked_book)
    assert_same_rows(
        result_df.filter(predicate).selectExpr(*select_exprs.split(", ")).collect(),
        expected,
    )
