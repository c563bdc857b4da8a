"""Tests for scalar SQL expressions. The malformed dates and codes are synthetic."""

import random
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest

from bordereau.functions import codes
from bordereau.functions.dates import (
    CLAIM_DATE_FORMATS,
    POLICY_DATE_FORMATS,
    parse_date,
)
from bordereau.functions.money import earned_premium, round_to_units
from bordereau.functions.sql import fingerprint, literal, concat_true_flags, one_of
from tests.books import to_frame

SAMPLE_DATE = date(2024, 4, 8)

# Maps each input string to its expected (policy date, claim date).
DATE_PARSING_CASES = {
    "04/08/2024": (SAMPLE_DATE, SAMPLE_DATE),
    " 4/8/2024  ": (SAMPLE_DATE, SAMPLE_DATE),
    "2024-4-08": (SAMPLE_DATE, SAMPLE_DATE),
    "04-08-2024": (SAMPLE_DATE, None),
    "20240408": (SAMPLE_DATE, None),
    "2024-04-08 23:59:59": (None, SAMPLE_DATE),
    "2024-04-08Tnoon\nor so": (None, SAMPLE_DATE),
    "8-aPR-2024": (None, SAMPLE_DATE),
    "0001-01-01": (date.min, date.min),
    "12/31/9999": (date.max, date.max),
    "02/29/2024": (date(2024, 2, 29), date(2024, 2, 29)),
}
INVALID_DATES = [
    *(
        None,
        "",
        "NULL",
        "02/29/2025",
        "13/01/2024",
        "04/08/24",
        "2024048",
        "0000-04-08",
    ),
    *(
        "\t2024-04-08",
        "2024-04-08\n",
        "4/8-2024",
        "2024-04",
        "8-April-2024",
        "８-Apr-2024",
    ),
]


def evaluate_expression(spark, expression, values, data_type="string"):
    df = to_frame(spark, [(value,) for value in values], {"x": data_type})
    return [value for (value,) in df.selectExpr(expression).collect()]


@pytest.mark.parametrize(
    ("position", "forms"), [(0, POLICY_DATE_FORMATS), (1, CLAIM_DATE_FORMATS)]
)
def test_parse_date_accepts_only_supported_formats(spark, position, forms):
    expected = {text: dates[position] for text, dates in DATE_PARSING_CASES.items()}
    expected |= dict.fromkeys(INVALID_DATES)
    parsed = evaluate_expression(spark, parse_date("x", forms), expected)
    assert dict(zip(expected, parsed, strict=True)) == expected


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            codes.without_null_token,
            {"NULL": None, "null": "null", " NULL": " NULL", "": ""},
        ),
        (
            codes.state_code,
            {" ny ": "NY", "ny\t": "NY\t", " None": None, "": None, "é": "É"},
        ),
        (codes.five_character_code, {"501": "00501", "21341234": "21341", None: None}),
        (codes.leading_digits, {" 501-1234": "501", "x1": None, "": None}),
        (
            codes.line_code,
            {"17.1": "171", "17.10": "1710", " 18.1": " 181", None: None},
        ),
    ],
)
def test_codes_are_normalized(spark, function, cases):
    assert evaluate_expression(spark, function("x"), cases) == list(cases.values())


def test_rounds_half_away_from_zero(spark):
    amounts = ["2.5", "-2.5", "0.49", "-0.4"]
    assert evaluate_expression(
        spark, round_to_units("x"), amounts, "decimal(38,2)"
    ) == [3, -3, 0, 0]


def test_earned_premium_matches_decimal_reference(spark):
    rng, start = random.Random(0), date(2000, 1, 1)
    cases = [
        (12000, 183, 365),
        (11303, 58, 160),
        (-11303, 58, 160),
        (5, 0, 0),
        (5, 1, -9),
    ]
    cases += [(2**63 - 1, 2_899_999, 2_900_000), (-(2**63), 1, 3)]
    for _ in range(3000):
        term = rng.choice([16, 160, 365, 2000, 2_900_000])
        written = rng.randint(-1, 3) * rng.randrange(10 ** rng.randint(1, 18))
        cases.append((written, rng.randint(-2, term + 2), term))

    def compute_expected(written, elapsed, term):
        with localcontext(prec=60):
            premium = Decimal(written * min(max(elapsed, 0), max(term, 1))) / max(
                term, 1
            )
            return premium.quantize(Decimal("0.001"), ROUND_HALF_UP)

    rows = [
        (w, start, start + timedelta(term), start + timedelta(days))
        for w, days, term in cases
    ]
    assert earned(spark, rows) == [compute_expected(*case) for case in cases]


def test_earned_premium_is_null_if_any_input_is_null(spark):
    inputs = (1000, date(2024, 1, 1), date(2025, 1, 1), date(2026, 1, 1))
    rows = [(*inputs[:i], None, *inputs[i + 1 :]) for i in range(4)]
    assert earned(spark, rows) == [None] * 4


def earned(spark, rows):
    schema = {"written": "bigint", "starts": "date", "ends": "date", "today": "date"}
    df = to_frame(spark, rows, schema).selectExpr(earned_premium(*schema))
    assert df.dtypes[0][1] == "decimal(38,3)"
    return [value for (value,) in df.collect()]


def test_sql_literals_round_trip(spark):
    strings = ["it's", "\\u0041\\", "${java.home}", "100\\%", "😀"]
    values = [*strings, 7, Decimal("1E+3"), 1e-7, SAMPLE_DATE, None]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_rejects_unsupported_literals_and_empty_lists():
    with pytest.raises(TypeError):
        literal(object())
    with pytest.raises(ValueError, match="no values"):
        one_of("x", [])


def test_concat_true_flags_preserves_order_and_treats_null_as_false(spark):
    flags = concat_true_flags({"ODD": "x % 2 = 1", "BIG": "x > 5"})
    assert evaluate_expression(spark, flags, [7, 6, 2, None], "bigint") == [
        "ODD;BIG",
        "BIG",
        None,
        None,
    ]


def test_fingerprint_distinguishes_null_positions_and_column_boundaries(spark):
    rows = [
        ("ab", None),
        (None, "ab"),
        ("a", "b"),
        ("ab", ""),
        ("", "ab"),
        (None, None),
    ]
    df = to_frame(spark, rows * 2, {"left": "string", "right": "string"})
    assert df.selectExpr(*fingerprint(df.columns).values()).distinct().count() == len(
        rows
    )
