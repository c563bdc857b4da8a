"""Builders for small test books. All names, addresses and malformed values are synthetic."""

import random
import re
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from bordereau.book import TABLE_SCHEMAS
from bordereau.sources.schemas import STANDARD_FEED

CSV_HEADER = ",".join(STANDARD_FEED)

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def policy(**overrides):
    """Build a valid premium-only row for the standard feed."""
    return {
        "pol_nbr": "P1",
        "insrd_name": "Example Tools Ltd",
        "insrd_addr_1": "1 Nowhere Lane",
        "insrd_city": "Sampleton",
        "insrd_st": "CA",
        "insrd_zip": 94105,
        "eff_dt": "2024-01-01",
        "exp_dt": "2025-01-01",
        "asl": "17.1",
        "class_cd": 10010,
        "wrt_prem": 1000,
        "pol_type": "MONO",
        "claim_nbr": "NULL",
    } | overrides


def claim(**overrides):
    """Build a valid claim row for the standard feed."""
    dates = {"acc_dt": "2024-03-01", "rpt_dt": "2024-04-01"}
    return (
        policy(claim_nbr="C1", clm_status="OPEN", loss_type="BI", **dates) | overrides
    )


def csv_line(row):
    """Format a feed row as a CSV line without quoting or escaping."""
    return ",".join(str(row.get(name, "")) for name in STANDARD_FEED)


def to_arrow(rows, schema):
    """Convert dicts or tuples to an Arrow table with the schema. Missing dict keys become nulls."""
    rows = [
        row if isinstance(row, dict) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    columns = {}
    for name, dtype in schema.items():
        values = [row.get(name) for row in rows]
        if dtype in _ARROW_TYPES:
            columns[name] = pa.array(values, _ARROW_TYPES[dtype])
        else:
            decimals = [
                None if value is None else Decimal(str(value)) for value in values
            ]
            columns[name] = pa.array(
                decimals, pa.decimal128(*map(int, re.findall(r"\d+", dtype)))
            )
    return pa.table(columns)


def to_frame(spark, rows, schema=STANDARD_FEED):
    """Create a DataFrame from rows with the given schema."""
    return spark.createDataFrame(to_arrow(rows, schema))


def write_rows(path, rows, schema=STANDARD_FEED):
    """Write rows as one Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow(rows, schema), path)
    return str(path)


def write_book(book_dir, **tables):
    """Write a book with the given rows per table, leaving unspecified tables empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_rows(book_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(book_dir)


def write_edge_case_book(book_dir, seed=1):
    """Write a book with frequent nulls, duplicates, boundary values and malformed data."""
    rng = random.Random(seed)
    feed = [_random_feed_row(rng) for _ in range(900)]
    deliveries = _random_deliveries(rng)
    return write_book(
        book_dir,
        carrier_b_feed=[*feed, *rng.choices(feed, k=120), {}, {}],
        carrier_a_feed=[_random_exposure_row(rng) for _ in range(400)],
        carrier_c_lines=_random_csv_lines(rng),
        deliveries=deliveries,
        delivery_rows=_random_delivery_records(rng, [row[0] for row in deliveries]),
        code_maps=[
            (name, rng.choice(codes), rng.choice(["X", "Y", None]))
            for name, codes in [
                ("class_group", ["10010", "00042", "42", None]),
                ("loss_kind", ["BI", "bi", "", None]),
                ("", ["A"]),
            ]
            for _ in range(5)
        ],
        band_sets=[
            (
                name,
                applies_to,
                rng.choice(["A", "B", "C", None]),
                *rng.choices(_BAND_BOUNDARIES, k=2),
            )
            for name in ("one", "two", "three", "four", "a/b")
            for applies_to in rng.choices(["premium", "loss", "other"], k=7)
        ],
        own_lookups=_OWN_LOOKUPS,
        own_accepted=[
            ("home_office", "size_of_loss_bands", band) for band in ("0", "S", "L", "L")
        ],
    )


_OWN_LOOKUPS = [
    ("home_office", "asl_to_coverage", "171", "CM", None, None),
    ("home_office", "asl_to_coverage", "172", "OCC", None, None),
    ("home_office", "size_of_loss_bands", "S", None, 1, 10_000),
    ("home_office", "size_of_loss_bands", "L", None, 10_000, None),
    ("branch", "asl_to_subline", "171", "GL-PO", None, None),
    ("branch", "asl_to_subline", "171", "GL-PO", None, None),
    ("branch", "asl_to_subline", None, "gl-pc", None, None),
    ("branch", "claim_status_codes", "OPEN", None, 1, 2),
    ("branch", "claim_status_codes", "OPEN", "X", None, None),
    ("branch", "policy_size_bands", None, "MICRO", -5, 5000),
    ("branch", "policy_size_bands", "HUGE", None, 5000, None),
    ("branch", "policy_size_bands", "HUGE", None, None, 7),
    ("it's unused", "other", "1", "2", 3, 4),
]


_BAND_BOUNDARIES = [
    None,
    -(2**63),
    -1000,
    0,
    1,
    999,
    1000,
    1001,
    5000,
    5001,
    5003,
    10**9,
    2**63 - 1,
]
_STATES = [
    "CA",
    "CA",
    "TX",
    " ny ",
    "ny\t",
    " CA",
    "é",
    "",
    " ",
    "nan",
    "None",
    "NULL",
    None,
]
_STATUSES = ["OPEN", "CLSD", "CLSD", "REOP", " clsd ", "null", "NULL", "", "PEND", None]
_CAUSES = ["BI", "BI", "PD", " bi", "", "NULL", 'said "no", twice', "Daño 😀", None]
_TYPES = ["MONO", "PKG", " pkg ", "MONO", "PKG", "MONO", "PKG", "UMB", "NULL", "", None]
_INVALID_DATES = [
    *(
        None,
        "",
        "NULL",
        "n/a",
        "02/30/2025",
        "2024-13-01",
        "04/28/24",
        "2024023",
        "00000000",
    ),
    *(
        "0000-01-01",
        "12/31/9999",
        "0001-01-01",
        "1582-10-10",
        "2024-01-01\n",
        "\t2024-01-01",
    ),
    *(
        "+2024-01-01",
        "٢٠٢٤-01-01",
        "2024-01",
        "1-Foo-2024",
        "31-sEp-2024",
        "4/8-2024",
        "2024-1-1T",
    ),
]
_SMALL_AMOUNTS = [None, None, 0, "0.4", "0.5", "-0.5", "102.5", "2499.5"]
_AMOUNTS = [*_SMALL_AMOUNTS, 5000, "10000.4", 3000001, 10**12]


def _random_date(rng):
    return date(rng.randint(2014, 2026), rng.choice([1, 2, 7, 12]), 1) + timedelta(
        days=rng.choice([0, 0, 1, 28, 30])
    )


def _format_date_randomly(rng, day):
    if rng.random() < 0.12:
        return rng.choice(_INVALID_DATES)
    formats = ["%Y-%m-%d", "%m/%d/%Y"] * 4 + [
        "%m-%d-%Y",
        " %Y%m%d ",
        "%d-%b-%Y",
        "%Y-%m-%dT08:00",
    ]
    return rng.choice(
        [*map(day.strftime, formats), f"{day.month}/{day.day}/{day.year}"]
    )


def _random_feed_row(rng):
    start_date = _random_date(rng)
    accident_date = start_date + timedelta(days=rng.randint(-30, 300))
    amount_cols = ("pd_indem", "case_rsv", "pd_alae", "total_alae")
    return policy(
        pol_nbr=rng.choice(
            ["MASTER"] * 2 + [f"P{rng.randrange(60)}", "p1 ", "", "NULL", None]
        ),
        insrd_name=rng.choice(
            ["Example Tools Ltd", 'The "Sample", Inc.', "ü" * 3000, None]
        ),
        insrd_st=rng.choice(_STATES),
        insrd_zip=rng.choice(
            [94105, 501, 0, 21341234, -12, rng.randrange(10**4, 11_000), None]
        ),
        eff_dt=_format_date_randomly(rng, start_date),
        exp_dt=_format_date_randomly(
            rng, start_date + timedelta(days=rng.choice([365, 365, 160, 31, 1, 0, -9]))
        ),
        asl=rng.choice(
            ["17.1", "17.2", "18.1", "18.2"] * 3 + ["17.0", "171", "-17.1", None]
        ),
        class_cd=rng.choice([10010, 42, 123456, 10**30, None]),
        wrt_prem=rng.choice(
            [0, -1000, -1, 5000, 5001, 11303, 10**9, rng.randrange(10**6), None]
        ),
        pol_type=rng.choice(_TYPES),
        claim_nbr=rng.choice(
            [f"C{rng.randrange(40)}"] * 5 + ["", " NULL", "😀", "NULL", None]
        ),
        acc_dt=_format_date_randomly(rng, accident_date),
        rpt_dt=_format_date_randomly(
            rng, accident_date + timedelta(days=rng.randint(-5, 60))
        ),
        clm_status=rng.choice(_STATUSES),
        loss_type=rng.choice(_CAUSES),
        recovery_amt=rng.choice(_SMALL_AMOUNTS),
        **{name: rng.choice(_AMOUNTS) for name in amount_cols},
    )


def _random_exposure_row(rng):
    start_date = _random_date(rng)
    amount_cols = "paid_loss loss_reserve recovered alae_paid alae_incurred ulae_paid ulae_incurred"
    row = {
        "policy_no": rng.randrange(-5, 500),
        "prior_policy_no": rng.randrange(-5, 500),
        "location_no": rng.randrange(9),
        "claim_no": rng.choice([rng.randrange(30), None]),
        "claimant_no": rng.randrange(9),
        "named_insured": "Example Tools Ltd",
        "risk_state": rng.choice(_STATES),
        "postal_code": rng.choice(
            ["94105", " 501-1234", "021341234", "\t941", "", "n/a"]
        ),
        "stmt_line": rng.choice(
            ["17.1", "172", "1.8.1", "18.2", "17.10", " 18.1", "GL"]
        ),
        "class_code": rng.choice(["10010", "42x", "1234567", "", "misc"]),
        "inception_date": start_date,
        "expiry_date": rng.choice(
            [start_date + timedelta(days=365), start_date, date(9999, 12, 31)]
        ),
        "policy_form": rng.choice(_TYPES),
        "premium_amt": rng.choice(["5000.49", "5000.50", "-0.50", "0.49", 120_000]),
        "exposure_basis": rng.choice(["AREA", "UNITS", "NULL"]),
        "earned_units": rng.choice([0, -3, 250, None]),
        "written_units": rng.choice([0, 300, None]),
        "loss_date": _random_date(rng),
        "reported_at": datetime(2024, 12, 31, 23, 59, 59),
        "file_status": rng.choice(_STATUSES),
        "loss_cause": rng.choice(_CAUSES),
        **{name: rng.choice(_AMOUNTS) for name in amount_cols.split()},
    }
    return {name: value for name, value in row.items() if rng.random() > 0.08}


def _random_deliveries(rng):
    eval_dates = [date(year, 12, 31) for year in (2020, 2022, 2023, 2024)] + [
        date(2024, 6, 30)
    ]
    return [
        (
            delivery_id,
            rng.choice(["007", "a/b=c%20", ""]),
            rng.choice(eval_dates),
            datetime(2028, 2, rng.choice([28, 29]), 23, 30),
        )
        for delivery_id in rng.sample(range(100), 30)
    ]


def _random_delivery_records(rng, delivery_ids):
    """Generate records for all but the first four deliveries, plus one unregistered delivery."""
    row_pool = [_random_feed_row(rng) for _ in range(90)]
    delivery_rows = [
        (delivery_id, row)
        for delivery_id in [*delivery_ids[4:], 999]
        for row in rng.choice(
            [rng.choices(row_pool, k=60)] * 4 + [[claim()], [policy(wrt_prem=-5)]]
        )
    ]
    # The 02:00 hour does not exist in time zones that start daylight saving time on this date.
    base_time = datetime(2024, 3, 10)
    records = [
        row
        | {
            "record_id": i,
            "delivery_id": delivery_id,
            "sent_at": base_time + timedelta(minutes=i),
        }
        for i, (delivery_id, row) in enumerate(delivery_rows)
    ]
    return records + rng.choices(records, k=100)


def _random_csv_lines(rng):
    def format_field(value):
        text = (
            rng.choice(["", "NULL"]) if value is None else str(value).replace("\n", "")
        )
        needs_quotes = '"' in text or "," in text or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    def generate_line():
        numbers = [
            "17.65",
            "17.10",
            "18.14",
            "-0.5",
            "007",
            "9" * 38,
            " 12",
            "1e3",
            ".5",
            "1,250",
        ]
        overrides = {rng.choice(["asl", "pd_alae", "ern_prem"]): rng.choice(numbers)}
        row = _random_feed_row(rng) | rng.choice([{}, overrides])
        line = csv_line({name: format_field(row.get(name)) for name in STANDARD_FEED})
        malformed = [
            "",
            CSV_HEADER,
            f"{line},",
            line[:40],
            f'"{line}',
            f'x"y{line}',
            f'""x{line}',
        ]
        return rng.choice(malformed) if rng.random() < 0.2 else line

    headers = {
        "a.csv": CSV_HEADER,
        "b c.csv": CSV_HEADER,
        "upper.csv": CSV_HEADER.upper(),
    }
    records = [
        (name, line_no, generate_line())
        for name in [*headers, "headless.csv"]
        for line_no in range(2, 90)
    ]
    return [(name, 1, header) for name, header in headers.items()] + records
