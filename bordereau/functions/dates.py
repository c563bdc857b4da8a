"""SQL expressions for multi-format date parsing and date arithmetic."""

from collections.abc import Sequence
from dataclasses import dataclass

from bordereau.functions.sql import literal


@dataclass(frozen=True)
class DateFormat:
    """A supported input date format.

    ``pattern`` is a regular expression that must match the entire string. ``as_iso`` is a SQL
    template that converts the matching ``{text}`` to year-month-day format.
    """

    pattern: str
    as_iso: str


_YEAR = r"(?!0000)\d{4}"

YEAR_MONTH_DAY = DateFormat(rf"{_YEAR}-\d\d?-\d\d?", "{text}")
YEAR_MONTH_DAY_ANY_TIME = DateFormat(
    rf"{_YEAR}-\d\d?-\d\d?(?s:[ T].*)?",
    "substring_index(substring_index({text}, ' ', 1), 'T', 1)",
)
MONTH_DAY_YEAR_SLASHED = DateFormat(
    rf"\d\d?/\d\d?/{_YEAR}",
    "concat(substring({text}, -4), '-', replace(substring_index({text}, '/', 2), '/', '-'))",
)
MONTH_DAY_YEAR_DASHED = DateFormat(
    rf"\d\d?-\d\d?-{_YEAR}",
    "concat(substring({text}, -4), '-', substring_index({text}, '-', 2))",
)
YEAR_MONTH_DAY_COMPACT = DateFormat(
    rf"{_YEAR}\d{{4}}",
    "concat_ws('-', substring({text}, 1, 4), substring({text}, 5, 2), substring({text}, 7, 2))",
)
DAY_MONTH_NAME_YEAR = DateFormat(
    rf"\d\d?-[A-Za-z]{{3}}-{_YEAR}",
    "concat(substring({text}, -4), '-', find_in_set(lower(substring({text}, -8, 3)),"
    " 'jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec'), '-', substring_index({text}, '-', 1))",
)

POLICY_DATE_FORMATS = (
    MONTH_DAY_YEAR_SLASHED,
    MONTH_DAY_YEAR_DASHED,
    YEAR_MONTH_DAY,
    YEAR_MONTH_DAY_COMPACT,
)
CLAIM_DATE_FORMATS = (
    YEAR_MONTH_DAY_ANY_TIME,
    MONTH_DAY_YEAR_SLASHED,
    DAY_MONTH_NAME_YEAR,
)


def parse_date(text: str, formats: Sequence[DateFormat]) -> str:
    """Trim and parse a date string using the first matching format, or return null if invalid.

    The format is detected by regex so the string is cast only once. Trying ``try_to_date`` with
    each format would throw and catch an exception per mismatch, which is several times slower.
    """
    trimmed = f"trim({text})"
    when_clauses = []
    for date_format in formats:
        anchored_pattern = literal(rf"^{date_format.pattern}\z")
        iso_text = date_format.as_iso.format(text=trimmed)
        when_clauses.append(f"WHEN {trimmed} RLIKE {anchored_pattern} THEN {iso_text}")
    return f"try_cast(CASE {' '.join(when_clauses)} END AS DATE)"


def period_start(date_expr: str, grain: str) -> str:
    """Truncate a date to ``grain``, which is a SQL expression such as ``'month'``."""
    return f"if({grain} = 'day', {date_expr}, trunc({date_expr}, {grain}))"


def month_number(date_expr: str, first_year: int) -> str:
    """Return the month index of a date, where January of ``first_year`` is 1."""
    return f"((year({date_expr}) - {first_year}) * 12 + month({date_expr}))"


def month_start(month_index: str, first_year: int) -> str:
    """Return the first day of the month for an index from :func:`month_number`."""
    return f"add_months(make_date({first_year}, 1, 1), {month_index} - 1)"
