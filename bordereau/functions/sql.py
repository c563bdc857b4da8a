"""Helpers for escaping SQL literals and building common SQL expressions."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal

# Escape opening braces to prevent Spark's variable substitution on "${...}" in values.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "{": "\\{"})


def literal(value: object) -> str:
    """Convert a Python value to a SQL literal."""
    match value:
        case None:
            return "NULL"
        case str():
            return f"'{value.translate(_ESCAPES)}'"
        case bool() | int():
            return str(value)
        case Decimal():
            return format(value, "f")
        case float():
            return f"{float(value)!r}D"
        case datetime():
            return f"TIMESTAMP_NTZ '{value.isoformat()}'"
        case date():
            return f"DATE '{date.isoformat(value)}'"
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def array_literal(values: Iterable[object]) -> str:
    """Convert Python values to a SQL array literal."""
    return f"array({', '.join(map(literal, values))})"


def one_of(expression: str, values: Iterable[object]) -> str:
    """Build an ``IN`` predicate, which evaluates to null if the expression is null."""
    in_list = ", ".join(map(literal, values))
    if not in_list:
        raise ValueError(f"no values to compare {expression} with")
    return f"{expression} IN ({in_list})"


def named(expressions: Mapping[str, str]) -> list[str]:
    """Alias each expression with its key for use in ``selectExpr``."""
    return [f"{expression} AS `{name}`" for name, expression in expressions.items()]


def concat_true_flags(conditions: Mapping[str, str]) -> str:
    """Concatenate the names of true conditions in order with ';', or return null if none hold."""
    flag_exprs = (
        f"if({condition}, {literal(name)}, NULL)"
        for name, condition in conditions.items()
    )
    return f"nullif(concat_ws(';', {', '.join(flag_exprs)}), '')"


def fingerprint(columns: Iterable[str]) -> dict[str, str]:
    """Build two named 64-bit hash expressions to shuffle in place of the full column values.

    Spark's hash skips nulls, so each column's null indicator is hashed too. Even with a trillion
    distinct rows, the probability of any 128-bit collision is about one in 10^15.
    """
    hash_inputs = ", ".join(f"`{name}`, isnull(`{name}`)" for name in columns)
    return {
        f"fingerprint_{seed}": f"xxhash64({seed}, {hash_inputs})" for seed in (1, 2)
    }


def total(amount: str) -> str:
    """Sum an amount, returning 0 for empty or all-null input."""
    return f"coalesce(sum({amount}), 0)"


def ratio(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning null when the denominator is 0."""
    return f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"


def rate(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning null unless the denominator is positive."""
    return f"if({denominator} > 0, {ratio(numerator, denominator)}, NULL)"
