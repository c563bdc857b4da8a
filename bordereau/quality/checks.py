"""Column-level data quality checks and a runner that evaluates them in a single table scan."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from types import MappingProxyType
from typing import NamedTuple

from pyspark.sql import DataFrame

from bordereau.functions.sql import array_literal, literal, named, one_of
from bordereau.operators.rows import (
    constant_frame,
    add_columns,
    explode_matches,
    summarize,
    union_all,
)

PASS, WARN, ERROR = "pass", "warn", "error"
NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"
EXPRESSION = "expression"

STATUS = f"if(failures = 0, {literal(PASS)}, severity)"


@dataclass(frozen=True)
class Rule:
    """A SQL condition that the rows within ``scope`` must meet. A null result passes."""

    condition: str
    scope: str = "true"

    @property
    def broken(self) -> str:
        """A SQL predicate that matches rows violating the rule."""
        return f"({self.scope}) AND NOT ({self.condition})"


@dataclass(frozen=True)
class Check:
    """A check on one column of a layer. ``selects`` is the SQL predicate for the rows to inspect.

    For aggregate checks, ``selects`` is a SQL expression that derives the failure count from sums.
    """

    layer: str
    column: str
    kind: str
    selects: str
    severity: str = ERROR

    def __post_init__(self) -> None:
        if self.severity not in (WARN, ERROR):
            raise ValueError(
                f"severity must be {WARN!r} or {ERROR!r}, not {self.severity!r}"
            )

    @property
    def name(self) -> str:
        """The identifier used to reference this check in settings."""
        return f"{self.layer}.{self.column}.{self.kind}"


_NO_SUMS = MappingProxyType({})


class CheckBatch(NamedTuple):
    """A DataFrame, the checks to run on it, and named expressions to sum in the same scan."""

    frame: DataFrame
    checks: Sequence[Check]
    sums: Mapping[str, str] = _NO_SUMS


def not_null(
    layer: str, column: str, severity: str = ERROR, scope: str = "true"
) -> Check:
    """Build a check that counts one failure per row where the column is null."""
    return Check(
        layer, column, NOT_NULL, Rule(f"{column} IS NOT NULL", scope).broken, severity
    )


def unique(
    layer: str, column: str, severity: str = ERROR, scope: str = "true"
) -> Check:
    """Build a check that counts one failure per duplicated non-null value."""
    return Check(layer, column, UNIQUE, f"({scope}) AND {column} IS NOT NULL", severity)


def accepted_values(
    layer: str,
    column: str,
    values: Iterable[object],
    severity: str = ERROR,
    scope: str = "true",
) -> Check:
    """Build a check that counts one failure per distinct non-null value not in ``values``."""
    rule = Rule(one_of(column, values), scope)
    return Check(layer, column, ACCEPTED_VALUES, rule.broken, severity)


def expression(
    layer: str, column: str, condition: str, severity: str = ERROR, scope: str = "true"
) -> Check:
    """Build a check that counts one failure per row where the SQL condition is false."""
    return Check(layer, column, EXPRESSION, Rule(condition, scope).broken, severity)


def find_rule_violations(df: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Return one row per input row and violated rule, with a ``rule_name`` column added."""
    return explode_matches(
        df, {name: rule.broken for name, rule in rules.items()}, "rule_name"
    )


def violations(
    df: DataFrame, checks: Sequence[Check], keep: Sequence[str]
) -> DataFrame:
    """Return check metadata, ``keep`` columns and ``bad_value`` per input row and failed check."""
    if any(check.kind == UNIQUE for check in checks):
        raise ValueError(
            "uniqueness is not a property of one row; use repeat_violations"
        )
    failed_df = _select_checked_values(df, dict(enumerate(checks)), keep)
    return failed_df.selectExpr(
        *named(_check_metadata_exprs(checks)), *keep, "value AS bad_value"
    )


def repeat_violations(df: DataFrame, check: Check, keep: Sequence[str]) -> DataFrame:
    """Return all rows that fail a uniqueness check, in the same format as :func:`violations`."""
    duplicates_df = count_failing_values(df, [check]).select("value")
    failed_df = _select_checked_values(df, {0: check}, keep).join(
        duplicates_df, "value", "semi"
    )
    return failed_df.selectExpr(
        *named(_check_metadata_exprs([check])), *keep, "value AS bad_value"
    )


def count_failing_values(
    df: DataFrame, checks: Sequence[Check], by: Sequence[str] = ()
) -> DataFrame:
    """Return each failing ``column_name`` and ``value`` with its row count ``n``, per group."""
    values_df = _select_checked_values(df, dict(enumerate(checks)), by)
    counts_df = summarize(values_df, [*by, "check_no", "value"], n="count(*)")
    failed_df = add_columns(counts_df, **_check_metadata_exprs(checks)).filter(
        f"kind != {literal(UNIQUE)} OR n > 1"
    )
    return failed_df.selectExpr(*by, "column_name", "value", "n")


def run_checks(
    *batches: CheckBatch | tuple[DataFrame, Sequence[Check]],
    on_sums: Sequence[Check] = (),
    known_sums: Mapping[str, object] = _NO_SUMS,
) -> DataFrame:
    """Return one row per check with its ``failures`` and ``status``, scanning each table once.

    Failures are pre-aggregated before the shuffle. The batch sums are added as columns to every
    row. The aggregate checks in ``on_sums`` are evaluated against these and any ``known_sums``.
    """
    batches = [CheckBatch(*batch) for batch in batches]
    checks = [*on_sums, *(check for batch in batches for check in batch.checks)]
    metadata_exprs = _check_metadata_exprs(checks)
    sums_check_no = len(checks)

    value_dfs, offset = [], len(on_sums)
    for df, batch_checks, batch_sums in batches:
        sums_check = (
            {sums_check_no: Check("", "NULL", EXPRESSION, "true")} if batch_sums else {}
        )
        value_dfs.append(
            _select_checked_values(
                df,
                dict(enumerate(batch_checks, offset)) | sums_check,
                named(batch_sums),
            )
        )
        offset += len(batch_checks)
    sum_exprs = {name: f"sum({name})" for batch in batches for name in batch.sums}

    failures_df = _aggregate_failures(union_all(value_dfs), checks, [], sum_exprs)
    zero_counts_df = constant_frame(
        failures_df.sparkSession,
        {"check_no": "int", "failures": "bigint"},
        [(check_no, 0) for check_no in range(len(checks))],
    )
    combined_df = union_all([failures_df, zero_counts_df])
    totals_df = summarize(
        combined_df, ["check_no"], failures="sum(failures)", **sum_exprs
    )
    total_exprs = {
        name: f"max(if(check_no = {sums_check_no}, {name}, NULL)) OVER ()"
        for name in sum_exprs
    }
    total_exprs |= {name: literal(total) for name, total in known_sums.items()}
    totals_df = totals_df.selectExpr("check_no", "failures", *named(total_exprs))

    failures_expr = "failures"
    for check_no, check in enumerate(on_sums):
        failures_expr = (
            f"if(check_no = {check_no}, coalesce({check.selects}, 0), {failures_expr})"
        )
    results_df = totals_df.filter(f"check_no < {sums_check_no}").selectExpr(
        *named(metadata_exprs | {"failures": failures_expr}), *sum_exprs
    )
    return results_df.selectExpr(
        *metadata_exprs, "failures", f"{STATUS} AS status", *sum_exprs
    )


def count_failures_by_group(
    df: DataFrame, checks: Sequence[Check], by: Sequence[str]
) -> DataFrame:
    """Count ``failures`` per group and ``check_no``. Checks with no failures may be omitted."""
    failures_df = _aggregate_failures(
        _select_checked_values(df, dict(enumerate(checks)), by), checks, by, _NO_SUMS
    )
    return summarize(failures_df, [*by, "check_no"], failures="sum(failures)")


def _aggregate_failures(
    values_df: DataFrame,
    checks: Sequence[Check],
    by: Sequence[str],
    sum_exprs: Mapping[str, str],
) -> DataFrame:
    """Aggregate ``failures`` and sums by group and check, and by value for value-level checks."""
    kind_expr = _check_metadata_exprs(checks)["kind"]
    value_expr = (
        f"if({one_of(kind_expr, (UNIQUE, ACCEPTED_VALUES))}, value, NULL) AS value"
    )
    return add_columns(
        summarize(values_df, [*by, "check_no", value_expr], n="count(*)", **sum_exprs),
        failures=f"""CASE {kind_expr} WHEN {literal(UNIQUE)} THEN if(n > 1, 1, 0)
                                 WHEN {literal(ACCEPTED_VALUES)} THEN 1 ELSE n END""",
    )


def _select_checked_values(
    df: DataFrame, checks: Mapping[int, Check], keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``check_no`` and the checked ``value`` as a string for each row a check selects."""
    predicates = {str(i): check.selects for i, check in checks.items()}
    branches = " ".join(
        f"WHEN '{i}' THEN CAST({check.column} AS STRING)" for i, check in checks.items()
    )
    return explode_matches(df, predicates, "_check").selectExpr(
        *keep, "CAST(_check AS INT) AS check_no", f"CASE _check {branches} END AS value"
    )


def _check_metadata_exprs(checks: Sequence[Check]) -> dict[str, str]:
    """Build SQL expressions that look up check metadata by ``check_no``."""
    metadata = {
        "layer": [check.layer for check in checks],
        "column_name": [check.column for check in checks],
        "kind": [check.kind for check in checks],
        "severity": [check.severity for check in checks],
    }
    return {
        name: f"get({array_literal(values)}, check_no)"
        for name, values in metadata.items()
    }
