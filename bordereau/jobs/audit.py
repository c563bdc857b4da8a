"""Write rows that fail a check to an audit table for follow-up, excluding personal data."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from bordereau.operators.rows import constant_frame, add_columns, union_all
from bordereau.quality.checks import UNIQUE, CheckBatch, repeat_violations, violations
from bordereau.quality.portfolio import PORTFOLIO, portfolio_violations
from bordereau.quality.suite import Suite
from bordereau.sources.schemas import VIOLATIONS
from bordereau.sources.tables import replace_table

_ID_COLUMNS = ("policy_id", "claim_id")
_CODE_COLUMNS = ("lookup_code",)
_CHECK_KEY = ("layer", "column_name", "kind")


def store_violations(
    suite: Suite,
    fact_df: DataFrame | None,
    target: str,
    layers: Collection[str] | None = None,
) -> DataFrame:
    """Overwrite the audit table with the violations in ``layers`` (default: all) and return them.

    The table is partitioned by check, so each check's violations can be read separately. The
    stored ``fact_df`` is required only for the fact and portfolio checks.
    """
    build = suite.layers
    selected_layers = (
        {check.layer for check in suite.checks} if layers is None else set(layers)
    )
    violation_dfs = [constant_frame(build.spark, VIOLATIONS)]
    for df, checks, _ in suite.lookup_batches():
        if checks[0].layer in selected_layers:
            lookup_df = add_columns(df, lookup_code=df.columns[0])
            row_checks = [check for check in checks if check.kind != UNIQUE]
            violation_dfs.append(violations(lookup_df, row_checks, _CODE_COLUMNS))
            uniqueness_checks = [check for check in checks if check.kind == UNIQUE]
            violation_dfs += [
                repeat_violations(lookup_df, check, _CODE_COLUMNS)
                for check in uniqueness_checks
            ]
    for df, checks, _ in (
        CheckBatch(build.staged, suite.checks_of("staged")),
        *suite.intermediate_batches(),
        CheckBatch(fact_df, suite.checks_of("fact")),
    ):
        if selected_checks := [
            check for check in checks if check.layer in selected_layers
        ]:
            violation_dfs.append(violations(df, selected_checks, _ID_COLUMNS))
    if PORTFOLIO in selected_layers:
        violation_dfs.append(
            portfolio_violations(build.gl, fact_df, suite.checks_of(PORTFOLIO))
        )
    # Violations are sparse, so rebalance to avoid writing a small file per task and check.
    return replace_table(
        union_all(violation_dfs).hint("rebalance", *_CHECK_KEY),
        target,
        partition_by=_CHECK_KEY,
    )
