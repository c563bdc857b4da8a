"""Standard data quality suite for all layers: 64 column checks and 4 portfolio checks."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame

from bordereau.functions.sql import one_of
from bordereau.operators.rows import add_columns, split_codegen_method
from bordereau.plans.enrichment import EARNED_PREMIUM
from bordereau.plans.fact import Layers
from bordereau.plans.flags import OVER_EARNED
from bordereau.plans.lookups import STANDARD_LOOKUPS, Lookups
from bordereau.plans.staging import IS_CLAIM, IS_GL
from bordereau.plans.vocabulary import FEED_STATUSES, POLICY_TYPES, QUARTERS
from bordereau.quality.checks import (
    WARN,
    CheckBatch,
    Check,
    Rule,
    accepted_values,
    find_rule_violations,
    expression,
    not_null,
    run_checks,
    unique,
)
from bordereau.quality.portfolio import (
    FACT_SUMS,
    PORTFOLIO,
    SOURCE_SUMS,
    portfolio_checks,
)
from bordereau.quality.settings import STANDARD_SETTINGS, Settings

_NOT_OVER_EARNED = f"NOT ({OVER_EARNED})"

# Error-level checks on carrier-supplied values, keyed by quarantine reason code.
STAGED_ROW_CHECKS = {
    "NO_POLICY": not_null("staged", "policy_id"),
    "NO_ASL": not_null("staged", "asl_normalized"),
    "BAD_EFF_DATE": not_null("staged", "policy_eff_date"),
    "BAD_EXP_DATE": not_null("staged", "policy_exp_date"),
    "NO_PREMIUM": not_null("staged", "wprem"),
    "BAD_TYPE": accepted_values("staged", "top", POLICY_TYPES),
    "BAD_STATUS": accepted_values(
        "staged", "clm_status_raw", FEED_STATUSES, scope=IS_CLAIM
    ),
}

# Cross-column rules for staged rows. Earned premium (``prem``) must be added first.
CONSISTENCY_RULES = {
    "wprem_not_negative": Rule("wprem >= 0"),
    "prem_le_wprem": Rule(_NOT_OVER_EARNED, scope=IS_GL),
    "term_in_order": Rule("policy_eff_date <= policy_exp_date"),
    "report_in_order": Rule("acc_date <= rpt_date", scope=IS_CLAIM),
}


def lookup_checks(lookups: Lookups) -> list[Check]:
    """Build the lookup table checks. Loss band names are validated only where they are used."""
    checks = []
    for lookup in lookups:
        layer, (key, value, *_) = lookup.name, lookup.schema
        checks += [not_null(layer, key), not_null(layer, value), unique(layer, key)]
        if lookup is not lookups.loss_bands:
            checks.append(accepted_values(layer, lookup.result_column, lookup.accepted))
    return checks


def staged_checks(carriers: Collection[str]) -> list[Check]:
    """Build the staging checks for the given carriers."""
    return [
        not_null("staged", "carrier_code"),
        not_null("staged", "submission_id"),
        not_null("staged", "eval_date"),
        accepted_values("staged", "carrier_code", carriers),
        *STAGED_ROW_CHECKS.values(),
        expression("staged", "wprem", "wprem >= 0", WARN),
    ]


def intermediate_checks(lines: Sequence[str], lookups: Lookups) -> list[Check]:
    """Build the checks for the layers between staging and the fact table."""
    return [
        not_null("gl", "policy_id"),
        not_null("gl", "wprem"),
        accepted_values("gl", "asl_normalized", lines),
        not_null("policies", "policy_id"),
        not_null("policies", "year"),
        not_null("policies", "qtr"),
        accepted_values("policies", "sub", lookups.subline.accepted),
        accepted_values("policies", "cov", lookups.coverage.accepted),
        accepted_values("policies", "policy_size_band", lookups.policy_bands.accepted),
        accepted_values("policies", "qtr", QUARTERS),
        accepted_values("policies", "acc_qtr", QUARTERS),
        accepted_values("policies", "rep_qtr", QUARTERS),
        expression("policies", "prem", _NOT_OVER_EARNED, WARN),
        accepted_values("claims", "claim_status", lookups.claim_status.accepted),
        accepted_values("claims", "i_occs", [1]),
        accepted_values("claims", "p_occs", [1]),
        accepted_values("sol", "sol", lookups.loss_bands.accepted),
    ]


def fact_checks(lookups: Lookups) -> list[Check]:
    """Build the column checks for the fact table."""
    return [
        not_null("fact", "carrier_code"),
        not_null("fact", "submission_id"),
        not_null("fact", "eval_date"),
        not_null("fact", "policy_id"),
        not_null("fact", "policy_eff_date"),
        not_null("fact", "policy_exp_date"),
        not_null("fact", "st", WARN),
        not_null("fact", "sub"),
        not_null("fact", "cov"),
        not_null("fact", "wprem"),
        accepted_values("fact", "policy_size_band", lookups.policy_bands.accepted),
        accepted_values("fact", "sub", lookups.subline.accepted),
        accepted_values("fact", "cov", lookups.coverage.accepted),
        accepted_values("fact", "sol", lookups.loss_bands.accepted),
        accepted_values("fact", "claim_status", lookups.claim_status.accepted),
        expression("fact", "prem", _NOT_OVER_EARNED),
    ]


FACT_CHECKS = fact_checks(STANDARD_LOOKUPS)


class Suite:
    """The 68 checks for one build, configured from its lookups and the run settings."""

    def __init__(self, layers: Layers, settings: Settings = STANDARD_SETTINGS):
        self.layers = layers = settings.for_layers(layers)
        self.checks = settings.for_checks(
            [
                *lookup_checks(layers.lookups),
                *staged_checks(layers.carriers),
                *intermediate_checks(layers.lines, layers.lookups),
                *fact_checks(layers.lookups),
                *portfolio_checks(settings.limits),
            ]
        )

    def checks_of(self, *layer_names: str) -> list[Check]:
        """Return the checks for the given layers."""
        return [check for check in self.checks if check.layer in layer_names]

    def lookup_batches(self) -> list[CheckBatch]:
        """Return a check batch for each lookup table as used by the build."""
        spark = self.layers.spark
        lookups = self.layers.lookups
        return [
            CheckBatch(lookup.to_frame(spark), self.checks_of(lookup.name))
            for lookup in lookups
        ]

    def intermediate_batches(self) -> list[CheckBatch]:
        """Batch the intermediate checks so that layers with the same rows share one scan."""
        return [
            CheckBatch(getattr(self.layers, group[-1]), self.checks_of(*group))
            for group in self.layers.with_same_rows()
            if "staged" not in group
        ]

    def report(self, fact: DataFrame) -> DataFrame:
        """Return all check results, scanning the feed twice and the fact table once."""
        line_filter = one_of("asl_normalized", self.layers.lines)
        source_sums = {
            name: f"if({line_filter}, {amount}, NULL)"
            for name, amount in SOURCE_SUMS.items()
        }
        report = run_checks(
            *self.lookup_batches(),
            CheckBatch(self.layers.staged, self.checks_of("staged"), source_sums),
            *self.intermediate_batches(),
            CheckBatch(fact, self.checks_of("fact"), FACT_SUMS),
            on_sums=self.checks_of(PORTFOLIO),
        )
        return report.drop(*SOURCE_SUMS, *FACT_SUMS)


def find_inconsistencies(
    staged: DataFrame, rules: Mapping[str, Rule] = CONSISTENCY_RULES
) -> DataFrame:
    """Return each staged row once per rule it violates, with ``prem`` and ``rule_name`` added."""
    return find_rule_violations(
        add_columns(split_codegen_method(staged), prem=EARNED_PREMIUM), rules
    )


def run_suite(
    layers: Layers,
    stored_fact: DataFrame | None = None,
    settings: Settings = STANDARD_SETTINGS,
) -> DataFrame:
    """Run every standard check and return the results without stopping on failures.

    Fact checks run against ``stored_fact`` if provided, otherwise against the computed fact layer.
    """
    suite = Suite(layers, settings)
    return suite.report(suite.layers.fact if stored_fact is None else stored_fact)
