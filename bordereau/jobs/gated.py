"""Builds with data quality checks that either fail fast or report on every check."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from bordereau.functions.sql import one_of
from bordereau.jobs.audit import store_violations
from bordereau.plans.fact import VIEW_NAMES, Layers
from bordereau.plans.stacked import BUILD_NO, StackedClaims, StackedLayers
from bordereau.plans.staging import IS_CLAIM
from bordereau.quality.checks import (
    ERROR,
    PASS,
    WARN,
    CheckBatch,
    Check,
    count_failures_by_group,
    run_checks,
)
from bordereau.quality.portfolio import FACT_SUMS, PORTFOLIO, SOURCE_SUMS
from bordereau.quality.settings import STANDARD_SETTINGS, Settings
from bordereau.quality.suite import Suite
from bordereau.sources.fact_table import replace_fact
from bordereau.sources.workspace import materialize, working_tables

SKIPPED = "skipped"
GATES = ("lookups", *VIEW_NAMES, "fact")
SUMMARY_SCHEMA = {
    "layer": "string",
    "checks": "int",
    "warnings": "int",
    "errors": "int",
    "status": "string",
}

_PRE_LOOKUP_LAYERS = ("staged", "gl")
# These gates count distinct invalid values in columns set only on rows with a claim or a status.
_CLAIM_LAYERS = ("claims", "sol")


class CheckOutcome(NamedTuple):
    """One row of a check report. ``failures`` is None if the check was skipped."""

    layer: str
    column_name: str
    kind: str
    severity: str
    failures: int | None = None
    status: str = SKIPPED


@dataclass(frozen=True)
class LayerOutcome:
    """The check outcomes for one quality gate, and the number of rows written, if any.

    ``sums`` holds the layer's control totals, for reconciliation at a later gate.
    """

    layer: str
    report: Sequence[CheckOutcome]
    skipped: bool = False
    stored_rows: int | None = None
    sums: Mapping[str, int | None] = field(default_factory=dict)

    @property
    def failed(self) -> list[CheckOutcome]:
        """The checks that produced a warning or an error."""
        return [outcome for outcome in self.report if outcome.failures]

    @property
    def status(self) -> str:
        """The most severe check status, or ``SKIPPED`` if the gate did not run."""
        statuses = {outcome.status for outcome in self.report}
        worst = ERROR if ERROR in statuses else WARN if WARN in statuses else PASS
        return SKIPPED if self.skipped else worst

    def summary(self) -> tuple:
        """Return a row matching ``SUMMARY_SCHEMA``."""
        statuses = Counter(outcome.status for outcome in self.report)
        counts = (None, None) if self.skipped else (statuses[WARN], statuses[ERROR])
        return self.layer, len(self.report), *counts, self.status


def has_error(outcomes: Sequence[LayerOutcome]) -> bool:
    """Return whether any layer failed an error-level check."""
    return any(outcome.status == ERROR for outcome in outcomes)


def build_with_gates(
    layers: Layers,
    target: str,
    settings: Settings = STANDARD_SETTINGS,
    audit: str | None = None,
    checked: Sequence[LayerOutcome] = (),
) -> list[LayerOutcome]:
    """Build and check the layers in order, and return the outcome of each.

    Warnings do not stop the build. An error skips the remaining layers, so the fact table is
    overwritten only if no upstream layer has errors. It is checked after the write. Nothing is
    cached: each gate reads only the feed columns that its checks need.

    If ``audit`` is given, that table is overwritten with the violations in the checked layers.
    Gates with an outcome in ``checked``, from :func:`check_builds`, are not run again.
    """
    build = _GatedBuild(Suite(layers, settings), target, checked)
    outcomes = []
    for gate in GATES:
        outcomes.append(build.skip(gate) if has_error(outcomes) else build.check(gate))
    if audit:
        failed_layers = {
            check.layer for outcome in outcomes for check in outcome.failed
        }
        store_violations(build.suite, build.fact, audit, failed_layers)
    return outcomes


def check_builds(
    builds: Mapping[str, Layers], settings: Settings = STANDARD_SETTINGS
) -> dict[str, list[LayerOutcome]]:
    """Run the gates upstream of the fact table for named builds that differ only in their lookups.

    The feeds are scanned three times regardless of the number of builds. Each build stops at its
    first error. To finish one, pass its outcomes and the same settings to :func:`build_with_gates`.
    """
    sources = [(list(layers.feeds), list(layers.lines)) for layers in builds.values()]
    if any(source != sources[0] for source in sources):
        raise ValueError(
            "builds that are checked together need the same feeds and lines"
        )
    group = _BuildGroup(
        {name: Suite(layers, settings) for name, layers in builds.items()}
    )
    outcomes = {name: [] for name in builds}
    with working_tables():
        for gate in GATES[:-1]:
            if gate == _CLAIM_LAYERS[0]:
                group = group.with_claim_rows()
            for name, outcome in group.check(gate).items():
                outcomes[name].append(outcome)
                if outcome.status == ERROR:
                    group = group.without(name)
    return outcomes


def build_and_check(
    layers: Layers,
    target: str,
    settings: Settings = STANDARD_SETTINGS,
    audit: str | None = None,
) -> DataFrame:
    """Overwrite the fact table regardless of check failures, and return every check's outcome.

    If ``audit`` is given, that table is overwritten with the violations of all checks.
    """
    suite = Suite(layers, settings)
    fact_df = replace_fact(suite.layers.fact, target)
    if audit:
        store_violations(suite, fact_df, audit)
    return suite.report(fact_df)


class _GatedBuild:
    """The steps of one gated build and the state shared between them."""

    def __init__(self, suite: Suite, target: str, checked: Sequence[LayerOutcome]):
        self.suite, self._target = suite, target
        self.fact: DataFrame | None = None
        self._checked = {outcome.layer: outcome for outcome in checked}

    def skip(self, gate: str) -> LayerOutcome:
        """Return an outcome that marks the gate and all its checks as skipped."""
        checks = self._checks(gate)
        report = [
            CheckOutcome(check.layer, check.column, check.kind, check.severity)
            for check in checks
        ]
        return LayerOutcome(gate, report, skipped=True)

    def check(self, gate: str) -> LayerOutcome:
        """Build the gate's layer and run its checks, unless they have already run."""
        if gate == "fact":
            return self._publish_and_check()
        if gate in VIEW_NAMES:
            self.suite.layers.expose(gate)
        if gate not in self._checked:
            self._checked[gate] = _check_layer(self.suite, gate)
        return self._checked[gate]

    def _publish_and_check(self) -> LayerOutcome:
        self.fact = replace_fact(self.suite.layers.fact, self._target)
        rows = run_checks(
            CheckBatch(
                self.fact, self.suite.checks_of("fact"), FACT_SUMS | {"fact_rows": "1"}
            ),
            on_sums=self.suite.checks_of(PORTFOLIO),
            known_sums=self._checked["gl"].sums,
        ).collect()
        return LayerOutcome(
            "fact", _report_to_outcomes(rows), stored_rows=rows[0].fact_rows or 0
        )

    def _checks(self, gate: str) -> list[Check]:
        if gate == "lookups":
            return self.suite.checks_of(
                *(lookup.name for lookup in self.suite.layers.lookups)
            )
        return self.suite.checks_of(*([gate, PORTFOLIO] if gate == "fact" else [gate]))


@dataclass(frozen=True)
class _BuildGroup:
    """Named builds that share the same feeds and are checked together at each gate."""

    suites: Mapping[str, Suite]
    claim_rows: DataFrame | None = None

    def without(self, build_name: str) -> "_BuildGroup":
        """Return a copy of the group without the named build."""
        remaining = {
            name: suite for name, suite in self.suites.items() if name != build_name
        }
        return replace(self, suites=remaining)

    def with_claim_rows(self) -> "_BuildGroup":
        """Return the group, materializing rows with a claim or status if it has multiple builds."""
        if len(self.suites) < 2:
            return self
        gl_df = next(iter(self.suites.values())).layers.gl
        claims_df = gl_df.filter(f"{IS_CLAIM} OR clm_status_raw IS NOT NULL")
        return replace(self, claim_rows=materialize(claims_df, "claim-rows"))

    def check(self, gate: str) -> dict[str, LayerOutcome]:
        """Run a gate upstream of the fact table and return each build's outcome."""
        suites = list(self.suites.values())
        if len(suites) < 2 or gate == "lookups" or not suites[0].checks_of(gate):
            return {
                name: _check_layer(suite, gate) for name, suite in self.suites.items()
            }
        if gate in _PRE_LOOKUP_LAYERS:
            return dict.fromkeys(self.suites, self._before_lookups[gate])
        check_variants = zip(*(suite.checks_of(gate) for suite in suites), strict=True)
        checks = [_merge_build_checks(variants) for variants in check_variants]
        layers = self._claims if gate in _CLAIM_LAYERS else self._layers
        count_rows = count_failures_by_group(
            getattr(layers, gate), checks, [BUILD_NO]
        ).collect()
        failures = Counter(
            {(build_no, check_no): n for build_no, check_no, n in count_rows}
        )
        reports = {
            name: [
                _evaluate_check(check, failures[build_no, check_no])
                for check_no, check in enumerate(checks)
            ]
            for build_no, name in enumerate(self.suites)
        }
        return {name: LayerOutcome(gate, report) for name, report in reports.items()}

    @cached_property
    def _before_lookups(self) -> dict[str, LayerOutcome]:
        return _check_staged_rows(next(iter(self.suites.values())))

    @cached_property
    def _layers(self) -> StackedLayers:
        return StackedLayers.of([suite.layers for suite in self.suites.values()])

    @cached_property
    def _claims(self) -> StackedClaims:
        return StackedClaims(self._layers, self.claim_rows)


def _check_layer(suite: Suite, gate: str) -> LayerOutcome:
    """Run a gate upstream of the fact table for a single build."""
    if gate == "lookups":
        return LayerOutcome(
            gate, _report_to_outcomes(run_checks(*suite.lookup_batches()).collect())
        )
    layer_df = getattr(suite.layers, gate)
    checks = suite.checks_of(gate)
    sums = SOURCE_SUMS if gate == "gl" else {}
    rows = run_checks(CheckBatch(layer_df, checks, sums)).collect() if checks else []
    return LayerOutcome(
        gate, _report_to_outcomes(rows), sums={name: rows[0][name] for name in sums}
    )


def _check_staged_rows(suite: Suite) -> dict[str, LayerOutcome]:
    """Check all staged rows and the subset in the build's lines of business in a single scan."""
    line_filter = one_of("asl_normalized", suite.layers.lines)
    checks = suite.checks_of("staged") + [
        replace(check, selects=f"{line_filter} AND ({check.selects})")
        for check in suite.checks_of("gl")
    ]
    amounts = {
        name: f"if({line_filter}, {amount}, NULL)"
        for name, amount in SOURCE_SUMS.items()
    }
    rows = run_checks(CheckBatch(suite.layers.staged, checks, amounts)).collect()
    staged, gl = (
        _report_to_outcomes([row for row in rows if row.layer == gate])
        for gate in _PRE_LOOKUP_LAYERS
    )
    sums = {name: rows[0][name] for name in amounts}
    return {
        "staged": LayerOutcome("staged", staged),
        "gl": LayerOutcome("gl", gl, sums=sums),
    }


def _merge_build_checks(variants: Sequence[Check]) -> Check:
    """Merge a check's variants so each build's rows use its own rule, such as accepted values."""
    if len(set(variants)) == 1:
        return variants[0]
    cases = " ".join(
        f"WHEN {build_no} THEN {check.selects}"
        for build_no, check in enumerate(variants)
    )
    return replace(variants[0], selects=f"CASE {BUILD_NO} {cases} END")


def _evaluate_check(check: Check, failures: int) -> CheckOutcome:
    status = check.severity if failures else PASS
    return CheckOutcome(
        check.layer, check.column, check.kind, check.severity, failures, status
    )


def _report_to_outcomes(report: Sequence[Row]) -> list[CheckOutcome]:
    return [
        CheckOutcome(*(row[name] for name in CheckOutcome._fields)) for row in report
    ]
