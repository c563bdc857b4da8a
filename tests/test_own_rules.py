"""Tests for builds with custom lookups, accepted values and settings."""

import re
from dataclasses import replace
from decimal import Decimal

import pytest

from bordereau.jobs import gated
from bordereau.jobs.gated import (
    build_and_check,
    build_with_gates,
    check_builds,
    has_error,
)
from bordereau.jobs.queries import build_with_own_lookups
from bordereau.plans.fact import Layers
from bordereau.plans.lookups import STANDARD_LOOKUPS, lookups_for_set, read_lookups
from bordereau.plans.staging import Feed
from bordereau.quality.profiles import control_totals
from bordereau.quality.settings import Settings, SettingsError
from bordereau.quality.suite import Suite
from bordereau.sources.fact_table import read_fact
from bordereau.sources.schemas import OWN_ACCEPTED, OWN_LOOKUPS
from bordereau.sources.workspace import materialize
from tests.books import claim, policy, to_frame
from tests.comparing import assert_same_rows
from tests.plans import explain

TIERS = [("LOW", None, 0, 999), ("HIGH", None, 1000, None)]


def build_layers_with_bands(spark, bands, accepted):
    lookups = lookups_for_set(
        to_frame(
            spark, [("mine", "policy_size_bands", *band) for band in bands], OWN_LOOKUPS
        ),
        to_frame(
            spark,
            [("mine", "policy_size_bands", name) for name in accepted],
            OWN_ACCEPTED,
        ),
        "mine",
    )
    return Layers([Feed(to_frame(spark, [claim(pd_indem=500)]))], lookups)


def test_valid_lookup_set_publishes_custom_band_names(spark, tmp_path):
    results = build_with_gates(
        build_layers_with_bands(spark, TIERS, ["LOW", "HIGH"]), str(tmp_path)
    )
    assert {result.status for result in results} == {"pass"}
    assert results[-1].stored_rows == 1
    assert read_fact(spark, str(tmp_path)).first().policy_size_band == "HIGH"


def test_invalid_lookup_set_fails_lookup_gate_and_stores_violations(spark, tmp_path):
    layers = build_layers_with_bands(spark, [*TIERS, ("LOW", None, None, 5)], ["LOW"])
    results = build_with_gates(layers, f"{tmp_path}/fact", audit=f"{tmp_path}/audit")
    assert [result.status for result in results] == ["error"] + ["skipped"] * 7
    assert not (tmp_path / "fact").exists()
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/audit")[
            "kind", "lookup_code", "bad_value"
        ].collect(),
        [("not_null", "LOW", None), ("accepted_values", "HIGH", "HIGH")]
        + [("unique", "LOW", "LOW")] * 2,
    )


def test_overlapping_bands_fail_premium_reconciliation(spark, tmp_path):
    layers = build_layers_with_bands(
        spark, [("LOW", None, 0, 1000), TIERS[1]], ["LOW", "HIGH"]
    )
    report = build_and_check(layers, f"{tmp_path}/fact", audit=f"{tmp_path}/audit")
    assert [row.kind for row in report.collect() if row.failures] == [
        "reconcile_premium"
    ]
    audit_df = spark.read.parquet(f"{tmp_path}/audit").select(
        "column_name", "kind", "measure"
    )
    assert_same_rows(audit_df.collect(), [("*", "reconcile_premium", 1.0)])


def test_lookup_sets_share_feed_scans(spark, sample_book, monkeypatch):
    df_class, scans = type(spark.range(0)), []

    def track_scans(action):
        def wrapper(df, *args):
            scans.extend(re.findall("ReadSchema: .*wrt_prem", explain(df)))
            return action(df, *args)

        return wrapper

    monkeypatch.setattr(df_class, "collect", track_scans(df_class.collect))
    monkeypatch.setattr(gated, "materialize", track_scans(materialize))
    report = build_with_own_lookups(spark, sample_book)
    assert report.filter("layer = 'sol' AND status != 'skipped'").count() > 1
    assert len(scans) == 3


@pytest.mark.parametrize("copies", [0, 2])
def test_batched_checks_match_individual_builds(spark, tmp_path, copies):
    rows = [
        claim(pd_indem=500),
        policy(wrt_prem=-5),
        policy(pol_nbr=None),
        policy(asl="18.1"),
    ]
    feeds = [Feed(to_frame(spark, rows * copies))]
    standard = STANDARD_LOOKUPS
    overlapping_bands = [("MICRO", -9, 1000), ("SMALL", -5, None)]
    cases = {
        "draft": {"coverage": replace(standard.coverage, contents=[(None, "OCC")])},
        "renamed": {
            "subline": replace(standard.subline, contents=[("171", "A"), ("181", "B")])
        },
        "doubling": {
            "policy_bands": replace(standard.policy_bands, contents=overlapping_bands),
            "subline": replace(
                standard.subline, contents=[("171", "A")], accepted=["A"]
            ),
        },
        "strict": {"loss_bands": replace(standard.loss_bands, accepted=["0"])},
    }
    builds = {
        name: Layers(feeds, replace(standard, **lookups))
        for name, lookups in cases.items()
    }
    warn_checks = ["asl_to_subline.subline.accepted_values"]
    warn_checks += [
        f"{layer}.policy_id.not_null" for layer in ("staged", "gl", "policies")
    ]
    settings = Settings(severities=dict.fromkeys(warn_checks, "warn"))

    def run_build(name, subdir, precomputed=()):
        fact_path = f"{tmp_path}/{subdir}/{name}"
        results = build_with_gates(
            builds[name], fact_path, settings, checked=precomputed
        )
        return [
            (set(gate.report), gate.status, gate.stored_rows, gate.sums)
            for gate in results
        ]

    batched = check_builds(builds, settings)
    last_gates = "lookups policies flags sol" if copies else "lookups flags flags flags"
    assert [
        gate_results[-1].layer for gate_results in batched.values()
    ] == last_gates.split()
    for name, gate_results in batched.items():
        assert run_build(name, "together", gate_results) == run_build(name, "alone")


@pytest.mark.parametrize("lines", [None, ["52"], ["999"]])
def test_shared_scan_separates_violations_by_line_of_business(spark, lines):
    rows = [policy(pol_nbr=None, asl=line) for line in ("17.1", "5.2", "5.2", None)]
    rows += [policy(wrt_prem=None), policy(wrt_prem=None), claim()]
    layers = Layers([Feed(to_frame(spark, rows))])
    warn_settings = Settings(lines=lines, default_severity="warn")
    batched = check_builds({"A": layers, "B": layers}, warn_settings)["A"]
    individual = check_builds({"A": layers}, warn_settings)["A"]
    assert [(set(gate.report), gate.sums) for gate in batched] == [
        (set(gate.report), gate.sums) for gate in individual
    ]
    strict_results = check_builds({"A": layers, "B": layers}, Settings(lines=lines))[
        "A"
    ]
    assert [gate.layer for gate in strict_results] == ["lookups", "staged"]


def test_claim_gates_validate_all_statuses_and_loss_bands(spark, stored_tables):
    rows = [
        policy(),
        policy(clm_status="REOP"),
        claim(clm_status=None, pd_indem=7000),
        claim(),
    ]
    feeds = [Feed(to_frame(spark, rows * 2))]
    standard = STANDARD_LOOKUPS
    overlapping = replace(
        standard.policy_bands, contents=[("MICRO", 0, None), ("SMALL", 0, None)]
    )
    cases = {
        "status": {"claim_status": replace(standard.claim_status, accepted=["C"])},
        "size": {"loss_bands": replace(standard.loss_bands, accepted=["0", "1"])},
        "doubling": {"policy_bands": overlapping},
    }
    builds = {
        name: Layers(feeds, replace(standard, **lookups))
        for name, lookups in cases.items()
    }
    settings = Settings(
        severities={"claim_status_codes.status_code.accepted_values": "warn"}
    )
    failed = {
        name: [
            (check.layer, check.failures)
            for result in results
            for check in result.failed
        ]
        for name, results in check_builds(builds, settings).items()
    }
    assert failed == {
        "status": [("claim_status_codes", 2), ("claims", 2)],
        "size": [("sol", 1)],
        "doubling": [],
    }
    assert stored_tables() == []
    # These checks only need distinct values; a check that counts rows would need the full layer.
    checks = Suite(builds["size"]).checks_of("claims", "sol")
    assert {check.kind for check in checks} == {"accepted_values"}


def test_check_builds_requires_same_feeds(spark):
    builds = {
        name: Layers([Feed(to_frame(spark, [policy(pol_nbr=name)]))]) for name in "AB"
    }
    with pytest.raises(ValueError, match="same feeds"):
        check_builds(builds)
    assert check_builds({}) == {}


def test_control_totals_identify_layer_with_join_fanout(spark):
    dup_key_lookup = replace(
        STANDARD_LOOKUPS.claim_status, contents=[("OPEN", "O")] * 2
    )
    lookups = replace(STANDARD_LOOKUPS, claim_status=dup_key_lookup)
    feed = Feed(to_frame(spark, [policy(), claim(), policy(asl="5.2")]))
    totals = control_totals(Layers([feed], lookups)).drop("view_name").collect()
    expected = [("staged", 3, 1, 3000), ("gl", 2, 1, 2000), ("policies", 2, 1, 2000)]
    assert_same_rows(
        totals, expected + [(name, 3, 2, 3000) for name in ("claims", "sol", "flags")]
    )


@pytest.mark.parametrize("length", [1, 33])
def test_lookup_is_read_once_and_joined_regardless_of_size(spark, tmp_path, length):
    path = tmp_path / "asl_to_subline.csv"
    path.write_text(
        "asl_normalized,subline\n" + "".join(f"{171 + n},A\n" for n in range(length))
    )
    lookups = read_lookups(spark, str(tmp_path))
    path.write_text("asl_normalized,subline\n171,B\n")
    fact = Layers([Feed(to_frame(spark, [policy()]))], lookups).fact
    assert lookups.subline.matches_once and "Join" in explain(fact)
    assert fact.first().sub == "A"


def test_settings_override_lines_severities_and_limits(spark, tmp_path):
    settings = Settings.from_json(
        """{"lines": ["170"], "default_severity": "warn", "limits": {"min_loss_ratio": 0.51},
            "severities": {"portfolio.*.check_loss_ratio": "error"}}"""
    )
    assert settings.limits.max_loss_ratio == Decimal("2.0")
    layers = Layers(
        [Feed(to_frame(spark, [claim(asl="17.0", pd_indem=500), policy()]))]
    )
    results = build_with_gates(layers, str(tmp_path), settings)
    failed = [
        (check.column_name, check.status)
        for result in results
        for check in result.failed
    ]
    assert_same_rows(failed, [("sub", "warn"), ("cov", "warn"), ("*", "error")])
    assert has_error(results) and results[-1].stored_rows == 1


@pytest.mark.parametrize(
    "text", ['{"lines": "171"}', '{"lines": []}', '{"severities": {"a": 1}}']
)
def test_malformed_settings_are_rejected(text):
    with pytest.raises(SettingsError):
        Settings.from_json(text)
