"""End-to-end CLI tests covering argument parsing, output tables and exit codes."""

import json
import shlex
from datetime import date, datetime

import pytest
from bordereau.cli import main
from bordereau.sources.schemas import (
    DELIVERIES,
    DELIVERY_ROWS,
    OWN_ACCEPTED,
    OWN_LOOKUPS,
)
from bordereau.streaming.deliveries import read_claims
from tests.books import CSV_HEADER, claim, csv_line, policy, write_rows
from tests.comparing import assert_same_rows

FEED_ARGS = "--feed X standard @/feed"
DELIVERY_ARGS = "--rows @/rows --register @/register"


@pytest.fixture
def run(spark, tmp_path):
    """Write the test inputs and return a CLI runner that expands ``@`` to ``tmp_path``."""
    write_rows(
        tmp_path / "feed" / "0.parquet", [policy(insrd_st=None), claim(pd_indem=900)]
    )
    sent_at = datetime(2025, 1, 5)
    year_end = date(2024, 12, 31)
    register = [(1, "X", year_end, sent_at), (2, "X", year_end, sent_at)]
    rows = [
        claim(record_id=1, delivery_id=1, sent_at=sent_at),
        claim(record_id=2, delivery_id=2, sent_at=sent_at, eff_dt="soon"),
    ]
    write_rows(tmp_path / "register" / "0.parquet", register, DELIVERIES)
    write_rows(tmp_path / "rows" / "0.parquet", rows * 2, DELIVERY_ROWS)
    return lambda line: main(
        [arg.replace("@", str(tmp_path)) for arg in shlex.split(line)]
    )


@pytest.fixture
def stored(spark, tmp_path):
    return (
        lambda name, *cols: spark.read.parquet(f"{tmp_path}/{name}")
        .select(*cols)
        .collect()
    )


def test_build_accepts_carriers_layouts_lookups_and_eval_date(run, stored, tmp_path):
    layout = {"schema": {"line": "string"}, "mapping": {"asl_normalized": "line"}}
    (tmp_path / "layout.json").write_text(json.dumps(layout))
    (tmp_path / "other.csv").write_text("line\n181\n")
    (tmp_path / "asl_to_subline.csv").write_text(
        "asl_normalized,subline\n171,A\n181,B\n"
    )
    feed_y = "--feed Y @/layout.json @/other.csv"
    assert (
        run(
            f"build {FEED_ARGS} {feed_y} --eval-date 2026-03-31 --lookups @ --target @/fact"
        )
        == 0
    )
    expected = [("X_20260331", "A"), ("X_20260331", "A"), ("Y_20260331", "B")]
    assert_same_rows(stored("fact", "submission_id", "sub"), expected)


@pytest.mark.parametrize(
    "line",
    [
        f"build {FEED_ARGS} --eval-date 2025-02-30 --target @/out",
        "build --feed X exposure @/feed --target @/out",
        f"build {FEED_ARGS} --target @",
        f"quarantine-build {FEED_ARGS} --target @/out --quarantine @/feed/",
        "load-csv --source @/feed --target @/out --quarantine @/out",
        "build --feed X nonsense @/feed --target @/out",
        f"backfill {FEED_ARGS} {FEED_ARGS} --eval-dates 2025-03-31 --target @/out",
        "metrics --fact @/feed --by colour --output @/out",
        "query nonsense --book @ --output @/out",
    ],
)
def test_invalid_arguments_exit_before_writing_output(run, tmp_path, line):
    with pytest.raises(SystemExit) as exc_info:
        run(line)
    assert exc_info.value.code == 2
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "command", ["check", "gated-build --target @/fact", "checked-build --target @/fact"]
)
def test_command_fails_on_errors_but_not_warnings(run, tmp_path, capsys, command):
    assert run(f"{command} {FEED_ARGS}") == 0
    assert " warn\n" in capsys.readouterr().out
    write_rows(tmp_path / "feed" / "1.parquet", [policy(pol_nbr=None)])
    assert run(f"{command} {FEED_ARGS}") == 1
    assert " error\n" in capsys.readouterr().out


def test_stored_fact_table_can_be_checked_queried_and_compared(run, stored):
    run(f"quarantine-build {FEED_ARGS} --target table:command_fact --quarantine @/held")
    run(f"backfill {FEED_ARGS} --eval-dates 2025-12-31 2024-06-30 --target @/both")

    assert (
        run(f"check {FEED_ARGS} --fact table:command_fact --store-failures @/audit")
        == 0
    )
    assert_same_rows(stored("audit", "column_name"), [("st",)])

    query_args = "--by eval_date:year --one-of st CA TX --between eval_date 2025-01-01 2025-12-31"
    run(
        f"metrics --fact @/both --metrics written_premium {query_args} --output @/answer"
    )
    assert_same_rows(stored("answer", "*"), [(date(2025, 1, 1), 1000)])

    run("compare table:command_fact @/both --output @/parity")
    assert_same_rows(
        stored("parity", "matching_rows", "only_old", "only_new"), [(2, 0, 2)]
    )


@pytest.mark.parametrize(
    ("command", "column"),
    [("load-csv", "pol_nbr"), ("build-csv --carrier X", "policy_id")],
)
def test_csv_commands_read_source_directory(run, stored, tmp_path, command, column):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "a.csv").write_text(
        f"{CSV_HEADER}\n{csv_line(policy())}\nEND OF FILE\n"
    )
    assert run(f"{command} --source @/inbox --target @/out --quarantine @/held") == 0
    assert_same_rows(stored("out", column), [("P1",)])
    assert_same_rows(
        stored("held", "file_name", "line_no", "reason"), [("a.csv", 3, "BAD_SHAPE")]
    )


def test_loads_rules_and_scopes_from_file(run, stored, tmp_path):
    rules = {
        "large_claim": {"condition": "pd_indem < prem / 2", "scope": "state = 'CA'"}
    }
    (tmp_path / "rules.json").write_text(json.dumps(rules))
    run(f"check-rules {FEED_ARGS} --rules @/rules.json --output @/out")
    assert_same_rows(stored("out", "rule_name", "claim_id"), [("large_claim", "C1")])


def test_loads_severities_from_settings_file(run, stored, tmp_path):
    command = f"gated-build {FEED_ARGS} --settings @/run.json --target @/fact --store-failures @/audit"
    for invalid in (
        {"severities": {"fact.colour.not_null": "warn"}},
        {"default_severity": "fatal"},
    ):
        (tmp_path / "run.json").write_text(json.dumps(invalid))
        with pytest.raises(SystemExit):
            run(command)
    assert not (tmp_path / "fact").exists()
    (tmp_path / "run.json").write_text(
        json.dumps({"severities": {"fact.st.not_null": "error"}})
    )
    assert run(command) == 1
    assert_same_rows(stored("audit", "column_name", "severity"), [("st", "error")])


def test_restates_history_with_named_lookup_set(run, stored, tmp_path):
    write_rows(
        tmp_path / "own",
        [("new", "asl_to_subline", "171", "A", None, None)],
        OWN_LOOKUPS,
    )
    write_rows(tmp_path / "accepted", [], OWN_ACCEPTED)
    run(f"apply-deliveries {DELIVERY_ARGS} --target @/history")
    assert (
        run(
            "restate --rows @/rows --lookup-set new @/own @/accepted --target @/history"
        )
        == 0
    )
    assert_same_rows(stored("history", "sub"), [("A",)])


def test_command_cleans_up_temporary_tables(run, stored, stored_tables, tmp_path):
    (tmp_path / "asl_to_subline.csv").write_text("asl_normalized,subline\n171,A\n")
    assert run(f"build {FEED_ARGS} --lookups @ --target @/fact") == 0
    assert stored("fact", "sub") == [("A",), ("A",)]
    assert stored_tables() == []


def test_load_lookups_fails_on_invalid_input(run, tmp_path):
    (tmp_path / "codes.csv").write_text("map_name,raw_code,mapped_code\nm,1,a\nm,1,b\n")
    (tmp_path / "bands.csv").write_text("set_name,applies_to,band,band_min,band_max\n")
    assert (
        run(
            "load-lookups --code-maps @/codes.csv --band-sets @/bands.csv --target @/out"
        )
        == 1
    )


def test_calendar_accepts_today_option(run, stored):
    run("calendar --today 2025-12-31 --target @/days")
    assert len(stored("days", "date_day")) == 3684


@pytest.mark.parametrize(("flag", "delivery_id"), [("", 2), ("--gated", 1)])
def test_gated_flag_keeps_latest_valid_delivery(run, stored, flag, delivery_id):
    run(f"apply-deliveries {DELIVERY_ARGS} {flag} --target @/history")
    assert_same_rows(stored("history", "delivery_id"), [(delivery_id,)])


@pytest.mark.parametrize(
    ("command", "row_count"),
    [
        (f"stream-fact {FEED_ARGS}", 2),
        (f"stream-metrics {FEED_ARGS}", 2),
        ("stream-records --rows @/rows", 2),
        (f"stream-monitor {DELIVERY_ARGS}", 1),
    ],
)
def test_stream_commands_process_available_data(run, stored, command, row_count):
    assert run(f"{command} --target @/out --checkpoint @/progress") == 0
    assert len(stored("out", "*")) == row_count


def test_claims_stream_keeps_latest_delivery(spark, run, tmp_path):
    assert (
        run(f"stream-claims {DELIVERY_ARGS} --target @/out --checkpoint @/progress")
        == 0
    )
    assert [
        row.delivery_id for row in read_claims(spark, f"{tmp_path}/out").collect()
    ] == [2]


@pytest.fixture(scope="module")
def published(spark, sample_book, tmp_path_factory):
    """Return a directory with the sample book's fact table (two evaluation dates) and history."""
    folder = tmp_path_factory.mktemp("published")
    feed_args = [
        "--feed",
        "CARRIER_B",
        "standard",
        f"{sample_book}/carrier_b_feed.parquet",
    ]
    date_args = ["--eval-dates", "2025-12-31", "2024-12-31"]
    main(["backfill", *feed_args, *date_args, "--target", f"{folder}/fact"])
    rows = f"{sample_book}/delivery_rows.parquet"
    register = f"{sample_book}/deliveries.parquet"
    main(
        [
            "apply-deliveries",
            "--rows",
            rows,
            "--register",
            register,
            "--target",
            f"{folder}/all",
        ]
    )
    return folder


def test_report_rejects_multiple_submissions(run, published, capsys):
    with pytest.raises(SystemExit):
        run(f"report loss-ratios --fact {published}/fact")
    assert "exactly one submission" in capsys.readouterr().err


def test_predefined_query_prints_results(run, sample_book, capsys):
    assert run(f"query check_loss_ratio --book {sample_book}") == 0
    assert "loss_ratio" in capsys.readouterr().out
