"""Tests that applying deliveries to the history table is idempotent and order-independent."""

import re
from collections import Counter
from contextlib import contextmanager
from dataclasses import replace
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from bordereau.history import store
from bordereau.history.development import estimate_ultimate_losses
from bordereau.history.parity import compare_facts
from bordereau.history.restatement import restate
from bordereau.plans.lookups import STANDARD_LOOKUPS
from bordereau.sources import fact_table
from bordereau.sources.schemas import DELIVERIES, DELIVERY_ROWS, FACT
from tests.books import policy, to_frame
from tests.comparing import assert_same_rows
from tests.plans import explain, settings

YEAR_END = date(2024, 12, 31)
DELIVERY_REGISTER = {
    1: (1, "a/b", YEAR_END, datetime(2025, 1, 5)),
    2: (2, "a/b", YEAR_END, datetime(2025, 1, 5)),
    3: (3, "", YEAR_END, datetime(2025, 1, 9)),
    4: (4, "a/b", YEAR_END, datetime(2025, 2, 1)),
    5: (5, "", YEAR_END, datetime(2025, 2, 1)),
}
ROWS = [
    policy(record_id=10, delivery_id=1, eff_dt="2019-01-01"),
    policy(record_id=20, delivery_id=2),
    policy(record_id=20, delivery_id=2),
    policy(record_id=21, delivery_id=2),
    policy(record_id=30, delivery_id=3),
    policy(record_id=40, delivery_id=4, asl="5.2"),
]


@pytest.fixture
def apply(spark, tmp_path):
    def apply_and_get_record_ids(*delivery_ids, rows=ROWS, **options):
        deliveries = to_frame(
            spark, [DELIVERY_REGISTER[key] for key in delivery_ids], DELIVERIES
        )
        history = store.apply_deliveries(
            to_frame(spark, rows, DELIVERY_ROWS),
            deliveries,
            f"{tmp_path}/history",
            **options,
        )
        return sorted(row.record_id for row in history.collect())

    return apply_and_get_record_ids


def list_data_files(base_dir):
    return set(base_dir.glob("history/carrier_code=*/*/*.parquet"))


def read_records_by_task(base_dir):
    """Count the records written by each task, using Spark's ``part-<task>-...`` file names."""
    counts = Counter()
    for file in list_data_files(base_dir):
        counts[file.name.split("-")[1]] += pq.read_metadata(file).num_rows
    return counts


def test_redelivery_overwrites_only_its_own_submission(apply, tmp_path):
    apply(3)
    original_files = list_data_files(tmp_path)
    assert apply(1) == [10, 30]
    assert apply(1, 2, 3) == [20, 21, 30]
    assert original_files < list_data_files(tmp_path)


def test_stale_or_duplicate_delivery_is_a_noop(apply, tmp_path):
    apply(2)
    original_files = list_data_files(tmp_path)
    assert apply(1) == apply(2) == [20, 21]
    assert list_data_files(tmp_path) == original_files


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_delivery_without_gl_rows_clears_submission_and_supersedes_older_ones(
    spark, apply, mode
):
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": mode}):
        apply(1, 3)
        assert apply(4) == [30]
        assert apply(2) == [30]
        assert apply(5) == []


def test_reapply_loads_late_arriving_rows(apply):
    assert apply(2, rows=ROWS[:2]) == [20]
    assert apply(2, reapply=True) == [20, 21]


def test_loads_rows_arriving_after_delivery_registration(apply, tmp_path):
    assert apply(1, 3, rows=[ROWS[0], ROWS[4]]) == [10, 30]
    assert apply(1, 2, 3, rows=[ROWS[0], ROWS[4]]) == [30]
    original_files = list_data_files(tmp_path)
    assert apply(1, 2, 3, rows=[*ROWS[:2], ROWS[4]]) == [20, 30]
    assert apply(1, 2, 3) == [20, 21, 30]
    assert original_files < list_data_files(tmp_path)


def test_late_duplicates_or_purged_rows_do_not_trigger_rewrite(apply, tmp_path):
    apply(2)
    original_files = list_data_files(tmp_path)
    assert apply(2, rows=ROWS * 2) == apply(2, rows=[]) == [20, 21]
    assert list_data_files(tmp_path) == original_files


@pytest.mark.parametrize(("offered", "left"), [((1, 2), [10]), ((2,), [])])
def test_late_invalid_row_rolls_back_its_delivery(apply, offered, left):
    rows_with_error = [*ROWS, policy(record_id=22, delivery_id=2, eff_dt="soon")]
    assert apply(*offered, gated=True) == [20, 21]
    assert apply(*offered, rows=rows_with_error, gated=True) == left
    assert apply(1, 2, rows=rows_with_error, gated=True) == [10]


def test_file_count_depends_on_record_count_not_task_count(
    spark, apply, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "RECORDS_PER_FILE", 100)
    monkeypatch.setattr(store, "HEAVY_RETRIES", 10)
    rows = [policy(record_id=i, delivery_id=1 if i < 250 else 3) for i in range(300)]
    many_tasks_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, many_tasks_conf):
        assert apply(1, 3, rows=rows + rows[:1] * 150) == list(range(300))
    assert 3 <= len(list_data_files(tmp_path)) <= 4


def test_large_delivery_passing_quality_gate_is_split_across_tasks(
    spark, apply, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "RECORDS_PER_FILE", 100)
    valid = [policy(record_id=i, delivery_id=1) for i in range(600)]
    invalid = policy(record_id=600, delivery_id=2, eff_dt="soon")
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        assert apply(1, 2, rows=[*valid, invalid, *valid[:50]], gated=True) == list(
            range(600)
        )
    assert max(read_records_by_task(tmp_path).values()) <= 120


def test_records_per_task_stay_bounded_with_many_submissions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "RECORDS_PER_FILE", 100)
    sizes = [2, 90, 0, 250, 60, 90, 2, 60, 90, 100, 2]
    register = [
        (key, f"C{key}", YEAR_END, datetime(2025, 1, 5)) for key in range(len(sizes))
    ]
    records = [
        (1000 * key + i, key) for key, size in enumerate(sizes) for i in range(size)
    ]
    rows = [policy(record_id=record_id, delivery_id=key) for record_id, key in records]
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        history = store.apply_deliveries(
            to_frame(spark, rows + rows[::7], DELIVERY_ROWS),
            to_frame(spark, register, DELIVERIES),
            f"{tmp_path}/history",
        )
    assert_same_rows(history.select("record_id", "delivery_id").collect(), records)
    assert max(read_records_by_task(tmp_path).values()) <= 120


def test_write_plan_has_one_shuffle_one_sort_and_no_aggregate(apply, monkeypatch):
    plans = []
    replace_partitions = fact_table.replace_partitions

    def explain_and_replace(df, *args):
        plans.append(explain(df))
        replace_partitions(df, *args)

    monkeypatch.setattr(fact_table, "replace_partitions", explain_and_replace)
    assert apply(2, 3) == [20, 21, 30]
    (plan,) = plans
    operators = re.findall(
        r"^\(\d+\) (Exchange|Sort|\w+Aggregate)\b", plan, re.MULTILINE
    )
    assert operators == ["Exchange", "Sort"]


def test_task_sizing_accounts_for_retry_duplicates(apply, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "RECORDS_PER_FILE", 400)
    rows = [policy(record_id=i, delivery_id=1) for i in range(300)]
    assert apply(1, rows=rows * 4) == list(range(300))
    assert 4 * max(read_records_by_task(tmp_path).values()) <= 400


def test_deduplicates_retries_but_preserves_lookup_fan_out(apply):
    coverage = replace(
        STANDARD_LOOKUPS.coverage, contents=[("171", "CM"), *[("181", "CM")] * 2]
    )
    rows = [
        policy(record_id=10, delivery_id=1, eff_dt=None),
        policy(record_id=11, delivery_id=1, asl="18.1"),
        policy(record_id=12, delivery_id=1, acc_dt="2024-03-01"),
        policy(record_id=12, delivery_id=1, acc_dt="2024-03-02"),
    ]
    lookups = replace(STANDARD_LOOKUPS, coverage=coverage)
    assert apply(1, rows=rows * 3, lookups=lookups) == [10, 11, 11, 12, 12]


@pytest.fixture
def stopping(monkeypatch):
    """Return a context manager that aborts a run after writing only rows matching a condition."""
    replace_submissions = store.replace_submissions

    @contextmanager
    def fail_after_partial_write(condition):
        def replace_and_fail(facts, *args):
            replace_submissions(facts.filter(condition), *args)
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(store, "replace_submissions", replace_and_fail)
            yield

    return fail_after_partial_write


def test_rerun_recovers_from_failure_before_ledger_commit(apply, stopping):
    apply(1)
    with stopping("record_id != 30"):
        apply(2, 3)
    assert apply(2, 3) == [20, 21, 30]


def test_restate_skips_fanned_out_submissions_and_recovers_from_failure(
    spark, apply, stopping, tmp_path
):
    rows = [
        policy(record_id=10, delivery_id=1, acc_dt="2020-01-01"),
        policy(record_id=30, delivery_id=3),
        policy(record_id=31, delivery_id=3, asl="18.1", wrt_prem=7),
    ]
    coverage = replace(
        STANDARD_LOOKUPS.coverage, contents=[("171", "CM"), *[("181", "CM")] * 2]
    )
    lookups = replace(STANDARD_LOOKUPS, coverage=coverage)
    args = to_frame(spark, rows, DELIVERY_ROWS), f"{tmp_path}/history", lookups
    apply(1, 3, rows=rows)
    changes_df = (
        restate(*args).filter("column_name IN ('cov', 'qc_flag')").drop("eval_date")
    )
    assert_same_rows(
        changes_df.collect(),
        [
            ("a/b", "cov", "OCC", "CM", True, 1, 1000, 0),
            ("a/b", "qc_flag", "LOSS_BEFORE_INCEPTION", None, True, 1, 1000, 0),
            ("", "cov", "OCC", "OCC", False, 2, 1007, 0),
            ("", "qc_flag", None, None, False, 2, 1007, 0),
        ],
    )
    with stopping("false"):
        restate(*args)
    restate(*args)
    stored_rows = (
        store.read_history(spark, args[1]).select("record_id", "cov").collect()
    )
    assert_same_rows(stored_rows, [(10, "CM"), (30, "OCC"), (31, "OCC")])


def test_compare_facts_uses_multiset_semantics(spark):
    a = {"policy_id": "P", "wprem": 5}
    b = {"claim_id": "P", "wprem": 5}
    c = {"tl_inc_indem": 7}
    old_df = to_frame(spark, [a, a, a, c], FACT)
    new_df = to_frame(spark, [a, b, c, c], FACT)
    assert compare_facts(old_df, new_df).first().asDict() == {
        "matching_rows": 2,
        "only_old": 2,
        "only_new": 2,
        "wprem_change": -5,
        "incurred_change": 7,
    }
    assert compare_facts(old_df, new_df, ["wprem"]).first().matching_rows == 3


def test_chain_ladder_projects_ultimate_losses(spark):
    incurred = {2021: [100, 150, 165], 2022: [200, 330], 2023: [50]}
    cells = [
        ("X", year, 12 * age, 0, amount)
        for year, amounts in incurred.items()
        for age, amount in enumerate(amounts, 1)
    ]
    numeric_fields = dict.fromkeys(
        ["acc_year", "dev_months", "paid", "incurred"], "bigint"
    )
    projected = estimate_ultimate_losses(
        to_frame(spark, cells, {"carrier_code": "string", **numeric_fields})
    )
    assert_same_rows(
        projected.select("acc_year", "to_ultimate", "ultimate").collect(),
        [(2021, 1.0, 165.0), (2022, 1.1, 363.0), (2023, 1.76, 88.0)],
    )
