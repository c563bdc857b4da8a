"""Tests for metric requests and time series aggregation."""

from datetime import date

import pytest

from bordereau.metrics.request import Between, MetricRequest, OneOf
from bordereau.metrics.series import aggregate_on_calendar
from bordereau.plans.calendar import Calendar
from bordereau.sources.fact_table import read_fact, replace_fact
from bordereau.sources.schemas import FACT
from tests.books import to_frame
from tests.comparing import assert_same_rows
from tests.plans import explain

SUBMISSION_METADATA = {"carrier_code": "X", "submission_id": "X_20241231"}


@pytest.fixture
def fact(spark):
    rows = [
        {"st": "CA", "policy_eff_date": date(2024, 1, 5), "wprem": 10, "expo": 3},
        {"st": "CA", "policy_eff_date": date(2024, 1, 31), "wprem": 20},
        {"st": "CA", "policy_eff_date": date(2024, 3, 1), "wprem": 40},
        {"st": "O'Hio", "policy_eff_date": date(2024, 3, 2), "wprem": 80},
        {"st": None, "policy_eff_date": date(2024, 3, 1), "wprem": 160},
    ]
    return to_frame(spark, [SUBMISSION_METADATA | row for row in rows], FACT)


def test_request_filters_and_groups_by_time_grain(fact):
    request = MetricRequest(
        metrics=["written_premium", "exposure"],
        group_by=["policy_eff_date:month"],
        filters=[
            OneOf("st", ["CA", "O'Hio"]),
            Between("policy_eff_date", date(2024, 1, 5), date(2024, 3, 1)),
        ],
    )
    result = request.answer(fact)
    assert result.columns == ["policy_eff_date_month", "written_premium", "exposure"]
    assert_same_rows(
        result.collect(), [(date(2024, 1, 1), 30, 3), (date(2024, 3, 1), 40, None)]
    )


@pytest.mark.parametrize(
    "parts",
    [
        {"metrics": ["profit"]},
        {"metrics": []},
        {"group_by": ["zip_cd"]},
        {"group_by": ["st:month"]},
        {"group_by": ["eval_date:decade"]},
        {"filters": [OneOf("1 = 1 OR st", ["CA"])]},
    ],
)
def test_request_rejects_invalid_metrics_and_dimensions(parts):
    with pytest.raises(ValueError, match="unknown|at least one"):
        MetricRequest(**parts)


def test_request_pushes_down_filters_and_prunes_partitions_and_columns(
    spark, fact, tmp_path
):
    replace_fact(fact, str(tmp_path))
    filters = [OneOf("carrier_code", ["X"]), OneOf("st", ["CA"])]
    request = MetricRequest(["written_premium"], filters=filters)
    plan = explain(request.answer(read_fact(spark, str(tmp_path))))
    assert "PartitionFilters: [(coalesce(carrier_code" in plan
    assert "EqualTo(st,CA)" in plan
    assert "ReadSchema: struct<st:string,wprem:bigint>" in plan


def test_calendar_aggregation_includes_empty_periods(spark, fact):
    days = Calendar(date(2024, 1, 1), date(2024, 3, 31)).days(spark)
    metrics = ["transaction_count", "written_premium"]
    series = aggregate_on_calendar(
        fact, days, "policy_eff_date", metrics=metrics, grain="month"
    )
    expected = [
        (date(2024, 1, 1), 2, 30),
        (date(2024, 2, 1), 0, None),
        (date(2024, 3, 1), 3, 280),
    ]
    assert_same_rows(series.collect(), expected)
