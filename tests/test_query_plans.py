"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from bordereau.book import Book
from bordereau.catalog import discover_queries
from bordereau.functions.dates import CLAIM_DATE_FORMATS, POLICY_DATE_FORMATS
from bordereau.history.deliveries import build_delivery_facts
from bordereau.plans.fact import Layers
from bordereau.plans.layouts import STANDARD_LAYOUT
from bordereau.plans.staging import Feed
from bordereau.quality.screening import ScreenedFeed
from bordereau.sources.csv_feed import accepted_records
from tests.plans import explain, settings

# The JVM does not JIT-compile methods larger than this.
MAX_JIT_METHOD_BYTES = 8000

LAZY_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if query.__module__.split(".")[1] not in ("jobs", "models", "streaming")
}

FACT_BUILDERS = {
    "one carrier": lambda book: book.fact(),
    "two carriers": lambda book: book.combined_layers().fact,
    "screened": lambda book: Layers([ScreenedFeed.of(book.carrier_b())]).fact,
    "from CSV": lambda book: Layers(
        [Feed(accepted_records(book.table("carrier_c_lines")))]
    ).fact,
    "delivered": lambda book: build_delivery_facts(
        book.table("delivery_rows"), book.table("deliveries")
    ),
}


@pytest.fixture(autouse=True)
def plans_fixed_in_advance(spark):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield


def assert_scalable_plan(df):
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", explain(df))
    method_sizes = re.findall(r"maxMethodCodeSize:(-?\d+)", explain(df, "codegen"))
    assert all(0 < int(size) < MAX_JIT_METHOD_BYTES for size in method_sizes)


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_queries_are_jit_compilable_and_avoid_cross_joins(spark, awkward_book, name):
    assert_scalable_plan(LAZY_QUERIES[name](spark, awkward_book))


@pytest.mark.parametrize("name", FACT_BUILDERS)
def test_fact_builds_are_jit_compilable_and_avoid_cross_joins(
    spark, awkward_book, name
):
    assert_scalable_plan(FACT_BUILDERS[name](Book(spark, awkward_book)))


def test_fact_build_avoids_shuffles_and_parses_each_date_once(spark, sample_book):
    plan = explain(Book(spark, sample_book).fact())
    assert "Exchange" not in plan
    assert "In(asl, [17.1,17.2,18.1,18.2])" in plan
    assert plan.count("RLIKE") == 2 * len(POLICY_DATE_FORMATS + CLAIM_DATE_FORMATS)
    assert not any(column in plan for column in STANDARD_LAYOUT.personal)


@pytest.mark.parametrize("name", ["run_check_suite", "layer_control_totals"])
def test_cross_layer_reports_scan_feed_twice(spark, awkward_book, name):
    plan = explain(LAZY_QUERIES[name](spark, awkward_book))
    assert len(re.findall(r"ReadSchema: .*wrt_prem", plan)) == 2


def test_accident_year_results_use_single_scan(spark, sample_book):
    plan = explain(LAZY_QUERIES["accident_year_results"](spark, sample_book))
    assert plan.count("ReadSchema") == 1


def test_date_filtered_request_parses_each_policy_date_once(spark, sample_book):
    plan = explain(LAZY_QUERIES["metrics_filtered"](spark, sample_book))
    assert plan.count("RLIKE") == 2 * len(POLICY_DATE_FORMATS)


def test_aggregation_prunes_unused_source_columns(spark, sample_book):
    plan = explain(Book(spark, sample_book).fact().groupBy("sub").sum("wprem"))
    assert "ReadSchema: struct<asl:decimal(38,1),wrt_prem:decimal(38,0)>" in plan
