"""CLI commands for validating and querying tables."""

import json
from argparse import ArgumentTypeError, Namespace
from pathlib import Path

from pyspark.sql import SparkSession

from bordereau.catalog import discover_queries
from bordereau.cli.options import (
    BUILD_INPUTS,
    CHECKING,
    EVAL_DATE,
    FEED,
    Command,
    UsageError,
    load_feeds,
    build_layers_from_args,
    option,
    required_option,
)
from bordereau.cli.printing import OUTPUT, output_result, print_report
from bordereau.history.parity import compare_facts
from bordereau.jobs.audit import store_violations
from bordereau.metrics.definitions import ALL_METRICS
from bordereau.metrics.request import Between, MetricRequest, OneOf
from bordereau.plans.fact import Layers
from bordereau.quality.checks import Rule
from bordereau.quality.suite import CONSISTENCY_RULES, Suite, find_inconsistencies
from bordereau.sources.schemas import FACT
from bordereau.sources.tables import read_published


def check(spark: SparkSession, args: Namespace) -> bool:
    """Run all standard data quality checks, failing on errors but not warnings."""
    suite = Suite(build_layers_from_args(spark, args), args.settings)
    fact = read_published(spark, args.fact, FACT) if args.fact else suite.layers.fact
    if args.store_failures:
        store_violations(suite, fact, args.store_failures)
    return print_report(suite.report(fact))


def check_rules(spark: SparkSession, args: Namespace) -> None:
    """List the staged rows that violate cross-column consistency rules."""
    output_result(
        find_inconsistencies(Layers(load_feeds(spark, args)).staged, args.rules), args
    )


def metrics(spark: SparkSession, args: Namespace) -> None:
    """Compute the requested metrics from a stored fact table."""
    try:
        filters = [OneOf(dimension, values) for dimension, *values in args.one_of]
        filters += [Between(*bounds) for bounds in args.between]
        request = MetricRequest(args.metrics, args.by, filters)
    except ValueError as error:
        raise UsageError(error) from error
    output_result(request.answer(read_published(spark, args.fact, FACT)), args)


def compare(spark: SparkSession, args: Namespace) -> None:
    """Compare two fact tables row by row."""
    old_df, new_df = (
        read_published(spark, location, FACT) for location in (args.old, args.new)
    )
    output_result(compare_facts(old_df, new_df, args.columns), args)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a book."""
    output_result(discover_queries()[args.name](spark, args.book), args)


def _load_rules(path: str) -> dict[str, Rule]:
    try:
        rule_configs = json.loads(Path(path).read_text(encoding="utf-8"))
        return {name: Rule(**config) for name, config in dict(rule_configs).items()}
    except (OSError, TypeError, ValueError) as error:
        raise ArgumentTypeError(error) from error


_RULES = option(
    "--rules",
    'a JSON file like {"name": {"condition": "SQL", "scope": "SQL"}}, if not the standard rules',
    type=_load_rules,
    default=CONSISTENCY_RULES,
)

COMMANDS = (
    Command(
        check,
        [
            *BUILD_INPUTS,
            option("--fact", "check this stored fact, not one derived from the feeds"),
            *CHECKING,
        ],
    ),
    Command(check_rules, [FEED, EVAL_DATE, _RULES, *OUTPUT]),
    Command(
        metrics,
        [
            required_option("--fact", "the fact table"),
            option("--metrics", "the metrics (all)", nargs="+", default=ALL_METRICS),
            option(
                "--by",
                "dimensions such as st or status_date:month",
                nargs="+",
                default=[],
            ),
            option(
                "--one-of",
                "a dimension and values",
                nargs="+",
                action="append",
                default=[],
            ),
            option(
                "--between",
                "a dimension and its bounds",
                nargs=3,
                action="append",
                default=[],
            ),
            *OUTPUT,
        ],
    ),
    Command(
        compare,
        [
            option("old", "a fact table"),
            option("new", "another fact table"),
            option(
                "--columns",
                "the columns to compare (all)",
                nargs="+",
                default=tuple(FACT),
            ),
            *OUTPUT,
        ],
    ),
    Command(
        query,
        [
            option(
                "name", "one of %(choices)s", choices=discover_queries(), metavar="NAME"
            ),
            required_option("--book", "the folder of the book's tables"),
            *OUTPUT,
        ],
    ),
)
