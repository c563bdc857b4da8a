"""Aggregate metrics by multiple groupings at once, with one fact table scan per breakdown."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bordereau.functions.dates import period_start
from bordereau.functions.sql import array_literal, named
from bordereau.metrics.definitions import (
    ALL_METRICS,
    CATEGORICAL_DIMENSIONS,
    DIMENSIONS,
    ENTITIES,
    GRAINS,
    METRICS,
    TIME_DIMENSIONS,
    validate_names,
)
from bordereau.operators.rows import add_columns, unpivot, summarize


def measure(
    fact: DataFrame, group_by: Sequence[str], metrics: Sequence[str] = ALL_METRICS
) -> DataFrame:
    """Aggregate the metrics for each group. A sum is null if all its inputs are null."""
    validate_names(metrics, METRICS, "metric")
    return summarize(fact, group_by, **{name: METRICS[name] for name in metrics})


def aggregate_by_dimension(
    fact: DataFrame,
    dimensions: Sequence[str] = CATEGORICAL_DIMENSIONS,
    metrics: Sequence[str] = ALL_METRICS,
) -> DataFrame:
    """Aggregate the metrics by ``dimension`` and ``value``, for each dimension separately.

    Rows are pre-aggregated by all the dimensions, so only the aggregates are unpivoted.
    """
    validate_names(dimensions, CATEGORICAL_DIMENSIONS, "categorical dimension")
    pre_aggregated = measure(fact, dimensions, metrics)
    unpivoted = unpivot(
        pre_aggregated, {name: name for name in dimensions}, "dimension", "value"
    )
    return summarize(unpivoted, ["dimension", "value"], **_rollup_exprs(metrics))


def aggregate_by_period(
    fact: DataFrame,
    dimensions: Sequence[str] = TIME_DIMENSIONS,
    grains: Sequence[str] = GRAINS,
    metrics: Sequence[str] = ALL_METRICS,
) -> DataFrame:
    """Roll up daily metrics by ``time_dimension``, ``grain`` and ``period_start``."""
    validate_names(dimensions, TIME_DIMENSIONS, "time dimension")
    validate_names(grains, GRAINS, "grain")
    unpivoted = unpivot(
        fact, {name: name for name in dimensions}, "time_dimension", "day"
    )
    daily = measure(unpivoted, ["time_dimension", "day"], metrics)
    return summarize(
        add_columns(daily, grain=f"explode({array_literal(dict.fromkeys(grains))})"),
        ["time_dimension", "grain", f"{period_start('day', 'grain')} AS period_start"],
        **_rollup_exprs(metrics),
    )


def aggregate_by_entity(
    fact: DataFrame, entities: Sequence[str], metrics: Sequence[str] = ALL_METRICS
) -> DataFrame:
    """Aggregate by carrier, ``entity`` and ``entity_id``. Ids are only unique within a carrier."""
    validate_names(entities, ENTITIES, "entity")
    unpivoted = unpivot(
        fact, {name: ENTITIES[name] for name in entities}, "entity", "entity_id"
    )
    return measure(unpivoted, ["carrier_code", "entity", "entity_id"], metrics)


def cube(
    fact: DataFrame, dimensions: Sequence[str], metrics: Sequence[str] = ALL_METRICS
) -> DataFrame:
    """Aggregate the metrics for every subset of the dimensions, rolling up from the finest grain.

    ``level`` is the grouping id: one bit per dimension, most significant first, set when that
    dimension is rolled up. It distinguishes subtotals from actual null values.
    """
    validate_names(dimensions, DIMENSIONS, "dimension")
    agg_exprs = {"level": "CAST(grouping_id() AS INT)", **_rollup_exprs(metrics)}
    cubed = (
        measure(fact, dimensions, metrics)
        .cube(*dimensions)
        .agg(*map(F.expr, named(agg_exprs)))
    )
    return cubed.selectExpr("level", *dimensions, *metrics)


def _rollup_exprs(metrics: Sequence[str]) -> dict[str, str]:
    return {name: f"sum({name})" for name in metrics}
