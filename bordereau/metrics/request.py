"""Ad hoc metric requests, defined by metrics, group-by dimensions and row filters."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from bordereau.functions.dates import period_start
from bordereau.functions.sql import literal, one_of
from bordereau.metrics.breakdowns import measure
from bordereau.metrics.definitions import (
    ALL_METRICS,
    DIMENSIONS,
    GRAINS,
    METRICS,
    TIME_DIMENSIONS,
    validate_names,
)


@dataclass(frozen=True)
class OneOf:
    """A filter matching rows whose dimension is in ``values``."""

    dimension: str
    values: Sequence[object]

    def __post_init__(self) -> None:
        if not self.values:
            raise ValueError(f"the filter on {self.dimension} lists no values")

    @property
    def condition(self) -> str:
        """The filter as a SQL predicate."""
        return one_of(self.dimension, self.values)


@dataclass(frozen=True)
class Between:
    """A filter matching rows whose dimension is between ``low`` and ``high``, inclusive."""

    dimension: str
    low: object
    high: object

    @property
    def condition(self) -> str:
        """The filter as a SQL predicate."""
        return f"{self.dimension} BETWEEN {literal(self.low)} AND {literal(self.high)}"


@dataclass(frozen=True)
class MetricRequest:
    """A metric query on the fact table. Names are validated before any data is read.

    A time dimension may be grouped at a grain: ``policy_eff_date:month`` produces the column
    ``policy_eff_date_month``, containing the first day of each month.
    """

    metrics: Sequence[str] = ALL_METRICS
    group_by: Sequence[str] = ()
    filters: Sequence[OneOf | Between] = ()

    def __post_init__(self) -> None:
        if not self.metrics:
            raise ValueError("a request needs at least one metric")
        validate_names(self.metrics, METRICS, "metric")
        validate_names(
            (row_filter.dimension for row_filter in self.filters),
            DIMENSIONS,
            "dimension",
        )
        for spec in self.group_by:
            _group_by_expr(spec)

    def answer(self, fact: DataFrame) -> DataFrame:
        """Apply all filters and return one row of metrics per remaining group."""
        for row_filter in self.filters:
            fact = fact.filter(row_filter.condition)
        return measure(
            fact, [_group_by_expr(spec) for spec in self.group_by], self.metrics
        )


def _group_by_expr(spec: str) -> str:
    dimension, has_grain, grain = spec.partition(":")
    if not has_grain:
        validate_names([dimension], DIMENSIONS, "dimension")
        return dimension
    validate_names([dimension], TIME_DIMENSIONS, "time dimension")
    validate_names([grain], GRAINS, "grain")
    return f"{period_start(dimension, literal(grain))} AS {dimension}_{grain}"
