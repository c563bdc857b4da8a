"""Streaming jobs for a single carrier's feed, built on the same layers as the batch pipeline."""

from collections.abc import Sequence

from pyspark.sql.streaming import StreamingQuery

from bordereau.metrics.request import MetricRequest
from bordereau.plans.fact import Layers
from bordereau.sources.fact_table import SUBMISSION_KEY
from bordereau.streaming.sinks import Destination, append_rows, write_totals


def append_fact(layers: Layers, destination: Destination) -> StreamingQuery:
    """Append the fact rows of a streaming feed to the destination table."""
    return append_rows(layers.fact, destination, partition_by=SUBMISSION_KEY)


def keep_metrics(
    layers: Layers, destination: Destination, by: Sequence[str] = ("st", "sub", "year")
) -> StreamingQuery:
    """Maintain all metrics grouped by the given dimensions. Late data is never dropped."""
    return write_totals(MetricRequest(group_by=by).answer(layers.fact), destination)
