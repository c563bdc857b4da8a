"""Stream destinations, plus append and overwrite sinks that are idempotent on batch replay."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from bordereau.sources.tables import replace_table


@dataclass(frozen=True)
class Destination:
    """A streaming query's output table and its checkpoint location on shared storage.

    With a trigger ``interval`` such as ``"5 minutes"``, the query runs until it is stopped. Without
    one, it processes the available files and terminates.
    """

    table: str
    checkpoint: str
    interval: str | None = None

    def writer(self, stream_df: DataFrame, output_mode: str) -> DataStreamWriter:
        """Return a stream writer configured with this checkpoint location and trigger."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode(output_mode).trigger(**trigger)
        return writer.option("checkpointLocation", self.checkpoint)


def append_rows(
    stream_df: DataFrame, destination: Destination, partition_by: Sequence[str] = ()
) -> StreamingQuery:
    """Append each row exactly once: Spark readers see only the files of committed batches."""
    writer = (
        destination.writer(stream_df, "append")
        .format("parquet")
        .partitionBy(*partition_by)
    )
    return writer.start(destination.table)


def write_totals(totals_df: DataFrame, destination: Destination) -> StreamingQuery:
    """Overwrite the table with all aggregates after each batch. Intended for low-cardinality keys.

    The full result is staged under the checkpoint location first, so the previous result stays
    readable while a batch runs and is preserved if it fails.
    """

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        replace_table(
            replace_table(batch_df, f"{destination.checkpoint}/pending"),
            destination.table,
        )

    return destination.writer(totals_df, "complete").foreachBatch(write_batch).start()
