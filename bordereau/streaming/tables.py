"""Parquet tables for incremental micro-batch writes whose cost does not scale with table size.

Neither table needs transactions: failed or replayed batches cause no data loss or duplicates.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from bordereau.operators.rows import constant_frame, add_columns, summarize
from bordereau.operators.windows import top_per_group
from bordereau.sources.files import iter_entry_names, exists
from bordereau.sources.schemas import Schema, to_ddl
from bordereau.sources.tables import replace_table, require_replaceable

# With committer v2, each task publishes its own files. Otherwise a killed run would leave pending
# files that the next run's commit would publish alongside its own, duplicating records.
_COMMITTER_V2_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}


@dataclass(frozen=True)
class RecordTable:
    """An append-only table of deduplicated records, partitioned by delivery.

    Batches are deduplicated against the table itself, so no streaming state accumulates. A retried
    record keeps its delivery ID, so only the partitions present in a batch are scanned.
    """

    spark: SparkSession
    path: str
    schema: Schema

    def add(self, rows: DataFrame) -> DataFrame:
        """Append new records and return all stored records for the deliveries in ``rows``."""
        require_replaceable(self.spark, self.path, ["delivery_id"])
        id_ranges_df = summarize(
            rows, ["delivery_id"], low="min(record_id)", high="max(record_id)"
        )
        if not (id_ranges := id_ranges_df.collect()):
            return self._read([])
        delivery_ids, min_ids, max_ids = zip(*id_ranges, strict=True)
        existing_df = self._read(delivery_ids).filter(
            f"record_id BETWEEN {min(min_ids)} AND {max(max_ids)}"
        )
        # Duplicates are identical, and each task deduplicates its own rows before the shuffle.
        new_df = rows.dropDuplicates(["record_id"]).join(
            existing_df, "record_id", "anti"
        )
        writer = new_df.sortWithinPartitions("delivery_id", "record_id").write.options(
            **_COMMITTER_V2_OPTIONS
        )
        writer.mode("append").partitionBy("delivery_id").parquet(self.path)
        return self._read(delivery_ids)

    def _read(self, delivery_ids: Sequence[int]) -> DataFrame:
        partition_paths = (
            f"{self.path}/delivery_id={delivery_id}" for delivery_id in delivery_ids
        )
        existing_paths = [path for path in partition_paths if exists(self.spark, path)]
        return _read_folders(
            self.spark, existing_paths, self.schema, basePath=self.path
        )


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that returns the first row per ``key``, ranked by ``order``.

    Each batch is written as one segment, and row versions are deduplicated on read. To limit stale
    versions, each batch also compacts one bucket into its segment, in round-robin order. A segment
    is therefore obsolete after ``buckets`` further batches, and the next batch overwrites it.
    Batch IDs must be consecutive, as they are within a single checkpoint.
    """

    spark: SparkSession
    path: str
    schema: Schema
    key: Sequence[str]
    order: str
    bucket_by: str
    buckets: int = 32

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._winners(self._versions().drop("bucket"))

    def merge(
        self,
        rows: DataFrame,
        batch_id: int | None,
        transform: Callable[[DataFrame], DataFrame] | None = None,
        reprocess_filter: str = "false",
    ) -> None:
        """Upsert a batch, applying ``transform`` to it and stored rows matching ``reprocess_filter``.

        To reprocess only stored rows between batches, pass an empty DataFrame and ``batch_id=None``.
        """
        segment = "segment-mended"
        rewrite_filter = reprocess_filter
        if batch_id is not None:
            segment = f"segment-{batch_id % (self.buckets + 1)}"
            rewrite_filter = f"bucket = {batch_id % self.buckets} OR {reprocess_filter}"
        rows = rows.unionByName(
            self._versions(but=segment).filter(rewrite_filter).drop("bucket")
        )
        deduped_df = self._winners(transform(rows) if transform else rows)
        bucketed_df = add_columns(
            deduped_df, bucket=f"pmod(xxhash64({self.bucket_by}), {self.buckets})"
        )
        replace_table(
            bucketed_df.sortWithinPartitions("bucket"), f"{self.path}/{segment}"
        )

    def _versions(self, but: str | None = None) -> DataFrame:
        names = set(iter_entry_names(self.spark, self.path)) - {but}
        segment_paths = [
            f"{self.path}/{name}" for name in names if name.startswith("segment-")
        ]
        # Ignoring missing files is safe: only obsolete segments can be deleted during a read.
        schema = {**self.schema, "bucket": "bigint"}
        return _read_folders(
            self.spark, segment_paths, schema, ignoreMissingFiles="true"
        )

    def _winners(self, rows: DataFrame) -> DataFrame:
        return top_per_group(rows, self.key, self.order, 1).selectExpr(*self.schema)


def _read_folders(
    spark: SparkSession, folders: Sequence[str], schema: Schema, **options: str
) -> DataFrame:
    if not folders:
        return constant_frame(spark, schema)
    return spark.read.schema(to_ddl(schema)).options(**options).parquet(*folders)
