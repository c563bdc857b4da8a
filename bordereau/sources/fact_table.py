"""Fact table storage, partitioned by carrier and submission with files sorted by policy year.

Rows are written without a shuffle, because repartitioning on the partition columns would send a
whole submission to one task. Year is a sort key rather than a partition column, so overwriting a
submission cannot leave stale years behind; Parquet statistics still allow data skipping by year.
"""

import uuid

from pyspark.sql import DataFrame, Row, SparkSession

from bordereau.functions.sql import literal
from bordereau.operators.rows import summarize
from bordereau.sources.files import exists
from bordereau.sources.schemas import FACT, Schema, to_ddl
from bordereau.sources.tables import (
    is_path,
    read_partitioned,
    replace_partitions,
    replace_table,
    require_replaceable,
    writing_side_by_side,
)

SUBMISSION_KEY = ("carrier_code", "submission_id")
STORAGE_SORT_COLUMNS = (*SUBMISSION_KEY, "year")


def read_fact(spark: SparkSession, path: str, schema: Schema = FACT) -> DataFrame:
    """Read a stored fact or history table."""
    return read_partitioned(spark, path, schema, "carrier_code")


def replace_fact(fact: DataFrame, target: str) -> DataFrame:
    """Overwrite the entire fact table and return the stored rows.

    For a path target, the existing table stays readable during the build and is preserved if the
    build fails.
    """
    if is_path(target) and exists(fact.sparkSession, target):
        replace_submissions(fact, target)
        return read_fact(fact.sparkSession, target)
    return replace_table(sort_for_storage(fact), target, SUBMISSION_KEY)


def replace_submissions(
    fact: DataFrame,
    path: str,
    submissions: DataFrame | None = None,
    open_files: int | None = None,
) -> None:
    """Overwrite the given submissions (all by default) with ``fact``, leaving others unchanged.

    A targeted submission with no rows in ``fact`` is truncated. The operation is idempotent and
    safe to retry after a partial failure.

    If each task's rows are already sorted by year, set ``open_files`` to the maximum number of
    submissions per task to write without another sort.
    """
    spark = fact.sparkSession
    schema = dict(fact.dtypes)
    require_fact_table(spark, path)
    existing = _find_stored_submissions(spark, path, schema, submissions)
    if open_files:
        with writing_side_by_side(spark, open_files):
            replace_partitions(fact, path, SUBMISSION_KEY)
    else:
        replace_partitions(sort_for_storage(fact), path, SUBMISSION_KEY)
    # Unchanged files mean a submission received no rows. Querying ``fact`` would recompute it.
    for submission in existing and existing & _find_stored_submissions(
        spark, path, schema, submissions
    ):
        _truncate_submission_partition(spark, path, schema, submission)


def sort_for_storage(fact: DataFrame) -> DataFrame:
    """Sort rows within each partition by submission and year."""
    return fact.sortWithinPartitions(*STORAGE_SORT_COLUMNS)


def require_fact_table(spark: SparkSession, path: str) -> None:
    """Raise if the directory contains anything other than a fact or history table."""
    require_replaceable(spark, path, SUBMISSION_KEY)


def _find_stored_submissions(
    spark: SparkSession, path: str, schema: Schema, submissions: DataFrame | None
) -> set[Row]:
    """Return the stored submissions, each with a hash of one of its file paths.

    The result is limited to ``submissions`` if provided. No data columns are read.
    """
    if not exists(spark, path):
        return set()
    files_df = read_fact(spark, path, schema).selectExpr(
        *SUBMISSION_KEY, "input_file_name() AS file"
    )
    stored_df = summarize(files_df, SUBMISSION_KEY, file="min(xxhash64(file))")
    if submissions is not None:
        stored_df = stored_df.join(submissions, list(SUBMISSION_KEY), "semi")
    return set(stored_df.collect())


def _truncate_submission_partition(
    spark: SparkSession, path: str, schema: Schema, submission: Row
) -> None:
    """Truncate one partition with a static overwrite, since a dynamic overwrite cannot empty it."""
    view_name = f"fact_{uuid.uuid4().hex}"
    partition_spec = ", ".join(
        f"{key} = {literal(submission[key] or None)}" for key in SUBMISSION_KEY
    )
    null_values = ", ".join("NULL" for name in schema if name not in SUBMISSION_KEY)
    reader = spark.read.schema(to_ddl(schema)).option(
        "partitionOverwriteMode", "static"
    )
    reader.parquet(path).createTempView(view_name)
    try:
        spark.sql(
            f"INSERT OVERWRITE {view_name} PARTITION ({partition_spec}) SELECT {null_values} LIMIT 0"
        )
    finally:
        spark.catalog.dropTempView(view_name)
