"""Table readers and writers.

A location is the path of a Parquet file or directory, ``csv:<path>`` or a path ending in ``.csv``
for CSV with a header, or ``table:<name>`` for a table in Spark's catalog.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bordereau.functions.codes import NULL_TOKEN
from bordereau.functions.sql import named
from bordereau.operators.rows import constant_frame
from bordereau.sources.files import iter_entry_names, exists
from bordereau.sources.schemas import Schema, to_ddl

_TABLE_PREFIX = "table:"
_CSV_PREFIX = "csv:"

_STREAM_METADATA_DIR = "_spark_metadata"

_MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_ROW_GROUP_SIZE_SETTING = "parquet.block.size"
_DEFAULT_ROW_GROUP_BYTES = 128 * 1024 * 1024


def read_table(spark: SparkSession, location: str, schema: Schema) -> DataFrame:
    """Read a table and enforce the schema's columns and types.

    The read fails on a missing column, a mismatched CSV header or a value that does not fit its
    type. By default, Spark would silently return nulls.
    """
    if _is_csv(location):
        return spark.read.csv(
            location.removeprefix(_CSV_PREFIX),
            schema=to_ddl(schema),
            header=True,
            enforceSchema=False,
            escape='"',
            nullValue=NULL_TOKEN,
            mode="FAILFAST",
        )
    if location.startswith(_TABLE_PREFIX):
        return conform_to_schema(
            spark.table(location.removeprefix(_TABLE_PREFIX)), schema
        )
    return conform_to_schema(spark.read.parquet(location), schema)


def conform_to_schema(frame: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns and cast them to their declared types."""
    cast_exprs = {name: f"CAST(`{name}` AS {dtype})" for name, dtype in schema.items()}
    return frame.selectExpr(*named(cast_exprs))


def read_parquet(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read Parquet files known to match the schema, skipping schema inference."""
    return spark.read.schema(to_ddl(schema)).parquet(path)


def read_published(spark: SparkSession, location: str, schema: Schema) -> DataFrame:
    """Read a table written by :func:`replace_table`, preserving declared partition column types."""
    if not is_path(location):
        return read_table(spark, location, schema)
    return read_parquet(spark, location, schema).selectExpr(*schema)


def read_stored(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a Parquet table maintained by this library, treating a missing path as empty."""
    if not exists(spark, path):
        return constant_frame(spark, schema)
    return read_published(spark, path, schema)


def read_partitioned(
    spark: SparkSession, path: str, schema: Schema, partition_col: str
) -> DataFrame:
    """Like :func:`read_stored`, for a table partitioned by a non-null string column.

    Partition paths encode empty strings and nulls alike, so nulls are restored to empty strings.
    """
    stored_df = read_stored(spark, path, schema)
    return stored_df.withColumn(partition_col, F.expr(f"coalesce({partition_col}, '')"))


def is_path(location: str) -> bool:
    """Return whether the location is a Parquet path rather than CSV or a catalog table."""
    return not (location.startswith(_TABLE_PREFIX) or _is_csv(location))


def replace_table(
    frame: DataFrame, target: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the target with the DataFrame as Parquet and return the written table."""
    writer = frame.write.format("parquet").mode("overwrite").partitionBy(*partition_by)
    if target.startswith(_TABLE_PREFIX):
        writer.saveAsTable(target.removeprefix(_TABLE_PREFIX))
    else:
        require_replaceable(frame.sparkSession, target, partition_by)
        writer.save(target, partitionOverwriteMode="static")
    return read_published(frame.sparkSession, target, dict(frame.dtypes))


def replace_partitions(
    frame: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Overwrite only the partitions present in the DataFrame (dynamic partition overwrite).

    Existing partitions stay in place until all the new ones are fully written.
    """
    require_replaceable(frame.sparkSession, path, partition_by)
    writer = frame.write.format("parquet").mode("overwrite").partitionBy(*partition_by)
    writer.save(path, partitionOverwriteMode="dynamic")


@contextmanager
def writing_side_by_side(spark: SparkSession, open_files: int) -> Iterator[None]:
    """Temporarily enable concurrent output writers so that partitioned writes skip the sort.

    Each task keeps one file open per output partition and should write at most ``open_files``
    partitions. The open files share the memory budget of one Parquet row group.
    """
    default_size = spark._jsc.hadoopConfiguration().get(
        _ROW_GROUP_SIZE_SETTING, str(_DEFAULT_ROW_GROUP_BYTES)
    )
    row_group_size = (
        int(spark.conf.get(_ROW_GROUP_SIZE_SETTING, default_size)) // open_files
    )
    # At the writer limit, Spark would fall back to sorting the remaining rows and lose their order.
    settings = {
        _MAX_WRITERS_SETTING: 2**31 - 1,
        _ROW_GROUP_SIZE_SETTING: row_group_size,
    }
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def require_replaceable(
    spark: SparkSession, path: str, partition_by: Sequence[str]
) -> None:
    """Validate the target's layout to avoid overwriting unrelated data at a mistyped path."""
    if not is_path(path):
        raise ValueError(f"{path} is not the path of a Parquet table")
    allowed_prefixes = ("_", ".", f"{partition_by[0]}=" if partition_by else "part-")
    for name in iter_entry_names(spark, path):
        if name == _STREAM_METADATA_DIR or not name.startswith(allowed_prefixes):
            raise FileExistsError(
                f"{path} holds {name}, so it is not a table of this job"
            )


def _is_csv(location: str) -> bool:
    return location.startswith(_CSV_PREFIX) or location.endswith(".csv")
