"""Streaming file source for feeds."""

from pyspark.sql import DataFrame, SparkSession

from bordereau.sources.files import is_file
from bordereau.sources.schemas import Schema, to_ddl


def read_arrivals(
    spark: SparkSession, source: str, schema: Schema, files_per_batch: int | None = None
) -> DataFrame:
    """Read a directory of incoming Parquet files, or a single file, as a streaming DataFrame."""
    reader = spark.readStream.schema(to_ddl(schema))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_file(spark, source):
        # The file source accepts only directories and globs, so convert the file path to a glob.
        source = f"{source[:-1]}[{source[-1]}]"
    return reader.parquet(source)
