"""SparkSession setup for the CLI. Library functions use the caller's session."""

from pyspark.sql import SparkSession

from bordereau.sources.workspace import is_local

# Applied unless overridden by spark-submit or the cluster configuration.
DEFAULT_SETTINGS = {
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Guard against custom rules generating a method too large for the JVM to JIT-compile.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def get_session() -> SparkSession:
    """Return the active session unchanged, or create one with the default settings."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    spark = (
        SparkSession.builder.appName("bordereau")
        .config("spark.ui.enabled", "false")
        # Numeric overflow must fail the run instead of wrapping around.
        .config("spark.sql.ansi.enabled", "true")
        .getOrCreate()
    )
    defaults = dict(DEFAULT_SETTINGS)
    if is_local(spark):
        # AQE cannot coalesce the default 200 shuffle partitions in stateful streaming queries.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark
