"""State store settings. They cannot be changed after a streaming query first starts."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Default to the off-heap RocksDB state store for queries started in the block.

    Explicit session settings take precedence. A query copies the settings when it starts, so the
    session configuration is restored on exit.
    """
    unset_keys = [key for key in _ROCKSDB_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
