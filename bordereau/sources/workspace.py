"""Scratch storage that is shared by all executors and survives executor loss.

Data is stored under ``spark.checkpoint.dir``. Reads are lazy, so a table is deleted only when a
context manager scopes its lifetime. Set a retention policy on the directory to clean up the rest.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from bordereau.sources.files import remove_tree

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_CLEANUP_STACK: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in scratch storage."""
    return f"{_shared_folder(spark)}/bordereau/{purpose}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame, purpose: str) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back, truncating its lineage."""
    return _write_and_reload(frame, _table_path(frame.sparkSession, purpose))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """Materialize the result of ``compute``, then delete its intermediate tables."""
    path = _table_path(spark, purpose)
    with working_tables():
        return _write_and_reload(compute(), path)


@contextmanager
def working_tables() -> Iterator[None]:
    """Delete the tables this thread materializes in the block on exit, even after an error.

    DataFrames that read them are invalid afterwards. When nested, the innermost block owns a table.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_CLEANUP_STACK.reset, _CLEANUP_STACK.set(cleanup_stack))
        yield


@contextmanager
def temporary_table(frame: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the new scratch directory when the block exits."""
    path = scratch_path(frame.sparkSession, purpose)
    try:
        yield _write_and_reload(frame, path)
    finally:
        remove_tree(frame.sparkSession, path)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame; faster than :func:`materialize` for narrow data in iterative jobs."""
    sc = frame.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_shared_folder(frame.sparkSession))
    return frame.checkpoint()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.conf.get("spark.master").partition("[")[0] == "local"


def _table_path(spark: SparkSession, purpose: str) -> str:
    path = scratch_path(spark, purpose)
    if cleanup_stack := _CLEANUP_STACK.get():
        cleanup_stack.callback(remove_tree, spark, path)
    return path


def _write_and_reload(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _shared_folder(spark: SparkSession) -> str:
    if checkpoint_dir := spark.conf.get(SHARED_FOLDER_SETTING, None):
        return checkpoint_dir.rstrip("/")
    if checkpoint_dir := spark.sparkContext.getCheckpointDir():
        return checkpoint_dir
    if is_local(spark):
        return _local_temp_dir()
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
    )


@cache
def _local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="bordereau-")
