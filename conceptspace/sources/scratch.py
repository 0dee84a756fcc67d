"""Intermediate tables, written to shared storage so they survive executor loss."""

import functools
import uuid
import weakref
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import Broadcast, SparkContext
from pyspark.sql import DataFrame, SparkSession

from conceptspace.sources.filesystem import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_WAREHOUSE_SETTING = "spark.sql.warehouse.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Approximate Arrow input batch size for Python tasks, regardless of row width.
BATCH_BYTES = 8 << 20

_block_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "block_folder", default=None
)
_table_folders: weakref.WeakKeyDictionary[DataFrame, TemporaryFolder] = (
    weakref.WeakKeyDictionary()
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to its warehouse directory."""
    return (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get(_WAREHOUSE_SETTING)
    )


@functools.cache
def _get_application_folder(sc: SparkContext, parent: str) -> TemporaryFolder:
    folder = TemporaryFolder(sc, parent)
    folder.remove_at_exit()
    return folder


def _get_current_folder(spark: SparkSession) -> TemporaryFolder:
    return _block_folder.get() or _get_application_folder(
        spark.sparkContext, get_shared_folder(spark)
    )


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared folder, cleaned up by the time the application exits."""
    return f"{_get_current_folder(spark).path}/{name}-{uuid.uuid4().hex}"


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


@contextmanager
def one_off_job(spark: SparkSession) -> Iterator[None]:
    """Enable small Arrow batches and shuffle file cleanup for a result computed only once."""
    with (
        session_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"),
        session_setting(spark, _BATCH_BYTES_SETTING, str(BATCH_BYTES)),
    ):
        yield


def _write_scratch_table(
    parent: TemporaryFolder, df: DataFrame, **options: str
) -> DataFrame:
    spark = df.sparkSession
    folder = TemporaryFolder(spark.sparkContext, parent.path)
    path = f"{folder.path}/table"
    with one_off_job(spark):
        df.write.options(**options).parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _table_folders[table] = folder
    return table


def materialize(df: DataFrame, **options: str) -> DataFrame:
    """Write ``df`` to a Parquet table in the shared folder and return that table.

    This truncates the lineage, gives downstream plans accurate sizes and enables column pruning.
    A table returned by this function is not written again. ``options`` are passed to the writer.
    """
    if df in _table_folders:
        return df
    return _write_scratch_table(_get_current_folder(df.sparkSession), df, **options)


def release(*tables: DataFrame) -> None:
    """Delete tables written by ``materialize``. They must not be read afterwards."""
    for table in tables:
        _table_folders.pop(table).remove()


@contextmanager
def short_lived_tables(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the scratch tables created in this context on exit.

    Yields a function that materializes a result in the enclosing scope, so it survives cleanup.
    """
    parent = _get_current_folder(spark)
    folder = TemporaryFolder(spark.sparkContext, parent.path)
    token = _block_folder.set(folder)
    try:
        yield functools.partial(_write_scratch_table, parent)
    finally:
        _block_folder.reset(token)
        folder.remove()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` and unpersist it on exit. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


@contextmanager
def shared(df: DataFrame, value: object) -> Iterator[Broadcast]:
    """Broadcast a bounded-size ``value`` in the session of ``df`` and destroy it on exit."""
    broadcast = df.sparkSession.sparkContext.broadcast(value)
    try:
        yield broadcast
    finally:
        broadcast.destroy()
