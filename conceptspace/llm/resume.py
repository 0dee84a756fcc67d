"""Checkpoint the output of each step of a long job so it can resume after an interruption."""

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from conceptspace.sources.filesystem import list_child_names, is_write_complete
from conceptspace.sources.scratch import short_lived_tables

_log = logging.getLogger(__name__)


def load_or_compute(
    spark: SparkSession, checkpoint_dir: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load a completed Parquet checkpoint, calling ``compute`` to create it only if none exists.

    Each attempt writes to its own subdirectory, so partial output from an interrupted attempt is
    neither read nor deleted. Scratch tables created by ``compute`` are released after the write.
    """
    sc = spark.sparkContext
    attempt_paths = (
        f"{checkpoint_dir}/{name}" for name in list_child_names(sc, checkpoint_dir)
    )
    path = next(
        (attempt for attempt in attempt_paths if is_write_complete(sc, attempt)), None
    )
    if path is None:
        path = f"{checkpoint_dir}/attempt-{uuid.uuid4().hex}"
        with short_lived_tables(spark):
            compute().write.parquet(path)
    df = spark.read.parquet(path)
    _log.info("%s holds %d rows", path, df.count())
    return df
