"""Choose partition counts based on cluster parallelism and data size."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conceptspace.operators.joins import estimate_row_bytes


def get_parallelism(df: DataFrame) -> int:
    """Return the cluster's default parallelism."""
    return df.sparkSession.sparkContext.defaultParallelism


def estimate_num_tasks(df: DataFrame, bytes_per_task: int) -> int:
    """Estimate the tasks needed to use all cores and keep each to roughly ``bytes_per_task`` or less."""
    total_bytes = df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0
    return max(get_parallelism(df), math.ceil(total_bytes / bytes_per_task))


def rebalance_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan with few splits, which may be skewed; return a large scan unchanged."""
    if df.rdd.getNumPartitions() > 2 * get_parallelism(df):
        return df
    return df.repartition(get_parallelism(df), df.columns[0])
