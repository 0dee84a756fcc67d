"""Tests for the size of the Arrow batches passed to Python tasks."""

from pyspark.sql import functions as F
from pyspark.sql.functions import rpad

from conceptspace.operators.summation import sum_over_batches


def test_wide_rows_are_split_into_small_batches(spark):
    def record_batch_size(acc, batch):
        acc[:] = max(acc[0], batch.nbytes), acc[1] + batch.num_rows

    wide_df = spark.range(40, numPartitions=1).select(rpad(F.hex("id"), 1 << 20, "x"))
    max_batch_bytes, num_rows = sum_over_batches(wide_df, record_batch_size, (2,))
    assert max_batch_bytes < 10 << 20 and num_rows == 40
