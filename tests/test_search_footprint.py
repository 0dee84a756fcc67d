"""Tests for per-task memory usage and broadcast cleanup in nearest-neighbour search."""

from unittest.mock import patch

from pyspark import Broadcast, SparkContext
from pyspark.sql.functions import array_repeat, col

from conceptspace.operators.neighbours import nearest
from conceptspace.sources.scratch import BATCH_BYTES


def create_uniform_vector_df(spark, count, dimension, key_column):
    vector_expr = array_repeat(col("id") + 1.0, dimension)
    return (
        spark.range(count, numPartitions=1)
        .select("id", vector_expr)
        .toDF(key_column, "vec")
    )


def test_small_query_set_reads_candidates_in_bounded_batches(spark):
    def enforce_batch_size_limit(batches):
        for batch in batches:
            if batch.nbytes > 1.25 * BATCH_BYTES:
                raise MemoryError(batch.nbytes)
            yield batch

    candidates_df = create_uniform_vector_df(spark, 8000, 500, "other")
    size_checked_df = candidates_df.mapInArrow(
        enforce_batch_size_limit, candidates_df.schema
    )
    neighbours_df = nearest(
        create_uniform_vector_df(spark, 1, 500, "query"), size_checked_df, top_n=2
    )
    assert sorted(row.other for row in neighbours_df.collect()) == [7998, 7999]


def test_consecutive_searches_destroy_query_broadcasts(spark):
    def spy_on(cls, method_name):
        return patch.object(
            cls, method_name, autospec=True, side_effect=getattr(cls, method_name)
        )

    input_dfs = create_uniform_vector_df(
        spark, 2, 4, "query"
    ), create_uniform_vector_df(spark, 20, 4, "other")
    with spy_on(SparkContext, "broadcast") as broadcast_spy, spy_on(
        Broadcast, "destroy"
    ) as destroy_spy:
        result_dfs = [nearest(*input_dfs) for _ in range(2)]
    assert broadcast_spy.call_count == destroy_spy.call_count == 2
    assert [df.count() for df in result_dfs] == [20, 20]
