"""Tests that large searches neither shuffle replicated vectors nor hold whole tiles in memory."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array_repeat, col
from pyspark.sql.types import StructType

from conceptspace.functions.blocks import matrix_to_list_column
from conceptspace.operators import joins, neighbours, probing, screening, sweeps, tiles
from conceptspace.operators.neighbours import earlier_only, nearest
from tests.test_neighbours import (
    COSINES,
    NUM_VECTORS,
    GROUPS,
    KEYS,
    TIMESTAMPS,
    VECTORS,
    assert_neighbour_lists,
    make_query_and_candidate_dfs,
)


@pytest.fixture
def vectors(spark):
    columns = {
        "record_id": KEYS,
        "vec": matrix_to_list_column(VECTORS),
        "group": GROUPS,
        "time": TIMESTAMPS,
    }
    return spark.createDataFrame(pa.table(columns)).repartition(9)


@pytest.fixture
def many_blocks_and_no_tiles(monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(sweeps, "HELD_BYTES", 40_000)
    monkeypatch.setattr(sweeps, "STRIPE_BYTES", 40_000)
    monkeypatch.setattr(
        tiles, "_by_tile", lambda *_: pytest.fail("vectors were copied to tiles")
    )


def test_sweep_compares_each_pair_once_and_partitions_both_sides(
    vectors, many_blocks_and_no_tiles
):
    def count_task_rows(buffered_blocks, streamed_blocks):
        yield pa.record_batch(
            {
                "held": [sum(map(len, buffered_blocks))],
                "passed": [sum(map(len, streamed_blocks))],
            }
        )

    schema = StructType.fromDDL("held bigint, passed bigint")
    with sweeps.sweeping(vectors.sparkSession) as materialize:
        packed_vectors = sweeps.pack(vectors)
        row_counts = np.array(
            materialize(
                sweeps.sweep(packed_vectors, packed_vectors, count_task_rows, schema)
            ).collect()
        )
    assert (
        row_counts.prod(axis=1).sum() == NUM_VECTORS**2
        and row_counts.max() < NUM_VECTORS / 2
    )


def test_block_size_is_bounded_with_skewed_query_partitions(spark, monkeypatch):
    def compute_task_stats(buffered_blocks, streamed_blocks):
        keys = pa.concat_tables(buffered_blocks)["id"].to_pylist()
        num_candidates = sum(map(len, streamed_blocks))
        buffered_bytes = sum(block.nbytes for block in buffered_blocks)
        yield pa.record_batch(
            {"size": [buffered_bytes], "keys": [keys], "met": [num_candidates]}
        )

    monkeypatch.setattr(sweeps, "HELD_BYTES", 16 << 20)
    keys_df = spark.range(24_000, numPartitions=1).union(
        spark.range(24_000, 24_100, 1, 100)
    )
    queries_df = keys_df.withColumn("vec", array_repeat(col("id") + 1.0, 500))
    schema = StructType.fromDDL("size bigint, keys array<bigint>, met bigint")
    with sweeps.sweeping(spark) as materialize:
        packed_inputs = sweeps.pack(queries_df), sweeps.pack(
            spark.range(5, numPartitions=1)
        )
        task_stats = materialize(
            sweeps.sweep(*packed_inputs, compute_task_stats, schema)
        ).collect()
    assert sorted(key for task in task_stats for key in task.keys) == list(
        range(24_100)
    )
    assert {task.met for task in task_stats} == {5}
    assert max(task.size for task in task_stats) <= 2 * sweeps.HELD_BYTES


def test_neighbours_are_exact_across_blocks(vectors, many_blocks_and_no_tiles):
    neighbours_df = nearest(
        *make_query_and_candidate_dfs(vectors, "time"), restriction=earlier_only("time")
    )
    assert_neighbour_lists(neighbours_df, TIMESTAMPS[:, None] > TIMESTAMPS)
    assert_neighbour_lists(
        screening.knn_self_join(make_query_and_candidate_dfs(vectors)[0], "other")
    )


def test_groups_below_screening_threshold_skip_rescoring(vectors, monkeypatch):
    monkeypatch.setattr(tiles, "MAX_BLOCK_BYTES", 20_000)
    monkeypatch.setattr(screening, "PAIRS_WORTH_SCREENING", NUM_VECTORS**2)
    monkeypatch.setattr(
        screening, "_rescore", lambda *_: pytest.fail("vectors were fetched")
    )
    neighbours_df = screening.knn_self_join(
        make_query_and_candidate_dfs(vectors, "group")[0], "other", within="group"
    )
    assert_neighbour_lists(neighbours_df, GROUPS[:, None] == GROUPS)


def test_queries_are_not_replicated_per_probed_cell(vectors, many_blocks_and_no_tiles):
    rows = probing.nearly_nearest(*make_query_and_candidate_dfs(vectors)).collect()
    thresholds = dict(zip(KEYS, np.sort(COSINES, axis=1)[:, -10]))
    assert (
        sum(row.weight >= thresholds[row.record_id] - 1e-9 for row in rows)
        >= 0.95 * 10 * NUM_VECTORS
    )


def test_candidates_are_sorted_only_once(
    vectors, many_blocks_and_no_tiles, monkeypatch
):
    def assert_sorted_and_sweep(queries, candidates, *args):
        for block in sweeps.unpack(candidates.table.toArrow()["pack"]):
            assert np.all(np.diff(block.column(0)) < 0)
            assert (
                neighbours._sort_by_key(block, neighbours._SelectionCriteria()) is block
            )
        return sweeps.sweep(queries, candidates, *args)

    monkeypatch.setattr(neighbours, "sweep", assert_sorted_and_sweep)
    assert_neighbour_lists(nearest(*make_query_and_candidate_dfs(vectors)))
    assert_neighbour_lists(
        screening.knn_self_join(make_query_and_candidate_dfs(vectors)[0], "other")
    )
