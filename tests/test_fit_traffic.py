"""Tests for shuffle, spill and write volume during model fitting and evaluation."""

import dataclasses

import numpy as np
import pytest

from conceptspace import Lexicon, LsaModel
from conceptspace.operators import gram, joins, matrix, svd
from conceptspace.operators.summation import sum_over_batches
from tests.support.brute_force import BruteForceModel
from tests.test_factorization import CORPUS_SCHEMA, random_questions

QUESTIONS = random_questions(300, 80)
SIZES = {"vocabulary_size": 80, "concepts": 40}


@pytest.fixture(scope="module")
def model(spark):
    return LsaModel.fit(spark.createDataFrame(QUESTIONS, CORPUS_SCHEMA), **SIZES)


def test_partition_count_scales_with_text_size(spark, monkeypatch):
    num_tasks = 4 * max(spark.sparkContext.defaultParallelism, 8)
    text_bytes = sum(len(row["text"] or "") for row in QUESTIONS)
    monkeypatch.setattr(matrix, "TASK_TEXT_BYTES", text_bytes // num_tasks)
    monkeypatch.setattr(
        matrix, "matrix_of_bags", lambda bags_df, _: bags_df.rdd.getNumPartitions()
    )
    assert (
        matrix.build_matrix(spark.createDataFrame(QUESTIONS, CORPUS_SCHEMA), Lexicon())
        >= num_tasks
    )


@pytest.mark.parametrize(("broadcast_bytes", "moved"), [(32 << 20, 31), (0, 331)])
def test_shuffles_only_duplicates_unless_over_broadcast_limit(
    model, monkeypatch, broadcast_bytes, moved
):
    def spy_merge_copies(df):
        assert df.count() == moved
        return matrix.merge_copies(df)

    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(svd, "merge_copies", spy_merge_copies)
    sigma = svd.truncated_svd(model.matrix, SIZES["concepts"]).sigma
    assert sigma == pytest.approx(BruteForceModel(QUESTIONS, **SIZES).sigma, rel=1e-10)


def test_partitions_beyond_core_count_do_not_add_aggregation_tasks(spark, monkeypatch):
    def spy_sum_over_batches(df, add_batch, shape, tasks):
        assert (df.rdd.getNumPartitions(), tasks) == (3 * cores, cores)
        return sum_over_batches(df, add_batch, shape, tasks)

    cores = spark.sparkContext.defaultParallelism
    rng = np.random.default_rng(0)
    monkeypatch.setattr(gram, "MAX_TASK_ENTRIES", 100)
    monkeypatch.setattr(gram, "sum_over_batches", spy_sum_over_batches)
    dense = rng.random((15 * cores, 20))
    block = rng.random((20, 4))
    rows = [(key, list(range(20)), row.tolist()) for key, row in enumerate(dense)]
    matrix_df = spark.createDataFrame(
        rows, "key int, indices array<int>, weights array<double>"
    )
    with gram.gram_operator(matrix_df, 20, dense.size) as multiply:
        assert multiply(block) == pytest.approx(dense.T @ dense @ block, rel=1e-12)
    assert [
        gram.num_aggregation_tasks(count, cores=8) for count in (2, 8, 64, 597)
    ] == [2, 8, 8, 80]
