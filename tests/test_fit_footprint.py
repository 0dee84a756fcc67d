"""Tests for peak disk and task memory usage during model fitting."""

import numpy as np
import pytest

from conceptspace import Lexicon
from conceptspace.operators import gram, lanczos, svd
from conceptspace.operators.matrix import build_matrix
from conceptspace.operators.summation import sum_over_batches
from tests.test_factorization import CORPUS_SCHEMA, random_questions


def test_wide_block_is_multiplied_in_bounded_chunks(spark, monkeypatch):
    def spy_sum_over_batches(df, add_batch, shape, tasks):
        assert 8 * np.prod(shape) <= lanczos.BLOCK_BYTES
        return sum_over_batches(df, add_batch, shape, tasks)

    monkeypatch.setattr(lanczos, "BLOCK_BYTES", 8 * 20 * 4)
    monkeypatch.setattr(gram, "sum_over_batches", spy_sum_over_batches)
    rng = np.random.default_rng(0)
    dense = rng.random((30, 20))
    block = rng.random((20, 10))
    rows = [(key, list(range(20)), row.tolist()) for key, row in enumerate(dense)]
    matrix_df = spark.createDataFrame(
        rows, "key int, indices array<int>, weights array<double>"
    )
    with gram.gram_operator(matrix_df, 20, dense.size) as multiply:
        assert multiply(block) == pytest.approx(dense.T @ dense @ block, rel=1e-12)


def test_intermediate_matrix_is_released_before_factors_are_stored(spark, monkeypatch):
    matrix = build_matrix(
        spark.createDataFrame(random_questions(90, 40), CORPUS_SCHEMA), Lexicon()
    )
    calls = []
    monkeypatch.setattr(svd, "release", lambda *_: calls.append("release"))
    monkeypatch.setattr(svd, "_project", lambda *_: calls.append("store"))
    svd.truncated_svd(matrix, concepts=5)
    assert calls == ["release", "store", "store"]
