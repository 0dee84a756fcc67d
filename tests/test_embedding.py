"""Tests that projecting new rows into concept space avoids copying the term embeddings."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import PandasCogroupedOps

from conceptspace.functions.blocks import reconstruct_embeddings, with_embeddings
from conceptspace.operators.embedding import embed


def test_block_multiplication_avoids_copying_term_embeddings(spark, monkeypatch):
    rng = np.random.default_rng(0)
    v = rng.random((2000, 200))
    sigma = 1 + rng.random(200)
    order = rng.permutation(2000)
    terms = with_embeddings(pa.table({"term_idx": order}), v[order] * sigma)
    rows = pa.table({"key": [1], "indices": [np.arange(2000)], "weights": [v[:, 0]]})
    monkeypatch.setattr(
        PandasCogroupedOps, "applyInArrow", lambda _, multiply, schema: multiply
    )
    multiply = embed(
        spark.createDataFrame(rows), spark.createDataFrame(terms[:1]), sigma
    )
    tracemalloc.start()
    try:
        embedded, (_, peak_bytes) = (
            multiply(rows, terms),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert reconstruct_embeddings(embedded)[0] == pytest.approx(v[:, 0] @ v, rel=1e-12)
    assert peak_bytes < 1.5 * v.nbytes
