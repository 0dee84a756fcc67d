"""Tests for the input read by each k-means iteration."""

import numpy as np
import pyarrow as pa
import pytest

from conceptspace.functions.blocks import matrix_to_list_column
from conceptspace.operators import clustering
from conceptspace.operators.summation import sum_over_batches
from tests.test_neighbours import NUM_VECTORS, KEYS, VECTORS


def test_kmeans_iteration_reads_packed_vector_blocks(spark, monkeypatch):
    rows_read = []

    def spy_sum_over_batches(df, *args):
        rows_read.append(df.count())
        return sum_over_batches(df, *args)

    monkeypatch.setattr(clustering, "sum_over_batches", spy_sum_over_batches)
    vectors_df = spark.createDataFrame(
        pa.table({"key": KEYS, "vec": matrix_to_list_column(VECTORS)})
    )
    centroids = clustering.fit_centroids(vectors_df.repartition(3), 5, max_passes=1)
    assignments = np.argmax(VECTORS @ centroids.boundaries.T, axis=1)
    means = np.array(
        [VECTORS[assignments == cluster].mean(axis=0) for cluster in range(5)]
    )
    assert (
        centroids.means == pytest.approx(means) and max(rows_read) < NUM_VECTORS / 100
    )
