"""Test cross-polytope LSH search against brute-force nearest neighbours."""

import numpy as np
import pyarrow as pa
import pytest

from conceptspace.llm import queries
from conceptspace.llm.cross_polytope import CrossPolytopeLSH, hadamard_transform
from conceptspace.llm.vector_search import VectorIndex
from conceptspace.operators import joins, tiles
from tests.support.compare import assert_same_rows, collect_rows


def embeddings(vectors, ids=None) -> pa.Table:
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    conflicting_columns = dict.fromkeys(
        ["bucket", "buckets", "score", "rank"], pa.repeat("mine", len(ids))
    )
    vectors = pa.array(list(vectors), pa.list_(pa.float32()))
    return pa.table({"vec_id": ids, "embedding": vectors, **conflicting_columns})


def exact_neighbours(vectors: np.ndarray, query_ids) -> list[tuple]:
    neighbours = []
    for query_id in query_ids:
        distances = np.sqrt(
            ((vectors.astype(float) - vectors[query_id]) ** 2).sum(axis=1)
        )
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable").tolist()
            if vec_id != query_id
        ]
        neighbours += [
            (query_id, rank, vec_id, distances[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:10], 1)
        ]
    return neighbours


@pytest.mark.parametrize("kind", ["unit", "off centre and of any length"])
def test_recall_is_high_and_scores_are_exact(spark, folder_of, kind):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((6000, 48))
    if kind == "unit":
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    else:
        vectors = 500 + vectors * rng.lognormal(size=(6000, 1))
    vectors = vectors.astype(np.float32)
    actual = collect_rows(
        queries.nearest_neighbours(spark, folder_of(embeddings=embeddings(vectors)))
    )
    expected = exact_neighbours(vectors, range(0, 6000, 100))
    assert sorted((row["query_id"], row["rank"]) for row in actual) == [
        row[:2] for row in expected
    ]
    expected_pairs = {(query_id, vec_id) for query_id, _, vec_id, _ in expected}
    assert sum(
        (row["query_id"], row["vec_id"]) in expected_pairs for row in actual
    ) >= 0.95 * len(expected)
    for row in actual:
        difference = vectors[row["query_id"]].astype(float) - vectors[row["vec_id"]]
        assert row["score"] == pytest.approx(np.linalg.norm(difference), rel=1e-12)


def test_ties_among_many_duplicate_vectors_break_by_smallest_id(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(tiles, "MAX_BLOCK_BYTES", 100_000)
    vectors = np.random.default_rng(1).standard_normal((3000, 8)).astype(np.float32)
    vectors[::3] = vectors[0]
    vectors_df = spark.createDataFrame(embeddings(vectors))
    result_df = VectorIndex.build(vectors_df).search(
        vectors_df.filter("vec_id % 30 = 0")
    )
    assert_same_rows(
        collect_rows(result_df), exact_neighbours(vectors, range(0, 3000, 30))
    )


def test_sparse_buckets_fall_back_to_exhaustive_search(spark):
    vectors = np.random.default_rng(2).standard_normal((200, 16)).astype(np.float32)
    vectors_df = spark.createDataFrame(embeddings(vectors))
    result_df = VectorIndex.build(vectors_df, tables=1, bucket_rows=1).search(
        vectors_df, probes=1
    )
    assert_same_rows(collect_rows(result_df), exact_neighbours(vectors, range(200)))


def test_handles_invalid_vectors_and_duplicate_or_null_ids(spark, folder_of):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [np.nan, 1.0], [np.inf, 1.0]]
    vectors = [[1, 0], [1, 0], [4, 4], [1, 2], [1, 9], [4], [1, 0], *invalid_vectors]
    ids = [0, 0, 1, 2, 2, 3, None, *range(100, 700, 100)]
    result_df = queries.nearest_neighbours(
        spark, folder_of(embeddings=embeddings(vectors, ids))
    )
    assert result_df.schema.simpleString() == (
        "struct<query_id:bigint,rank:int,vec_id:bigint,score:double>"
    )
    assert_same_rows(
        collect_rows(result_df), [(0, 1, 2, 2.0), (0, 2, 3, 3.0), (0, 3, 1, 5.0)]
    )


def test_empty_input_returns_no_rows(spark, folder_of):
    assert (
        collect_rows(
            queries.nearest_neighbours(spark, folder_of(embeddings=embeddings([])))
        )
        == []
    )


def test_fast_transform_matches_hadamard_matrix():
    h2 = np.array([[1.0, 1.0], [1.0, -1.0]]) / np.sqrt(2)
    assert hadamard_transform(np.eye(8)) == pytest.approx(np.kron(h2, np.kron(h2, h2)))


def test_probe_sequence_starts_at_query_bucket_and_covers_all_buckets():
    vectors = np.random.default_rng(3).standard_normal((50, 3))
    lsh = CrossPolytopeLSH.around(vectors, tables=2, bits=7, seed=0)
    assert np.array_equal(lsh.probes(vectors, 1), lsh.buckets(vectors))
    assert np.array_equal(
        np.sort(lsh.probes(vectors, 999)), np.tile(np.arange(256), (50, 1))
    )
    assert np.array_equal(
        lsh.probes(vectors, 9)[:, :9], lsh.probes(vectors, 999)[:, :9]
    )


def test_collision_rate_is_high_within_clusters_and_low_between_clusters():
    rng = np.random.default_rng(4)
    vectors = np.repeat(rng.standard_normal((200, 32)), 10, axis=0) + rng.normal(
        0, 0.1, (2000, 32)
    )
    buckets = CrossPolytopeLSH.around(vectors, tables=8, bits=10, seed=0).buckets(
        vectors
    )
    collisions = (buckets[::10, None] == buckets).any(axis=2)
    same_cluster = np.arange(200)[:, None] == np.arange(2000) // 10
    assert (
        collisions[same_cluster].mean() > 0.98
        and collisions[~same_cluster].mean() < 0.03
    )
