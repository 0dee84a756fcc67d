"""Tests comparing each vector join strategy with a dense matrix product."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.types import StructType

from conceptspace.functions.blocks import SparseRows, matrix_to_list_column
from conceptspace.operators import joins, probing, screening, tiles
from conceptspace.operators.clustering import cluster_vectors
from conceptspace.operators.neighbours import earlier_only, nearest
from conceptspace.plans import weighting
from tests.support.brute_force import normalize_embeddings
from tests.support.compare import assert_ranked_lists, assert_same_rows, collect_rows

NUM_VECTORS = 900
KEYS = np.arange(NUM_VECTORS - 1, -1, -1)
GROUPS = np.where(KEYS % 3 == 0, 0, KEYS % 7)
TIMESTAMPS = KEYS * 7 % 50


def generate_clustered_vectors():
    """Generate unit vectors in clusters of unequal variance, with outliers and duplicates."""
    rng = np.random.default_rng(3)
    centroids = normalize_embeddings(rng.standard_normal((30, 12)))[
        rng.integers(30, size=NUM_VECTORS)
    ]
    noise_scale = rng.choice(
        [0.03, 0.08, 1.0], size=(NUM_VECTORS, 1), p=[0.6, 0.35, 0.05]
    )
    vectors = normalize_embeddings(
        centroids + noise_scale * rng.standard_normal(centroids.shape)
    )
    vectors[::20] = vectors[0]
    return vectors


VECTORS = generate_clustered_vectors()
COSINES = VECTORS @ VECTORS.T


@pytest.fixture(scope="module")
def vectors(spark):
    columns = {
        "record_id": KEYS,
        "vec": matrix_to_list_column(VECTORS),
        "group": GROUPS,
        "time": TIMESTAMPS,
    }
    return spark.createDataFrame(pa.table(columns))


@pytest.fixture
def nothing_is_small(monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(tiles, "MAX_BLOCK_BYTES", 20_000)
    monkeypatch.setattr(screening, "PAIRS_WORTH_SCREENING", 1)
    monkeypatch.setattr(screening, "RESCORED_BLOCK_BYTES", 20_000)


def make_query_and_candidate_dfs(vectors_df, *extra_columns):
    queries_df = vectors_df.select("record_id", "vec", *extra_columns)
    return queries_df, queries_df.withColumnRenamed("record_id", "other")


def assert_neighbour_lists(neighbours_df, allowed_mask=True):
    rows = collect_rows(neighbours_df.select("record_id", "rank", "other", "weight"))
    keys = list(zip(KEYS))
    assert_ranked_lists(rows, zip(keys, np.where(allowed_mask, COSINES, np.nan)), keys)


def test_small_query_set_is_broadcast_without_shuffling_candidates(vectors):
    neighbours_df = nearest(*make_query_and_candidate_dfs(vectors))
    assert_neighbour_lists(neighbours_df)
    assert (
        "FlatMapGroupsInArrow"
        not in neighbours_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.parametrize("search", [nearest, screening.nearest_by_cosine])
def test_large_searches_are_exact(vectors, nothing_is_small, search):
    assert_neighbour_lists(search(*make_query_and_candidate_dfs(vectors)))


@pytest.mark.parametrize("search", [nearest, screening.nearest_by_cosine])
def test_large_searches_respect_groups_and_restrictions(
    vectors, nothing_is_small, search
):
    queries_df, candidates_df = make_query_and_candidate_dfs(vectors, "group", "time")
    neighbours_df = search(
        queries_df, candidates_df, within="group", restriction=earlier_only("time")
    )
    assert_neighbour_lists(
        neighbours_df, (GROUPS[:, None] == GROUPS) & (TIMESTAMPS[:, None] > TIMESTAMPS)
    )


@pytest.mark.parametrize("within", [None, "group"])
def test_large_self_join_is_exact(vectors, nothing_is_small, within):
    queries_df, _ = make_query_and_candidate_dfs(vectors, *filter(None, [within]))
    allowed_mask = GROUPS[:, None] == GROUPS if within else True
    assert_neighbour_lists(
        screening.knn_self_join(queries_df, "other", within=within), allowed_mask
    )


def test_self_join_scores_each_block_pair_once(vectors, nothing_is_small):
    def count_pairs(left, right):
        multiplicity = 1 if left is right else 2
        yield pa.record_batch(
            {"pairs": [len(left) * len(right)], "uses": [multiplicity]}
        )

    schema = StructType.fromDDL("pairs bigint, uses bigint")
    pair_counts, multiplicities = np.transpose(
        tiles.tile_self_join(
            make_query_and_candidate_dfs(vectors)[0], count_pairs, schema
        ).collect()
    )
    assert (
        pair_counts @ multiplicities == NUM_VECTORS**2
        and pair_counts.sum() < 0.6 * NUM_VECTORS**2
    )


def test_top_k_buffer_keeps_best_candidates_across_subtiles():
    scores = np.random.default_rng(5).random((40, 3000), np.float32)
    top_k = screening._TopKBuffer(40, 7)
    for start in range(0, 3000, 250):
        column_slice = slice(start, start + 250)
        subtile_scores = np.array(scores[:, column_slice], order="CF"[start % 500 > 0])
        top_k.offer(subtile_scores, slice(0, 40), column_slice)
    assert np.array_equal(np.sort(top_k.partners), np.sort(np.argsort(scores)[:, -7:]))


def test_tiled_search_supports_sparse_vectors(run, truth, nothing_is_small):
    expected_scores = (
        ((id_,), truth.tfidf_cosines(truth.bags[row]))
        for id_, row in truth.requested_rows.items()
    )
    assert_ranked_lists(
        run(weighting.related_by_tfidf),
        expected_scores,
        truth.labels("record_id", "id"),
    )


def test_tile_join_splits_skewed_group_and_compares_each_pair_once(
    vectors, nothing_is_small
):
    def count_tile_rows(queries, candidates):
        yield pa.record_batch(
            {"queries": [queries.num_rows], "candidates": [candidates.num_rows]}
        )

    schema = StructType.fromDDL("queries bigint, candidates bigint")
    tile_sizes = np.array(
        tiles.tile_join(
            *make_query_and_candidate_dfs(vectors, "group"),
            count_tile_rows,
            schema,
            "group",
        ).collect()
    )
    assert tile_sizes.prod(axis=1).sum() == np.sum(np.bincount(GROUPS) ** 2)
    assert tile_sizes.max() < np.bincount(GROUPS).max() / 2


def test_approximate_search_meets_recall_target(vectors):
    rows = probing.nearly_nearest(*make_query_and_candidate_dfs(vectors)).collect()
    thresholds = dict(zip(KEYS, np.sort(COSINES, axis=1)[:, -10]))
    assert (
        sum(row.weight >= thresholds[row.record_id] - 1e-9 for row in rows)
        >= 0.95 * 10 * NUM_VECTORS
    )


def test_approximate_search_probes_enough_cells_for_recall_target(vectors):
    queries_df, candidates_df = make_query_and_candidate_dfs(vectors)
    neighbours_df = probing.nearly_nearest(
        queries_df.limit(5), candidates_df, top_n=800, recall=0.99, cells=700
    )
    thresholds = dict(zip(KEYS, np.sort(COSINES, axis=1)[:, -800]))
    num_hits = sum(
        row.weight >= thresholds[row.record_id] - 1e-9
        for row in neighbours_df.collect()
    )
    assert num_hits >= 0.99 * 5 * 800


def test_clusters_do_not_depend_on_partitioning(vectors):
    points_df = vectors.select("record_id", "vec")
    first_run, second_run = (
        cluster_vectors(points_df.repartition(num_partitions), 12)
        for num_partitions in (2, 7)
    )
    assignments = np.array(
        [row.cluster_id for row in sorted(first_run.members.collect(), reverse=True)]
    )
    assert_same_rows(collect_rows(first_run.members), collect_rows(second_run.members))
    expected_centroids = [
        (cluster_id, VECTORS[assignments == cluster_id].mean(axis=0))
        for cluster_id in range(12)
    ]
    assert_same_rows(collect_rows(first_run.centres), expected_centroids)


def test_clustering_raises_when_not_converged(vectors):
    with pytest.raises(ArithmeticError, match="did not settle"):
        cluster_vectors(vectors.select("record_id", "vec"), 12, max_passes=1)


def test_cluster_count_is_capped_at_distinct_vector_count(vectors):
    three_distinct_df = vectors.filter("record_id % 20 = 19 OR record_id < 2").select(
        "record_id", "vec"
    )
    assert {
        row.cluster_id
        for row in cluster_vectors(three_distinct_df, 40).members.collect()
    } == {0, 1, 2}


def test_sparse_products_match_dense_products():
    rng = np.random.default_rng(1)
    matrix = rng.random((40, 300)) * (
        rng.random((40, 300)) < np.linspace(0, 0.2, 40)[:, None]
    )
    rows, columns = np.nonzero(matrix)
    sparse = SparseRows(np.bincount(rows), columns, matrix[rows, columns])
    right = rng.random((300, 3))
    left = rng.random((40, 3))
    nonzero_columns, transposed = sparse.transposed()
    assert sparse.times(right) == pytest.approx(matrix @ right)
    assert transposed.times(left) == pytest.approx((matrix.T @ left)[nonzero_columns])
