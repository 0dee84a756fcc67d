"""Tests that pruning skips only pairs that cannot rank in the top k."""

import numpy as np
import pyarrow as pa
import pytest

from conceptspace.functions import pruning
from conceptspace.functions.blocks import matrix_to_list_column, normalize_rows
from conceptspace.functions.pruning import PrincipalSubspace
from conceptspace.operators.neighbours import nearest_symmetric


def generate_topic_vectors(count=2400):
    """Generate unit vectors ordered by topic, interspersed with outliers and duplicates."""
    rng = np.random.default_rng(7)
    vectors = np.repeat(rng.standard_normal((count // 60, 200)), 60, axis=0)
    vectors += 0.3 * rng.standard_normal(vectors.shape)
    vectors[::97] = rng.standard_normal(vectors[::97].shape)
    vectors[5::101] = vectors[5]
    return normalize_rows(vectors)[1]


def create_vector_df(spark, vectors):
    table = pa.table(
        {"record_id": np.arange(len(vectors)), "vec": matrix_to_list_column(vectors)}
    )
    return spark.createDataFrame(table).repartitionByRange(4, "record_id")


def assert_exact_neighbours(neighbours_df, cosines):
    top_indices = np.argsort(np.rint(cosines * 1e9), axis=1, kind="stable")[:, :-11:-1]
    weights = np.take_along_axis(cosines, top_indices, axis=1)
    actual = neighbours_df.toArrow().sort_by(
        [("record_id", "ascending"), ("rank", "ascending")]
    )
    assert np.array_equal(actual["other"], top_indices[weights > -np.inf])
    assert np.allclose(actual["weight"], weights[weights > -np.inf], rtol=0, atol=1e-12)


def count_pair_comparisons(
    queries, candidates, query_thresholds, candidate_thresholds=None
):
    subspace = PrincipalSubspace(queries.astype(np.float32), normalize_rows(queries)[0])
    comparison_counts = np.zeros((len(queries), len(candidates)), int)
    candidates_and_norms = candidates.astype(np.float32), normalize_rows(candidates)[0]
    for rows, columns in subspace.open_pairs(
        query_thresholds, *candidates_and_norms, candidate_thresholds
    ):
        comparison_counts[np.ix_(rows, columns)] += 1
    return comparison_counts


def test_prunes_most_pairs_but_keeps_all_that_meet_threshold():
    vectors = generate_topic_vectors()
    cosines = vectors @ vectors.T
    thresholds = np.sort(cosines, axis=1)[:, -10]
    comparison_counts = count_pair_comparisons(
        vectors[:600], vectors[600:], thresholds[:600], thresholds[600:]
    )
    required_mask = cosines[:600, 600:] >= np.minimum.outer(
        thresholds[:600], thresholds[600:]
    )
    assert (
        comparison_counts[required_mask].all()
        and comparison_counts.max() == 1
        and comparison_counts.mean() < 0.2
    )


@pytest.mark.parametrize("rank", [1, 30, 200])
def test_rounding_error_does_not_prune_pairs_at_threshold(rank):
    rng = np.random.default_rng(rank)
    vectors = rng.standard_normal((500, rank)) @ rng.standard_normal((rank, 200))
    dot_products = vectors[:250] @ vectors[250:].T
    for candidate_idx, thresholds in enumerate(dot_products.T[:20], 250):
        assert count_pair_comparisons(
            vectors[:250], vectors[[candidate_idx]], thresholds
        ).all()


def test_symmetric_search_is_exact_with_pruning(spark):
    vectors = generate_topic_vectors()
    assert_exact_neighbours(
        nearest_symmetric(create_vector_df(spark, vectors), "other"),
        vectors @ vectors.T,
    )


def test_pruning_tiers_skip_most_pairwise_bound_checks():
    vectors = generate_topic_vectors()
    cosines = vectors @ vectors.T
    thresholds = np.sort(cosines, axis=1)[:, -10]
    norms = np.ones(len(vectors))
    vectors_f32 = vectors.astype(np.float32)
    projections = PrincipalSubspace(vectors_f32[:600], norms[:600])._outline(
        vectors_f32, norms
    )
    tier_args = projections[:600], thresholds[:600], projections[600:], thresholds[600:]
    row_order, column_order, widths = pruning._plan_pruning_tiers(*tier_args)
    checked_mask = (
        np.argsort(column_order)
        < widths[np.argsort(row_order) // pruning._PRUNING_BATCH_SIZE, None]
    )
    required_mask = cosines[:600, 600:] >= np.minimum.outer(
        thresholds[:600], thresholds[600:]
    )
    assert checked_mask[required_mask].all() and checked_mask.mean() < 0.3
