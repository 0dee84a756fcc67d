"""Tests that tied candidates, such as duplicate vectors, add little overhead."""

import numpy as np
import pyarrow as pa

from conceptspace.functions import scoring
from conceptspace.functions.blocks import matrix_to_list_column


def test_duplicate_candidates_are_pruned_before_sorting(monkeypatch):
    sorted_pair_counts = []
    original_best_per_owner = scoring.best_per_owner

    def best_per_owner_spy(query_indices, *args):
        sorted_pair_counts.append(len(query_indices))
        return original_best_per_owner(query_indices, *args)

    def make_dense_rows(vectors):
        keys = np.arange(len(vectors))
        return scoring.DenseRows.of(
            pa.table({"key": keys, "vec": matrix_to_list_column(vectors)})
        )

    monkeypatch.setattr(scoring, "best_per_owner", best_per_owner_spy)
    candidate_vectors = np.tile([0.6, 0.8], (500, 1))
    candidate_vectors[400], candidate_vectors[1] = [1, 0], [0, 1]
    queries = make_dense_rows(np.tile([1.0, 0.0], (20, 1)))
    candidates = make_dense_rows(candidate_vectors)
    approx_scores = queries.rough @ candidates.rough.T
    approx_scores[:, 2] = approx_scores[0] = approx_scores[1, 0] = -np.inf
    selector = scoring.CandidateSelector(queries, -np.inf, 3, "ascending")
    selector.offer(approx_scores, np.arange(20), candidates)
    [(matched_queries, matched_candidates, _)] = selector.drain()
    assert matched_queries["key"].to_pylist() == np.repeat(range(1, 20), 3).tolist()
    assert matched_candidates["key"].to_pylist() == [400, 3, 4] + [400, 0, 3] * 18
    assert max(sorted_pair_counts) <= 3 * 20
