"""Score a block of queries against batches of candidates, inside an Arrow task."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from conceptspace.functions.blocks import list_column_to_matrix
from conceptspace.functions.ranking import SCORE_SCALE

# Scores that differ by at least this margin cannot tie after rounding.
TIE_MARGIN = 2 / SCORE_SCALE

_PAIR_BATCH_SIZE = 128
# Approximate per-pair speedup of matrix multiplication over individual dot products.
_MATRIX_SPEEDUP = 48


class DenseRows(NamedTuple):
    """Dense vectors in float64 and float32, with their L2 norms and label columns."""

    labels: pa.Table
    exact: np.ndarray
    rough: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, block: pa.Table) -> Self:
        """Build an instance from an Arrow table with a ``vec`` column."""
        vectors = list_column_to_matrix(block["vec"])
        labels = block.drop_columns("vec").take(np.arange(len(vectors)))
        norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        return cls(labels, vectors, vectors.astype(np.float32), norms)

    def error(self, other: Self, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return per-row error bounds for float32 dot products of ``rows`` with ``other``."""
        max_relative_error = (self.exact.shape[1] + 2) * np.finfo(np.float32).eps
        return max_relative_error * other.lengths.max() * self.lengths[rows]


class CandidateSelector:
    """Select candidates that meet each query's score threshold, optionally limited to ``top_n``.

    Dot products are estimated in float32, which is twice as fast, and only pairs that may qualify
    are rescored in float64. A query's threshold rises once it has ``top_n`` matches. Ties are
    broken by candidate key in ``key_order``, and every candidate block must be sorted that way.
    """

    def __init__(
        self,
        queries: DenseRows,
        thresholds: np.ndarray | float,
        top_n: int | None,
        key_order: str,
    ):
        self.asking = queries
        self._top_n = top_n
        self._key_order = key_order
        self.floors = np.full(len(queries.exact), thresholds, float)
        self._found: list[tuple[np.ndarray, pa.Table, np.ndarray]] = []
        self._added = 0

    def offer(
        self,
        estimates: np.ndarray,
        rows: np.ndarray,
        candidates: DenseRows,
        met: np.ndarray | slice = slice(None),
    ) -> None:
        """Prune pairs by estimated score, rescore the rest and buffer the matches.

        ``estimates`` holds the float32 dot products of the queries indexed by ``rows`` with the
        ``candidates`` indexed by ``met``. An estimate of ``-inf`` excludes the pair.
        """
        tolerance = 2 * self.asking.error(candidates, rows)[:, None] + TIE_MARGIN
        cutoffs = np.maximum(
            self.floors[rows, None] - tolerance, np.finfo(np.float32).min
        )
        mask = estimates >= cutoffs.astype(np.float32)
        if self._top_n and np.count_nonzero(mask) > 2 * self._top_n * len(rows):
            mask &= estimates >= (
                nth_highest_score(estimates, self._top_n) - tolerance
            ).astype(np.float32)
        candidate_idx = np.arange(len(candidates.exact))[met]
        if np.count_nonzero(mask) * _MATRIX_SPEEDUP > mask.size:
            row_mask = mask.any(axis=1)
            col_mask = mask.any(axis=0)
            rows = rows[row_mask]
            candidate_idx = candidate_idx[col_mask]
            mask = mask[row_mask][:, col_mask]
            products = self.asking.exact[rows] @ candidates.exact[candidate_idx].T
            if self._top_n:
                mask &= _top_n_mask(np.where(mask, products, -np.inf), self._top_n)
            row_idx, col_idx = nonzero_indices(mask)
            columns = candidate_idx[col_idx]
            scores = products[row_idx, col_idx]
        else:
            row_idx, col_idx = nonzero_indices(mask)
            columns = candidate_idx[col_idx]
            scores = _pairwise_dot_products(
                self.asking.exact, rows[row_idx], candidates.exact, columns
            )
        selected = np.flatnonzero(scores >= self.floors[rows[row_idx]])
        if len(selected) == 0:
            return
        if self._top_n:
            selected = selected[
                best_per_owner(
                    row_idx[selected], scores[selected], columns[selected], self._top_n
                )
            ]
        self._found.append(
            (
                rows[row_idx[selected]],
                candidates.labels.take(columns[selected]),
                scores[selected],
            )
        )
        self._added += len(selected)
        if self._top_n and 2 * self._added > self._top_n * len(self.floors):
            self._found = [self._gather()]

    def drain(self) -> list[tuple[pa.Table, pa.Table, np.ndarray]]:
        """Return the matches as (query labels, candidate labels, scores) and clear the buffer."""
        if not self._found:
            return []
        query_idx, candidate_labels, scores = self._gather()
        return [(self.asking.labels.take(query_idx), candidate_labels, scores)]

    def _gather(self) -> tuple[np.ndarray, pa.Table, np.ndarray]:
        query_idx, candidate_labels, scores = zip(*self._found)
        query_idx = np.concatenate(query_idx)
        scores = np.concatenate(scores)
        candidate_labels = pa.concat_tables(candidate_labels)
        self._found, self._added = [], 0
        if not self._top_n:
            return query_idx, candidate_labels, scores
        key_ranks = np.asarray(
            pc.rank(candidate_labels.column(0).combine_chunks(), self._key_order)
        )
        top_idx = best_per_owner(query_idx, scores, key_ranks, self._top_n)
        query_idx = query_idx[top_idx]
        scores = scores[top_idx]
        is_nth = (
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
            == self._top_n - 1
        )
        np.maximum.at(self.floors, query_idx[is_nth], scores[is_nth] - TIE_MARGIN)
        return query_idx, candidate_labels.take(top_idx), scores


def _top_n_mask(scores: np.ndarray, n: int) -> np.ndarray:
    """Return a mask of each row's top ``n`` scores without sorting, breaking ties left to right."""
    quantized = np.rint(scores * SCORE_SCALE)
    cutoffs = nth_highest_score(quantized, n)
    is_above = quantized > cutoffs
    is_tied = quantized == cutoffs
    num_remaining = n - np.count_nonzero(is_above, axis=1, keepdims=True)
    return is_above | (
        is_tied & (np.cumsum(is_tied, axis=1, dtype=np.int32) <= num_remaining)
    )


def _pairwise_dot_products(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    products = np.empty(len(rows))
    for start in range(0, len(rows), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        products[batch] = np.einsum(
            "ij,ij->i", left[rows[batch]], right[columns[batch]]
        )
    return products


def nonzero_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of a sparse mask's true entries, in memory order."""
    layout = "C" if mask.flags.c_contiguous else "F"
    return np.unravel_index(np.flatnonzero(mask.ravel(layout)), mask.shape, layout)


def nth_highest_score(scores: np.ndarray, n: int) -> np.ndarray:
    """Return each row's ``n``-th highest score as a column, clamped to the dtype's finite minimum."""
    kth = max(scores.shape[1] - n, 0)
    nth_scores = np.partition(np.ascontiguousarray(scores), kth, axis=1)[:, kth, None]
    return np.maximum(nth_scores, np.finfo(scores.dtype).min)


def best_per_owner(
    group_ids: np.ndarray, scores: np.ndarray, tie_breakers: np.ndarray, n: int
) -> np.ndarray:
    """Return each group's top ``n`` indices, by descending score, then ascending ``tie_breakers``."""
    order = np.lexsort((tie_breakers, -np.rint(scores * SCORE_SCALE), group_ids))
    sorted_ids = group_ids[order]
    return order[np.arange(len(order)) - np.searchsorted(sorted_ids, sorted_ids) < n]
