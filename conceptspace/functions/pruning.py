"""Prune vector pairs using an upper bound that costs a tenth as much as their dot product.

Similar vectors lie mostly in a shared low-dimensional subspace. Their dot product with any other
vector is at most the dot product of the projections onto that subspace, plus the product of the
residual norms. The bound holds for any vectors; only the pruning rate depends on the data. A vector
with a small projection is pruned for many rows at once, with no per-pair work.
"""

import math
from collections.abc import Iterator

import numpy as np

NUM_PRINCIPAL_DIRECTIONS = 47

# With fewer rows or dimensions than this, the bound costs nearly as much as the dot products.
_MIN_PRUNING_DIMENSIONS = 4 * NUM_PRINCIPAL_DIRECTIONS
_REFINEMENT_ITERATIONS = 2
_PRUNING_BATCH_SIZE = 64
# Rows are tiered by remaining candidate count so that a few outliers do not add work for the rest.
_TIER_FRACTIONS = np.array([1 / 64, 1 / 16, 1 / 4, 5 / 8])


class PrincipalSubspace:
    """The approximate principal subspace of float32 ``vectors`` whose L2 norms are ``lengths``."""

    def __init__(self, vectors: np.ndarray, lengths: np.ndarray):
        self._count, self._basis = len(vectors), None
        if min(vectors.shape) >= _MIN_PRUNING_DIMENSIONS:
            basis = vectors[
                np.linspace(0, len(vectors) - 1, NUM_PRINCIPAL_DIRECTIONS).astype(int)
            ].T
            for _ in range(_REFINEMENT_ITERATIONS):
                gram_product = (vectors.T @ (vectors @ basis)).astype(float)
                basis = np.linalg.qr(gram_product).Q.astype(np.float32)
            self._basis = basis
            self._outlines = self._outline(vectors, lengths)

    def open_pairs(
        self,
        thresholds: np.ndarray,
        candidates: np.ndarray,
        lengths: np.ndarray,
        candidate_thresholds: np.ndarray | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield disjoint groups of row indices, each with the sorted candidate indices to score.

        The groups cover every pair whose dot product may reach the threshold of either vector.
        """
        if self._basis is None:
            yield np.arange(self._count), np.arange(len(candidates))
            return
        sketches = self._outline(candidates, lengths)
        query_order, candidate_order, widths = _plan_pruning_tiers(
            self._outlines, thresholds, sketches, candidate_thresholds
        )
        query_sketches = self._outlines[query_order]
        candidate_sketches = np.ascontiguousarray(sketches[candidate_order].T)
        thresholds = thresholds[query_order, None].astype(np.float32)
        if candidate_thresholds is not None:
            candidate_thresholds = candidate_thresholds[candidate_order].astype(
                np.float32
            )
        bitmap = np.zeros((self._count, math.ceil(len(candidates) / 8)), np.uint8)
        for offset, width in zip(
            range(0, self._count, _PRUNING_BATCH_SIZE), widths[widths > 0]
        ):
            batch = slice(offset, offset + _PRUNING_BATCH_SIZE)
            upper_bounds = query_sketches[batch] @ candidate_sketches[:, :width]
            is_candidate = upper_bounds >= thresholds[batch]
            if candidate_thresholds is not None:
                is_candidate |= upper_bounds >= candidate_thresholds[:width]
            bitmap[batch, : math.ceil(width / 8)] = np.packbits(is_candidate, axis=1)
        candidate_counts = np.bitwise_count(bitmap).sum(axis=1, dtype=np.int32)
        rows_by_count = np.argsort(-candidate_counts)[
            : np.count_nonzero(candidate_counts)
        ]
        for tier_rows in filter(
            len, np.split(rows_by_count, (_TIER_FRACTIONS * self._count).astype(int))
        ):
            tier_candidates = np.flatnonzero(
                np.unpackbits(np.bitwise_or.reduce(bitmap[tier_rows]))
            )
            yield query_order[tier_rows], np.sort(candidate_order[tier_candidates])

    def _outline(self, vectors: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Sketch each vector as its projection and its residual norm, padded for rounding error."""
        projections = vectors @ self._basis
        padding = (
            4
            * math.sqrt(NUM_PRINCIPAL_DIRECTIONS)
            * (vectors.shape[1] + 2)
            * np.finfo(np.float32).eps
        )
        squared_residuals = (1 + padding) * lengths**2 - np.einsum(
            "ij,ij->i", projections, projections, dtype=float
        )
        return np.column_stack(
            [projections, np.sqrt(np.maximum(squared_residuals, 0)).astype(np.float32)]
        )


def _plan_pruning_tiers(
    query_sketches: np.ndarray,
    thresholds: np.ndarray,
    candidate_sketches: np.ndarray,
    candidate_thresholds: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query order, the candidate order and the candidate count for each query batch.

    The counts are non-increasing. For candidates beyond a batch's count, the norms alone prove that
    the pair is below both thresholds.
    """
    (query_norms, query_residuals), (candidate_norms, candidate_residuals) = map(
        _projection_and_residual_norms, (query_sketches, candidate_sketches)
    )
    required_norms = (
        thresholds - query_residuals * candidate_residuals.max()
    ) / query_norms
    query_order = np.argsort(required_norms)
    batch_starts = np.arange(0, len(query_sketches), _PRUNING_BATCH_SIZE)
    is_candidate = candidate_norms >= required_norms[query_order[batch_starts], None]
    if candidate_thresholds is not None:
        batch_maxima = [
            np.maximum.reduceat(norms[query_order], batch_starts)[:, None]
            for norms in (query_norms, query_residuals)
        ]
        is_candidate |= (
            batch_maxima[0] * candidate_norms + batch_maxima[1] * candidate_residuals
            >= candidate_thresholds
        )
    is_needed = np.logical_or.accumulate(is_candidate[::-1], axis=0)[::-1]
    return query_order, np.argsort(-is_needed.sum(axis=0)), is_needed.sum(axis=1)


def _projection_and_residual_norms(
    sketches: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's projection norm, kept strictly positive, and its residual norm."""
    squared_norms = np.einsum(
        "ij,ij->i", sketches[:, :-1], sketches[:, :-1], dtype=float
    )
    return np.sqrt(squared_norms) + np.finfo(np.float32).tiny, sketches[:, -1].astype(
        float
    )
