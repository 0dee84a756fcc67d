"""Iterative eigensolver for a Gram matrix whose products are computed by Spark.

Implements block Lanczos with thick restarts (Golub and Underwood 1977; Wu and Simon 2000). Every
product is a pass over the corpus. Blocks of 48 vectors find 500 concepts in about fifty passes,
whereas MLlib's single-vector ``computeSVD`` needs thousands. The state kept between passes is a
few times the size of the result and is independent of the corpus size.
"""

import logging
import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from conceptspace.defaults import ZERO_TOLERANCE

logger = logging.getLogger(__name__)

GramOperator = Callable[[np.ndarray], np.ndarray]

MAX_BASIS_BYTES = 8 << 30
# A block is broadcast and accumulated in every task, and the solver holds several copies of it.
BLOCK_BYTES = 64 << 20
_DOUBLE_BYTES = 8
_ROTATION_CHUNK_SIZE = 2048
_MIN_BLOCK_WIDTH = 32
_WIDENED_DEPTH = 8
_CHEAP_CHECK_MAX_SIZE = 512
_MAX_PASSES = 1000
_EPSILON = np.finfo(float).eps


class SolverConfig(NamedTuple):
    """Solver settings: the relative residual tolerance, block width and restart depth.

    ``block_share`` is the block width as a fraction of the number of requested vectors, and
    ``depth`` is the number of blocks added between restarts. Wider blocks need fewer but more
    expensive passes, so they are capped by ``BLOCK_BYTES``. A Gram matrix of up to
    ``single_pass_size`` rows is computed in full instead, which gives an equivalent result only if
    the tolerance is tight.
    """

    tolerance: float
    block_share: float
    depth: int
    single_pass_size: int = 0


EXACT = SolverConfig(tolerance=1e-8, block_share=0.096, depth=16, single_pass_size=1024)
APPROXIMATE = SolverConfig(tolerance=0.1, block_share=0.75, depth=4)


def compute_top_singular_pairs(
    multiply: GramOperator, size: int, count: int, effort: SolverConfig = EXACT
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``count`` singular values in descending order, and their vectors as columns.

    ``multiply`` applies the ``size`` by ``size`` Gram matrix to the columns of a block. Values
    that are negligible relative to the largest are dropped. If the matrix is too small for two
    minimum-width blocks plus the restart vectors, it is computed in full regardless of ``effort``.
    """
    rng = np.random.default_rng(0)
    max_width = (
        (size - _restart_size(count)) // 2 if size > effort.single_pass_size else 0
    )
    memory_limited_width = BLOCK_BYTES // (size * _DOUBLE_BYTES)
    width = max(
        _MIN_BLOCK_WIDTH,
        min(math.ceil(count * effort.block_share), max_width, memory_limited_width),
    )
    while width <= max_width:
        values, vectors = _run_block_lanczos(multiply, size, width, count, effort, rng)
        if not _may_miss_repeated_values(values, width):
            break
        width = 2 * width
        effort = effort._replace(depth=min(effort.depth, _WIDENED_DEPTH))
    else:
        values, vectors = _top_eigenpairs(multiply(np.eye(size)), count)
    is_significant = values > ZERO_TOLERANCE**2 * values[0]
    return np.sqrt(values[is_significant]), np.ascontiguousarray(
        vectors[:, is_significant]
    )


def _restart_size(count: int) -> int:
    return count + max(count // 2, _MIN_BLOCK_WIDTH)


def _top_eigenpairs(
    lower_triangle: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    values, vectors = np.linalg.eigh(lower_triangle)
    return values[::-1][:count], np.ascontiguousarray(vectors[:, ::-1][:, :count])


def _may_miss_repeated_values(values: np.ndarray, width: int) -> bool:
    """Return whether an eigenvalue's multiplicity may exceed the block width.

    A block finds an eigenvalue at most ``width`` times, so one found that often may be truncated.
    """
    first = values[: max(len(values) - width + 1, 0)]
    last = values[width - 1 :]
    above_cutoff = (
        last > values[-1] * (1 + ZERO_TOLERANCE) + ZERO_TOLERANCE**2 * values[0]
    )
    return bool(np.any(above_cutoff & (first - last <= ZERO_TOLERANCE * first)))


def _orthonormalize_block(
    block: np.ndarray, basis: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Orthonormalize the rows of ``block`` against ``basis``, randomizing rank-deficient ones."""
    gram = block @ block.T
    while True:
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        threshold = 100 * _EPSILON * eigenvalues[-1] or 1.0
        block = (eigenvectors / np.sqrt(np.maximum(eigenvalues, threshold))).T @ block
        is_deficient = eigenvalues < threshold
        block[is_deficient] += (
            rng.standard_normal((is_deficient.sum(), block.shape[1])) * _EPSILON
        )
        block -= (block @ basis.T) @ basis
        gram = block @ block.T
        if np.abs(gram - np.eye(len(block))).max() < 1e-12:
            return block


def _run_block_lanczos(
    multiply: GramOperator,
    size: int,
    width: int,
    count: int,
    effort: SolverConfig,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Extend a Krylov basis by ``width`` rows per pass until the leading eigenpairs converge."""
    restart_size = _restart_size(count)
    capacity = min(restart_size + effort.depth * width, size - width)
    if capacity * size * _DOUBLE_BYTES > MAX_BASIS_BYTES:
        raise ValueError(
            f"{count} concepts over {size} terms need too much memory; ask for fewer"
        )
    basis = np.empty((capacity, size))
    projected = np.zeros((capacity, capacity))
    # Starting from a product gives identical matrix columns equal components in every vector.
    block = _orthonormalize_block(
        multiply(rng.standard_normal((size, width))).T, basis[:0], rng
    )
    coupled_start = 0
    basis_size = 0
    residual_history = []
    for num_passes in range(1, _MAX_PASSES + 1):
        product = multiply(np.ascontiguousarray(block.T)).T
        new_rows = slice(basis_size, basis_size + width)
        coupled_rows = slice(coupled_start, basis_size + width)
        basis[new_rows], coupled_start, basis_size = (
            block,
            basis_size,
            basis_size + width,
        )
        projected[new_rows, coupled_rows] = product @ basis[coupled_rows].T
        residual_block = (
            product - projected[new_rows, coupled_rows] @ basis[coupled_rows]
        )
        block = _orthonormalize_block(residual_block, basis[:basis_size], rng)

        is_full = basis_size + width > capacity
        if not (
            is_full
            or count <= basis_size <= _CHEAP_CHECK_MAX_SIZE
            or _is_convergence_expected(residual_history, num_passes)
        ):
            continue
        values, ritz_coeffs = _top_eigenpairs(
            projected[:basis_size, :basis_size], restart_size
        )
        residuals = np.linalg.norm(
            block @ residual_block.T @ ritz_coeffs[new_rows, :count], axis=0
        )
        tolerances = (
            effort.tolerance * np.abs(values[:count]) + 100 * _EPSILON * values[0]
        )
        if np.all(residuals <= tolerances):
            _rotate_basis_in_place(basis, ritz_coeffs[:, :count])
            basis.resize((count, size), refcheck=False)
            return values[:count], basis.T
        residual_history.append((num_passes, np.max(residuals / tolerances)))
        logger.debug(
            "after %d passes the residual is %.3g times the tolerance",
            *residual_history[-1],
        )
        if is_full:
            _rotate_basis_in_place(basis, ritz_coeffs)
            projected = np.diag(np.pad(values, (0, capacity - restart_size)))
            coupled_start, basis_size = 0, restart_size
    raise ArithmeticError(f"the factorization did not converge in {_MAX_PASSES} passes")


def _rotate_basis_in_place(basis: np.ndarray, coeffs: np.ndarray) -> None:
    """Overwrite the first rows of ``basis`` with the linear combinations given by ``coeffs``.

    Works in column chunks to avoid allocating a second basis.
    """
    for start in range(0, basis.shape[1], _ROTATION_CHUNK_SIZE):
        chunk = basis[:, start : start + _ROTATION_CHUNK_SIZE]
        chunk[: coeffs.shape[1]] = coeffs.T @ chunk[: len(coeffs)]


def _is_convergence_expected(
    residual_history: list[tuple[int, float]], num_passes: int
) -> bool:
    """Predict convergence by extrapolating the residual decay between the last two checks."""
    if len(residual_history) < 2:
        return False
    (prev_pass, prev_ratio), (last_pass, last_ratio) = residual_history[-2:]
    decay_rate = math.log(prev_ratio / last_ratio) / (last_pass - prev_pass)
    return decay_rate * (num_passes - last_pass) >= math.log(last_ratio)
