"""Tests for the Lanczos solver's memory usage across iterations."""

import numpy as np
import pytest

from conceptspace.defaults import NUM_CONCEPTS, VOCABULARY_SIZE
from conceptspace.operators import lanczos


def test_approximate_solver_limits_block_size_for_full_vocabulary():
    def abort_with_block_size(block):
        raise InterruptedError(block.nbytes)

    with pytest.raises(InterruptedError) as exc_info:
        lanczos.compute_top_singular_pairs(
            abort_with_block_size, VOCABULARY_SIZE, NUM_CONCEPTS, lanczos.APPROXIMATE
        )
    assert exc_info.value.args[0] <= 64 << 20


def test_approximate_solver_stays_accurate_with_reduced_block_size(monkeypatch):
    monkeypatch.setattr(lanczos, "BLOCK_BYTES", 33 * 3000 * 8)
    sigma = np.arange(1, 3001) ** -0.2
    computed_sigma, v = lanczos.compute_top_singular_pairs(
        lambda block: sigma[:, None] ** 2 * block, 3000, 100, lanczos.APPROXIMATE
    )
    assert computed_sigma == pytest.approx(sigma[:100], rel=0.05)
    assert v.T @ v == pytest.approx(np.eye(100), abs=1e-10)


def test_exact_solver_uses_few_matrix_vector_products():
    sigma = np.arange(1, 3001) ** -0.28 * np.linspace(1, 0.1, 3000)
    block_widths = []

    def multiply(block):
        block_widths.append(block.shape[1])
        return sigma[:, None] ** 2 * block

    computed_sigma, _ = lanczos.compute_top_singular_pairs(multiply, 3000, NUM_CONCEPTS)
    assert computed_sigma == pytest.approx(sigma[:NUM_CONCEPTS], rel=1e-10)
    assert sum(block_widths) < 5 * NUM_CONCEPTS
