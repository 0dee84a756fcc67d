"""Cross-polytope LSH with multiprobe (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt 2015).

A unit vector is randomly rotated and hashed to the nearest signed axis. Three rounds of random sign
flips and a fast Hadamard transform approximate the rotation. A table's code concatenates several
such hashes, the last using fewer axes, so that it has exactly the requested number of bits.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

_ROTATION_ROUNDS = 3


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column of power-of-two length."""
    result = np.ascontiguousarray(columns / len(columns) ** 0.5)
    for level in range(len(result).bit_length() - 1):
        low, high = result.reshape(len(result) >> level + 1, 2, -1).swapaxes(0, 1)
        difference = low - high
        low += high
        high[:] = difference
    return result


def _select_lowest_cost(
    costs: np.ndarray, codes: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(costs, axis=1, kind="stable")[:, :count]
    return np.take_along_axis(costs, order, 1), np.take_along_axis(codes, order, 1)


class CrossPolytopeLSH(NamedTuple):
    """Hash functions for ``tables`` hash tables, each with ``2**bits`` buckets."""

    centre: np.ndarray
    radius: float
    tables: int
    bits: int
    seed: int

    @classmethod
    def around(cls, sample: np.ndarray, tables: int, bits: int, seed: int) -> Self:
        """Fit the centre and radius so that vectors like those in ``sample`` cover the whole sphere."""
        centre = np.median(sample, axis=0)
        distances = np.linalg.norm(sample - centre, axis=1)
        radius = float(np.median(distances[distances > 0])) if distances.any() else 1.0
        return cls(centre, radius, tables, bits, seed)

    def on_sphere(self, vectors: np.ndarray) -> np.ndarray:
        """Project the rows of ``vectors`` to unit column vectors, zero-padded to a power of two.

        L2 normalization would merge vectors that are far apart. The inverse stereographic
        projection used here is one-to-one and keeps Euclidean neighbours close.
        """
        standardized = ((vectors - self.centre) / self.radius).T
        scale = 2 / (1 + np.einsum("ij,ij->j", standardized, standardized))
        unit_vectors = np.zeros(
            (1 << len(standardized).bit_length(), len(vectors)), np.float32
        )
        unit_vectors[: len(standardized)], unit_vectors[len(standardized)] = (
            standardized * scale,
            1 - scale,
        )
        return unit_vectors

    def _closeness(self, unit_vectors: np.ndarray, table: int) -> Iterator[np.ndarray]:
        """Yield every vector's inner product with every signed axis, for each polytope of a table."""
        rng = np.random.default_rng([self.seed, table])
        bits_per_polytope = len(unit_vectors).bit_length()
        for used_bits in range(0, self.bits, bits_per_polytope):
            rotated = unit_vectors
            for _ in range(_ROTATION_ROUNDS):
                rotated = hadamard_transform(
                    rotated * rng.choice(np.float32([-1, 1]), (len(unit_vectors), 1))
                )
            projections = rotated[
                : 1 << min(bits_per_polytope, self.bits - used_bits) - 1
            ]
            yield np.concatenate([projections, -projections]).T

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket in each table. Bucket ids are unique across tables."""
        unit_vectors = self.on_sphere(vectors)
        codes = np.tile(np.arange(self.tables), (len(vectors), 1))
        for table in range(self.tables):
            for scores in self._closeness(unit_vectors, table):
                codes[:, table] = codes[:, table] * scores.shape[1] + scores.argmax(
                    axis=1
                )
        return codes

    def probes(self, vectors: np.ndarray, probes_per_table: int) -> np.ndarray:
        """Return each table's ``probes_per_table`` buckets most likely to hold a vector's neighbours.

        A bucket's cost is the sum of squared score gaps between its axes and the nearest axes.
        """
        unit_vectors = self.on_sphere(vectors)
        probe_codes = []
        for table in range(self.tables):
            costs = np.zeros((len(vectors), 1), np.float32)
            codes = np.full((len(vectors), 1), table)
            for scores in self._closeness(unit_vectors, table):
                num_axes = scores.shape[1]
                axis_costs = (scores.max(axis=1, keepdims=True) - scores) ** 2
                axis_costs, axes = _select_lowest_cost(
                    axis_costs, np.arange(num_axes)[None], probes_per_table
                )
                # At least i * j combinations cost no more than the i-th code with the j-th axis.
                ranks = np.outer(
                    np.arange(costs.shape[1]) + 1, np.arange(axes.shape[1]) + 1
                )
                code_indices, axis_indices = np.nonzero(ranks <= probes_per_table)
                costs, codes = _select_lowest_cost(
                    costs[:, code_indices] + axis_costs[:, axis_indices],
                    codes[:, code_indices] * num_axes + axes[:, axis_indices],
                    probes_per_table,
                )
            probe_codes.append(codes)
        return np.hstack(probe_codes)
