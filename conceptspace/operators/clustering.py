"""Spherical k-means over unit vectors.

Unlike MLlib's ``KMeans``, the result depends only on the vectors and their keys, not on how they
are partitioned, and no cluster is ever empty.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from conceptspace.functions.blocks import (
    list_column_to_matrix,
    split_blocks,
    matrix_to_list_column,
    normalize_rows,
)
from conceptspace.functions.vectors import fingerprint
from conceptspace.operators.partitioning import get_parallelism
from conceptspace.operators.summation import sum_over_batches
from conceptspace.operators.sweeps import pack, unpack
from conceptspace.sources.scratch import short_lived_tables

# Centroids are broadcast, so their number is capped: 32 MB at 500 concepts.
MAX_CENTROIDS = 8192
MAX_ITERATIONS = 300
BATCH_ROWS = 1024

_MIN_SEED_SAMPLE = 2048
_SAME_DIRECTION_TOLERANCE = 1e-12
_COARSE_ITERATIONS = 4
_COARSE_VECTORS_PER_CENTROID = 64

# Convergence criterion: at most this fraction of vectors is more similar to another centroid than
# to the assigned one by more than the margin.
_MISASSIGNED_FRACTION = 0.005
_MISASSIGNED_MARGIN = 0.005


class Centroids(NamedTuple):
    """Fitted centroids: ``boundaries`` determine assignment; ``means`` are the cluster means."""

    boundaries: np.ndarray
    means: np.ndarray
    is_settled: bool = False


class Clustering(NamedTuple):
    """``members`` is ``(key, cluster_id, weight)`` and ``centres`` is ``(cluster_id, centre)``."""

    members: DataFrame
    centres: DataFrame


def _sample_seed_vectors(vectors: DataFrame, size: int) -> np.ndarray:
    """Sample up to ``size`` distinct vectors deterministically by key hash."""
    key_col = vectors.columns[0]
    deduplicated_keys = (
        vectors.groupBy(fingerprint("vec"))
        .agg(F.min(key_col).alias(key_col))
        .select(key_col)
    )
    sampled_keys = deduplicated_keys.orderBy(xxhash64(key_col), key_col).limit(size)
    sample = vectors.join(broadcast(sampled_keys), key_col, "left_semi").toArrow()
    return list_column_to_matrix(sample.sort_by(key_col)["vec"])


def _add_kmeans_pp_centroids(
    centroids: np.ndarray, sample: np.ndarray, count: int, rng: np.random.Generator
) -> np.ndarray:
    """Extend ``centroids`` to ``count`` by k-means++, or until ``sample`` has no new directions."""
    new_centroids = []
    distances = 1 - np.max(sample @ centroids.T, axis=1, initial=-1.0)
    while len(centroids) + len(new_centroids) < count and np.any(
        distances > _SAME_DIRECTION_TOLERANCE
    ):
        weights = np.where(distances > _SAME_DIRECTION_TOLERANCE, distances, 0.0)
        new_centroids.append(sample[rng.choice(len(sample), p=weights / weights.sum())])
        distances = np.minimum(distances, 1 - sample @ new_centroids[-1])
    return np.vstack([centroids, *new_centroids])


def _run_lloyd_iteration(
    packed_df: DataFrame, prev_centroids: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return per-cluster vector sums and sizes, and the count misassigned by ``prev_centroids``."""
    centroids_bc = packed_df.sparkSession.sparkContext.broadcast(
        (prev_centroids, centroids)
    )

    def accumulate_batch(total: np.ndarray, batch: pa.RecordBatch) -> None:
        previous, current = centroids_bc.value
        for chunk in split_blocks(unpack(batch["pack"]), BATCH_ROWS):
            points = list_column_to_matrix(chunk["vec"])
            cosines = points @ current.T
            prev_cluster_cosines = cosines[
                np.arange(len(points)), np.argmax(points @ previous.T, axis=1)
            ]
            is_misassigned = (
                cosines.max(axis=1) > prev_cluster_cosines + _MISASSIGNED_MARGIN
            )
            assignments = cosines.argmax(axis=1)
            cluster_ids = np.unique(assignments)
            membership = (cluster_ids[:, None] == assignments).astype(float)
            stats = (
                membership @ points,
                membership.sum(axis=1),
                membership @ is_misassigned,
            )
            total[cluster_ids] += np.column_stack(stats)

    shape = (len(centroids), centroids.shape[1] + 2)
    try:
        total = sum_over_batches(
            packed_df, accumulate_batch, shape, get_parallelism(packed_df)
        )
    finally:
        centroids_bc.destroy()
    return total[:, :-2], total[:, -2], total[:, -1].sum()


def fit_centroids(vectors: DataFrame, count: int, max_passes: int) -> Centroids:
    """Fit ``count`` centroids to ``(key, vec)``, or one per distinct vector if there are fewer."""
    if not 1 <= count <= MAX_CENTROIDS:
        raise ValueError(
            f"the number of clusters must be from 1 to {MAX_CENTROIDS}, not {count}"
        )
    rng = np.random.default_rng(0)
    with short_lived_tables(vectors.sparkSession):
        # Pack the vectors once to avoid per-element conversion in every iteration.
        packed_df = pack(vectors.select("vec")).table
        sample = _sample_seed_vectors(vectors, max(_MIN_SEED_SAMPLE, 2 * count))
        fitted = Centroids(sample[:0], sample[:0], is_settled=len(sample) == 0)
        prev_centroids = centroids = _add_kmeans_pp_centroids(
            sample[:0], sample, count, rng
        )
        for _ in range(max_passes if len(sample) else 0):
            sums, sizes, num_misassigned = _run_lloyd_iteration(
                packed_df, prev_centroids, centroids
            )
            if (
                prev_centroids is not centroids
                and num_misassigned <= _MISASSIGNED_FRACTION * sizes.sum()
            ):
                return fitted._replace(is_settled=True)
            if sizes.all():
                fitted = Centroids(centroids, sums / sizes[:, None])
                prev_centroids, centroids = centroids, normalize_rows(sums)[1]
            else:
                prev_centroids = centroids = _add_kmeans_pp_centroids(
                    centroids[sizes > 0], sample, count, rng
                )
    return fitted


def sample_by_hash(rows: DataFrame, size: int, count: int) -> DataFrame:
    """Sample about ``size`` of the ``count`` rows by key hash, so retries are deterministic."""
    key_hash = xxhash64(rows.columns[0], lit(count))
    return rows.filter(pmod(key_hash, lit(max(count, 1))) < size)


def fit_coarse_centroids(
    vectors: DataFrame, num_centroids: int | None = None
) -> np.ndarray:
    """Fit unit centroids for search routing, using a few iterations on a sample of ``vectors``.

    ``num_centroids`` defaults to about half the square root of the number of vectors.
    """
    count = vectors.count()
    num_centroids = num_centroids or min(1 + math.isqrt(count) // 2, MAX_CENTROIDS)
    sample_df = sample_by_hash(
        vectors, num_centroids * _COARSE_VECTORS_PER_CENTROID, count
    )
    fitted = fit_centroids(
        sample_df.select(vectors.columns[0], "vec"), num_centroids, _COARSE_ITERATIONS
    )
    return normalize_rows(fitted.means)[1]


def cluster_vectors(
    vectors: DataFrame, count: int, max_passes: int = MAX_ITERATIONS
) -> Clustering:
    """Assign ``(key, vec)`` rows to ``count`` clusters.

    ``weight`` is the cosine similarity to the cluster centroid. Raises ``ArithmeticError`` if
    k-means does not converge within ``max_passes`` iterations.
    """
    spark = vectors.sparkSession
    key_field = vectors.schema[0]
    schema = (
        StructType([key_field]).add("cluster_id", "integer").add("weight", "double")
    )
    fitted = fit_centroids(vectors, count, max_passes)
    if not fitted.is_settled:
        raise ArithmeticError(f"the clusters did not settle in {max_passes} passes")
    centroids_bc = spark.sparkContext.broadcast(
        (fitted.boundaries, normalize_rows(fitted.means)[1])
    )

    def assign_clusters(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        boundaries, unit_means = centroids_bc.value
        for chunk in split_blocks(batches, BATCH_ROWS):
            points = list_column_to_matrix(chunk["vec"])
            assignments = np.argmax(points @ boundaries.T, axis=1).astype(np.int32)
            weights = np.einsum("ij,ij->i", points, unit_means[assignments])
            yield pa.record_batch(
                [chunk[key_field.name], assignments, weights], names=schema.names
            )

    cluster_ids = np.arange(len(fitted.means), dtype=np.int32)
    centroids = pa.table(
        {"cluster_id": cluster_ids, "centre": matrix_to_list_column(fitted.means)}
    )
    return Clustering(
        vectors.mapInArrow(assign_clusters, schema), spark.createDataFrame(centroids)
    )
