"""IVF-style approximate nearest neighbours of unit vectors: a query probes only its closest cells.

Cells are defined by k-means centroids, whose number is bounded so that they can be broadcast. Each
query holds an array of cell IDs and is stored once, however many cells it probes. Candidates are
streamed cell by cell, so an oversized cell costs no more than several small ones.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx, posexplode
from pyspark.sql.types import StructType

from conceptspace.defaults import TOP_N
from conceptspace.functions.blocks import (
    list_column_to_matrix,
    split_blocks,
    matrix_to_list_column,
)
from conceptspace.operators.clustering import (
    BATCH_ROWS,
    sample_by_hash,
    fit_coarse_centroids,
)
from conceptspace.operators.neighbours import nearest
from conceptspace.sources.scratch import materialize, shared, short_lived_tables

TARGET_RECALL = 0.97

_CALIBRATION_QUERIES = 400


def nearly_nearest(
    queries: DataFrame,
    candidates: DataFrame,
    top_n: int = TOP_N,
    recall: float = TARGET_RECALL,
    cells: int | None = None,
) -> DataFrame:
    """Approximate ``nearest``, returning roughly the fraction ``recall`` of its rows.

    The number of probes is calibrated on the exact neighbours of a few hundred sampled queries, and
    may cover all ``cells``. The returned weights are exact.
    """
    if queries.isEmpty() or candidates.isEmpty():
        return nearest(queries, candidates, top_n)
    centroids = fit_coarse_centroids(candidates, cells)
    with short_lived_tables(queries.sparkSession) as store, shared(
        queries, centroids
    ) as centroids_bc:
        key = queries.columns[0]
        assigned_candidates = assign_cells(candidates, centroids_bc)
        sample = materialize(
            sample_by_hash(queries, _CALIBRATION_QUERIES, queries.count())
        )
        exploded_cells = posexplode("cell").alias("probe", "cell")
        probe_ranks = _find_nearest_cells(sample, centroids_bc, len(centroids)).select(
            key, exploded_cells
        )
        required_probes = materialize(nearest(sample, assigned_candidates, top_n)).join(
            probe_ranks, [key, "cell"]
        )
        num_probes = (
            1 + required_probes.agg(percentile_approx("probe", recall)).first()[0]
        )
        assigned_queries = _find_nearest_cells(queries, centroids_bc, num_probes)
        return store(
            nearest(
                assigned_queries,
                partition_by_cell(assigned_candidates),
                top_n,
                among="cell",
            )
        )


def assign_cells(vectors: DataFrame, centroids: Broadcast) -> DataFrame:
    """Add a ``cell`` column with the ID of each vector's closest cell."""
    return _find_nearest_cells(vectors, centroids, 1).withColumn("cell", col("cell")[0])


def partition_by_cell(vectors: DataFrame) -> DataFrame:
    """Range-partition and sort ``vectors`` by ``cell``; an oversized cell spans several partitions."""
    return vectors.repartitionByRange("cell", vectors.columns[0]).sortWithinPartitions(
        "cell"
    )


def _find_nearest_cells(
    vectors: DataFrame, centroids: Broadcast, num_probes: int
) -> DataFrame:
    """Add a ``cell`` array of each vector's ``num_probes`` closest cells, closest first."""

    def rank_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_blocks(batches, BATCH_ROWS):
            ranked_cells = np.argsort(
                -list_column_to_matrix(batch["vec"]) @ centroids.value.T, axis=1
            )
            yield batch.append_column(
                "cell", matrix_to_list_column(ranked_cells[:, :num_probes])
            )

    schema = StructType([*vectors.schema, *StructType.fromDDL("cell array<bigint>")])
    return vectors.mapInArrow(rank_cells, schema)
