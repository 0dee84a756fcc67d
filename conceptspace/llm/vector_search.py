"""Approximate nearest neighbour search by Euclidean distance, using cross-polytope LSH.

Each vector is assigned to one bucket per hash table, and each query probes several buckets per
table. The probe count is tuned by increasing it until a sample of the queries reaches the target
recall. Candidates are reranked by the exact distance between the original vectors.

Buckets are grouped into cells so that a query is shuffled to each cell only once. Cells with a
skewed bucket are split into tiles of bounded size; buckets are never truncated.
"""

import dataclasses
import functools
import math
from collections.abc import Iterable, Iterator
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)
from pyspark.sql.types import StructType

from conceptspace.functions.blocks import (
    flatten_list_column,
    split_blocks,
    matrix_to_list_column,
)
from conceptspace.llm.batches import concat_ranges, run_boundaries, runs
from conceptspace.llm.cross_polytope import CrossPolytopeLSH
from conceptspace.operators.tiles import tile_join
from conceptspace.sources.scratch import materialize, short_lived_tables

NUM_NEIGHBOURS = 10
NUM_HASH_TABLES = 8
ROWS_PER_BUCKET = 128
TARGET_RECALL = 0.96
# Sample size for estimating the centre of the sphere and for tuning the probe count.
SAMPLE_ROWS = 256

_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"
_CELL_VALUES = 1 << 20
_MAX_VALUES_PER_BATCH = 1 << 19
# Approximate error of squared distances from a matrix product, relative to the squared norms.
_ROUNDING_TOLERANCE = 1e-12


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return coalesce(F.abs(value) < math.inf, lit(False))

    is_nonzero = exists("embedding", lambda value: value != 0)
    is_valid_vector = forall("embedding", is_finite) & is_nonzero
    vectors = df.select(col("vec_id").cast("bigint"), "embedding")
    return vectors.filter(col("vec_id").isNotNull() & is_valid_vector)


def _sample_vectors(vectors: DataFrame, num_rows: int) -> DataFrame:
    return vectors.orderBy(xxhash64("vec_id", "embedding")).limit(num_rows)


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert embeddings to a float64 matrix, truncated or zero-padded to ``dim`` columns."""
    lengths = np.asarray(pc.list_value_length(embeddings))
    matrix = np.zeros((len(lengths), lengths.max(initial=dim)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = flatten_list_column(
        embeddings
    )
    return matrix[:, :dim]


def _generate_probes(
    queries: Iterable[pa.RecordBatch], lsh: CrossPolytopeLSH, probes_per_table: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield batches of query ids along with the buckets each query probes."""
    dim = len(lsh.centre)
    values_per_query = 4 * dim + probes_per_table * lsh.tables
    for batch in split_blocks(queries, 1 + _MAX_VALUES_PER_BATCH // values_per_query):
        yield batch["vec_id"], lsh.probes(
            _to_matrix(batch["embedding"], dim), probes_per_table
        )


def _chunk_rows(rows: np.ndarray, chunk_size: int) -> Iterator[np.ndarray]:
    return (
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    )


def _select_candidates(
    queries: np.ndarray, vectors: np.ndarray, count: int
) -> tuple[np.ndarray, ...]:
    """Return ``(query, row, exact distance)`` for rows that may be among the ``count`` nearest."""
    squared_norms = (queries**2).sum(axis=1)[:, None] + (vectors**2).sum(axis=1)
    squared_distances = squared_norms - 2 * queries @ vectors.T
    error = _ROUNDING_TOLERANCE * squared_norms
    kth = min(count, len(vectors)) - 1
    thresholds = np.partition(squared_distances + error, kth, axis=1)[:, kth, None]
    query_rows, vector_rows = np.nonzero(~(squared_distances - error > thresholds))
    return (
        query_rows,
        vector_rows,
        np.sqrt(((queries[query_rows] - vectors[vector_rows]) ** 2).sum(axis=1)),
    )


def _top_k_neighbours(
    matches: list[tuple[np.ndarray, ...]], count: int
) -> tuple[np.ndarray, ...]:
    """Keep the ``count`` nearest distinct ids per query, excluding self-matches.

    Each item in ``matches`` is a tuple of ``(query_id, vec_id, score)`` arrays.
    """
    query_ids, vec_ids, scores = map(np.concatenate, zip(*matches))
    order = np.lexsort((scores, vec_ids, query_ids))
    order = order[run_boundaries(query_ids[order], vec_ids[order])[:-1]]
    order = order[query_ids[order] != vec_ids[order]]
    order = order[np.lexsort((scores[order], query_ids[order]))]
    boundaries = run_boundaries(query_ids[order])
    top_k = order[
        concat_ranges(boundaries[:-1], np.minimum(np.diff(boundaries), count))
    ]
    return query_ids[top_k], vec_ids[top_k], scores[top_k]


def _rerank(
    queries: pa.Table, entries: pa.Table, count: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's nearest ``entries`` by exact distance within its probed ``buckets``."""
    embedding_columns = queries["embedding"], entries["embedding"]
    dim = max(
        pc.max(pc.list_value_length(column)).as_py() for column in embedding_columns
    )
    query_embeddings, entry_embeddings = (
        column.combine_chunks() for column in embedding_columns
    )
    query_ids = np.asarray(queries["vec_id"])
    vec_ids = np.asarray(entries["vec_id"])
    bucket_order = np.argsort(np.asarray(entries["bucket"]), kind="stable")
    buckets = np.asarray(entries["bucket"])[bucket_order]
    probe_buckets = flatten_list_column(queries["buckets"])
    probe_order = np.argsort(probe_buckets, kind="stable")
    probe_query_rows = np.asarray(pc.list_parent_indices(queries["buckets"]))
    probe_buckets = probe_buckets[probe_order]
    probe_query_rows = probe_query_rows[probe_order]

    chunk_size = max(math.isqrt(8 * _MAX_VALUES_PER_BATCH // dim), 1)
    matches = [(query_ids[:0], vec_ids[:0], np.zeros(0))]
    num_buffered = 0
    for probes in runs(probe_buckets):
        bucket_rows = bucket_order[
            slice(*np.searchsorted(buckets, probe_buckets[probes.start] + np.arange(2)))
        ]
        for entry_rows in _chunk_rows(bucket_rows, chunk_size):
            entry_matrix = _to_matrix(entry_embeddings.take(entry_rows), dim)
            # Over-fetch so that self-matches and duplicate ids cannot displace real neighbours.
            num_candidates = (
                count + 1 + len(entry_rows) - len(set(vec_ids[entry_rows].tolist()))
            )
            for query_rows in _chunk_rows(probe_query_rows[probes], chunk_size):
                query_matrix = _to_matrix(query_embeddings.take(query_rows), dim)
                query_idx, entry_idx, scores = _select_candidates(
                    query_matrix, entry_matrix, num_candidates
                )
                matches.append(
                    (
                        query_ids[query_rows[query_idx]],
                        vec_ids[entry_rows[entry_idx]],
                        scores,
                    )
                )
                num_buffered += len(scores)
                if num_buffered > _MAX_VALUES_PER_BATCH:
                    matches = [_top_k_neighbours(matches, count)]
                    num_buffered = 0
    yield pa.record_batch(
        list(_top_k_neighbours(matches, count)), names=["query_id", "vec_id", "score"]
    )


def _search(
    queries: DataFrame, entries: DataFrame, count: int, within: str | None
) -> DataFrame:
    kernel = functools.partial(_rerank, count=count)
    rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        tile_join(queries, entries, kernel, StructType.fromDDL(_MATCH_SCHEMA), within)
        .groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= count)
    )


@dataclasses.dataclass(frozen=True)
class VectorIndex:
    """An LSH index: materialized ``(vec_id, embedding, buckets)`` rows and their hash functions."""

    vectors: DataFrame
    hashing: CrossPolytopeLSH
    cells: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        tables: int = NUM_HASH_TABLES,
        bucket_rows: int = ROWS_PER_BUCKET,
        seed: int = 0,
    ) -> Self:
        """Index the ``(vec_id, embedding)`` rows of ``df``, with about ``bucket_rows`` per bucket.

        Rows are skipped if the id is null, or if the vector is null, empty, all zeros or has a null
        or non-finite component. Shorter vectors are treated as zero-padded. Other columns are
        ignored, and empty input produces an index that returns no matches.
        """
        vectors = _filter_valid_vectors(df)
        num_rows, dim = vectors.agg(F.count("*"), F.max(size("embedding"))).first()
        bits = max(round(math.log2(max(num_rows, 1) / bucket_rows)), 1)
        sample = _sample_vectors(vectors, SAMPLE_ROWS).toArrow()["embedding"]
        sample_matrix = _to_matrix(sample, dim) if num_rows else np.zeros((1, 1))
        lsh = CrossPolytopeLSH.around(sample_matrix, tables, bits, seed)

        def assign_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_blocks(
                batches, 1 + _MAX_VALUES_PER_BATCH // 8 // len(lsh.centre)
            ):
                buckets = lsh.buckets(_to_matrix(batch["embedding"], dim))
                yield batch.append_column("buckets", matrix_to_list_column(buckets))

        schema = vectors.withColumn("buckets", lit(None).cast("array<bigint>")).schema
        num_cells = 1 + num_rows * tables * len(lsh.centre) // _CELL_VALUES
        return cls(
            materialize(vectors.mapInArrow(assign_buckets, schema)), lsh, num_cells
        )

    def exact_search(
        self, queries: DataFrame, count: int = NUM_NEIGHBOURS
    ) -> DataFrame:
        """Return the exact result that ``search`` approximates, using blockwise brute force."""
        single_bucket = lit(0).cast("bigint")
        bucketed_queries = _filter_valid_vectors(queries).withColumn(
            "buckets", array(single_bucket)
        )
        entries = self.vectors.drop("buckets").withColumn("bucket", single_bucket)
        return _search(bucketed_queries, entries, count, within=None)

    def probes_needed(
        self,
        queries: DataFrame,
        count: int = NUM_NEIGHBOURS,
        recall: float = TARGET_RECALL,
    ) -> int:
        """Return the probes per table needed to reach ``recall`` on a sample of ``queries``."""
        sample = materialize(
            _sample_vectors(_filter_valid_vectors(queries), SAMPLE_ROWS)
        )
        neighbours = broadcast(
            self.exact_search(sample, count).select("query_id", "vec_id")
        )
        ground_truth = self.vectors.select("vec_id", "buckets").join(
            neighbours, "vec_id"
        )
        ground_truth = ground_truth.dropDuplicates(["query_id", "vec_id"]).toArrow()
        sample = sample.toArrow()
        neighbour_buckets = flatten_list_column(ground_truth["buckets"]).reshape(
            -1, self.hashing.tables
        )
        neighbour_query_ids = np.asarray(ground_truth["query_id"])

        probes_per_table = 0
        is_found = np.zeros(len(ground_truth), dtype=bool)
        while is_found.sum() < recall * len(ground_truth):
            probes_per_table += 1 + probes_per_table // 3
            for query_ids, probes in _generate_probes(
                sample.to_batches(), self.hashing, probes_per_table
            ):
                for query_id, buckets in zip(query_ids.to_pylist(), probes):
                    query_mask = neighbour_query_ids == query_id
                    is_found[query_mask] |= np.isin(
                        neighbour_buckets[query_mask], buckets
                    ).any(axis=1)
        return max(probes_per_table, 1)

    def search(
        self, queries: DataFrame, count: int = NUM_NEIGHBOURS, probes: int | None = None
    ) -> DataFrame:
        """Find the ``count`` approximate nearest neighbours of each query.

        Returns ``(query_id, rank, vec_id, score)``. ``queries`` use the same schema and filtering
        as the indexed table, and self-matches are excluded. ``score`` is the exact distance, with
        ties broken by the smaller id. Duplicate query or neighbour ids are deduplicated, keeping
        the smallest distance. ``probes`` is per table and defaults to ``probes_needed``. Queries
        with too few candidates in their buckets fall back to exact search.
        """
        lsh = self.hashing
        cell = pmod(xxhash64("bucket"), lit(self.cells)).alias("cell")

        def compute_probes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for query_ids, buckets in _generate_probes(batches, lsh, probes_per_table):
                yield pa.record_batch(
                    {"vec_id": query_ids, "buckets": matrix_to_list_column(buckets)}
                )

        with short_lived_tables(queries.sparkSession) as persist_result:
            queries = materialize(_filter_valid_vectors(queries).distinct())
            probes_per_table = probes or self.probes_needed(queries, count)
            queries_by_cell = materialize(
                queries.mapInArrow(
                    compute_probes, "vec_id bigint, buckets array<bigint>"
                )
                .select("vec_id", explode("buckets").alias("bucket"))
                .groupBy("vec_id", cell)
                .agg(collect_set("bucket").alias("buckets"))
                .join(queries, "vec_id")
            )
            entries = self.vectors.withColumn("bucket", explode("buckets")).drop(
                "buckets"
            )
            matches = materialize(
                _search(
                    queries_by_cell, entries.select("*", cell), count, within="cell"
                )
            )

            complete_query_ids = matches.filter(col("rank") == count).select("query_id")
            fallback_queries = queries.join(
                complete_query_ids.toDF("vec_id"), "vec_id", "left_anti"
            )
            complete_matches = matches.join(complete_query_ids, "query_id", "left_semi")
            return persist_result(
                complete_matches.unionByName(self.exact_search(fallback_queries, count))
            )
