"""Exact k-NN search over unit vectors: screen in half precision, then rescore a shortlist.

A global search does not replicate vectors and needs no screening. In a search within large groups,
the fastest-growing cost is shuffling a replica of each block to every tile that needs it. Float16
vectors take a quarter of the bytes, so a block holds four times as many and the shuffle shrinks to
a sixteenth. Their dot products have a small, bounded error, so only a few candidates per query need
rescoring in full precision. A query with too many near ties, as with duplicate vectors, falls back
to a full-precision search, so the results always match ``nearest``.
"""

import functools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    pmod,
    size,
    when,
)
from pyspark.sql.types import StructType

from conceptspace.defaults import TOP_N
from conceptspace.functions.blocks import flatten_list_column, split_blocks
from conceptspace.functions.ranking import ranking_order, top_n_per_group
from conceptspace.functions.scoring import nonzero_indices
from conceptspace.operators.clustering import fit_coarse_centroids
from conceptspace.operators.joins import (
    fits_broadcast,
    filter_by_keys,
    estimate_row_bytes,
)
from conceptspace.operators.neighbours import (
    CandidateFilter,
    nearest,
    nearest_symmetric,
)
from conceptspace.operators.probing import partition_by_cell, assign_cells
from conceptspace.operators.seeding import with_floors
from conceptspace.operators.tiles import tile_join, tile_self_join
from conceptspace.sources.scratch import (
    materialize,
    release,
    shared,
    short_lived_tables,
)

# With fewer pairs, the overhead of screening outweighs the savings.
PAIRS_WORTH_SCREENING = 2_000_000_000
RESCORED_BLOCK_BYTES = 128 << 20

# Rescoring replicates a vector about 12 times; a tiled self-join only does so above this factor.
_SELF_JOIN_COST_FACTOR = 32
# Ordering the queries by cell takes several passes, which does not pay off for smaller searches.
_ORDERING_COST_FACTOR = 2
_EXTRA_CANDIDATES = 14
_CHUNK_ROWS = 2048
_RESCORE_BATCH_SIZE = 1024


def nearest_by_cosine(
    queries: DataFrame,
    candidates: DataFrame,
    top_n: int = TOP_N,
    *,
    within: str | None = None,
    restriction: CandidateFilter | None = None,
) -> DataFrame:
    """Return the same neighbours as ``nearest``, with less scoring or shuffling on large inputs.

    Both inputs are read more than once, so they should be materialized or cheap to compute.
    """
    if within is None:
        return _global_knn_join(queries, candidates, top_n, restriction)
    queries = materialize(queries)
    if (
        fits_broadcast(queries)
        or queries.count() * candidates.count() < PAIRS_WORTH_SCREENING
    ):
        return nearest(
            queries, candidates, top_n, within=within, restriction=restriction
        )
    extra_cols = [
        *filter(None, [within]),
        *(restriction.columns if restriction else ()),
    ]
    kernel = functools.partial(
        _screen_candidates, places=top_n + _EXTRA_CANDIDATES, restriction=restriction
    )
    with short_lived_tables(queries.sparkSession) as persist_result:
        queries_fp16 = _to_half_precision(queries, extra_cols)
        candidates_fp16 = _to_half_precision(candidates, extra_cols)
        estimates = tile_join(
            queries_fp16,
            candidates_fp16,
            kernel,
            _pair_schema(queries, candidates),
            within,
        )
        return persist_result(
            _rescore_candidates(
                estimates, queries, candidates, top_n, within, restriction
            )
        )


def knn_self_join(
    vectors: DataFrame,
    neighbour_key: str,
    top_n: int = TOP_N,
    within: str | None = None,
) -> DataFrame:
    """Find each row's nearest neighbours in a materialized ``(key, [within,] vec)`` table.

    Similarity is symmetric, so only half of the dot products are computed.
    """
    if within is None:
        return _global_knn_self_join(vectors, neighbour_key, top_n)
    group_size = col("count")
    weighted_mean_size = (
        vectors.groupBy(within)
        .count()
        .agg(F.sum(group_size**2) / F.sum(group_size))
        .first()[0]
        or 0
    )
    if weighted_mean_size**2 < _SELF_JOIN_COST_FACTOR * PAIRS_WORTH_SCREENING:
        return nearest_symmetric(vectors, neighbour_key, top_n, within)
    candidates = vectors.withColumnRenamed(vectors.columns[0], neighbour_key)
    kernel = functools.partial(
        _screen_candidates, places=top_n + _EXTRA_CANDIDATES, both_ways=True
    )
    with short_lived_tables(vectors.sparkSession) as persist_result:
        vectors_fp16 = _to_half_precision(vectors, [*filter(None, [within])])
        estimates = tile_self_join(
            vectors_fp16, kernel, _pair_schema(vectors, vectors), within
        )
        return persist_result(
            _rescore_candidates(estimates, vectors, candidates, top_n, within, None)
        )


def _global_knn_join(
    queries: DataFrame,
    candidates: DataFrame,
    top_n: int,
    restriction: CandidateFilter | None,
) -> DataFrame:
    """Run an ungrouped k-NN join, ordering large query sets by cell to prune distant candidates.

    Without a restriction, the candidates in a query's own cell also give an initial score floor.
    """
    if (
        queries.count() * candidates.count()
        <= _ORDERING_COST_FACTOR * PAIRS_WORTH_SCREENING
    ):
        return nearest(queries, candidates, top_n, restriction=restriction)
    with shared(queries, fit_coarse_centroids(queries)) as centroids:
        if restriction is None:
            # Materialize first: two Python steps in one task would double the Python workers.
            ordered = materialize(
                with_floors(queries, candidates, centroids, top_n, "_floor")
            )
            neighbours = nearest(
                ordered, candidates, top_n, clustered=True, floor="_floor"
            )
            release(ordered)
            return neighbours
        ordered = partition_by_cell(assign_cells(queries, centroids)).drop("cell")
        return nearest(
            ordered, candidates, top_n, restriction=restriction, clustered=True
        )


def _global_knn_self_join(
    vectors: DataFrame, neighbour_key: str, top_n: int
) -> DataFrame:
    """Run an ungrouped k-NN self-join, ordering large inputs by cell for tight score floors."""
    if vectors.count() ** 2 < PAIRS_WORTH_SCREENING:
        return nearest_symmetric(vectors, neighbour_key, top_n)
    with shared(vectors, fit_coarse_centroids(vectors)) as centroids:
        ordered = partition_by_cell(assign_cells(vectors, centroids)).drop("cell")
        return nearest_symmetric(ordered, neighbour_key, top_n)


def _pair_schema(queries: DataFrame, candidates: DataFrame) -> StructType:
    schema = StructType().add("query", queries.schema[0].dataType)
    return schema.add("candidate", candidates.schema[0].dataType).add(
        "estimate", "float"
    )


def _to_half_precision(vectors: DataFrame, extra_cols: list[str]) -> DataFrame:
    """Materialize the key, ``extra_cols`` and each vector encoded as float16 bytes."""

    def encode_fp16(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            end_offsets = np.cumsum(pc.list_value_length(batch["vec"]))
            vectors_fp16 = np.split(
                flatten_list_column(batch["vec"]).astype(np.float16), end_offsets[:-1]
            )
            yield batch.drop_columns("vec").append_column(
                "halves", pa.array(map(bytes, vectors_fp16))
            )

    selected = vectors.select(vectors.columns[0], *extra_cols, "vec")
    schema = StructType([*selected.drop("vec").schema]).add("halves", "binary")
    return materialize(selected.mapInArrow(encode_fp16, schema))


def _to_float32(block: pa.Table) -> np.ndarray:
    values_fp16 = np.frombuffer(b"".join(block["halves"].to_pylist()), np.float16)
    return values_fp16.reshape(block.num_rows, -1).astype(np.float32)


class _TopKBuffer:
    """Running top-k scores (``estimates``) and candidate indices (``partners``) for each query."""

    def __init__(self, num_queries: int, places: int):
        self.estimates = np.full((num_queries, places), -np.inf, np.float32)
        self.partners = np.zeros((num_queries, places), np.int32)

    def offer(
        self, scores: np.ndarray, query_slice: slice, candidate_slice: slice
    ) -> None:
        """Merge a query-by-candidate score matrix into the running top k."""
        estimates = self.estimates[query_slice]
        buffered_indices = self.partners[query_slice]
        new_indices = np.arange(
            candidate_slice.start,
            candidate_slice.start + scores.shape[1],
            dtype=np.int32,
        )
        above_min = scores > estimates.min(axis=1, keepdims=True)
        if np.count_nonzero(above_min) < scores.size // 16:
            scores, new_indices = _gather_masked_scores(scores, above_min, new_indices)
        estimates = np.hstack([estimates, scores])
        buffered_indices = np.hstack(
            [buffered_indices, np.broadcast_to(new_indices, scores.shape)]
        )
        top_positions = np.argpartition(estimates, scores.shape[1], axis=1)[
            :, scores.shape[1] :
        ]
        self.estimates[query_slice] = np.take_along_axis(
            estimates, top_positions, axis=1
        )
        self.partners[query_slice] = np.take_along_axis(
            buffered_indices, top_positions, axis=1
        )

    def pairs(
        self, query_block: pa.Table, candidate_block: pa.Table
    ) -> list[pa.RecordBatch]:
        """Return ``(query, candidate, estimate)`` batches, mapping row indices to their keys."""
        rows, slots = np.nonzero(self.estimates > -np.inf)
        keys = query_block.column(0).take(rows), candidate_block.column(0).take(
            self.partners[rows, slots]
        )
        names = ["query", "candidate", "estimate"]
        return pa.table([*keys, self.estimates[rows, slots]], names).to_batches()


def _gather_masked_scores(
    scores: np.ndarray, mask: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's scores and column ``indices`` selected by ``mask``, padded to equal length."""
    rows, columns = nonzero_indices(mask)
    rows, columns = np.divmod(np.sort(rows * len(indices) + columns), len(indices))
    counts = np.bincount(rows, minlength=len(scores))
    is_used = np.arange(counts.max()) < counts[:, None]
    padded_scores = np.full(is_used.shape, -np.inf, np.float32)
    padded_indices = np.zeros(is_used.shape, np.int32)
    padded_scores[is_used], padded_indices[is_used] = (
        scores[rows, columns],
        indices[columns],
    )
    return padded_scores, padded_indices


def _chunk_slices(block: pa.Table) -> list[slice]:
    return [
        slice(start, start + _CHUNK_ROWS) for start in range(0, len(block), _CHUNK_ROWS)
    ]


def _screen_candidates(
    left: pa.Table,
    right: pa.Table,
    places: int,
    restriction: CandidateFilter | None = None,
    both_ways: bool = False,
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``places`` estimates per left vector, and per right vector if ``both_ways``."""
    both_ways = both_ways and left is not right
    left_top_k = _TopKBuffer(len(left), places)
    right_top_k = _TopKBuffer(len(right) * both_ways, places)
    right_vectors = _to_float32(right)
    for rows in _chunk_slices(left):
        left_vectors = _to_float32(left[rows])
        for columns in _chunk_slices(right):
            scores = left_vectors @ right_vectors[columns].T
            if restriction:
                scores[~restriction.allowed(left[rows], right[columns])] = -np.inf
            left_top_k.offer(scores, rows, columns)
            if both_ways:
                right_top_k.offer(scores.T, columns, rows)
    yield from left_top_k.pairs(left, right) + right_top_k.pairs(right, left)


def _rescore_candidates(
    estimates: DataFrame,
    queries: DataFrame,
    candidates: DataFrame,
    top_n: int,
    within: str | None,
    restriction: CandidateFilter | None,
) -> DataFrame:
    """Compute the exact nearest neighbours from the top ``estimates`` of every tile."""
    query_bytes, dimension = queries.agg(
        F.sum(estimate_row_bytes(queries)), F.max(size("vec"))
    ).first()
    error_bound = (
        np.finfo(np.float16).eps.item()
        + (dimension + 2) * np.finfo(np.float32).eps.item()
    )
    shortlist_size = top_n + _EXTRA_CANDIDATES
    query_window = Window.partitionBy("query")
    cutoff = F.max(when(col("rank") == top_n, col("estimate"))).over(query_window)
    # Queries that share candidates tend to hash to the same block, which fetches each one once.
    num_blocks = math.ceil(query_bytes / RESCORED_BLOCK_BYTES)
    block_id = pmod(F.min(F.hash("candidate")).over(query_window), lit(num_blocks))
    shortlists = materialize(
        top_n_per_group(estimates, ["query"], [desc("estimate")], shortlist_size)
        .withColumn(
            "is_out", coalesce(col("estimate") < cutoff - 2 * error_bound, lit(False))
        )
        .filter(~col("is_out"))
        .select(
            "query",
            "candidate",
            block_id,
            count("*").over(query_window) == shortlist_size,
        )
        .toDF("query", "candidate", "block", "is_crowded")
    )
    query_key = queries.columns[0]
    filter_cols = restriction.columns if restriction else ()
    query_vectors = queries.drop(*filter_cols)
    candidate_vectors = candidates.drop(*filter_cols, *filter(None, [within]))
    scored = _rescore(
        shortlists.filter(~col("is_crowded")),
        query_vectors,
        candidate_vectors,
        num_blocks,
    )
    neighbours = top_n_per_group(
        scored, [query_key], ranking_order(desc(candidates.columns[0])), top_n
    )
    fallback_queries = filter_by_keys(
        queries, shortlists.filter("is_crowded").select("query").toDF(query_key)
    )
    fallback_neighbours = nearest(
        fallback_queries, candidates, top_n, within=within, restriction=restriction
    )
    return neighbours.unionByName(fallback_neighbours)


def _rescore(
    shortlists: DataFrame, queries: DataFrame, candidates: DataFrame, num_blocks: int
) -> DataFrame:
    """Compute each shortlisted pair's exact ``weight``, streaming candidates per query block."""
    query_schema = queries.drop("vec").schema
    candidate_schema = candidates.drop("vec").schema
    schema = (
        StructType([*query_schema, *candidate_schema])
        .add("weight", "double")
        .toNullable()
    )
    query_key = query_schema.names[0]
    candidate_key = candidate_schema.names[0]

    def rescore_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        query_buffer = []
        for batch in batches:
            num_queries = batch["askers"].null_count
            if num_queries:
                query_buffer = [pa.concat_batches([*query_buffer, batch[:num_queries]])]
            query_batch = query_buffer[0]
            candidate_batch = batch[num_queries:]
            query_indices = pc.index_in(
                pc.list_flatten(candidate_batch["askers"]), query_batch[query_key]
            )
            candidate_indices = pc.list_parent_indices(candidate_batch["askers"])
            pairs = pa.record_batch({"owner": query_indices, "row": candidate_indices})
            for chunk in split_blocks([pairs], _RESCORE_BATCH_SIZE):
                left = query_batch.take(chunk["owner"])
                right = candidate_batch.drop_columns("askers").take(chunk["row"])
                products = flatten_list_column(left["vec"]) * flatten_list_column(
                    right["vec"]
                )
                weights = np.add.reduceat(
                    products, np.asarray(left["vec"].offsets)[:-1]
                )
                labels = [
                    *map(left.column, query_schema.names),
                    *map(right.column, candidate_schema.names),
                ]
                yield pa.record_batch([*labels, weights], names=schema.names)

    block_assignments = materialize(
        shortlists.select(col("query").alias(query_key), "block").distinct()
    )
    grouped_pairs = shortlists.groupBy(col("candidate").alias(candidate_key), "block")
    queries_by_candidate = materialize(
        grouped_pairs.agg(collect_list("query").alias("askers"))
    )
    shortlisted_candidates = candidates.join(queries_by_candidate, candidate_key)
    return (
        queries.join(block_assignments, query_key)
        .unionByName(shortlisted_candidates, allowMissingColumns=True)
        .repartitionById(num_blocks, "block")
        .sortWithinPartitions(col("askers").isNotNull())
        .mapInArrow(rescore_partition, schema)
    )
