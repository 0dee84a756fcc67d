"""Exact nearest-neighbour and threshold joins by inner product.

Both inputs have their key in the first column and a dense ``vec`` column. Any other columns are
passed through to the result, and their names must differ between the inputs.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc
from pyspark.sql.types import StructType

from conceptspace.defaults import TOP_N
from conceptspace.functions.blocks import (
    Block,
    flatten_list_column,
    split_blocks,
    membership_mask,
)
from conceptspace.functions.pruning import PrincipalSubspace
from conceptspace.functions.ranking import ranking_order, top_n_per_group
from conceptspace.functions.scoring import (
    TIE_MARGIN,
    CandidateSelector,
    DenseRows,
    nth_highest_score,
)
from conceptspace.operators.sweeps import (
    PACK_ROWS,
    is_small,
    pack,
    scan,
    sweep,
    sweeping,
)
from conceptspace.operators.tiles import tile_join, tile_self_join

_QUERY_BATCH_SIZE = 512
_QUERIES_PER_SUBSPACE = 1024
# Odd, so that the first pack IDs of consecutive partitions alternate in parity.
_PACK_ID_STRIDE = (1 << 32) + 1


class CandidateFilter(NamedTuple):
    """A pair filter: input ``columns`` (dropped from the result) and a query-by-candidate mask."""

    columns: tuple[str, ...]
    allowed: Callable[[pa.Table, pa.Table], np.ndarray]


class _SelectionCriteria(NamedTuple):
    """The minimum weight (a value or column name), the top-N limit and the tie-break order."""

    floor: float | str = -np.inf
    top_n: int | None = None
    key_order: str = "descending"


class _ResultSpec:
    """The output columns from each side of the join, and the final ranking step."""

    def __init__(
        self,
        query_schema: StructType,
        candidate_schema: StructType,
        selection: _SelectionCriteria,
    ):
        self.of_query = query_schema.names
        self.of_candidate = candidate_schema.names
        self.schema = (
            StructType([*query_schema, *candidate_schema])
            .add("weight", "double")
            .toNullable()
        )
        self.selection = selection

    def batches(
        self, selector: CandidateSelector, candidate_columns: list[str]
    ) -> Iterator[pa.RecordBatch]:
        """Drain ``selector`` into output record batches."""
        for queries, candidates, weights in selector.drain():
            labels = [
                *queries.select(self.of_query).columns,
                *candidates.select(candidate_columns).columns,
            ]
            yield from pa.table(
                [*labels, weights], names=self.schema.names
            ).to_batches()

    def finish(self, pairs: DataFrame) -> DataFrame:
        """Merge the per-task results into a global top N for each query, if a limit is set."""
        if self.selection.top_n is None:
            return pairs
        order = asc if self.selection.key_order == "ascending" else desc
        ranking = ranking_order(order(self.of_candidate[0]))
        return top_n_per_group(pairs, self.of_query[:1], ranking, self.selection.top_n)


def earlier_only(time: str) -> CandidateFilter:
    """Keep only candidates whose ``time`` is strictly before the query's."""

    def build_mask(queries: pa.Table, candidates: pa.Table) -> np.ndarray:
        return np.asarray(candidates[time]) < np.asarray(queries[time])[:, None]

    return CandidateFilter((time,), build_mask)


def exclude_listed(exclusion_column: str) -> CandidateFilter:
    """Exclude candidates whose keys are in the query's ``exclusion_column`` array."""

    def build_mask(queries: pa.Table, candidates: pa.Table) -> np.ndarray:
        return ~membership_mask(
            queries[exclusion_column], candidates.column(0).combine_chunks()
        )

    return CandidateFilter((exclusion_column,), build_mask)


def nearest(
    queries: DataFrame,
    candidates: DataFrame,
    top_n: int = TOP_N,
    *,
    within: str | None = None,
    among: str | None = None,
    restriction: CandidateFilter | None = None,
    ties_to_lower: bool = False,
    clustered: bool = False,
    floor: str | None = None,
) -> DataFrame:
    """Return the ``top_n`` candidates by inner product for each query, with ``rank, weight``.

    Ties go to the greater candidate key unless ``ties_to_lower`` is set. ``within`` names a column
    on which a query and its candidates must be equal. ``among`` names a column holding a bucket ID
    for each candidate and, for each query, an array of the distinct bucket IDs to search; this is
    fastest if the candidates are sorted by bucket ID. Set ``clustered`` if similar queries are
    adjacent, so that distant candidates can be pruned for whole runs of queries. ``floor`` names
    a query column holding the minimum weight that a candidate must reach.
    """
    selection = _SelectionCriteria(
        floor or -np.inf, top_n, "ascending" if ties_to_lower else "descending"
    )
    return _score_pairs(
        queries, candidates, selection, within, among, restriction, clustered
    )


def find_pairs_above_threshold(
    queries: DataFrame,
    candidates: DataFrame,
    threshold: float,
    *,
    within: str | None = None,
    among: str | None = None,
    restriction: CandidateFilter | None = None,
) -> DataFrame:
    """Return the query-candidate pairs whose inner product, ``weight``, is at least ``threshold``."""
    return _score_pairs(
        queries, candidates, _SelectionCriteria(threshold), within, among, restriction
    )


def _score_pairs(
    queries: DataFrame,
    candidates: DataFrame,
    selection: _SelectionCriteria,
    within: str | None,
    among: str | None,
    restriction: CandidateFilter | None,
    clustered: bool = False,
) -> DataFrame:
    """Return the pairs that satisfy ``selection``, with their exact ``weight``."""
    drop_columns = (
        "vec",
        *filter(None, [among]),
        *(restriction.columns if restriction else ()),
    )
    candidate_schema = candidates.drop(*drop_columns, *filter(None, [within])).schema
    threshold_columns = [selection.floor] if isinstance(selection.floor, str) else []
    spec = _ResultSpec(
        queries.drop(*drop_columns, *threshold_columns).schema,
        candidate_schema,
        selection,
    )

    def kernel(
        query_blocks: list[pa.Table], candidate_blocks: Iterator[pa.Table]
    ) -> Iterator[pa.RecordBatch]:
        query_rows = DenseRows.of(pa.concat_tables(query_blocks))
        query_blocks.clear()
        thresholds = (
            np.asarray(query_rows.labels[selection.floor])
            if threshold_columns
            else selection.floor
        )
        selector = CandidateSelector(
            query_rows, thresholds, selection.top_n, selection.key_order
        )
        runs = _split_query_runs(query_rows) if clustered and among is None else []
        for block_query_idx, block in _iter_candidate_blocks(
            query_rows.labels, candidate_blocks, among
        ):
            candidate_rows = DenseRows.of(_sort_by_key(block, selection))
            all_pairs = [(block_query_idx, np.arange(len(block)))]
            for query_idx, candidate_idx in (
                _prune_candidates(selector, runs, candidate_rows) if runs else all_pairs
            ):
                for batch_idx, scores in _approximate_products(
                    query_rows, query_idx, candidate_rows, candidate_idx
                ):
                    if restriction:
                        labels = query_rows.labels.take(
                            batch_idx
                        ), candidate_rows.labels.take(candidate_idx)
                        scores = np.where(restriction.allowed(*labels), scores, -np.inf)
                    selector.offer(scores, batch_idx, candidate_rows, candidate_idx)
                    if selection.top_n is None:
                        yield from spec.batches(selector, spec.of_candidate)
        yield from spec.batches(selector, spec.of_candidate)

    def score_tile(
        query_block: pa.Table, candidate_block: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        return kernel([query_block], split_blocks([candidate_block], PACK_ROWS))

    if within:
        return spec.finish(
            tile_join(queries, candidates, score_tile, spec.schema, within)
        )
    with sweeping(queries.sparkSession) as store:
        query_packs = pack(queries)
        if is_small(query_packs):
            with scan(query_packs, candidates, kernel, spec.schema) as pairs:
                return store(spec.finish(pairs), reads_packs=False)
        candidate_packs = pack(
            candidates, partial(map, partial(_sort_by_key, selection=selection))
        )
        pairs = sweep(query_packs, candidate_packs, kernel, spec.schema)
        return store(spec.finish(pairs))


def _split_query_runs(query_rows: DenseRows) -> list[tuple[slice, PrincipalSubspace]]:
    """Split the queries into consecutive runs, each paired with its principal subspace."""
    starts = range(0, len(query_rows.exact), _QUERIES_PER_SUBSPACE)
    runs = (slice(start, start + _QUERIES_PER_SUBSPACE) for start in starts)
    return [
        (run, PrincipalSubspace(query_rows.rough[run], query_rows.lengths[run]))
        for run in runs
    ]


def _prune_candidates(
    selector: CandidateSelector,
    runs: list[tuple[slice, PrincipalSubspace]],
    candidates: DenseRows,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield query indices, paired with the indices of the ``candidates`` that may still qualify."""
    for run, space in runs:
        for query_idx, candidate_idx in space.open_pairs(
            selector.floors[run], candidates.rough, candidates.lengths
        ):
            yield run.start + query_idx, candidate_idx


def _sort_by_key(block: Block, selection: _SelectionCriteria) -> Block:
    """Sort ``block`` by key. Packs are stored sorted to avoid a copy in each task that reads them."""
    order = pc.sort_indices(block, [(block.column_names[0], selection.key_order)])
    return block if np.array_equal(order, np.arange(len(block))) else block.take(order)


def _iter_candidate_blocks(
    queries: pa.Table, candidate_blocks: Iterator[pa.Table], among: str | None
) -> Iterator[tuple[np.ndarray, pa.Table]]:
    """Yield the ``(query indices, candidate block)`` pairs to score."""
    if among is None:
        yield from ((np.arange(len(queries)), block) for block in candidate_blocks)
        return
    query_buckets = flatten_list_column(queries[among])
    order = np.argsort(query_buckets, kind="stable")
    query_buckets = query_buckets[order]
    query_idx = np.asarray(pc.list_parent_indices(queries[among]))[order]
    for block in candidate_blocks:
        candidate_buckets = np.asarray(block[among])
        for bucket in np.unique(candidate_buckets):
            start, end = np.searchsorted(query_buckets, [bucket, bucket + 1])
            if start < end:
                yield query_idx[start:end], block.filter(candidate_buckets == bucket)


def nearest_symmetric(
    vectors: DataFrame,
    neighbour_key: str,
    top_n: int = TOP_N,
    within: str | None = None,
) -> DataFrame:
    """Self-join ``(key, [within,] vec)`` like ``nearest``, reusing each score in both directions.

    Without ``within`` it is fastest if similar vectors tend to be adjacent: nearby rows give each
    vector an initial score threshold, and pairs provably below their thresholds are pruned.
    """
    key = vectors.schema[0]
    selection = _SelectionCriteria(top_n=top_n)
    neighbour_schema = StructType().add(neighbour_key, key.dataType)
    spec = _ResultSpec(vectors.drop("vec").schema, neighbour_schema, selection)

    def build_selector(block: pa.Table) -> CandidateSelector:
        rows = DenseRows.of(_sort_by_key(block, selection))
        thresholds = -np.inf if within else np.asarray(rows.labels["_floor"])
        return CandidateSelector(rows, thresholds, top_n, selection.key_order)

    def score_tile(
        left_block: pa.Table, right_block: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        left_selectors = list(
            map(build_selector, split_blocks([left_block], PACK_ROWS))
        )
        if left_block is right_block:
            for i, left in enumerate(left_selectors):
                for right in left_selectors[i:]:
                    _score_block_pair(left, right, both_ways=left is not right)
        else:
            for right in map(build_selector, split_blocks([right_block], PACK_ROWS)):
                for left in left_selectors:
                    _score_block_pair(left, right, both_ways=True)
                yield from spec.batches(right, [key.name])
        for left in left_selectors:
            yield from spec.batches(left, [key.name])

    def kernel(
        left_blocks: list[pa.Table], right_blocks: Iterator[pa.Table]
    ) -> Iterator[pa.RecordBatch]:
        left_selectors = [
            build_selector(left_blocks.pop()) for _ in range(len(left_blocks))
        ]
        spaces = [
            PrincipalSubspace(left.asking.rough, left.asking.lengths)
            for left in left_selectors
        ]
        for right in map(build_selector, right_blocks):
            for left, space in zip(left_selectors, spaces):
                left_id, right_id = (
                    side.asking.labels["_pack"][0].as_py() for side in (left, right)
                )
                # Each pair of packs occurs in two tasks. Pick one by parity to halve the work of each.
                if (left_id <= right_id) == ((left_id + right_id) % 2 == 0):
                    _score_block_pair(
                        left, right, both_ways=left_id != right_id, space=space
                    )
            yield from spec.batches(right, [key.name])
        for left in left_selectors:
            yield from spec.batches(left, [key.name])

    if within:
        return spec.finish(tile_self_join(vectors, score_tile, spec.schema, within))
    with sweeping(vectors.sparkSession) as store:
        packs = pack(vectors, partial(_with_score_lower_bounds, selection=selection))
        return store(spec.finish(sweep(packs, packs, kernel, spec.schema)))


def _score_block_pair(
    left: CandidateSelector,
    right: CandidateSelector,
    both_ways: bool,
    space: PrincipalSubspace | None = None,
) -> None:
    """Score the pairs of two blocks, skipping those pruned by ``space``, the subspace of ``left``."""
    left_rows, right_rows = left.asking, right.asking
    if space:
        index_pairs = space.open_pairs(
            left.floors, right_rows.rough, right_rows.lengths, right.floors
        )
    else:
        index_pairs = [
            (np.arange(len(left_rows.exact)), np.arange(len(right_rows.exact)))
        ]
    for left_idx, right_idx in index_pairs:
        for batch_idx, scores in _approximate_products(
            left_rows, left_idx, right_rows, right_idx
        ):
            left.offer(scores, batch_idx, right_rows, right_idx)
            if both_ways:
                right.offer(scores.T, right_idx, left_rows, batch_idx)


def _approximate_products(
    queries: DenseRows, query_idx: np.ndarray, candidates: DenseRows, met: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of ``query_idx`` and their scores for the ascending candidate indices ``met``."""
    candidate_matrix = (
        candidates.rough if len(met) == len(candidates.rough) else candidates.rough[met]
    )
    for start in range(0, len(query_idx), _QUERY_BATCH_SIZE):
        batch_idx = query_idx[start : start + _QUERY_BATCH_SIZE]
        yield batch_idx, queries.rough[batch_idx] @ candidate_matrix.T


def _with_score_lower_bounds(
    packs: Iterable[pa.RecordBatch], selection: _SelectionCriteria
) -> Iterator[pa.RecordBatch]:
    """Add a ``_pack`` ID and ``_floor``, a lower bound on each row's top-N scores within its pack."""
    first_pack_id = TaskContext.get().partitionId() * _PACK_ID_STRIDE
    top_n = selection.top_n
    sorted_packs = (_sort_by_key(batch, selection) for batch in packs)
    for pack_id, batch in enumerate(sorted_packs, first_pack_id):
        rows = DenseRows.of(pa.table(batch))
        thresholds = np.full(len(batch), -np.inf)
        for start in range(
            0, len(batch) if len(batch) >= top_n else 0, _QUERY_BATCH_SIZE
        ):
            chunk = slice(start, start + _QUERY_BATCH_SIZE)
            thresholds[chunk] = nth_highest_score(
                rows.rough[chunk] @ rows.rough.T, top_n
            )[:, 0]
        with_pack_id = batch.append_column(
            "_pack", pa.array(np.full(len(batch), pack_id))
        )
        yield with_pack_id.append_column(
            "_floor", pa.array(thresholds - rows.error(rows) - TIE_MARGIN)
        )
