"""Compare queries with candidates block by block, without materializing the cross join.

A kernel receives one block per side as Arrow tables, scores them with one matrix product and yields
only the qualifying rows. No task holds more than two blocks, regardless of input or group size.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    signum,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from conceptspace.operators.joins import (
    SkewAwareLookup,
    fits_broadcast,
    estimate_row_bytes,
)
from conceptspace.operators.partitioning import get_parallelism
from conceptspace.sources.scratch import materialize

Kernel = Callable[[pa.Table, pa.Table], Iterator[pa.RecordBatch]]

# Large blocks reduce row replication; smaller ones are used only to keep all cores busy.
MAX_BLOCK_BYTES = 128 << 20
_MIN_BLOCK_BYTES = 1 << 19
_MAX_TASKS = 1 << 17


def tile_join(
    queries: DataFrame,
    candidates: DataFrame,
    kernel: Kernel,
    schema: StructType,
    within: str | None = None,
) -> DataFrame:
    """Compare each query-candidate pair exactly once, using ``within`` as an optional join key.

    The first column of each side is its row key. Without ``within``, queries that are small enough
    are broadcast, and the candidates are scanned without a shuffle.
    """
    if within is None:
        queries = materialize(queries)
        if fits_broadcast(queries):
            return _scan_candidates(queries, candidates, kernel, schema)
    return _shuffle_tiles(
        queries, candidates, kernel, schema, [within] if within else []
    )


def tile_self_join(
    rows: DataFrame, kernel: Kernel, schema: StructType, within: str | None = None
) -> DataFrame:
    """Compare each pair of materialized ``rows`` in one tile, optionally grouped by ``within``.

    The kernel receives either two different blocks, whose pairs it must handle in both directions,
    or the same block twice. This needs about half the replication and compute of ``tile_join``.
    """
    group_key = col(within) if within else lit(0)
    keyed = rows.withColumn("_group", group_key)
    sizes = materialize(
        keyed.groupBy("_group").agg(F.sum(estimate_row_bytes(rows)).alias("bytes"))
    )
    grid_area, total_bytes = (
        sizes.agg(F.sum(col("bytes") ** 2), F.sum("bytes")).fillna(0).first()
    )
    block_bytes, tasks = _plan_block_size_and_tasks(
        grid_area / 4, total_bytes, get_parallelism(rows)
    )
    grids = sizes.select("_group", ceil(col("bytes") / block_bytes).alias("_blocks"))

    def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(list(batches))
        sides = [
            tile.filter(pc.field("_side") == side).select(columns)
            for side in (-1, 0, 1)
        ]
        del tile
        for left, right in (sides[0], sides[2]), (sides[1], sides[1]):
            if left.num_rows and right.num_rows:
                yield from kernel(left, right)

    columns = rows.columns
    block_id = pmod(xxhash64(columns[0]), "_blocks")
    other_block_id = col("_other")
    max_block_id = greatest(block_id, other_block_id)
    tile_id = shiftright(max_block_id * (max_block_id + 1), 1) + least(
        block_id, other_block_id
    )
    return _by_tile(
        SkewAwareLookup(grids, "_group")
        .join(keyed)
        .withColumn("_other", explode(sequence(lit(0), col("_blocks") - 1)))
        .select(
            *columns,
            tile_id.alias("_tile"),
            signum(block_id - other_block_id).alias("_side"),
        ),
        [within] if within else [],
        min(3 * tasks, _MAX_TASKS),
    ).applyInArrow(process_tile, schema)


def _scan_candidates(
    queries: DataFrame, candidates: DataFrame, kernel: Kernel, schema: StructType
) -> DataFrame:
    query_block = queries.toArrow()
    if query_block.num_rows == 0:
        return queries.sparkSession.createDataFrame([], schema)
    broadcast_queries = queries.sparkSession.sparkContext.broadcast(
        query_block.combine_chunks()
    )

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from kernel(broadcast_queries.value, pa.Table.from_batches([batch]))

    return candidates.mapInArrow(scan, schema)


def _shuffle_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    kernel: Kernel,
    schema: StructType,
    group: list[str],
) -> DataFrame:
    """Join on a tile grid per group, replicating queries along rows and candidates down columns."""
    query_columns = queries.columns
    candidate_columns = candidates.columns
    combined = _tag_join_side(queries, True).unionByName(
        _tag_join_side(candidates, False), allowMissingColumns=True
    )
    with_grid, tasks = _with_grid(combined, group)

    grid_rows = col("_grid_rows")
    grid_cols = col("_grid_columns")
    row_start = pmod("_hash", grid_rows) * grid_cols
    col_idx = pmod("_hash", grid_cols)
    tile_ids = when(
        col("_is_query"), sequence(row_start, row_start + grid_cols - 1)
    ).otherwise(sequence(col_idx, grid_rows * grid_cols - 1, grid_cols))

    def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(list(batches))
        query_block = tile.select(query_columns).filter(tile["_is_query"])
        candidate_block = tile.select(candidate_columns).filter(
            pc.invert(tile["_is_query"])
        )
        del tile
        if query_block.num_rows and candidate_block.num_rows:
            yield from kernel(query_block, candidate_block)

    replicated = with_grid.withColumn("_tile", explode(tile_ids))
    tiled = replicated.drop("_hash", "_grid_rows", "_grid_columns")
    return _by_tile(tiled, group, tasks).applyInArrow(process_tile, schema)


def _by_tile(tiled: DataFrame, group: list[str], tasks: int) -> GroupedData:
    """Group by tile, assigning a group's tiles round-robin to balance load better than hashing."""
    partition_id = pmod(F.hash(lit(0), *group) + col("_tile"), lit(tasks)).cast("int")
    partitioned = tiled.withColumn("_task", partition_id).repartitionById(
        tasks, "_task"
    )
    return partitioned.groupBy("_task", "_tile", *group)


def _plan_block_size_and_tasks(
    grid_area: float, total_bytes: float, cores: int
) -> tuple[float, int]:
    block_bytes = min(
        max(math.sqrt(grid_area / cores), _MIN_BLOCK_BYTES), MAX_BLOCK_BYTES
    )
    return block_bytes, min(
        cores + math.ceil(grid_area / block_bytes**2 + total_bytes / MAX_BLOCK_BYTES),
        _MAX_TASKS,
    )


def _tag_join_side(df: DataFrame, is_query: bool) -> DataFrame:
    return df.withColumns(
        {"_is_query": lit(is_query), "_hash": xxhash64(df.columns[0])}
    )


def _with_grid(combined: DataFrame, group: list[str]) -> tuple[DataFrame, int]:
    """Add grid dimensions based on each group's size, and return the rows and the task count."""

    def sum_bytes_where(condition: Column) -> Column:
        return F.sum(when(condition, estimate_row_bytes(combined))).cast("double")

    sizes = materialize(
        combined.groupBy(*group)
        .agg(
            sum_bytes_where(col("_is_query")).alias("asking"),
            sum_bytes_where(~col("_is_query")).alias("offered"),
        )
        .dropna()
    )
    query_bytes = col("asking")
    candidate_bytes = col("offered")
    grid_area, total_bytes = (
        sizes.agg(
            F.sum(query_bytes * candidate_bytes), F.sum(query_bytes + candidate_bytes)
        )
        .fillna(0)
        .first()
    )
    block_bytes, tasks = _plan_block_size_and_tasks(
        grid_area, total_bytes, get_parallelism(combined)
    )

    grids = sizes.select(
        *group,
        ceil(query_bytes / block_bytes).alias("_grid_rows"),
        ceil(candidate_bytes / block_bytes).alias("_grid_columns"),
    )
    if group:
        with_grid = SkewAwareLookup(grids, *group).join(combined)
    else:
        grid_dims = zip(grids.columns, grids.first() or (1, 1))
        with_grid = combined.filter(lit(grid_area > 0)).withColumns(
            {name: lit(n) for name, n in grid_dims}
        )
    return with_grid, tasks
