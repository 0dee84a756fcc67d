"""Block nested-loop join of queries and candidates, without shuffling replicas of either.

Both sides are materialized once as packs: serialized Arrow batches of a few thousand rows. In their
cross join, each task buffers one block of queries and streams one stripe of candidates. Each row is
stored on disk once, and per-task memory and input stay bounded; only the number of tasks grows.
"""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)
from pyspark.sql.types import StructType

from conceptspace.functions.blocks import split_blocks
from conceptspace.operators import joins
from conceptspace.operators.partitioning import get_parallelism
from conceptspace.sources.scratch import (
    BATCH_BYTES,
    materialize,
    session_setting,
    shared,
    short_lived_tables,
)

Kernel = Callable[[list[pa.Table], Iterator[pa.Table]], Iterator[pa.RecordBatch]]

PACK_ROWS = 4096
HELD_BYTES = 64 << 20
STRIPE_BYTES = 448 << 20

_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
_SPLITS_PER_BLOCK = 4
# A block may reach this multiple of its target size before a shuffle rebalances the blocks.
_BLOCK_SLACK = 2
_ROW_ID_STRIDE = 1 << 33
# Without these, the writer and the reader would each buffer hundreds of packs.
_PACK_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(1 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


class PackedTable(NamedTuple):
    """A materialized ``table`` with one Arrow batch per ``pack`` value, and their total bytes."""

    table: DataFrame
    size: int


def pack(
    rows: DataFrame, preprocess: Callable[[Iterator], Iterator] = iter
) -> PackedTable:
    """Materialize ``rows`` as packs, in order, applying ``preprocess`` to each task's batches."""

    def serialize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in preprocess(split_blocks(batches, PACK_ROWS)):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, chunk.schema) as writer:
                writer.write(chunk)
            payload = sink.getvalue().to_pybytes()
            yield pa.record_batch({"size": [len(payload)], "pack": [payload]})

    packs = rows.mapInArrow(serialize, "size bigint, pack binary")
    packs_with_id = packs.withColumn("number", monotonically_increasing_id())
    table = materialize(packs_with_id, **_PACK_PARQUET_OPTIONS)
    return PackedTable(table, table.agg(F.sum("size")).first()[0] or 0)


def unpack(packs: pa.Array | pa.ChunkedArray) -> Iterator[pa.Table]:
    """Deserialize each non-null pack into an Arrow table."""
    return (
        pa.ipc.open_stream(value.as_buffer()).read_all()
        for value in packs
        if value.is_valid
    )


def _use_small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    # Splits smaller than a pack would often be empty, skewing the block sizes.
    split_bytes = max(HELD_BYTES // _SPLITS_PER_BLOCK, BATCH_BYTES)
    return session_setting(spark, _SPLIT_SETTING, str(split_bytes))


@contextmanager
def sweeping(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Scope the scratch tables for ``pack`` and ``sweep``; yield a function that stores the result."""

    def store(result: DataFrame, reads_packs: bool = True) -> DataFrame:
        if not reads_packs:
            return persist_result(result)
        with _use_small_splits(result.sparkSession):
            return persist_result(result)

    with short_lived_tables(spark) as persist_result:
        yield store


def is_small(queries: PackedTable) -> bool:
    """Return whether ``queries`` is small enough to broadcast."""
    return queries.size <= joins.BROADCAST_BYTES


@contextmanager
def scan(
    queries: PackedTable, candidates: DataFrame, kernel: Kernel, schema: StructType
) -> Iterator[DataFrame]:
    """Broadcast small ``queries`` until the context exits, and scan candidates without a shuffle."""
    if queries.size == 0:
        yield candidates.sparkSession.createDataFrame([], schema)
        return

    def apply_kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return kernel(
            list(unpack(broadcast_queries.value)),
            map(pa.table, split_blocks(batches, PACK_ROWS)),
        )

    with shared(candidates, queries.table.toArrow()["pack"]) as broadcast_queries:
        yield candidates.mapInArrow(apply_kernel, schema)


def sweep(
    queries: PackedTable, candidates: PackedTable, kernel: Kernel, schema: StructType
) -> DataFrame:
    """Apply ``kernel`` to the packs of every pair of query block and candidate stripe."""
    num_blocks = max(math.ceil(queries.size / HELD_BYTES), 1)
    min_stripes = max(2 * get_parallelism(queries.table) // num_blocks, 1)
    num_stripes = max(math.ceil(candidates.size / STRIPE_BYTES), min_stripes)

    def prepare_join_side(packs: DataFrame, name: str) -> DataFrame:
        is_first = monotonically_increasing_id() % _ROW_ID_STRIDE == 0
        return packs.select("pack", is_first).toDF(name, f"first_{name}")

    def apply_kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = iter(batches)
        query_buffer = []
        candidate_buffer = []
        for batch in batches:
            query_buffer.extend(unpack(batch["held"]))
            candidate_buffer.extend(unpack(batch["passing"]))
            if batch["held"].null_count:
                break
        if query_buffer:
            yield from kernel(
                query_buffer,
                itertools.chain(candidate_buffer, _stream_candidates(batches)),
            )

    # Join each pack only to the other side's first pack, so a task receives it exactly once.
    is_first_candidate = col("first_passing")
    is_first_query = col("first_held")
    query_packs = prepare_join_side(
        _partition_into_blocks(queries, num_blocks), "held"
    ).hint("shuffle_replicate_nl")
    return (
        prepare_join_side(candidates.table.coalesce(num_stripes), "passing")
        .join(query_packs, is_first_candidate | is_first_query)
        .select(
            when(is_first_candidate, col("held")), when(is_first_query, col("passing"))
        )
        .toDF("held", "passing")
        .mapInArrow(apply_kernel, schema)
    )


def _partition_into_blocks(queries: PackedTable, num_blocks: int) -> DataFrame:
    """Split the query packs into ``num_blocks`` partitions that each fit in a task's memory.

    Coalescing avoids a shuffle, but groups splits by count and locality rather than by size.
    If that leaves a block too large, the packs are repartitioned by size instead.
    """
    coalesced = queries.table.coalesce(num_blocks)
    max_block_bytes = _BLOCK_SLACK * HELD_BYTES
    partition_sizes = coalesced.groupBy(spark_partition_id()).agg(
        F.sum("size").alias("size")
    )
    with _use_small_splits(coalesced.sparkSession):
        if (
            queries.size <= max_block_bytes
            or partition_sizes.agg(F.max("size")).first()[0] <= max_block_bytes
        ):
            return coalesced
    byte_offset = F.sum("size").over(Window.orderBy("number")) - col("size")
    block_assignments = queries.table.select(
        "number", (byte_offset / HELD_BYTES).cast("int").alias("block")
    )
    return queries.table.join(broadcast(block_assignments), "number").repartitionById(
        num_blocks, "block"
    )


def _stream_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for batch in batches:
        if batch["held"].null_count < batch.num_rows:
            raise RuntimeError(
                "the join delivered queries after the candidates they should meet"
            )
        yield from unpack(batch["passing"])
