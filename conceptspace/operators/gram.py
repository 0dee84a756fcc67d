"""Multiply the Gram matrix of a sparse matrix by blocks of vectors, one Spark pass per block."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from conceptspace.functions.blocks import GramBlock, SparseRows, split_blocks
from conceptspace.operators import lanczos
from conceptspace.operators.partitioning import get_parallelism
from conceptspace.operators.summation import sum_over_batches
from conceptspace.sources.scratch import cached, shared

# Each task returns a full block, so it needs several entries per block row to amortize that cost.
# The upper limit keeps a retry of packing and caching down to a few seconds.
_MIN_ENTRIES_PER_BLOCK_ROW = 16
MAX_TASK_ENTRIES = 1 << 24
# Once all cores are busy, each task aggregates up to this many cached partitions into one block.
_PARTITIONS_PER_AGGREGATION_TASK = 8

# Serialized layout: a batch of sparse rows, the columns it uses, and its transpose. Each array is
# stored as one binary value.
_PACKED_DTYPES = {
    "lengths": np.int64,
    "indices": np.int32,
    "weights": np.float64,
    "used": np.int32,
    "column_lengths": np.int64,
    "column_indices": np.uint16,
    "column_weights": np.float64,
}
_MAX_PACKED_LINES = 1 << 16


def num_packing_tasks(num_entries: int, num_cols: int, cores: int) -> int:
    """Return the task count for packing ``num_entries`` entries in ``num_cols`` columns."""
    useful_parallelism = min(
        cores, num_entries // (num_cols * _MIN_ENTRIES_PER_BLOCK_ROW)
    )
    return max(2, useful_parallelism, math.ceil(num_entries / MAX_TASK_ENTRIES))


def num_aggregation_tasks(num_partitions: int, cores: int) -> int:
    """Return the task count for a pass over the packed partitions. Each task shuffles one block."""
    return min(
        num_partitions,
        cores * math.ceil(num_partitions / (cores * _PARTITIONS_PER_AGGREGATION_TASK)),
    )


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in split_blocks(batches, _MAX_PACKED_LINES):
        rows, used_cols, transposed = GramBlock.of(chunk)
        arrays = zip(_PACKED_DTYPES.items(), (*rows, used_cols, *transposed))
        packed = {
            name: [array.astype(dtype).tobytes()] for (name, dtype), array in arrays
        }
        yield pa.record_batch(packed)


def _unpack_gram_blocks(batch: pa.RecordBatch) -> Iterator[GramBlock]:
    for values in zip(*batch.columns):
        buffers = (value.as_buffer() for value in values)
        arrays = list(map(np.frombuffer, buffers, _PACKED_DTYPES.values()))
        yield GramBlock(SparseRows(*arrays[:3]), arrays[3], SparseRows(*arrays[4:]))


@contextmanager
def gram_operator(
    rows: DataFrame, num_cols: int, num_entries: int
) -> Iterator[lanczos.GramOperator]:
    """Yield a function that computes ``L.T @ (L @ block)`` from the sparse ``rows`` of ``L``.

    The rows are packed and transposed once, and stay cached until the context exits. Every task
    holds and shuffles a copy of the block, so wide blocks are processed in column slices.
    """
    num_partitions = num_packing_tasks(num_entries, num_cols, get_parallelism(rows))
    num_tasks = num_aggregation_tasks(num_partitions, get_parallelism(rows))
    schema = ", ".join(f"{name} binary" for name in _PACKED_DTYPES)
    repartitioned_df = rows.repartition(num_partitions, rows.columns[0]).select(
        "indices", "weights"
    )

    def run_pass(block: np.ndarray) -> np.ndarray:
        def accumulate_batch(total: np.ndarray, batch: pa.RecordBatch) -> None:
            for gram_block in _unpack_gram_blocks(batch):
                gram_block.add_product(total, block_bc.value)

        with shared(packed_df, block) as block_bc:
            return sum_over_batches(packed_df, accumulate_batch, block.shape, num_tasks)

    def multiply(block: np.ndarray) -> np.ndarray:
        cols_per_pass = max(lanczos.BLOCK_BYTES // (num_cols * block.itemsize), 1)
        if block.shape[1] <= cols_per_pass:
            return run_pass(block)
        product = np.empty(block.shape)
        for start in range(0, block.shape[1], cols_per_pass):
            col_slice = slice(start, start + cols_per_pass)
            product[:, col_slice] = run_pass(np.ascontiguousarray(block[:, col_slice]))
        return product

    with cached(repartitioned_df.mapInArrow(_pack, schema)) as packed_df:
        yield multiply
