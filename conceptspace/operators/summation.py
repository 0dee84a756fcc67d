"""Sum a fixed-size array over all rows of a DataFrame."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from conceptspace.operators.partitioning import get_parallelism
from conceptspace.sources.scratch import one_off_job

# Partial sums are split into slices of this many doubles, so they can be reduced in parallel.
_VALUES_PER_SLICE = 8192
_SLICE_SCHEMA = "start bigint, values binary"
_SLICES_PER_BATCH = 16

# Partial sums whose total size is within this limit are collected without a shuffle.
COLLECT_BYTES = 48 << 20


def _slices_to_batches(slices: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    starts = list(slices)
    for offset in range(0, len(starts), _SLICES_PER_BATCH):
        batch_starts = starts[offset : offset + _SLICES_PER_BATCH]
        yield pa.record_batch(
            {
                "start": batch_starts,
                "values": [slices[start].tobytes() for start in batch_starts],
            }
        )


def _read_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for start, values in zip(batch["start"].to_pylist(), batch["values"]):
            yield start, np.frombuffer(values.as_buffer())


def _sum_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for start, values in _read_slices(batches):
        sums[start] = sums.get(start, 0.0) + values
    return _slices_to_batches(sums)


def sum_over_batches(
    df: DataFrame,
    add_batch: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
    tasks: int | None = None,
) -> np.ndarray:
    """Accumulate an array by calling ``add_batch(total, batch)`` for every batch of ``df``.

    Each of at most ``tasks`` tasks, by default one per partition, streams its rows into one partial
    sum. Unless the partial sums are small, they are shuffled and reduced by slice, so the driver
    collects a single array regardless of cluster size.
    """
    size = math.prod(shape)
    tasks = tasks or max(df.rdd.getNumPartitions(), 1)

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial = np.zeros(size)
        for batch in batches:
            add_batch(partial.reshape(shape), batch)
        slices = {
            start: partial[start : start + _VALUES_PER_SLICE]
            for start in range(0, size, _VALUES_PER_SLICE)
        }
        return _slices_to_batches(
            {start: values for start, values in slices.items() if values.any()}
        )

    total = np.zeros(size)
    with one_off_job(df.sparkSession):
        partials = df.coalesce(tasks).mapInArrow(sum_partition, _SLICE_SCHEMA)
        if tasks * total.nbytes > COLLECT_BYTES:
            slice_id = (col("start") / _VALUES_PER_SLICE).cast("int")
            repartitioned = partials.repartitionById(
                min(tasks, get_parallelism(df)), slice_id
            )
            partials = repartitioned.mapInArrow(_sum_slices, _SLICE_SCHEMA)
        for start, values in _read_slices(partials.toArrow().to_batches()):
            total[start : start + len(values)] += values
    return total.reshape(shape)
