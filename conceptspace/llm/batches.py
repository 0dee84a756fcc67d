"""Helpers for tasks that process Arrow batches in bounded memory."""

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Arrays derived from a text are many times its size, so limit how much text a task handles at once.
MAX_BATCH_TEXT_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 64


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers beginning at ``starts[i]``."""
    return np.repeat(starts - offsets(counts)[:-1], counts) + np.arange(counts.sum())


def offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def run_boundaries(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal ``keys``, followed by the end of the last run."""
    is_boundary = np.ones(len(keys[0]) + 1, dtype=bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def runs(*keys: np.ndarray) -> Iterator[slice]:
    """Return a slice for each run of equal ``keys``."""
    return itertools.starmap(slice, itertools.pairwise(run_boundaries(*keys).tolist()))


def slice_by_bytes(
    texts: pa.Array, max_bytes: int = MAX_BATCH_TEXT_BYTES
) -> Iterator[slice]:
    """Split ``texts`` into slices of at most ``max_bytes`` bytes plus one whole text."""
    sizes = np.asarray(pc.binary_length(texts)) + _ROW_OVERHEAD_BYTES
    return runs(offsets(sizes)[:-1] // max_bytes)


def split_batches_by_text_size(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` by the byte size of their ``text`` column."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            yield batch[row_slice]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by ``key`` so that no group spans two batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_group_start = int(run_boundaries(np.asarray(batch[key]))[-2])
        pending = [batch[last_group_start:]]
        if last_group_start:
            yield batch[:last_group_start]
    yield from pending
