"""Arrow/NumPy conversions and sparse matrix products that run inside Spark tasks."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Block = pa.RecordBatch | pa.Table

# Number of doubles a sparse product gathers per batch, small enough to fit in the CPU cache.
_MAX_GATHER_VALUES = 65_536


def split_blocks(blocks: Iterable[Block], max_rows: int) -> Iterator[Block]:
    """Split ``blocks`` into slices of at most ``max_rows`` rows to bound the work per slice."""
    for block in blocks:
        for offset in range(0, block.num_rows, max_rows):
            yield block.slice(offset, max_rows)


def flatten_list_column(list_column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a one-dimensional array."""
    return np.asarray(pc.list_flatten(list_column))


def list_column_to_matrix(list_column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix."""
    values = flatten_list_column(list_column)
    return values.reshape(len(list_column), values.size // max(len(list_column), 1))


def matrix_to_list_column(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def membership_mask(list_column: pa.ChunkedArray, values: pa.Array) -> np.ndarray:
    """Return a boolean mask whose entry ``[i, j]`` is true if list ``i`` contains ``values[j]``."""
    list_column = list_column.combine_chunks()
    columns = pc.index_in(pc.list_flatten(list_column), values)
    rows = pc.list_parent_indices(list_column).filter(columns.is_valid())
    mask = np.zeros((len(list_column), len(values)), dtype=bool)
    mask[np.asarray(rows), np.asarray(columns.drop_null())] = True
    return mask


def normalize_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2 norm and unit vector of each row. Zero rows stay zero."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return norms, matrix / np.where(norms > 0, norms, 1.0)[:, None]


def with_embeddings(block: Block, embeddings: np.ndarray) -> Block:
    """Append each row's embedding to ``block`` as an L2 ``norm`` and a unit vector ``vec``."""
    norms, unit_vectors = normalize_rows(embeddings)
    with_norms = block.append_column("norm", pa.array(norms))
    return with_norms.append_column("vec", matrix_to_list_column(unit_vectors))


def reconstruct_embeddings(
    block: Block, norm_col: str = "norm", vec_col: str = "vec"
) -> np.ndarray:
    """Reconstruct embeddings from a norm column and a unit vector column."""
    return list_column_to_matrix(block[vec_col]) * np.asarray(block[norm_col])[:, None]


class SparseRows(NamedTuple):
    """A CSR-like batch of sparse rows: per-row entry counts, and flattened indices and weights."""

    lengths: np.ndarray
    indices: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, block: Block) -> Self:
        """Build sparse rows from the list columns ``indices`` and ``weights``."""
        lengths = np.asarray(pc.list_value_length(block["indices"]), dtype=np.int64)
        return cls(
            lengths,
            flatten_list_column(block["indices"]),
            flatten_list_column(block["weights"]),
        )

    def starts(self) -> np.ndarray:
        """Return the offset of each row's first entry."""
        return np.cumsum(self.lengths) - self.lengths

    def owners(self) -> np.ndarray:
        """Return the row index of each entry."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def transposed(self) -> tuple[np.ndarray, Self]:
        """Return the sorted indices of the non-empty columns, and those columns as rows."""
        counts = np.bincount(self.indices)
        # Downcast the keys to their smallest dtype (16 bits for a typical vocabulary) for radix sort.
        order = np.argsort(
            self.indices.astype(np.min_scalar_type(len(counts))), kind="stable"
        )
        nonempty_columns = np.flatnonzero(counts)
        return nonempty_columns, type(self)(
            counts[nonempty_columns], self.owners()[order], self.weights[order]
        )

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix."""
        product = np.zeros((len(self.lengths), dense.shape[1]))
        for rows, partial_product in self.product_parts(dense):
            product[rows] = partial_product
        return product

    def product_parts(
        self, dense: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row indices and those rows of the product, batching rows of equal length."""
        starts = self.starts()
        order = np.argsort(self.lengths, kind="stable")
        lengths, group_starts = np.unique(self.lengths[order], return_index=True)
        for length, rows in zip(lengths, np.split(order, group_starts[1:])):
            entries = starts[rows, None] + np.arange(length)
            indices = self.indices[entries]
            weights = self.weights[entries][:, None, :]
            batch_size = 1 + _MAX_GATHER_VALUES // max(length * dense.shape[1], 1)
            for offset in range(0, len(rows), batch_size):
                batch = slice(offset, offset + batch_size)
                yield rows[batch], (
                    weights[batch] @ dense.take(indices[batch], axis=0)
                )[:, 0]

    def by_length(self) -> tuple[np.ndarray, Self]:
        """Sort the rows by ascending length and return the permutation and the sorted rows."""
        order = np.argsort(self.lengths, kind="stable")
        lengths = self.lengths[order]
        shifts = self.starts()[order] - (np.cumsum(lengths) - lengths)
        entries = np.repeat(shifts, lengths) + np.arange(len(self.indices))
        return order, type(self)(lengths, self.indices[entries], self.weights[entries])

    def times_in_order(self, dense: np.ndarray) -> np.ndarray:
        """Like ``times``, but requires rows sorted by ``by_length`` so batches are contiguous."""
        product = np.empty((len(self.lengths), dense.shape[1]))
        starts = self.starts()
        runs = np.unique(self.lengths, return_index=True, return_counts=True)
        for length, first_row, count in zip(*(array.tolist() for array in runs)):
            entries = slice(starts[first_row], starts[first_row] + count * length)
            indices = self.indices[entries].reshape(count, length)
            weights = self.weights[entries].reshape(count, 1, length)
            results = product[first_row : first_row + count, None]
            batch_size = 1 + _MAX_GATHER_VALUES // max(length * dense.shape[1], 1)
            for offset in range(0, count, batch_size):
                batch = slice(offset, offset + batch_size)
                np.matmul(
                    weights[batch],
                    dense.take(indices[batch], axis=0),
                    out=results[batch],
                )
        return product


class GramBlock(NamedTuple):
    """A sparse block and its transpose, presorted for repeated Gram matrix products.

    ``lines`` holds the rows, ``columns`` the non-empty columns, and ``used`` their column indices.
    """

    lines: SparseRows
    used: np.ndarray
    columns: SparseRows

    @classmethod
    def of(cls, block: Block) -> Self:
        """Build a Gram block from the list columns ``indices`` and ``weights``."""
        _, rows = SparseRows.of(block).by_length()
        column_indices, columns = rows.transposed()
        order, columns = columns.by_length()
        return cls(rows, column_indices[order], columns)

    def add_product(self, accumulator: np.ndarray, dense: np.ndarray) -> None:
        """Add ``L.T @ (L @ dense)`` to ``accumulator`` in place, where ``L`` is ``lines``."""
        accumulator[self.used] += self.columns.times_in_order(
            self.lines.times_in_order(dense)
        )
