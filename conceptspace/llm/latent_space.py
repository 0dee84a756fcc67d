"""Latent semantic analysis of passages via randomised SVD (Halko, Martinsson and Tropp 2011).

The matrix has one L2-normalised TF-IDF row per passage, with a fixed number of columns from signed
feature hashing. It is never collected to the driver. Each pass aggregates its product with a thin
matrix, so the size of the result depends only on the configuration.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from conceptspace.functions.blocks import (
    SparseRows,
    list_column_to_matrix,
    split_blocks,
    matrix_to_list_column,
)
from conceptspace.llm.batches import split_batches_by_text_size
from conceptspace.llm.passages import (
    PADDING_SLOT,
    NUM_SLOTS,
    Passages,
    lengths,
    term_counts,
)
from conceptspace.llm.words import mix64
from conceptspace.operators.partitioning import get_parallelism
from conceptspace.operators.summation import sum_over_batches
from conceptspace.sources.scratch import materialize, short_lived_tables

CORPUS_BLOCK_TERMS = 16
QUERY_BLOCK_TERMS = 8
RANK = 128

_NUM_COLUMNS = 1 << 14
_OVERSAMPLING = 8
_SIGNS_PER_PASSAGE = 4
_RANK_CUTOFF = 1e-5
_ROW_BATCH_SIZE = 4096
_PASSAGE_BATCH_SIZE = 32


def compute_term_weights(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Return the IDF weight of each slot over all blocks in ``texts``, and the block count.

    Each weight includes the slot's feature-hashing sign. The padding slot has zero weight.
    """

    def accumulate_counts(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        for chunk in split_batches_by_text_size([batch]):
            blocks = Passages.of(chunk["text"], CORPUS_BLOCK_TERMS).blocks
            slots = term_counts(blocks)[1]
            np.add.at(acc, slots[slots != PADDING_SLOT], 1.0)
            acc[PADDING_SLOT] += len(blocks)

    counts = sum_over_batches(texts.select("text"), accumulate_counts, (NUM_SLOTS,))
    weights = np.log((counts[PADDING_SLOT] + 2) / (counts + 1)).astype(np.float32)
    weights[PADDING_SLOT] = 0
    return np.where(np.arange(NUM_SLOTS) & _NUM_COLUMNS, -weights, weights), int(
        counts[PADDING_SLOT]
    )


def _sample_passages(texts: DataFrame, block_terms: int, count: int) -> DataFrame:
    """Sample up to ``count`` distinct passages as ``(slots, key, weight)`` rows.

    The squared weights sum to 1.
    """

    def split_into_passages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches):
            slots = Passages.of(batch["text"], block_terms).slots()
            padding = (0, 0), (0, 2 * (CORPUS_BLOCK_TERMS - block_terms))
            yield pa.record_batch(
                {"slots": matrix_to_list_column(np.pad(slots, padding))}
            )

    passages = (
        texts.select("text")
        .mapInArrow(split_into_passages, "slots array<int>")
        .distinct()
    )
    keyed = passages.withColumn("key", xxhash64("slots"))
    sampled = materialize(keyed.orderBy("key").limit(count))
    return sampled.withColumn("weight", lit(1 / math.sqrt(max(sampled.count(), 1))))


def _weight_texts(texts: DataFrame, block_terms: int, num_blocks: int) -> DataFrame:
    """Return ``(text, block_terms, key, weight)`` rows; squared passage weights sum to about 1."""
    weight = lit(1 / math.sqrt(max(num_blocks, 1)))
    weighted = texts.select("text", lit(block_terms), xxhash64(*texts.columns), weight)
    return weighted.toDF("text", "block_terms", "key", "weight")


def _extract_passages(texts: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch of weighted texts into batches of ``(slots, key, weight)`` passages."""
    block_sizes = np.asarray(texts["block_terms"])
    for block_terms in np.unique(block_sizes).tolist():
        for chunk in split_batches_by_text_size(
            [texts.filter(block_sizes == block_terms)]
        ):
            passages = Passages.of(chunk["text"], block_terms)
            keys = (np.asarray(chunk["key"])[passages.texts] + passages.starts).view(
                np.uint64
            )
            columns = (
                matrix_to_list_column(passages.slots()),
                mix64(keys),
                chunk["weight"].take(passages.texts),
            )
            yield pa.record_batch(list(columns), names=["slots", "key", "weight"])


def _to_sparse_rows(batch: pa.RecordBatch, weights: np.ndarray) -> SparseRows:
    slots = list_column_to_matrix(batch["slots"])
    scales = np.asarray(batch["weight"]) / lengths(slots, weights)
    entries = weights[slots] * scales[:, None].astype(np.float32)
    columns = slots.ravel() % _NUM_COLUMNS
    return SparseRows(np.full(len(slots), slots.shape[1]), columns, entries.ravel())


def _random_signs(
    keys: pa.Array, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``_SIGNS_PER_PASSAGE`` draws of a column index below ``width`` and a sign per key.

    The draws are derived from the keys, so they are deterministic across task retries.
    """
    for draw_index in range(_SIGNS_PER_PASSAGE):
        hashes = mix64(np.asarray(keys).view(np.uint64) + np.uint64(draw_index))
        yield (hashes % width).astype(np.int32), np.where(hashes >> 63, 1.0, -1.0)


def randomised_svd(
    passages: DataFrame,
    weights: np.ndarray,
    rank: int,
    power_iterations: int = 0,
    cut: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]] | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute up to ``rank`` singular values and right singular vectors of the passage matrix.

    If ``cut`` is given, each task uses it to extract passages from its input rows, so they are
    never materialized or shuffled. The first pass multiplies the passage matrix by a sparse sign
    matrix (Martinsson and Tropp 2020).
    """
    width = rank + _OVERSAMPLING

    def aggregate(
        accumulate: Callable[[np.ndarray, pa.Array, SparseRows], None], height: int
    ) -> np.ndarray:
        def add_batch(acc: np.ndarray, batch: pa.RecordBatch) -> None:
            for chunk in split_blocks(cut(batch) if cut else [batch], _ROW_BATCH_SIZE):
                accumulate(acc, chunk["key"], _to_sparse_rows(chunk, weights))

        return sum_over_batches(
            passages, add_batch, (height, width), get_parallelism(passages)
        )

    def add_sketch(acc: np.ndarray, keys: pa.Array, rows: SparseRows) -> None:
        row_offsets, entries = (
            array.reshape(len(keys), -1) for array in (rows.indices, rows.weights)
        )
        row_offsets = row_offsets * width
        for columns, signs in _random_signs(keys, width):
            flat_indices = row_offsets + columns[:, None]
            np.add.at(
                acc.reshape(-1),
                flat_indices.ravel(),
                (entries * signs[:, None]).ravel(),
            )

    def add_power_iteration(acc: np.ndarray, _: pa.Array, rows: SparseRows) -> None:
        column_indices, columns = rows.transposed()
        acc[column_indices] += columns.times(rows.times(basis))

    def add_gram_matrix(acc: np.ndarray, _: pa.Array, rows: SparseRows) -> None:
        projected = rows.times(basis)
        acc += projected.T @ projected

    for accumulate in [add_sketch] + [add_power_iteration] * power_iterations:
        basis = np.linalg.qr(aggregate(accumulate, _NUM_COLUMNS)).Q.astype(np.float32)
    eigenvalues, eigenvectors = np.linalg.eigh(aggregate(add_gram_matrix, width))
    top_indices = np.flatnonzero(eigenvalues > _RANK_CUTOFF * eigenvalues[-1])[::-1][
        :rank
    ]
    return np.sqrt(eigenvalues[top_indices]), basis @ eigenvectors[:, top_indices]


class LatentSpace(NamedTuple):
    """A fitted model: the IDF weight of each slot and the latent coordinates of each column."""

    weights: np.ndarray
    coordinates: np.ndarray

    def embed(self, passages: Passages, rows: slice = slice(None)) -> np.ndarray:
        """Project the normalised TF-IDF vectors of the selected passages into the latent space."""
        slots = passages.slots(rows)
        weights = self.weights[slots][:, None, :]
        columns = slots % _NUM_COLUMNS
        projected = np.empty((len(slots), 1, self.coordinates.shape[1]), np.float32)
        for start in range(0, len(slots), _PASSAGE_BATCH_SIZE):
            batch = slice(start, start + _PASSAGE_BATCH_SIZE)
            np.matmul(
                weights[batch],
                self.coordinates.take(columns[batch], axis=0),
                out=projected[batch],
            )
        return projected[:, 0] / np.linalg.norm(weights, axis=2)


def fit_latent_space(
    corpus: DataFrame,
    queries: DataFrame,
    rank: int = RANK,
    fit_passages: int | None = None,
) -> LatentSpace:
    """Fit a latent space for matching the ``text`` of ``queries`` against that of ``corpus``.

    Term weights are computed from the full corpus. The factorization uses every passage of both
    inputs, or a sample of ``fit_passages`` from each if set, and weights the two inputs about
    equally. Power iterations are skipped because they would favour a few dominant topics, and
    every query must remain retrievable.
    """
    weights, num_blocks = compute_term_weights(corpus)
    if fit_passages is None:
        num_query_blocks = (
            compute_term_weights(queries)[1] * CORPUS_BLOCK_TERMS // QUERY_BLOCK_TERMS
        )
        texts = _weight_texts(corpus, CORPUS_BLOCK_TERMS, num_blocks).union(
            _weight_texts(queries, QUERY_BLOCK_TERMS, num_query_blocks)
        )
        singular_values, vectors = randomised_svd(
            texts, weights, rank, cut=_extract_passages
        )
    else:
        sample = corpus.sample(min(1.0, 2 * fit_passages / max(num_blocks, 1)), seed=0)
        with short_lived_tables(corpus.sparkSession):
            passages = _sample_passages(sample, CORPUS_BLOCK_TERMS, fit_passages).union(
                _sample_passages(queries, QUERY_BLOCK_TERMS, fit_passages)
            )
            repartitioned = passages.repartition(get_parallelism(corpus))
            singular_values, vectors = randomised_svd(repartitioned, weights, rank)
    # Divide by the singular values so that frequent terms do not dominate cosine similarity.
    return LatentSpace(weights, (vectors / singular_values).astype(np.float32))
