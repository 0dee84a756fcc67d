"""Truncated singular value decomposition ``A ~= U @ S @ V.T`` of the TF-IDF matrix.

The matrix stays on the executors as sparse rows. The solver iterates over its smaller dimension,
which never exceeds the vocabulary size: over the terms, with documents as rows, or, when there are
fewer documents than terms, over the documents, with terms as rows. The blocks that are broadcast
and collected are therefore bounded by the configuration, regardless of corpus size.

In both cases and for any solver configuration, ``U`` and ``V`` are orthonormal and
``A @ V = U @ S``. Both factors are materialized once, at the end of the fit.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lit,
    max_by,
    signum,
    size,
    sqrt,
    struct,
)
from pyspark.sql.types import StructType

from conceptspace.defaults import NUM_CONCEPTS
from conceptspace.functions.blocks import SparseRows, split_blocks, with_embeddings
from conceptspace.functions.ranking import SCORE_SCALE, quantize_score
from conceptspace.operators.gram import gram_operator
from conceptspace.operators.identity import index_documents
from conceptspace.operators.joins import SkewAwareLookup, fits_broadcast
from conceptspace.operators.lanczos import (
    EXACT,
    SolverConfig,
    compute_top_singular_pairs,
)
from conceptspace.operators.matrix import (
    TermMatrix,
    content_key,
    merge_copies,
    to_entries,
    to_sparse_rows,
)
from conceptspace.operators.partitioning import get_parallelism, rebalance_small_scan
from conceptspace.sources.scratch import materialize, release, shared

_EMBEDDING_BATCH_SIZE = 2048


class SvdFactors(NamedTuple):
    """Singular values, rows of ``U @ S`` by ``record_id`` and rows of ``V @ S`` by ``term_idx``.

    Each row is stored as its length ``norm`` and unit vector ``vec``. One table thus provides both
    the factor, ``norm * vec / sigma``, and the normalized vectors for cosine similarity.
    """

    sigma: np.ndarray
    documents: DataFrame
    terms: DataFrame


def truncated_svd(
    matrix: TermMatrix, concepts: int = NUM_CONCEPTS, effort: SolverConfig = EXACT
) -> SvdFactors:
    """Compute the top concepts of ``matrix``, each signed so that its dominant term is positive."""
    if concepts < 1:
        raise ValueError(f"the number of concepts must be positive, not {concepts}")
    num_terms = matrix.size.terms
    if matrix.size.energy == 0:
        return _factors_from_v(matrix, np.zeros(0), np.zeros((num_terms, 0)))
    distinct_rows, scratch_tables = _deduplicate_rows(matrix.rows)
    num_rows, num_entries = distinct_rows.agg(
        F.count("*"), F.sum(size("indices"))
    ).first()
    try:
        if num_rows < num_terms:
            return _factorize_over_documents(
                matrix, distinct_rows, num_rows, num_entries, concepts, effort
            )
        with gram_operator(distinct_rows, num_terms, num_entries) as multiply:
            sigma, v = compute_top_singular_pairs(multiply, num_terms, concepts, effort)
    finally:
        release(*scratch_tables)
    return _factors_from_v(matrix, sigma, v * dominant_signs(v))


def _deduplicate_rows(rows: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Apply ``merge_copies`` to materialized ``rows``; return the result and its scratch tables.

    When duplicates are rare, as is usual, only those rows are shuffled and materialized again.
    """
    counts = rows.groupBy(content_key()).count()
    duplicate_keys = materialize(counts.filter(col("count") > 1).select("content"))
    if not fits_broadcast(duplicate_keys):
        merged = materialize(merge_copies(rows))
        return merged, [duplicate_keys, merged]
    keyed = rows.select(content_key(), lit(1).alias("copies"), "indices", "weights")
    merged = materialize(
        merge_copies(keyed.join(broadcast(duplicate_keys), "content", "left_semi"))
    )
    unique_rows = keyed.join(broadcast(duplicate_keys), "content", "left_anti")
    return unique_rows.unionByName(merged), [duplicate_keys, merged]


def _factors_from_v(matrix: TermMatrix, sigma: np.ndarray, v: np.ndarray) -> SvdFactors:
    """Embed documents as ``A @ V`` and terms as ``V @ S``; the solver has checked ``V``'s size."""
    terms = _to_selection_rows(
        rebalance_small_scan(_term_labels(matrix)), col("term_idx"), lit(1.0)
    )
    with shared(matrix.rows, v) as broadcast_v:
        return SvdFactors(
            sigma,
            _project(matrix.rows, broadcast_v),
            _project(terms, broadcast_v, sigma),
        )


def _factorize_over_documents(
    matrix: TermMatrix,
    distinct_rows: DataFrame,
    count: int,
    num_entries: int,
    concepts: int,
    effort: SolverConfig,
) -> SvdFactors:
    """Compute the SVD from the document Gram matrix when ``distinct_rows`` are fewer than terms.

    The vocabulary size then bounds the document index and every transposed row. ``V`` is never
    collected. It is represented as ``A.T @ coefficients``, so ``A @ V`` takes one more pass.
    """
    doc_index = materialize(
        index_documents(distinct_rows.select("content", "copies"), count, "content")
    )
    doc_lookup = SkewAwareLookup(doc_index, "content")
    transposed = materialize(
        _transpose_rows(doc_lookup.join(distinct_rows), _term_labels(matrix))
    )
    with gram_operator(transposed, count, num_entries) as multiply:
        approx_sigma, u = compute_top_singular_pairs(multiply, count, concepts, effort)
        coefficients = u / approx_sigma
        embeddings = multiply(coefficients)

    # Dividing by small singular values amplifies rounding error, so re-orthonormalize V.
    correction = np.linalg.inv(np.linalg.cholesky(coefficients.T @ embeddings))
    # Before convergence, the columns of A @ V are not orthogonal. Rotate to orthogonalize them.
    cholesky_factor = np.linalg.cholesky(embeddings.T @ embeddings, upper=True)
    _, sigma, rotation = np.linalg.svd(cholesky_factor @ correction.T)
    rotation = rotation @ correction
    with shared(transposed, coefficients @ rotation.T) as v_projection:
        signs = dominant_term_signs(
            transposed, lambda batch: SparseRows.of(batch).times(v_projection.value)
        )
        terms = _project(transposed, v_projection, signs * sigma)
    indexed = doc_lookup.join(matrix.rows.select("*", content_key()))
    selection_rows = _to_selection_rows(
        indexed, col("doc_idx"), 1 / sqrt("copies")
    ).select(matrix.rows.columns)
    with shared(selection_rows, embeddings @ rotation.T) as rotated_embeddings:
        documents = _project(selection_rows, rotated_embeddings, signs)
    release(doc_index, transposed)
    return SvdFactors(sigma, documents, terms)


def _term_labels(matrix: TermMatrix) -> DataFrame:
    return matrix.vocabulary.select("term_idx", "term", "tfidf_norm")


def _transpose_rows(rows: DataFrame, terms: DataFrame) -> DataFrame:
    """Transpose indexed ``rows`` into one sparse row per term, empty for zero-weight terms."""
    entries = to_entries(rows, "doc_idx").repartition(get_parallelism(rows), "term_idx")
    term_rows = to_sparse_rows(entries, ["term_idx"], "doc_idx", "weight")
    return terms.join(term_rows.hint("merge"), "term_idx", "left").withColumns(
        {name: coalesce(name, array()) for name in ("indices", "weights")}
    )


def embedded_schema(sparse_rows: DataFrame) -> StructType:
    """Return the schema of ``sparse_rows`` with ``norm`` and ``vec`` replacing the sparse entries."""
    embedding_fields = StructType.fromDDL("norm double, vec array<double>")
    return StructType(
        [*sparse_rows.drop("indices", "weights").schema, *embedding_fields]
    )


def _project(
    sparse_rows: DataFrame, dense: Broadcast, scales: np.ndarray | float = 1.0
) -> DataFrame:
    """Multiply ``sparse_rows`` by a broadcast matrix, scale the columns and materialize the result."""
    label_cols = sparse_rows.drop("indices", "weights").columns

    def multiply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_blocks(batches, _EMBEDDING_BATCH_SIZE):
            product = SparseRows.of(chunk).times(dense.value)
            yield with_embeddings(chunk.select(label_cols), product * scales)

    return materialize(sparse_rows.mapInArrow(multiply, embedded_schema(sparse_rows)))


def _max_abs_row_indices(v: np.ndarray) -> np.ndarray:
    return np.argmax(np.rint(np.abs(v) * SCORE_SCALE), axis=0)


def dominant_signs(v: np.ndarray) -> np.ndarray:
    """Return the sign of each column's largest-magnitude entry, using the first on a tie."""
    return np.sign(v[_max_abs_row_indices(v), np.arange(v.shape[1])])


def dominant_term_signs(
    terms: DataFrame, compute_v_rows: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Compute :func:`dominant_signs` batch by batch, without collecting ``V`` to the driver."""

    def find_dominant_terms(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("term_idx")
            v = compute_v_rows(batch)
            rows = _max_abs_row_indices(v)
            concepts = np.arange(v.shape[1])
            term_indices = batch["term_idx"].take(rows)
            yield pa.record_batch(
                {"concept": concepts, "term_idx": term_indices, "v": v[rows, concepts]}
            )

    sort_key = struct(quantize_score(F.abs("v")), -col("term_idx"))
    signs = (
        terms.mapInArrow(find_dominant_terms, "concept bigint, term_idx int, v double")
        .groupBy("concept")
        .agg(signum(max_by("v", sort_key)).alias("sign"))
    )
    return np.asarray(signs.toArrow().sort_by("concept")["sign"])


def _to_selection_rows(df: DataFrame, row: Column, scale: Column) -> DataFrame:
    """Build sparse one-hot rows that select ``row``, times ``scale``, from a matrix they multiply."""
    return df.withColumns({"indices": array(row.cast("int")), "weights": array(scale)})
