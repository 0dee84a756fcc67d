"""Find pairs of co-occurring terms without factorizing the matrix.

Enumerating a document's term pairs is quadratic in its length. Instead, each matrix column is
randomly projected to a short sketch that approximately preserves cosine similarity. The sketches,
whose size is independent of the corpus, generate candidate pairs, and only those are scored exactly.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, signum, xxhash64

from conceptspace.functions.blocks import (
    SparseRows,
    matrix_to_list_column,
    normalize_rows,
)
from conceptspace.operators.joins import SkewAwareLookup
from conceptspace.operators.matrix import (
    TermMatrix,
    merge_copies,
    to_entries,
    to_sparse_rows,
)
from conceptspace.operators.neighbours import find_pairs_above_threshold
from conceptspace.operators.vocabulary import term_name_lookup
from conceptspace.sources.scratch import materialize

# Each document is hashed to one bucket per sketch section, with a random sign (Kane and Nelson
# 2014). Near a cosine of 0.5, the estimates have a standard error of about 0.035.
_SKETCH_SECTIONS = 4
_BUCKETS_PER_SECTION = 128
_SAFETY_MARGIN = 0.1


def _normalize_columns(matrix: TermMatrix, min_documents: int) -> DataFrame:
    """Return ``(row, term_idx, weight)`` with L2-normalized columns and duplicate rows merged."""
    frequent_terms = matrix.vocabulary.filter(
        (col("idf") > 0) & (col("doc_freq") >= min_documents)
    )
    norm_lookup = SkewAwareLookup(
        frequent_terms.select("term_idx", "tfidf_norm"), "term_idx"
    )
    normalized_weight = (col("weight") / col("tfidf_norm")).alias("weight")
    entries = to_entries(
        merge_copies(matrix.rows).withColumnRenamed("content", "row"), "row"
    )
    return norm_lookup.join(entries).select("row", "term_idx", normalized_weight)


def _sketch_columns(entries: DataFrame) -> DataFrame:
    """Return each column's normalized sketch as ``(term_idx, vec)``."""
    row_hash = xxhash64("row", "section")
    bucket = col("section") * _BUCKETS_PER_SECTION + pmod(
        row_hash, lit(_BUCKETS_PER_SECTION)
    )
    bucket_sums = (
        entries.withColumn("section", explode(lit(list(range(_SKETCH_SECTIONS)))))
        .groupBy("term_idx", bucket.alias("slot"))
        .agg(F.sum(signum(row_hash) * col("weight")).alias("weight"))
    )

    def densify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sparse = SparseRows.of(batch)
            dense = np.zeros((batch.num_rows, _SKETCH_SECTIONS * _BUCKETS_PER_SECTION))
            dense[sparse.owners(), sparse.indices] = sparse.weights
            yield batch.select(["term_idx"]).append_column(
                "vec", matrix_to_list_column(normalize_rows(dense)[1])
            )

    sketches = to_sparse_rows(bucket_sums, ["term_idx"], "slot", "weight")
    return sketches.mapInArrow(densify, "term_idx int, vec array<double>")


def _exact_cosines(candidate_pairs: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute each pair's exact cosine, joining on its rarer term (``other_idx``) first."""
    other_entries = entries.toDF("row", "other_idx", "other_weight")
    candidate_entries = SkewAwareLookup(candidate_pairs, "other_idx").join(
        other_entries
    )
    return (
        candidate_entries.join(entries, ["row", "term_idx"])
        .groupBy("term_idx", "other_idx")
        .agg(F.sum(col("weight") * col("other_weight")).alias("weight"))
    )


def find_co_occurring_terms(
    matrix: TermMatrix, threshold: float = 0.5, min_documents: int = 5
) -> DataFrame:
    """Return ``(term, other_term, weight)`` for column pairs with cosine >= ``threshold``.

    Weights are exact, but pairs close to the threshold may be missed.
    """
    entries = materialize(_normalize_columns(matrix, min_documents))
    sketches = materialize(_sketch_columns(entries))
    other_sketches = sketches.withColumnRenamed("term_idx", "other_idx")
    candidate_pairs = find_pairs_above_threshold(
        sketches, other_sketches, threshold - _SAFETY_MARGIN
    ).filter("term_idx < other_idx")
    cosines = _exact_cosines(materialize(candidate_pairs.drop("weight")), entries)
    name_lookup = term_name_lookup(matrix.vocabulary)
    similar_pairs = name_lookup.join(cosines.filter(col("weight") >= threshold))
    named_pairs = name_lookup.join(
        similar_pairs, term_idx="other_idx", term="other_term"
    )
    return named_pairs.select("term", "other_term", "weight")
