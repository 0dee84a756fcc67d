"""The sparse TF-IDF document-term matrix."""

import functools
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    first,
    inline,
    posexplode,
    sort_array,
    sqrt,
    struct,
    when,
    zip_with,
)

from conceptspace.defaults import TOP_N, VOCABULARY_SIZE
from conceptspace.functions.ranking import quantize_score
from conceptspace.functions.vectors import fingerprint, length, scale_vector
from conceptspace.operators.identity import index_documents
from conceptspace.operators.partitioning import estimate_num_tasks
from conceptspace.operators.terms import Lexicon, build_term_bags
from conceptspace.operators.vocabulary import (
    fit_vocabulary,
    term_name_lookup,
    term_weight_lookup,
)
from conceptspace.sources.scratch import cached, materialize

# Input text per task, sized so that grouping its terms (many times larger) does not spill.
TASK_TEXT_BYTES = 8 << 20


class MatrixSize(NamedTuple):
    """The dimensions of a matrix and the sum of its squared entries."""

    documents: int
    terms: int
    energy: float


@dataclass(frozen=True)
class TermMatrix:
    """One sparse row per document, plus the vocabulary that gives each column's term and weight.

    ``rows`` is ``(record_id, id, indices, weights, tfidf_norm)``; ``vocabulary`` is the result of
    :func:`~conceptspace.operators.vocabulary.fit_vocabulary`.
    """

    rows: DataFrame
    vocabulary: DataFrame

    @functools.cached_property
    def size(self) -> MatrixSize:
        """The matrix size, computed from the vocabulary and row count without scanning entries."""
        num_terms, energy = self.vocabulary.agg(
            count("*"), F.sum(col("tfidf_norm") ** 2)
        ).first()
        return MatrixSize(self.rows.count(), num_terms, energy or 0.0)

    @property
    def documents(self) -> DataFrame:
        """``(record_id, id)`` for every row."""
        return self.rows.select("record_id", "id")

    @property
    def document_index(self) -> DataFrame:
        """``(record_id, id, doc_idx)``: the row index of every document."""
        return index_documents(self.documents, self.size.documents)


def _passthrough_columns(bags: DataFrame) -> list[str]:
    return [column for column in bags.columns if column not in ("bag", "n_terms")]


def compute_term_weights(
    bags: DataFrame, vocabulary: DataFrame, how: str = "inner"
) -> DataFrame:
    """Compute ``(term_idx, term, tf, tfidf)`` for each vocabulary term in each document.

    With ``how="left"``, out-of-vocabulary terms are kept with a null index and weight.
    """
    keys = _passthrough_columns(bags)
    term_counts = term_weight_lookup(vocabulary).join(
        bags.select(*keys, inline("bag")), how
    )
    tfidf = (col("tf") * col("idf")).alias("tfidf")
    return term_counts.select(*keys, "term_idx", "term", "tf", tfidf)


def to_sparse_rows(
    entries: DataFrame, keys: list[str], index_col: str, weight_col: str
) -> DataFrame:
    """Group the non-zero ``entries`` by key into ascending ``indices`` and their ``weights``."""
    entry = when(
        col(weight_col) != 0,
        struct(col(index_col).cast("int").alias(index_col), weight_col),
    )
    grouped_df = entries.groupBy(*keys).agg(
        sort_array(collect_list(entry)).alias("entries")
    )
    return grouped_df.select(
        *keys,
        col("entries")[index_col].alias("indices"),
        col("entries")[weight_col].alias("weights")
    )


def to_entries(rows: DataFrame, *keys: str) -> DataFrame:
    """Explode sparse ``rows`` into one ``(*keys, term_idx, weight)`` row per entry."""
    entries = arrays_zip(
        col("indices").alias("term_idx"), col("weights").alias("weight")
    )
    return rows.select(*keys, inline(entries))


def vectorize(bags: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Build a sparse TF-IDF row per document. Documents with no weighted terms get an empty row."""
    entries = compute_term_weights(bags, vocabulary, "left")
    rows = to_sparse_rows(entries, _passthrough_columns(bags), "term_idx", "tfidf")
    return rows.withColumn("tfidf_norm", length(col("weights")))


def content_key() -> Column:
    """Return a ``content`` fingerprint that is equal for sparse rows with identical entries."""
    return fingerprint("indices", "weights").alias("content")


def merge_copies(rows: DataFrame) -> DataFrame:
    """Deduplicate identical rows into ``(content, copies, indices, weights)``.

    Weights are scaled by ``sqrt(copies)``, which preserves all inner products between columns, and
    therefore the singular values and ``V``.
    """
    deduplicated_df = rows.groupBy(content_key()).agg(
        count("*").alias("copies"),
        first("indices").alias("indices"),
        first("weights").alias("weights"),
    )
    return deduplicated_df.withColumn(
        "weights", scale_vector(col("weights"), sqrt("copies"))
    )


def normalize_rows(rows: DataFrame) -> DataFrame:
    """L2-normalize sparse ``rows`` so dot products are cosine similarities. Drops zero rows."""
    unit_weights = scale_vector(col("weights"), 1 / col("tfidf_norm"))
    return (
        rows.filter(col("tfidf_norm") > 0)
        .withColumn("weights", unit_weights)
        .drop("tfidf_norm")
    )


def matrix_of_bags(
    bags: DataFrame, vocabulary_size: int = VOCABULARY_SIZE
) -> TermMatrix:
    """Build the matrix from ``bags``, which is read twice and should be materialized or cached."""
    vocabulary = materialize(fit_vocabulary(bags, vocabulary_size))
    return TermMatrix(materialize(vectorize(bags, vocabulary)), vocabulary)


def build_matrix(
    corpus: DataFrame, lexicon: Lexicon, vocabulary_size: int = VOCABULARY_SIZE
) -> TermMatrix:
    """Build the matrix from a ``(record_id, id, title, text)`` corpus, analysing the text once.

    The cached bags keep their partitioning, so the rows are grouped without another shuffle.
    """
    with cached(
        build_term_bags(corpus, lexicon, estimate_num_tasks(corpus, TASK_TEXT_BYTES))
    ) as bags:
        return matrix_of_bags(bags, vocabulary_size)


def ranked_terms(
    rows: DataFrame, vocabulary: DataFrame, top_n: int = TOP_N
) -> DataFrame:
    """Return the ``top_n`` highest-weighted terms of each sparse row.

    The output has the row's other columns followed by ``rank, term, weight``. Entries are sorted
    within each row, so ranking needs no shuffle.
    """
    keys = rows.drop("indices", "weights").columns
    entries = zip_with(
        "indices",
        "weights",
        lambda index, weight: struct(
            (-quantize_score(weight)).alias("level"),
            index.alias("term_idx"),
            weight.alias("weight"),
        ),
    )
    top_entries = posexplode(F.slice(sort_array(entries), 1, top_n)).alias(
        "place", "entry"
    )
    ranked_df = rows.select(*keys, top_entries).select(
        *keys, (col("place") + 1).alias("rank"), "entry.term_idx", "entry.weight"
    )
    return (
        term_name_lookup(vocabulary)
        .join(ranked_df)
        .select(*keys, "rank", "term", "weight")
    )


def extract_keywords(matrix: TermMatrix, top_n: int = TOP_N) -> DataFrame:
    """Return ``(record_id, rank, term, weight)`` for the top TF-IDF terms of each document."""
    rows = matrix.rows.select("record_id", "indices", "weights")
    return ranked_terms(rows, matrix.vocabulary, top_n)
