"""Fit, save and load the latent semantic analysis (LSA) model, and apply it to new text."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, posexplode, zip_with

from conceptspace.defaults import NUM_CONCEPTS, VOCABULARY_SIZE
from conceptspace.functions.vectors import has_significant_norm, vector_literal
from conceptspace.operators.embedding import embed
from conceptspace.operators.lanczos import EXACT, SolverConfig
from conceptspace.operators.matrix import TermMatrix, build_matrix
from conceptspace.operators.svd import truncated_svd
from conceptspace.operators.terms import Lexicon
from conceptspace.sources.filesystem import is_write_complete


def _has_vector() -> Column:
    return has_significant_norm(col("norm"), col("tfidf_norm"))


@dataclass(frozen=True, eq=False)
class LsaModel:
    """A TF-IDF matrix ``A`` and its truncated SVD ``U @ S @ V.T``.

    ``documents`` has ``(record_id, id, tfidf_norm, norm, vec)`` for each row of ``U @ S``, and
    ``terms`` has ``(term_idx, term, tfidf_norm, norm, vec)`` for each row of ``V @ S``. ``norm``
    and ``vec`` are the row's norm and unit vector; ``tfidf_norm`` is its original norm in ``A``.
    ``rows_read`` is the corpus row count, including non-document rows, if fitted on a corpus.
    ``is_projection`` is true when ``U @ S`` is known to equal ``A @ V``, as it does after fitting.
    """

    matrix: TermMatrix
    sigma: np.ndarray
    documents: DataFrame
    terms: DataFrame
    rows_read: int | None = None
    is_projection: bool = False

    @classmethod
    def fit(
        cls,
        corpus: DataFrame,
        lexicon: Lexicon | None = None,
        vocabulary_size: int = VOCABULARY_SIZE,
        concepts: int = NUM_CONCEPTS,
        effort: SolverConfig = EXACT,
    ) -> Self:
        """Fit a model on a corpus with columns ``(record_id, id, title, text)``."""
        matrix = build_matrix(corpus, lexicon or Lexicon(), vocabulary_size)
        factors = truncated_svd(matrix, concepts, effort)
        return cls(matrix, *factors, rows_read=corpus.count(), is_projection=True)

    @classmethod
    def factorize(
        cls,
        matrix: TermMatrix,
        concepts: int = NUM_CONCEPTS,
        effort: SolverConfig = EXACT,
    ) -> Self:
        """Fit a model on a precomputed TF-IDF matrix."""
        return cls(matrix, *truncated_svd(matrix, concepts, effort), is_projection=True)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a saved model. Only the singular values and row count are read eagerly."""
        if not is_write_complete(spark.sparkContext, f"{folder}/concepts"):
            raise FileNotFoundError(f"no complete model in {folder}")
        rows, vocabulary, documents, terms, summary, concepts = (
            spark.read.parquet(f"{folder}/{name}")
            for name in (
                "matrix",
                "vocabulary",
                "documents",
                "terms",
                "summary",
                "concepts",
            )
        )
        sigma = np.asarray(concepts.toArrow().sort_by("concept")["sigma"])
        return cls(
            TermMatrix(rows, vocabulary),
            sigma,
            documents,
            terms,
            summary.first().rows_read,
        )

    def save(self, folder: str) -> Self:
        """Write the model to a new folder and return the reloaded copy.

        The concepts table is written last and serves as the completion marker.
        """
        self.matrix.rows.write.parquet(f"{folder}/matrix")
        self.matrix.vocabulary.write.parquet(f"{folder}/vocabulary")
        self.documents.write.parquet(f"{folder}/documents")
        self.terms.write.parquet(f"{folder}/terms")
        single_row_df = self.documents.sparkSession.range(0, 1, numPartitions=1)
        rows_read = lit(self.rows_read).cast("bigint").alias("rows_read")
        single_row_df.select(rows_read).write.parquet(f"{folder}/summary")
        self.concepts.write.parquet(f"{folder}/concepts")
        return self.load(self.documents.sparkSession, folder)

    @property
    def concepts(self) -> DataFrame:
        """The singular values as ``(concept, sigma, energy_share)``.

        ``energy_share`` is the cumulative fraction of the squared Frobenius norm of ``A``.
        """
        energy_shares = np.cumsum(self.sigma**2) / self.matrix.size.energy
        sigmas = posexplode(vector_literal(self.sigma)).alias("concept", "sigma")
        concepts_df = self.documents.sparkSession.range(0, 1, numPartitions=1).select(
            sigmas
        )
        return concepts_df.withColumn(
            "energy_share", vector_literal(energy_shares)[col("concept")]
        )

    @property
    def document_vectors(self) -> DataFrame:
        """Document embeddings with a non-negligible norm, as ``(record_id, id, norm, vec)``."""
        return self.documents.filter(_has_vector()).select(
            "record_id", "id", "norm", "vec"
        )

    @property
    def term_vectors(self) -> DataFrame:
        """Term embeddings with a non-negligible norm, as ``(term_idx, term, norm, vec)``."""
        return self.terms.filter(_has_vector()).select(
            "term_idx", "term", "norm", "vec"
        )

    @property
    def document_factors(self) -> DataFrame:
        """The rows of ``U`` as ``(record_id, factors)``."""
        return self.documents.select("record_id", self.factor_row().alias("factors"))

    @property
    def term_factors(self) -> DataFrame:
        """The rows of ``V`` as ``(term_idx, factors)``."""
        return self.terms.select("term_idx", self.factor_row().alias("factors"))

    def factor_row(self) -> Column:
        """Reconstruct a row of ``U`` or ``V`` from the ``norm`` and ``vec`` columns."""
        return zip_with(
            "vec",
            vector_literal(self.sigma),
            lambda component, sigma: component * col("norm") / sigma,
        )

    def describe(self) -> DataFrame:
        """Return one row with counts, largest and smallest singular values, and retained energy."""
        size = self.matrix.size
        has_concepts = len(self.sigma) > 0
        metrics = {
            "top_sigma": self.sigma[0] if has_concepts else None,
            "last_sigma": self.sigma[-1] if has_concepts else None,
            "energy_share": (
                np.sum(self.sigma**2) / size.energy if has_concepts else None
            ),
        }
        vector_types = self.document_vectors.select(
            lit(True).alias("is_document")
        ).union(self.term_vectors.select(lit(False)))
        return vector_types.select(
            lit(self.rows_read).cast("bigint").alias("rows_read"),
            lit(size.documents).cast("bigint").alias("documents"),
            lit(size.terms).alias("terms"),
            lit(len(self.sigma)).alias("concepts"),
            count_if("is_document").alias("document_vectors"),
            count_if(~col("is_document")).cast("int").alias("term_vectors"),
            *(lit(value).cast("double").alias(name) for name, value in metrics.items()),
        )

    def fold_in(self, tfidf_rows: DataFrame) -> DataFrame:
        """Project unseen TF-IDF rows into concept space, dropping those with a negligible norm."""
        return (
            embed(tfidf_rows, self.terms, self.sigma)
            .filter(_has_vector())
            .drop("tfidf_norm")
        )
