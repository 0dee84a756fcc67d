"""Export the vocabulary and the TF-IDF matrix for use in other Spark ML jobs."""

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession

from conceptspace.operators.interop import to_count_vectorizer, to_ml_vectors
from conceptspace.operators.matrix import TermMatrix
from conceptspace.sources.filesystem import list_child_names

_TERM_COUNTER_DIR = "term_counter"
_VECTORS_DIR = "vectors"


def export_features(matrix: TermMatrix, folder: str) -> None:
    """Write the ``vectors`` table and the ``term_counter`` model in standard Spark formats.

    The model is skipped if the matrix has no terms.
    """
    to_ml_vectors(matrix).write.parquet(f"{folder}/{_VECTORS_DIR}")
    if matrix.size.terms:
        to_count_vectorizer(matrix.vocabulary).save(f"{folder}/{_TERM_COUNTER_DIR}")


def load_features(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, CountVectorizerModel | None]:
    """Load the table and the model, if any, written by :func:`export_features`."""
    has_vectorizer = _TERM_COUNTER_DIR in list_child_names(spark.sparkContext, folder)
    vectorizer = (
        CountVectorizerModel.load(f"{folder}/{_TERM_COUNTER_DIR}")
        if has_vectorizer
        else None
    )
    return spark.read.parquet(f"{folder}/{_VECTORS_DIR}"), vectorizer
