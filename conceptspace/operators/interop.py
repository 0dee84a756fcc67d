"""Convert the vocabulary and the document-term matrix to MLlib types."""

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json, lit, struct, to_json
from pyspark.sql.types import StructType

from conceptspace.operators.matrix import TermMatrix

_SPARSE_VECTOR_TYPE = 0


def to_count_vectorizer(vocabulary: DataFrame) -> CountVectorizerModel:
    """Build a persistable model that maps ``terms`` to ``termFreqs`` in vocabulary order."""
    terms = vocabulary.select("term_idx", "term").toArrow().sort_by("term_idx")["term"]
    return CountVectorizerModel.from_vocabulary(terms.to_pylist(), "terms", "termFreqs")


def to_ml_vectors(matrix: TermMatrix) -> DataFrame:
    """Return ``(record_id, id, tfidfVec)`` with each TF-IDF row as a sparse MLlib vector.

    Parsing JSON is the only built-in way to create such a vector without leaving the JVM.
    """
    vector_struct = struct(
        lit(_SPARSE_VECTOR_TYPE).alias("type"),
        lit(matrix.size.terms).alias("size"),
        "indices",
        col("weights").alias("values"),
    )
    vector_json = to_json(struct(vector_struct.alias("tfidfVec")))
    parsed = from_json(vector_json, StructType().add("tfidfVec", VectorUDT()))
    return matrix.rows.select("record_id", "id", parsed["tfidfVec"].alias("tfidfVec"))
