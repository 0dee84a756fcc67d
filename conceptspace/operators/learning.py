"""Classifiers that predict document labels and pair relevance from the concept space."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_repeat,
    col,
    count_distinct,
    lit,
    sqrt,
    when,
)

from conceptspace.functions.vectors import has_significant_norm
from conceptspace.model import LsaModel
from conceptspace.operators.pairs import score_pairs
from conceptspace.sources.scratch import materialize

# The coefficients, one row per label, are broadcast in every iteration.
MAX_LABELS = 8192

_LABEL_REG_PARAM = 0.01
_LABEL_MAX_ITER = 25
_PAIR_REG_PARAM = 0.001


def _train_test_split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize ``df`` and split it into rows where ``trains`` is true and all other rows."""
    examples = materialize(df).withColumn("features", array_to_vector("features"))
    is_train = col("trains").eqNullSafe(True)
    return examples.filter(is_train), examples.filter(~is_train)


def predict_labels(
    model: LsaModel, records: DataFrame, label_col: str, is_train: Column
) -> DataFrame:
    """Return ``(record_id, <label_col>, predicted_<label_col>, confidence)`` for test documents.

    Fits a multinomial logistic regression on the vectors of the labelled ``records`` where
    ``is_train`` is true, and scores the rest. Documents without a vector use the zero vector.
    """
    zero_vector = array_repeat(lit(0.0), max(len(model.sigma), 1))
    has_vector = has_significant_norm(col("norm"), col("tfidf_norm"))
    features = when(has_vector, col("vec")).otherwise(zero_vector).alias("features")
    flagged_df = records.withColumn("trains", is_train & col(label_col).isNotNull())
    documents = model.documents.select("record_id", features)
    train_df, test_df = _train_test_split(
        documents.join(flagged_df["record_id", label_col, "trains"], "record_id")
    )

    prediction_col = f"predicted_{label_col}"
    num_labels, only_label = train_df.agg(
        count_distinct(label_col), F.min(label_col)
    ).first()
    if num_labels > MAX_LABELS:
        raise ValueError(
            f"{label_col} has {num_labels} values; at most {MAX_LABELS} can be learned"
        )
    if num_labels < 2:
        constant_prediction = lit(only_label).cast("string")
        confidence = when(constant_prediction.isNotNull(), 1.0).alias("confidence")
        return test_df.select(
            "record_id",
            label_col,
            constant_prediction.alias(prediction_col),
            confidence,
        )

    indexer = StringIndexer(
        inputCol=label_col, outputCol="target", stringOrderType="alphabetAsc"
    )
    indexer_model = indexer.fit(train_df)
    classifier = LogisticRegression(
        labelCol="target",
        family="multinomial",
        regParam=_LABEL_REG_PARAM,
        maxIter=_LABEL_MAX_ITER,
    ).fit(indexer_model.transform(train_df))
    label_decoder = IndexToString(
        inputCol="prediction", outputCol=prediction_col, labels=indexer_model.labels
    )
    confidence = array_max(vector_to_array("probability")).alias("confidence")
    return label_decoder.transform(classifier.transform(test_df)).select(
        "record_id", label_col, prediction_col, confidence
    )


def predict_relevance(
    model: LsaModel, judgments: DataFrame, is_train: Column
) -> DataFrame:
    """Return the held-out ``judgments`` with the ``probability`` that each pair is related.

    Fits a logistic regression on the concept and TF-IDF cosine similarities, which are both
    symmetric. Duplicate and conflicting judgments all count. Pairs where either document has no
    vector are dropped. The probability is null unless the training set contains both classes.
    """
    scored_df = score_pairs(model, judgments).filter(col("concept_cosine").isNotNull())
    flagged_df = scored_df.withColumn("trains", is_train & col("related").isNotNull())
    features = array("concept_cosine", sqrt("tfidf_cosine"))
    train_df, test_df = _train_test_split(flagged_df.withColumn("features", features))
    if train_df.select("related").distinct().count() < 2:
        return test_df.select(
            *judgments.columns, lit(None).cast("double").alias("probability")
        )
    estimator = LogisticRegression(labelCol="target", regParam=_PAIR_REG_PARAM)
    classifier = estimator.fit(
        train_df.withColumn("target", col("related").cast("double"))
    )
    probability = vector_to_array("probability")[1].alias("probability")
    return classifier.transform(test_df).select(*judgments.columns, probability)
