import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from conceptspace.operators.learning import predict_relevance
from tests.support.brute_force import lengths


def cosine(truth, vectors, judgment):
    indices = [
        truth.row_of.get(judgment[id_column])
        for id_column in ("record_id", "other_record_id")
    ]
    similarity = (
        np.nan if None in indices else vectors[indices[0]] @ vectors[indices[1]]
    )
    return None if np.isnan(similarity) else similarity


def assert_duplicates_consistent(truth, outcome_by_record):
    outcome_by_bag = {}
    for record_id, outcome in outcome_by_record.items():
        bag = frozenset(truth.bags[truth.row_of[record_id]].items())
        assert outcome_by_bag.setdefault(bag, outcome) == outcome


def test_relevance_counts_repeated_labels_and_ignores_holdout_labels_and_pair_order(
    forum,
):
    judgments_df = forum.table("pair_judgments")
    is_train = col("judgment_id") % 2 == 0

    def predict_probabilities(df):
        predictions_df = predict_relevance(forum.model, df, is_train).orderBy(
            "judgment_id"
        )
        return np.array([row.probability for row in predictions_df.collect()])

    perturbed_df = judgments_df.withColumns(
        {
            "related": when(is_train, col("related")).otherwise(~col("related")),
            "record_id": col("other_record_id"),
            "other_record_id": col("record_id"),
        }
    )
    positives_df = judgments_df.filter(is_train & col("related"))
    oversampled_df = judgments_df.union(
        positives_df.withColumn("judgment_id", -2 - col("judgment_id"))
    )
    baseline = predict_probabilities(judgments_df)
    assert predict_probabilities(perturbed_df) == pytest.approx(baseline, abs=1e-6)
    assert predict_probabilities(oversampled_df).mean() > baseline.mean() + 0.02
