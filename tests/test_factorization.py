"""Tests for the truncated SVD, over both documents and terms, and the LSA model built on it."""

import numpy as np
import pytest

from conceptspace import Lexicon, LsaModel
from conceptspace.operators import (
    embedding,
    gram,
    lanczos,
    summation,
)
from conceptspace.operators.matrix import build_matrix
from tests.support.brute_force import BruteForceModel, lengths
from tests.support.compare import assert_same_rows, collect_rows

CORPUS_SCHEMA = "record_id bigint, id string, title string, text string"


def make_questions(texts):
    return [
        {"record_id": key, "id": str(key), "title": None, "text": text}
        for key, text in enumerate(texts)
    ]


def random_questions(num_docs, num_terms):
    rng = np.random.default_rng(num_docs)
    texts = [
        " ".join(f"term{n}" for n in rng.integers(num_terms, size=12))
        for _ in range(num_docs)
    ]
    return make_questions(texts + [texts[0]] * 30 + [None, "rare1 rare2"])


def collect_factor_matrix(df, key_col):
    return np.array(
        [
            row["factors"]
            for row in sorted(collect_rows(df), key=lambda row: row[key_col])
        ]
    )


@pytest.mark.parametrize(
    "sigma",
    [
        np.linspace(2, 1, 1200),
        np.r_[1e5, np.linspace(20, 1, 1199)],
        np.r_[np.linspace(9, 1, 7), np.zeros(1193)],
        np.r_[9.0, np.full(45, 3.0), np.linspace(2.9, 1, 1154)],
        np.ones(1200),
    ],
    ids=[
        "flat",
        "one huge value",
        "low rank",
        "repeated more than a block is wide",
        "all equal",
    ],
)
def test_lanczos_converges_on_difficult_spectra(sigma):
    values, vectors = lanczos.compute_top_singular_pairs(
        lambda x: sigma[:, None] ** 2 * x, 1200, 50
    )
    assert values == pytest.approx(sigma[sigma > 0][:50], rel=1e-7)
    assert vectors.T @ vectors == pytest.approx(np.eye(len(values)), abs=1e-10)
    assert np.abs((sigma[:, None] - values) * vectors).max() < 1e-6 * values[-1]


def test_identical_columns_have_equal_factors_within_tie_tolerance():
    a = np.random.default_rng(2).random((1500, 1200)) ** 30
    a[:, -1] = a[:, 0]
    _, v = lanczos.compute_top_singular_pairs((a.T @ a).dot, 1200, 40)
    assert np.abs(v[0] - v[-1]).max() < 1e-13


def test_approximate_svd_converges_in_few_passes():
    sigma = np.arange(1, 3001) ** -0.2
    block_widths = []

    def multiply(block):
        block_widths.append(block.shape[1])
        return sigma[:, None] ** 2 * block

    values, _ = lanczos.compute_top_singular_pairs(
        multiply, 3000, 100, lanczos.APPROXIMATE
    )
    assert len(block_widths) <= 10
    assert values == pytest.approx(sigma[:100], rel=0.05)
    assert np.sum(values**2) >= 0.98 * np.sum(sigma[:100] ** 2)


@pytest.mark.parametrize(
    ("documents", "terms", "vocabulary_size"),
    [(1100, 4000, 50_000), (2000, 1300, 1100), (200, 60, 50)],
    ids=["passes over documents", "passes over terms", "one pass over terms"],
)
def test_factors_match_dense_svd(spark, monkeypatch, documents, terms, vocabulary_size):
    monkeypatch.setattr(summation, "COLLECT_BYTES", 0)
    questions = random_questions(documents, terms)
    model_params = {"vocabulary_size": vocabulary_size, "concepts": 6}
    model = LsaModel.fit(
        spark.createDataFrame(questions, CORPUS_SCHEMA), **model_params
    )
    truth = BruteForceModel(questions, **model_params)
    assert model.sigma == pytest.approx(truth.sigma, rel=1e-10)
    assert collect_factor_matrix(model.term_factors, "term_idx") == pytest.approx(
        truth.v, abs=1e-7
    )
    u = truth.embeddings / truth.sigma
    assert_same_rows(collect_rows(model.document_factors), zip(truth.records, u))
    assert model.document_vectors.count() == truth.has_vector.sum() < len(truth.records)


def test_factors_are_materialized_and_task_count_scales_with_matrix_size(forum):
    for df in forum.model.documents, forum.model.terms:
        assert "Arrow" not in df._jdf.queryExecution().executedPlan().toString()
    assert [
        gram.num_packing_tasks(10**power, 50_000, cores=8) for power in (5, 7, 10)
    ] == [2, 8, 597]


def test_saved_model_round_trips_and_rejects_overwrite(spark, forum, tmp_path):
    model_path = str(tmp_path / "model")
    with pytest.raises(FileNotFoundError):
        LsaModel.load(spark, model_path)
    forum.model.save(model_path)
    loaded = LsaModel.load(spark, model_path)
    assert np.array_equal(loaded.sigma, forum.model.sigma)
    assert loaded.matrix.size == pytest.approx(forum.matrix.size)
    assert sorted(loaded.documents.collect()) == sorted(forum.model.documents.collect())
    assert sorted(loaded.terms.collect()) == sorted(forum.model.terms.collect())
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        forum.model.save(model_path)


def test_fold_in_reproduces_training_vectors(forum, truth, monkeypatch):
    monkeypatch.setattr(embedding, "BLOCK_BYTES", 10_000)
    rows = collect_rows(forum.model.fold_in(forum.matrix.rows).drop("id"))
    assert_same_rows(rows, zip(truth.records, lengths(truth.embeddings), truth.vectors))
