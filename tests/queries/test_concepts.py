from collections import defaultdict

import numpy as np
import pytest

from conceptspace.plans import concepts
from tests.support.brute_force import top_n_indices, lengths
from tests.support.compare import assert_ranked_lists, assert_same_rows


def leading_columns(factors):
    return [((concept,), column) for concept, column in enumerate(factors.T[:10])]


def column(rows, name):
    return np.array(
        [row[name] for row in sorted(rows, key=lambda row: row["concept"])], float
    )


def test_fit_lsa_model(run, truth):
    counts = [len(truth.questions), *truth.a.shape, len(truth.sigma)]
    vector_counts = [truth.has_vector.sum(), np.sum(lengths(truth.term_vectors) > 0)]
    energy = np.sum(truth.sigma**2) / np.sum(lengths(truth.a) ** 2)
    expected = (*counts, *vector_counts, truth.sigma[0], truth.sigma[-1], energy)
    assert_same_rows(run(concepts.fit_lsa_model), [expected])


def test_truncated_svd(run, truth):
    cumulative_energy = np.cumsum(truth.sigma**2) / np.sum(lengths(truth.a) ** 2)
    assert_same_rows(
        run(concepts.truncated_svd), zip(range(500), truth.sigma, cumulative_energy)
    )


def test_document_factors(run, truth):
    expected = zip(truth.records, truth.embeddings / truth.sigma)
    assert_same_rows(run(concepts.document_factors), expected)


def test_term_factors(run, truth):
    assert_same_rows(run(concepts.term_factors), enumerate(truth.v))


def test_approx_svd(run, truth):
    rows = run(concepts.approx_svd)
    assert column(rows, "sigma") == pytest.approx(truth.sigma, rel=0.1)
    assert column(rows, "sigma")[:10] == pytest.approx(truth.sigma[:10], rel=0.01)
    assert 0.97 <= column(rows, "captured").sum() / np.sum(truth.sigma**2) <= 1 + 1e-9


def test_extend_model_with_inserts(run, truth):
    inserts = [
        truth.weights(bag)
        for row, bag in truth.changed_documents
        if row["op"] == "insert"
    ]
    extended_matrix = np.vstack([truth.a, *inserts])
    eigenvalues = np.linalg.eigvalsh(extended_matrix @ extended_matrix.T)[::-1][:500]
    sigma = np.sqrt(eigenvalues[eigenvalues > 1e-12 * eigenvalues[0]])
    rows = run(concepts.extend_model_with_inserts)
    new_sigma = column(rows, "sigma")
    old_sigma = column(rows, "old_sigma")
    assert new_sigma == pytest.approx(sigma, rel=0.05)
    assert new_sigma[:10] == pytest.approx(sigma[:10], rel=0.01)
    assert old_sigma[~np.isnan(old_sigma)] == pytest.approx(truth.sigma)
    assert not np.any(new_sigma < old_sigma * (1 - 1e-9))


def test_document_embeddings(run, truth):
    rows = zip(
        truth.labels("record_id", "id"), lengths(truth.embeddings), truth.vectors
    )
    expected = [(*label, norm, vec) for label, norm, vec in rows if lengths(vec) > 0]
    assert_same_rows(run(concepts.document_embeddings), expected)


def test_term_embeddings(run, truth):
    rows = zip(
        enumerate(truth.vocabulary), lengths(truth.v * truth.sigma), truth.term_vectors
    )
    expected = [(*label, norm, vec) for label, norm, vec in rows if lengths(vec) > 0]
    assert_same_rows(run(concepts.term_embeddings), expected)


def test_document_residuals(run, truth):
    rows = zip(truth.records, lengths(truth.a), lengths(truth.embeddings))
    expected = [
        (key, norm, (projected_norm / norm) ** 2 if norm else None)
        for key, norm, projected_norm in rows
    ]
    assert_same_rows(run(concepts.document_residuals), expected)


def test_concept_summary(run, truth):
    ids = ["null" if row["id"] is None else row["id"] for row in truth.documents]

    def format_top_n(names, weights):
        return ", ".join(names[position] for position in top_n_indices(weights))

    u = truth.embeddings / truth.sigma
    expected = [
        (
            concept,
            sigma,
            format_top_n(truth.vocabulary, truth.v[:, concept]),
            format_top_n(ids, u[:, concept]),
        )
        for concept, sigma in enumerate(truth.sigma[:10])
    ]
    assert_same_rows(run(concepts.concept_summary), expected)


def test_top_terms_per_concept(run, truth):
    rows = run(concepts.top_terms_per_concept)
    assert_ranked_lists(rows, leading_columns(truth.v), list(zip(truth.vocabulary)))


def test_top_documents_per_concept(run, truth):
    rows = run(concepts.top_documents_per_concept)
    u = truth.embeddings / truth.sigma
    assert_ranked_lists(
        rows, leading_columns(u), truth.labels("record_id", "id", "title")
    )


def test_dominant_concepts(run, truth):
    expected = []
    for record_id, embedding, norm in zip(
        truth.records, truth.embeddings, lengths(truth.a)
    ):
        loadings = embedding[:10] / (norm or 1)
        concept = np.argmax(np.round(np.abs(loadings), 9))
        dominant = (
            (concept, loadings[concept])
            if abs(loadings[concept]) > 1e-6
            else (None, None)
        )
        expected.append((record_id, *dominant))
    assert_same_rows(run(concepts.dominant_concepts), expected)


def test_concept_trends(run, truth):
    embeddings_by_month = defaultdict(list)
    for row, embedding in zip(truth.documents, truth.embeddings):
        embeddings_by_month[
            row["asked_at"] and row["asked_at"].date().replace(day=1)
        ].append(embedding[:10])
    expected = [
        (month, concept, len(weights), weights.mean(), weights @ weights / sigma**2)
        for month, embeddings in embeddings_by_month.items()
        for concept, (weights, sigma) in enumerate(
            zip(np.transpose(embeddings), truth.sigma)
        )
    ]
    assert_same_rows(run(concepts.concept_trends), expected)


def assert_concepts_fitted_per_forum(rows, truth, **model_params):
    forums = {row["forum"] for row in truth.questions} - {None}
    assert {row["forum"] for row in rows} <= forums
    for forum in forums:
        forum_model = truth.model_of(
            [row for row in truth.questions if row["forum"] == forum], **model_params
        )
        forum_rows = [row for row in rows if row["forum"] == forum]
        scores = [
            ((forum, *concept), weights)
            for concept, weights in leading_columns(forum_model.v)
        ]
        assert_ranked_lists(forum_rows, scores, list(zip(forum_model.vocabulary)))
        assert all(
            row["sigma"] == pytest.approx(forum_model.sigma[row["concept"]])
            for row in forum_rows
        )


def test_forum_concepts(run, truth):
    assert_concepts_fitted_per_forum(run(concepts.forum_concepts), truth)


def test_match_concepts_after_refit(run, truth):
    new_model = truth.merged
    shared_terms = sorted(new_model.column_of.keys() & truth.column_of.keys())
    new_v, old_v = (
        model.v[[model.column_of[term] for term in shared_terms]]
        for model in (new_model, truth)
    )
    overlaps = np.abs(new_v.T @ old_v)
    match_stats = (
        np.round(overlaps, 9).argmax(axis=1),
        overlaps.max(axis=1),
        lengths(overlaps) ** 2,
    )
    assert_same_rows(
        run(concepts.match_concepts_after_refit),
        zip(range(500), new_model.sigma, *match_stats),
    )
