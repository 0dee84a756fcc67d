import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from conceptspace.plans import weighting
from tests.support.brute_force import normalize_embeddings
from tests.support.compare import assert_ranked_lists, assert_same_rows


def expected_term_weights(truth, bag):
    known = bag.keys() & truth.column_of.keys()
    return [
        (truth.column_of[term], term, bag[term], bag[term] * truth.idf(term))
        for term in known
    ]


def positive(weights):
    return np.where(weights > 0, weights, np.nan)


def test_save_vocabulary(run, truth):
    expected = [
        (index, term, truth.counts[term]) for term, index in truth.column_of.items()
    ]
    assert_same_rows(run(weighting.save_vocabulary), expected)


def test_inverse_document_frequency(run, truth):
    expected = [
        (index, term, truth.doc_freq[term], truth.idf(term))
        for term, index in truth.column_of.items()
    ]
    assert_same_rows(run(weighting.inverse_document_frequency), expected)


def test_tfidf_weights(run, truth):
    expected = [
        (record_id, *entry)
        for record_id, bag in zip(truth.records, truth.bags)
        for entry in expected_term_weights(truth, bag)
    ]
    assert_same_rows(run(weighting.tfidf_weights), expected)


def test_document_term_matrix(run, truth):
    expected = [
        (
            *label,
            len(truth.vocabulary),
            np.flatnonzero(row).tolist(),
            row[row > 0].tolist(),
        )
        for label, row in zip(truth.labels("record_id", "id"), truth.a)
    ]
    assert_same_rows(run(weighting.document_term_matrix), expected)


def test_index_documents(run, truth):
    rows = run(weighting.index_documents)
    assert sorted(row.pop("doc_idx") for row in rows) == list(
        range(len(truth.documents))
    )
    expected = [
        (record_id, id_, truth.owner_of.get(id_) == truth.row_of[record_id])
        for record_id, id_ in truth.labels("record_id", "id")
    ]
    assert_same_rows(rows, expected)


def test_known_tasks(run, truth):
    doc_indices = {
        row["record_id"]: row["doc_idx"] for row in run(weighting.index_documents)
    }
    record_ids = {id_: truth.records[row] for id_, row in truth.requested_rows.items()}
    expected = [
        (id_, record_id, doc_indices[record_id])
        for id_, record_id in record_ids.items()
    ]
    assert_same_rows(run(weighting.known_tasks), expected)


def test_resolve_tasks(run, truth):
    status = {row["id"]: "too_short" for row in truth.questions}
    status |= dict.fromkeys(truth.owner_of, "known") | {None: "null_id"}
    record_ids = {id_: truth.records[row] for id_, row in truth.owner_of.items()}
    expected = [
        (
            task["task_id"],
            task["id"],
            status.get(task["id"], "unknown"),
            record_ids.get(task["id"]),
        )
        for task in truth.table("related_tasks")
    ]
    assert_same_rows(run(weighting.resolve_tasks), expected)


def test_resolve_terms(run, truth):
    request_counts = Counter(row["term"] for row in truth.table("term_requests"))
    search_counts = Counter(term for bag in truth.searches.values() for term in bag)
    expected = [
        (term, truth.column_of.get(term), request_counts[term], search_counts[term])
        for term in (request_counts + search_counts).keys() - {None}
    ]
    assert_same_rows(run(weighting.resolve_terms), expected)


def test_query_vectors(run, truth):
    expected = [
        (query_id, index, term, weight)
        for query_id, bag in truth.searches.items()
        for index, term, _, weight in expected_term_weights(truth, bag)
    ]
    assert_same_rows(run(weighting.query_vectors), expected)


def test_question_keywords(run, truth):
    scores = zip(truth.labels("record_id"), map(positive, truth.a))
    assert_ranked_lists(
        run(weighting.question_keywords), scores, list(zip(truth.vocabulary))
    )


def test_vectorize_changed_questions(run, truth):
    expected = [
        (change["change_id"], change["record_id"], index, count, weight)
        for change, bag in truth.changed_documents
        for index, _, count, weight in expected_term_weights(truth, bag)
    ]
    assert_same_rows(run(weighting.vectorize_changed_questions), expected)


def expected_coverage(truth, size):
    vocab = set(truth.ranked_terms[:size])
    coverage = (
        sum(truth.counts[term] for term in vocab) / truth.counts.total()
        if vocab
        else None
    )
    num_empty_docs = sum(vocab.isdisjoint(bag) for bag in truth.bags)
    return (
        size,
        len(vocab),
        coverage,
        sum(truth.doc_freq[term] for term in vocab),
        num_empty_docs,
    )


def test_vocabulary_coverage(run, truth):
    sizes = (1_000, 5_000, 10_000, 25_000, 50_000, 100_000)
    expected = [expected_coverage(truth, size) for size in sizes]
    assert_same_rows(run(weighting.vocabulary_coverage), expected)


def test_vocabulary_coverage_with_truncated_vocabulary(run, truth, monkeypatch):
    monkeypatch.setattr(weighting, "COMPARED_VOCABULARY_SIZES", (1, 20, 120))
    expected = [expected_coverage(truth, size) for size in (1, 20, 120)]
    assert_same_rows(run(weighting.vocabulary_coverage), expected)


def test_vocabulary_drift(run, truth):
    models, expected = (truth, truth.merged), []
    for term in truth.column_of | truth.merged.column_of:
        old_idx, new_idx = (model.column_of.get(term) for model in models)
        idfs = [
            model.idf(term) if term in model.column_of else None for model in models
        ]
        status = (
            "added" if old_idx is None else "dropped" if new_idx is None else "kept"
        )
        expected.append((term, status, old_idx, new_idx, *idfs))
    assert_same_rows(run(weighting.vocabulary_drift), expected)


def test_related_by_tfidf(run, truth):
    scores = (
        ((id_,), truth.tfidf_cosines(truth.bags[row]))
        for id_, row in truth.requested_rows.items()
    )
    assert_ranked_lists(
        run(weighting.related_by_tfidf), scores, truth.labels("record_id", "id")
    )


def test_keyword_search_tfidf(run, truth):
    rows = run(weighting.keyword_search_tfidf)
    for row in rows:
        shared = (
            truth.searches[row["query_id"]] & truth.bags[truth.row_of[row["record_id"]]]
        )
        assert row.pop("matched_terms") == np.count_nonzero(truth.weights(shared))
    scores = (
        ((query_id,), truth.tfidf_cosines(bag))
        for query_id, bag in truth.searches.items()
    )
    assert_ranked_lists(rows, scores, truth.labels("record_id"))


def test_explain_question_pairs(run, truth):
    def term_contributions(pair):
        return np.prod(
            [truth.tfidf_vectors[truth.row_of[record_id]] for record_id in pair], axis=0
        )

    pairs = {
        (row["record_id"], row["other_record_id"])
        for row in truth.table("pair_judgments")
    }
    known_pairs = [pair for pair in pairs if truth.row_of.keys() >= set(pair)]
    rows = run(weighting.explain_question_pairs)
    scores = ((pair, positive(term_contributions(pair))) for pair in known_pairs)
    assert_ranked_lists(rows, scores, list(zip(truth.vocabulary)))
    cosines = {pair: term_contributions(pair).sum() for pair in known_pairs}
    for row in rows:
        assert row["cosine"] == pytest.approx(
            cosines[row["record_id"], row["other_record_id"]]
        )


def assert_close_vocabulary(rows, counts, size, relative_error):
    max_error = math.ceil(counts.total() * relative_error)
    rows = sorted(rows, key=lambda row: (-row["term_count"], row["term"]))
    assert [row["term_idx"] for row in rows] == list(range(min(size, len(counts))))
    assert all(
        abs(row["term_count"] - counts[row["term"]]) <= max_error for row in rows
    )
    returned = {row["term"] for row in rows}
    assert len(returned) == len(rows) and returned <= counts.keys()
    max_excluded_count = max(
        (counts[term] for term in counts.keys() - returned), default=0
    )
    assert all(max_excluded_count <= counts[term] + 2 * max_error for term in returned)


def test_approx_vocabulary(run, truth):
    assert_close_vocabulary(
        run(weighting.approx_vocabulary), truth.counts, 50_000, 1e-6
    )


def test_approx_distinct_terms(run, truth):
    bags_by_month = defaultdict(list)
    for row, bag in zip(truth.documents, truth.bags):
        if row["asked_at"]:
            bags_by_month[row["asked_at"].date().replace(day=1)].append(bag)
    rows = sorted(
        run(weighting.approx_distinct_terms), key=lambda row: row["asked_month"]
    )
    assert [row["asked_month"] for row in rows] == sorted(bags_by_month)
    seen = set()
    for row in rows:
        bags = bags_by_month[row["asked_month"]]
        seen.update(*bags)
        assert (row["documents"], row["occurrences"]) == (
            len(bags),
            sum(map(Counter.total, bags)),
        )
        assert row["month_terms"] == pytest.approx(len(set().union(*bags)), rel=0.05)
        assert row["total_terms"] == pytest.approx(len(seen), rel=0.05)


def test_approx_term_pairs(run, truth):
    terms = [
        term
        for term in truth.vocabulary
        if truth.doc_freq[term] >= 5 and truth.idf(term) > 0
    ]
    columns = normalize_embeddings(
        truth.a[:, [truth.column_of[term] for term in terms]].T
    )
    cosines = np.triu(columns @ columns.T, 1)

    def find_similar_pairs(threshold):
        return {
            (terms[i], terms[j]): cosines[i, j]
            for i, j in np.argwhere(cosines >= threshold)
        }

    rows = run(weighting.approx_term_pairs)
    actual = {(row["term"], row["other_term"]): row["weight"] for row in rows}
    allowed = find_similar_pairs(0.5 - 1e-9)
    expected = find_similar_pairs(0.6)
    assert len(actual) == len(rows)
    assert all(abs(weight - allowed[pair]) < 1e-9 for pair, weight in actual.items())
    assert len(actual.keys() & expected.keys()) >= 0.95 * len(expected)


def test_export_feature_vectors(run, truth):
    expected = []
    for label, bag, weights in zip(
        truth.labels("record_id", "id"), truth.bags, truth.a
    ):
        entries = sorted(expected_term_weights(truth, bag))
        counts = [index for index, *_ in entries], [count for _, _, count, _ in entries]
        nonzero = np.flatnonzero(weights)
        expected.append(
            (*label, len(weights), *counts, nonzero.tolist(), weights[nonzero].tolist())
        )
    assert_same_rows(run(weighting.export_feature_vectors), expected)


def test_resolve_row_numbers(run, truth):
    index = run(weighting.index_documents)
    labels = {row["doc_idx"]: (row["record_id"], row["id"]) for row in index}
    task_ids = [row["task_id"] for row in truth.table("related_tasks")]
    doc_indices = {
        task_id: task_id % (len(truth.questions) + 1) for task_id in task_ids
    }
    expected = [
        (
            task_id,
            doc_idx,
            doc_idx < len(truth.documents),
            *labels.get(doc_idx, (None, None)),
        )
        for task_id, doc_idx in doc_indices.items()
    ]
    assert_same_rows(run(weighting.resolve_row_numbers), expected)
