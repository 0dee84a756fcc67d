import datetime
from collections import Counter, defaultdict

import numpy as np
import pytest

from conceptspace.plans import related
from tests.support.brute_force import (
    BruteForceModel,
    top_n_indices,
    normalize_embeddings,
    lengths,
)
from tests.support.compare import assert_ranked_lists, assert_same_rows


def assert_serves_all_tasks(rows, truth):
    tasks = truth.table("related_tasks")
    scores = (
        ((task["task_id"], task["id"]), truth.scores_by_id(task["id"]))
        for task in tasks
    )
    assert_ranked_lists(rows, scores, truth.labels("record_id", "id"))


def expected_adjacency_matrix(truth):
    """Return the adjacency matrix of the nearest-neighbour graph, excluding self-loops."""
    adjacency = np.zeros(truth.cosines.shape, dtype=bool)
    for row, scores in enumerate(truth.cosines):
        adjacency[row, top_n_indices(scores)] = True
    np.fill_diagonal(adjacency, False)
    return adjacency


def test_related_questions_job(run, truth):
    assert_serves_all_tasks(run(related.related_questions_job), truth)


def expected_result_records(truth):
    """Return the expected ``(id, relateId, weight)`` records for one run over all tasks."""
    task_scores = [
        (task["id"], truth.scores_by_id(task["id"]))
        for task in truth.table("related_tasks")
    ]
    return [
        (id_, truth.documents[position]["id"], scores[position])
        for id_, scores in task_scores
        for position in top_n_indices(scores)
    ]


def test_write_related(run, truth):
    assert_same_rows(run(related.write_related), expected_result_records(truth))


def test_resume_related_job(run, truth):
    request_times = {
        task["task_id"]: task["requested_at"] for task in truth.table("related_tasks")
    }
    rows = run(related.resume_related_job)
    for row in rows:
        requested_at = request_times[row["task_id"]]
        assert row.pop("request_day") == (requested_at and requested_at.date())
    assert_serves_all_tasks(rows, truth)


def test_refresh_related_results(run, truth):
    tasks = truth.table("related_tasks")
    refit_time = datetime.datetime(2025, 1, 20)
    post_refit_ids = {
        task["id"]
        for task in tasks
        if (task["requested_at"] or refit_time) >= refit_time
    }
    pre_refit_ids = {task["id"] for task in tasks} - post_refit_ids
    rows = run(related.refresh_related_results)
    assert {row["run"] for row in rows} == {1, 2}
    for run_number, model, ids in (
        (1, truth, pre_refit_ids),
        (2, truth.merged, post_refit_ids),
    ):
        run_rows = [row for row in rows if row["run"] == run_number]
        scores = (((id_,), model.scores_by_id(id_)) for id_ in ids)
        assert_ranked_lists(run_rows, scores, model.labels("record_id", "id"))


def test_similar_documents(run, truth):
    request_counts = Counter(task["id"] for task in truth.table("related_tasks"))
    ids_with_vectors = [
        id_ for id_, row in truth.requested_rows.items() if truth.has_vector[row]
    ]
    most_requested_id = max(
        ids_with_vectors, key=lambda id_: (request_counts[id_], -truth.owner_of[id_])
    )
    scores = [((most_requested_id,), truth.scores_by_id(most_requested_id))]
    neighbours = truth.labels("record_id", "id", "title")
    assert_ranked_lists(run(related.similar_documents), scores, neighbours)


def test_related_for_all_questions(run, truth):
    rows = run(related.related_for_all_questions)
    records = truth.labels("record_id")
    assert_ranked_lists(rows, zip(records, truth.cosines), records)


def test_approx_related_questions(run, truth):
    rows = run(related.approx_related_questions)
    records = truth.labels("record_id")
    retrieved_scores = np.full(truth.cosines.shape, np.nan)
    for row in rows:
        pair = truth.row_of[row["record_id"]], truth.row_of[row["related_record_id"]]
        retrieved_scores[pair] = truth.cosines[pair]
    assert_ranked_lists(rows, zip(records, retrieved_scores), records)
    assert np.array_equal(np.isfinite(retrieved_scores).any(axis=1), truth.has_vector)
    exact_scores = [scores[top_n_indices(scores)] for scores in truth.cosines]
    hits = sum(
        np.sum(retrieved >= exact[-1] - 1e-4)
        for retrieved, exact in zip(retrieved_scores, exact_scores)
        if len(exact)
    )
    assert hits >= 0.9 * sum(map(len, exact_scores))


def test_related_within_forum(run, truth):
    forums = np.array([row["forum"] for row in truth.documents], dtype=object)
    scores = (
        ((record_id, forum), np.where(forums == forum, cosines, np.nan))
        for record_id, forum, cosines in zip(truth.records, forums, truth.cosines)
        if forum is not None
    )
    assert_ranked_lists(
        run(related.related_within_forum), scores, truth.labels("record_id")
    )


def test_related_answered_earlier(run, truth):
    timestamps = np.array(
        [row["asked_at"] for row in truth.documents], dtype="datetime64[us]"
    )
    is_answered = np.array([row["answered"] is True for row in truth.documents])
    scores = (
        (
            (row["record_id"],),
            np.where(is_answered & (timestamps < asked_at), cosines, np.nan),
        )
        for row, asked_at, cosines in zip(truth.documents, timestamps, truth.cosines)
        if row["answered"] is False
    )
    assert_ranked_lists(
        run(related.related_answered_earlier), scores, truth.labels("record_id")
    )


def test_related_pairs_above_threshold(run, truth):
    expected = [
        (truth.records[row], truth.records[other], truth.cosines[row, other])
        for row, other in np.argwhere(np.tril(truth.cosines >= 0.95, -1))
    ]
    assert_same_rows(run(related.related_pairs_above_threshold), expected)


def test_fold_in_related(run, truth):
    scores = (
        ((change["change_id"],), truth.vectors @ truth.embed(bag)[1])
        for change, bag in truth.changed_documents
    )
    assert_ranked_lists(run(related.fold_in_related), scores, truth.labels("record_id"))


def test_related_documents_any_corpus(run, truth):
    documents = [
        {"record_id": row["doc_id"], "id": None, "title": None, "text": row["text"]}
        for row in truth.table("documents")
    ]
    model = BruteForceModel(documents)
    rows = run(related.related_documents_any_corpus)
    records = model.labels("record_id")
    assert_ranked_lists(rows, zip(records, model.cosines), records)


def test_similar_vectors(run, truth):
    input_rows = sorted(truth.table("embeddings"), key=lambda row: -row["vec_id"])
    vectors = {
        (row["vec_id"],): np.array(row["embedding"] or [], dtype=float)
        for row in input_rows
    }
    unit_vectors = {
        key: normalize_embeddings(vec)
        for key, vec in vectors.items()
        if vec.any() and np.isfinite(vec).all()
    }
    scores = (
        (
            key,
            np.array(
                [
                    query @ vec if len(query) == len(vec) else np.nan
                    for vec in unit_vectors.values()
                ]
            ),
        )
        for key, query in unit_vectors.items()
    )
    assert_ranked_lists(run(related.similar_vectors), scores, list(unit_vectors))


def test_similar_forums(run, truth):
    vectors_by_forum = defaultdict(list)
    for row, vector, has_vector in zip(
        truth.documents, truth.vectors, truth.has_vector
    ):
        if has_vector and row["forum"] is not None:
            vectors_by_forum[row["forum"]].append(vector)
    forums = sorted(vectors_by_forum)
    centroids = normalize_embeddings(
        np.array([np.mean(vectors_by_forum[forum], axis=0) for forum in forums])
    )
    cosines = centroids @ centroids.T
    np.fill_diagonal(cosines, np.nan)
    rows = run(related.similar_forums)
    assert_ranked_lists(rows, zip(zip(forums), cosines), list(zip(forums)))
    assert all(row["documents"] == len(vectors_by_forum[row["forum"]]) for row in rows)


def test_related_question_groups(run, truth):
    adjacency = expected_adjacency_matrix(truth)
    groups = {row: {truth.records[row]} for row in np.flatnonzero(truth.has_vector)}
    for row, other in np.argwhere(adjacency & adjacency.T & (truth.cosines >= 0.5)):
        if groups[row] is not groups[other]:
            merged_group = groups[row] | groups[other]
            groups.update(
                {truth.row_of[record_id]: merged_group for record_id in merged_group}
            )
    expected = [
        (truth.records[row], min(group), len(group)) for row, group in groups.items()
    ]
    assert_same_rows(run(related.related_question_groups), expected)


def test_central_questions(run, truth):
    adjacency = expected_adjacency_matrix(truth)[truth.has_vector][:, truth.has_vector]
    num_nodes = len(adjacency)
    out_degree = adjacency.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_degree, adjacency / np.maximum(out_degree, 1), 1 / num_nodes
    )
    pagerank = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix.T,
        np.full(num_nodes, 0.15 / num_nodes),
    )
    rows = sorted(run(related.central_questions), key=lambda row: -row["record_id"])
    records = np.array(truth.records)[truth.has_vector]
    assert_same_rows(rows, zip(records, adjacency.sum(axis=0), pagerank))
    assert [row["score"] for row in rows] == pytest.approx(pagerank, rel=1e-6)


def expected_current_vectors(truth):
    model_rows = zip(truth.records, lengths(truth.embeddings), truth.vectors)
    rows = [
        (key, None, *vector)
        for key, *vector in model_rows
        if key not in truth.latest_changes
    ]
    rows += [
        (change["record_id"], change["change_id"], *truth.embed(bag))
        for change, bag in truth.changed_documents
        if change is truth.latest_changes[change["record_id"]]
    ]
    return [row for row in rows if lengths(row[-1]) > 0]


def assert_neighbours_of_active_records(rows, truth):
    active_rows = sorted(expected_current_vectors(truth), key=lambda row: -row[0])
    keys = [row[:1] for row in active_rows]
    vectors = np.array([row[-1] for row in active_rows])
    assert_ranked_lists(rows, zip(keys, vectors @ vectors.T), keys)


def test_update_related_lists(run, truth):
    assert_neighbours_of_active_records(run(related.update_related_lists), truth)
