"""Tests for batch job outputs, failure recovery and reruns."""

import json
import logging
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from conceptspace import Table, cli
from conceptspace.jobs.corpus import CorpusStore, ingest_export
from conceptspace.jobs.features import load_features
from conceptspace.jobs.fit import load_vocabulary
from conceptspace.sources.tables import read_documents, read_stop_words, read_tasks
from tests.queries.test_related import (
    expected_result_records,
)
from tests.queries.test_upkeep import expected_merged_records
from tests.support.brute_force import parse_export_line
from tests.support.compare import assert_ranked_lists, assert_same_rows, collect_rows
from tests.support.made_up_forum import EDGE_CASE_JSON_LINES, STOPWORD_LINES


def get_parquet_mtimes(directory) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


def stop(*_):
    raise KeyboardInterrupt


def build_corpus_args(forum):
    tables = {
        "questions": "questions",
        "stop-list": "stop_words",
        "dictionary": "lemma_forms",
    }
    return [f"--{option}={forum.source(name).path}" for option, name in tables.items()]


def test_related_and_serve_jobs_append_same_records(forum, truth, tmp_path, caplog):
    results_path = tmp_path / "results"
    model_arg = f"--model={tmp_path / 'model'}"
    request_args = [
        f"--tasks={forum.source('related_tasks').path}",
        f"--results={results_path}",
    ]
    with caplog.at_level(logging.INFO, "conceptspace"):
        cli.main(["related", *build_corpus_args(forum), *request_args])
    assert "concept 9 terms" in caplog.text and "concept 9 documents" in caplog.text
    cli.main(["fit", *build_corpus_args(forum), model_arg])
    with pytest.raises(FileExistsError):
        cli.main(["fit", *build_corpus_args(forum), model_arg])
    cli.main(["serve", model_arg, *request_args])
    results_df = forum.spark.read.parquet(str(results_path))
    assert results_df.columns == ["id", "relateId", "weight"]
    assert_same_rows(collect_rows(results_df), 2 * expected_result_records(truth))


def test_saved_vocabulary_breaks_cutoff_ties_by_code_point(forum, truth, tmp_path):
    path = str(tmp_path / "vocabulary")
    options = ["--vocabulary-size=150", f"--vocabulary={path}"]
    cli.main(["vocabulary", *build_corpus_args(forum), *options])
    vocabulary_df = load_vocabulary(forum.spark, path).select("term_idx", "term")
    assert_same_rows(collect_rows(vocabulary_df), enumerate(truth.vocabulary[:150]))


def test_feature_export_applies_builtin_stop_list(forum, tmp_path):
    questions_arg = f"--questions={forum.source('questions').path}"
    cli.main(
        ["features", questions_arg, "--stop-list=english", f"--features={tmp_path}"]
    )
    vectors_df, vectorizer = load_features(forum.spark, str(tmp_path))
    assert vectors_df.first().tfidfVec.size == len(vectorizer.vocabulary)
    assert "disk1" in vectorizer.vocabulary and not {"the", "and", "with"} & set(
        vectorizer.vocabulary
    )


def test_saved_model_serves_row_index_queries_and_approximate_search(
    forum, truth, tmp_path
):
    spark = forum.spark
    model_arg = f"--model={tmp_path / 'model'}"
    forum.model.save(str(tmp_path / "model"))
    spark.range(-1, 20).toDF("doc_idx").write.parquet(str(tmp_path / "rows"))
    cli.main(
        [
            "rows",
            model_arg,
            f"--rows={tmp_path / 'rows'}",
            f"--results={tmp_path / 'lists'}",
        ]
    )
    expected_scores = [
        ((row.doc_idx, row.id), truth.cosines[truth.row_of[row.record_id]])
        for row in forum.document_index.filter("doc_idx < 20").collect()
    ]
    ranked_rows = collect_rows(spark.read.parquet(str(tmp_path / "lists")))
    assert_ranked_lists(ranked_rows, expected_scores, truth.labels("record_id", "id"))

    request_args = [
        f"--tasks={forum.source('related_tasks').path}",
        f"--results={tmp_path / 'nearly'}",
    ]
    cli.main(["serve", model_arg, "--approximate-search", *request_args])
    total_weight = (
        spark.read.parquet(str(tmp_path / "nearly")).agg(F.sum("weight")).first()[0]
    )
    assert (
        0.95
        < total_weight / sum(weight for *_, weight in expected_result_records(truth))
        <= 1 + 1e-9
    )


def test_named_query_runs_from_cli(forum, truth, tmp_path):
    results_spec = json.dumps({"path": str(tmp_path / "out"), "format": "orc"})
    options = [f"--tables={forum.folder}", f"--results={results_spec}"]
    cli.main(["query", "--name=text.extract_terms", *options])
    assert cli.table(results_spec).read(forum.spark).count() == len(truth.questions)


def test_keyless_sources_get_surrogate_keys_and_string_ids(spark, tmp_path):
    path = tmp_path / "questions.json"
    path.write_text('{"id": 7, "title": "a", "text": "b"}\n' * 3)
    source = Table(str(path), "json")
    corpus = read_documents(spark, source, key_column=None).collect()
    tasks = read_tasks(spark, source, key_column=None).collect()
    assert (
        len({row.record_id for row in corpus})
        == len({row.task_id for row in tasks})
        == 3
    )
    assert {row.id for row in corpus + tasks} == {"7"}


def test_stop_list_lines_are_read_verbatim(spark, tmp_path):
    path = tmp_path / "stop.txt"
    path.write_text("\n".join(STOPWORD_LINES))
    lines = read_stop_words(spark, cli.table(str(path))).collect()
    assert [row.value for row in lines] == STOPWORD_LINES


def test_ingest_routes_each_line_to_corpus_or_quarantine(spark, tmp_path):
    lines = [line.rstrip("\r") for line in EDGE_CASE_JSON_LINES]
    (tmp_path / "export").mkdir()
    for file_idx, file_lines in enumerate([lines[:10], lines[10:]]):
        (tmp_path / "export" / f"{file_idx}.jsonl").write_text(
            "\n".join(file_lines) + "\n"
        )
    corpus = Table(str(tmp_path / "corpus"))
    quarantine = Table(str(tmp_path / "quarantine"))
    ingested_df = ingest_export(
        spark, Table(str(tmp_path / "export"), "text"), corpus, quarantine
    )
    assert ingested_df.select("line_id").distinct().count() == len(lines)
    parsed_lines = [(line, *parse_export_line(line)) for line in lines]
    accepted = [fields for _, status, *fields in parsed_lines if status == "ok"]
    rejected = [(line, status) for line, status, *_ in parsed_lines if status != "ok"]
    assert_same_rows(collect_rows(corpus.read(spark).drop("line_id")), accepted)
    assert_same_rows(collect_rows(quarantine.read(spark).drop("line_id")), rejected)


def test_merge_is_atomic_idempotent_and_order_independent(forum, truth, tmp_path):
    store = CorpusStore(forum.spark, str(tmp_path))
    changes_df = forum.table("question_changes")
    store.start_from(forum.questions)
    with pytest.raises(Exception, match="lost"):
        store.merge(changes_df.withColumn("text", raise_error("lost").cast("string")))
    assert store.read().filter("last_change_id IS NULL").count() == len(truth.questions)
    for batch_filter in ("change_id % 2 = 1", "change_id % 2 = 0", "change_id % 3 = 0"):
        store.start_from(forum.questions)
        store.merge(changes_df.filter(batch_filter))
    assert_same_rows(collect_rows(store.read()), expected_merged_records(truth))
