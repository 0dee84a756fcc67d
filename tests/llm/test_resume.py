"""Test that an interrupted job resumes and writes token IDs for the retained documents."""

import pytest

import corpus_pipeline
from conceptspace.llm.resume import load_or_compute
from conceptspace.sources.scratch import materialize
from tests.llm import corpus
from tests.llm.test_packing import expected_pieces, tokenizer_path
from tests.support.compare import assert_same_rows, collect_rows
from tests.test_scaling import count_materialized_tables


def stop(*_):
    raise InterruptedError


def test_partial_write_is_ignored_and_not_deleted(spark, tmp_path):
    # These synthetic bytes simulate a truncated Parquet file.
    partial_file = tmp_path / "attempt-0" / "part-0.parquet"
    partial_file.parent.mkdir()
    partial_file.write_bytes(b"PAR1")
    initial_count = count_materialized_tables(spark)
    result_df = load_or_compute(
        spark, str(tmp_path), lambda: materialize(spark.range(3))
    )
    assert_same_rows(collect_rows(result_df), [(0,), (1,), (2,)])
    assert partial_file.exists() and count_materialized_tables(spark) == initial_count


def test_empty_result_is_not_recomputed(spark, tmp_path):
    load_or_compute(spark, str(tmp_path), lambda: spark.range(0))
    reloaded_df = load_or_compute(spark, str(tmp_path), stop)
    assert reloaded_df.columns == ["id"] and collect_rows(reloaded_df) == []


def test_resumed_job_skips_completed_stages(spark, folder_of, tmp_path, monkeypatch):
    def make_drop_stage(doc_id):
        return lambda _, docs, __: docs.filter(f"doc_id != {doc_id}")

    def patch_stages(first, second):
        stages = [("first", first), ("second", second), corpus_pipeline.STAGES[-1]]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)

    rows = corpus.make_documents(
        ["dropped first", "dropped second", "a " * 3000, "few words", None]
    )
    data_dir = folder_of(documents=rows)
    patch_stages(make_drop_stage(0), stop)
    with pytest.raises(InterruptedError):
        corpus_pipeline.main(["--tables", data_dir, "--output", str(tmp_path)])
    patch_stages(stop, make_drop_stage(1))
    sequences = collect_rows(
        corpus_pipeline.write_training_data(spark, data_dir, str(tmp_path))
    )

    pieces = expected_pieces(rows[2:], tokenizer_path(), 2048)
    expected_ids = {
        (doc_id, length): token_ids for doc_id, _, _, length, token_ids in pieces
    }
    for row in sequences:
        assert row["ids"] == b"".join(
            map(expected_ids.pop, zip(row["doc_ids"], row["lengths"]))
        )
    assert len(sequences) == 2 and not expected_ids
