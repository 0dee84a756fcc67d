"""Per-stage and end-to-end tests for the corpus pipeline."""

import random

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm import corpus
from tests.llm.test_language import make_labelled_rows
from tests.llm.test_packing import assert_no_gaps, expected_pieces, tokenizer_path
from tests.support.compare import assert_same_rows, collect_rows

RNG = random.Random(15)
FOOTER, ITEM, ARTICLE = (corpus.random_text(RNG, count) for count in (8, 30, 300))
CLEAN_ROWS = make_labelled_rows(6, 120)
UNKNOWN_LANGUAGE_ROWS = corpus.make_documents(
    ["καλημέρα σας φίλοι " * 10, None, "", "12 34"], 200
)
ROWS_WITH_FOOTER = [
    corpus.make_document(
        300 + site, f"{corpus.random_text(RNG, 40)}\n{FOOTER}", source=f"site{site}"
    )
    for site in range(12)
]
FOOTER_ONLY_ROWS = corpus.make_documents([FOOTER], 320)
DUPLICATE_ROWS = corpus.make_documents([ARTICLE, ARTICLE, f"{ARTICLE} tako"], 400)
CONTAMINATED_ROWS = corpus.make_documents(
    [f"{corpus.random_text(RNG, 50)} {ITEM}"], 500
)
EDGE_CASE_ROWS = [
    corpus.make_document(doc_id, corpus.random_text(RNG, 9000), None, None)
    for doc_id in (600, None)
]
ROWS = [
    *CLEAN_ROWS,
    CLEAN_ROWS[0],
    *(row | {"lang": None} for row in UNKNOWN_LANGUAGE_ROWS),
]
ROWS += [
    *ROWS_WITH_FOOTER,
    *FOOTER_ONLY_ROWS,
    *DUPLICATE_ROWS,
    *CONTAMINATED_ROWS,
    *EDGE_CASE_ROWS,
]

DROPPED_IDS_BY_STAGE = [[200, 201, 202, 203], [320], [0, 401, 402], [500]]


@pytest.fixture(scope="module")
def tables(folder_of):
    return folder_of(
        documents=ROWS, benchmark=pa.table({"item_id": [1], "text": [ITEM]})
    )


def test_stages_drop_only_expected_rows_and_pack_the_rest(spark, documents_of, tables):
    rows = ROWS
    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, DROPPED_IDS_BY_STAGE):
        result_df = stage(
            spark, documents_of(rows, "score", "kept", "leaks", "removed_lines"), tables
        )
        assert (
            result_df.dtypes == spark.read.parquet(f"{tables}/documents.parquet").dtypes
        )
        input_ids, rows = [row["doc_id"] for row in rows], collect_rows(result_df)
        assert_same_rows(
            zip([row["doc_id"] for row in rows] + dropped_ids), zip(input_ids)
        )
    assert [row["doc_id"] for row in rows if FOOTER in row["text"]] == [300]
    assert all(row["n_chars"] == len(row["text"]) for row in rows)
    assert {row["lang"] for row in rows} == set(corpus.SYLLABLES)

    packed_rows = collect_rows(corpus_pipeline.run(spark, tables))
    expected = [piece[:4] for piece in expected_pieces(rows, tokenizer_path(), 2048)]
    assert_same_rows([list(row.values())[:4] for row in packed_rows], expected)
    assert_no_gaps(packed_rows, 2048)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, documents_of, tables, name, stage):
    assert collect_rows(stage(spark, documents_of([]), tables)) == []
