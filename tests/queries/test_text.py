from collections import Counter

import pyarrow.parquet as pq

from conceptspace.plans import text
from conceptspace.sources.stop_lists import ENGLISH_STOP_WORDS
from tests.support.brute_force import ALPHANUMERIC, TOKEN, BruteForceModel
from tests.support.compare import assert_same_rows


def expected_tokens(truth):
    return [
        (row["record_id"], field, position, token)
        for row in truth.questions
        for field in ("title", "text")
        for position, token in enumerate(TOKEN.findall(row[field] or ""))
    ]


def test_tokenize_questions(run, truth):
    assert_same_rows(run(text.tokenize_questions), expected_tokens(truth))


def test_lemmatize_tokens(run, truth):
    counts = Counter(token for *_, token in expected_tokens(truth))
    expected = [
        (
            token,
            truth.lemmas.get(token.lower(), token),
            token.lower() in truth.lemmas,
            count,
        )
        for token, count in counts.items()
    ]
    assert_same_rows(run(text.lemmatize_tokens), expected)


def test_lemmatize_in_context_keeps_every_token_in_order(run, truth):
    rows = sorted(
        run(text.lemmatize_in_context), key=lambda row: (row["sentence"], row["pos"])
    )
    next_position, indexed_tokens = Counter(), []
    for row in rows:
        field_key = row["record_id"], row["field"]
        indexed_tokens.append((*field_key, next_position[field_key], row["token"]))
        next_position[field_key] += 1
        suffix = row["tag"][1:] if row["tag"].startswith("-") else ""
        assert row["lemma"] + suffix in (row["token"], row["token"].lower())
    assert_same_rows(indexed_tokens, expected_tokens(truth))


def test_read_stop_list(run, truth):
    lemma_counts = Counter(
        lemma for row in truth.questions for lemma in truth.lemmas_of(row)
    )
    expected = []
    for word, line_count in Counter(
        row["value"] for row in truth.table("stop_words")
    ).items():
        is_valid_term = len(word) >= 3 and bool(ALPHANUMERIC.fullmatch(word))
        expected.append(
            (
                word,
                line_count,
                is_valid_term,
                lemma_counts[word] if is_valid_term else 0,
            )
        )
    assert_same_rows(run(text.read_stop_list), expected)


def test_extract_terms(run, truth):
    expected = [
        (row["record_id"], row["id"], truth.terms_of(row)) for row in truth.questions
    ]
    assert_same_rows(run(text.extract_terms), expected)


def test_term_filter_counts(run, truth):
    expected = []
    for row in truth.questions:
        lemmas = truth.lemmas_of(row)
        long_lemmas = [lemma for lemma in lemmas if len(lemma) >= 3]
        non_stop_words = [
            lemma for lemma in long_lemmas if lemma not in truth.stop_words
        ]
        stage_counts = [
            len(lemmas),
            len(long_lemmas),
            len(non_stop_words),
            len(truth.terms_of(row)),
        ]
        removed_counts = [
            before - after for before, after in zip(stage_counts, stage_counts[1:])
        ]
        expected.append(
            (
                row["record_id"],
                stage_counts[0],
                *removed_counts,
                stage_counts[-1],
                stage_counts[-1] >= 2,
            )
        )
    assert_same_rows(run(text.term_filter_counts), expected)


def test_read_documents(run, truth):
    expected = [
        (row["record_id"], row["id"], row["title"], row["text"])
        for row in truth.questions
    ]
    assert_same_rows(run(text.read_documents), expected)


def test_drop_short_documents(run, truth):
    expected = [
        (row["record_id"], row["id"], truth.terms_of(row)) for row in truth.documents
    ]
    assert_same_rows(run(text.drop_short_documents), expected)


def test_remove_english_stop_words(spark, supplied_tables):
    data_dir = supplied_tables / "sf0.001"
    expected = []
    for row in pq.read_table(data_dir / "documents.parquet").to_pylist():
        terms = BruteForceModel([]).terms_of(row | {"title": None})
        retained_terms = [term for term in terms if term not in ENGLISH_STOP_WORDS]
        expected.append(
            (row["doc_id"], retained_terms, len(terms) - len(retained_terms))
        )
    assert_same_rows(
        text.remove_english_stop_words(spark, str(data_dir)).collect(), expected
    )
