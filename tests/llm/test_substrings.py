"""Test substring deduplication against a brute-force index of all word n-grams."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from conceptspace.llm import substrings, super_kmers
from conceptspace.llm.rows import select_keyed_texts
from conceptspace.llm.words import TokenizedTexts
from tests.llm import corpus
from tests.support.compare import collect_rows

NO_HOT_HASHES = np.zeros(0, np.uint64)


def expected_removed_positions(rows: list[dict], window: int) -> list[set[int]]:
    words_per_doc = [
        corpus.WORD_PATTERN.findall(row["text"] or "") * (row["doc_id"] is not None)
        for row in rows
    ]
    ngrams_per_doc = [
        list(zip(*(words[shift:] for shift in range(window))))
        for words in words_per_doc
    ]
    min_doc_ids = {}
    for row, ngrams in zip(rows, ngrams_per_doc):
        for ngram in ngrams:
            min_doc_ids[ngram] = min(
                min_doc_ids.get(ngram, row["doc_id"]), row["doc_id"]
            )
    return [
        {
            pos
            for start, ngram in enumerate(ngrams)
            if min_doc_ids[ngram] < row["doc_id"]
            for pos in range(start, start + window)
        }
        for row, ngrams in zip(rows, ngrams_per_doc)
    ]


def make_sample_rows() -> list[dict]:
    rng = random.Random(1)
    passages = [corpus.random_text(rng, count) for count in (12, 13, 14, 60, 200)]
    mixed_texts = [
        " \n".join(
            rng.choice([*passages, corpus.random_text(rng, rng.randrange(30))])
            for _ in range(4)
        )
        for _ in range(60)
    ]
    texts = [
        *mixed_texts,
        *[mixed_texts[0]] * 30,
        passages[3].upper(),
        *corpus.edge_case_texts() * 2,
    ]
    rng.shuffle(texts)
    return corpus.with_edge_case_ids(
        corpus.make_documents(texts, -20), corpus.random_text(rng, 40), passages[3]
    )


def make_record_batch(texts: list[str]) -> pa.RecordBatch:
    ids = np.arange(len(texts))
    return pa.record_batch({"doc_id": ids, "text_hash": ids, "text": texts})


@pytest.mark.parametrize(
    ("window", "bucket_bytes", "buffer_bytes"),
    [(13, substrings.BUCKET_TEXT_BYTES, substrings._BUFFER_BYTES), (4, 4000, 1)],
    ids=["default sizes", "many buckets and crowded minimisers"],
)
def test_removes_exactly_the_repeated_spans(
    documents_of, monkeypatch, window, bucket_bytes, buffer_bytes
):
    monkeypatch.setattr(substrings, "_BUFFER_BYTES", buffer_bytes)
    rows = make_sample_rows()
    documents_df = documents_of(rows, "removed_spans")
    result_rows = collect_rows(
        substrings.remove_repeated_passages(documents_df, window, bucket_bytes)
    )
    corpus.assert_rows_pass_through(result_rows, rows, changed=["text"])

    expected = []
    for row, removed_positions in zip(rows, expected_removed_positions(rows, window)):
        words = corpus.WORD_PATTERN.findall(row["text"] or "")
        retained_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        starts = sorted(
            pos for pos in removed_positions if pos - 1 not in removed_positions
        )
        ends = sorted(
            pos + 1 for pos in removed_positions if pos + 1 not in removed_positions
        )
        expected.append((row["doc_id"], list(zip(starts, ends)), retained_words))
    actual = [
        (
            row["doc_id"],
            [(span["start"], span["end"]) for span in row["removed_spans"]],
            corpus.WORD_PATTERN.findall(row["text"] or ""),
        )
        for row in result_rows
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_preserves_whitespace_in_retained_text(documents_of):
    rows = corpus.make_documents(
        [" b  c d\n", "Title\n\nintro b c\td\n  indented end", None]
    )
    result_df = substrings.remove_repeated_passages(
        documents_of(rows), window=3
    ).orderBy("doc_id")
    expected = [" b  c d\n", "Title\n\nintro\n  indented end", None]
    assert [row["text"] for row in collect_rows(result_df)] == expected


def test_empty_input_returns_no_rows(documents_of):
    assert collect_rows(substrings.remove_repeated_passages(documents_of([]))) == []


def test_hash_collisions_cause_no_false_positives(monkeypatch):
    monkeypatch.setattr(
        TokenizedTexts, "hashes", lambda self: np.zeros(self.counts.sum(), np.uint64)
    )
    kmers = super_kmers.cut(
        make_record_batch(["a b c d", "a b x d", "y b c d"]), 3, NO_HOT_HASHES, 1
    )
    spans = super_kmers.repeated_spans(kmers, 3)
    assert spans.to_pylist() == [{"doc_id": 2, "text_hash": 2, "start": 1, "end": 4}]


def test_shuffled_text_is_bounded_and_excludes_duplicates():
    text = corpus.random_text(random.Random(2), 5000)
    kmers = super_kmers.cut(make_record_batch([text] * 20), 13, NO_HOT_HASHES, 64)
    unique_kmers, _ = super_kmers.deduplicate_kmers(kmers)
    assert set(unique_kmers["doc_id"].to_pylist()) == {0}
    assert sum(map(len, unique_kmers["words"].to_pylist())) < 3.3 * len(text)


@pytest.mark.parametrize(
    ("buckets", "compressed"),
    [(4, {True}), (250, {True, False}), (50_000_000, {False})],
)
def test_kmer_packing_round_trips_across_bucket_sizes(buckets, compressed):
    rng = random.Random(4)
    texts = [
        corpus.random_text(rng, 100, lang)
        for lang in corpus.SYLLABLES
        for _ in range(20)
    ]
    kmers = super_kmers.cut(make_record_batch(texts), 13, NO_HOT_HASHES, buckets)
    bucket_ids = np.asarray(kmers["bucket"])
    spans = kmers.select(super_kmers.SPAN_COLUMNS)
    packed = pa.concat_batches(
        [*super_kmers.pack(kmers, bucket_ids), *super_kmers.pack(spans, bucket_ids)]
    )
    assert packed["bucket"].to_pylist() == sorted(set(bucket_ids)) * 2
    assert set(packed["is_compressed"].to_pylist()) == compressed

    sorted_kmers = kmers.sort_by("bucket").drop_columns("bucket")
    assert super_kmers.unpack_kmers(packed) == (
        sorted_kmers,
        sorted_kmers.drop_columns("words"),
    )


def test_task_output_is_independent_of_row_order(documents_of):
    def collect_packed_kmers(rows: list[dict]) -> list[dict]:
        texts_df = select_keyed_texts(documents_of(rows)).coalesce(1)
        return collect_rows(
            substrings.build_packed_kmers(texts_df, 13, NO_HOT_HASHES, 16)
        )

    rng = random.Random(5)
    rows = corpus.make_documents([corpus.random_text(rng, 40) for _ in range(10)] * 3)
    assert (
        collect_packed_kmers(rows)
        == collect_packed_kmers(rng.sample(rows, len(rows)))
        != []
    )


def test_hot_minimiser_detection_prevents_bucket_skew(documents_of):
    rng = random.Random(3)
    phrase = corpus.random_text(rng, 9)
    texts = [
        f"{corpus.random_text(rng, 12)} {phrase} {corpus.random_text(rng, 12)}"
        for _ in range(30_000)
    ]
    texts_df = select_keyed_texts(documents_of(corpus.make_documents(texts)))
    hot_minimisers = substrings.find_hot_minimisers(
        texts_df, 13, sum(map(len, texts)) // 64
    )

    def compute_skew(hot_hashes: np.ndarray) -> float:
        bucket_sizes = np.bincount(
            super_kmers.cut(make_record_batch(texts), 13, hot_hashes, 64)["bucket"]
        )
        return bucket_sizes.max() / bucket_sizes.mean()

    assert compute_skew(hot_minimisers) < 1.5 < 8 < compute_skew(NO_HOT_HASHES)


@given(st.lists(st.text("ab \n\té𠀒\x00", max_size=40), min_size=1, max_size=5))
def test_tokenization_matches_regex_and_hashes_whole_words(texts):
    expected = [corpus.WORD_PATTERN.findall(text) for text in texts]
    words = sum(expected, [])
    tokenized = TokenizedTexts(pa.array(texts))
    assert tokenized.counts.tolist() == list(map(len, expected))
    unigrams = tokenized.phrases(np.arange(len(words)), 1).to_pylist()
    assert unigrams == [f"{word} ".encode() for word in words]
    assert (
        len(set(zip(words, tokenized.hashes())))
        == len(set(words))
        == len(set(tokenized.hashes()))
    )
