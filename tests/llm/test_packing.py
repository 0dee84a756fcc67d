"""Test tokenization and packing for exact round trips and optimal bin counts."""

import functools
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from conceptspace.llm import bin_completion, packing, queries, tokens
from tests.llm import corpus
from tests.support.compare import assert_same_rows, collect_rows


def tokenizer_path(name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_pieces(
    rows: list[dict], tokenizer_file: str, max_length: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    pieces = []
    for row in rows:
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids + [0]
        for piece, start in enumerate(range(0, len(ids), max_length)):
            piece_tokens = np.array(ids[start : start + max_length], "<u4")
            pieces.append(
                (row["doc_id"], piece, start, len(piece_tokens), piece_tokens.tobytes())
            )
    return pieces


def make_sample_rows() -> list[dict]:
    rng = random.Random(5)
    texts = [
        corpus.random_text(rng, int(rng.lognormvariate(4.5, 1)), "bb")
        for _ in range(300)
    ]
    edge_cases = [
        "It's 42!<|endoftext|>x ' s ́e ΟΔΟΣ a\x1cb\x85c",
        "a " * 2047,
        "a " * 2048,
    ]
    return corpus.with_edge_case_ids(
        corpus.make_documents(texts + edge_cases + corpus.edge_case_texts()),
        texts[0],
        "b",
    )


def assert_no_gaps(packed_rows: list[dict], capacity: int) -> int:
    end_offsets = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row["offset"]):
        assert row["offset"] == end_offsets[row["sequence_id"]]
        end_offsets[row["sequence_id"]] += row["length"]
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


def test_plan_packs_all_pieces_into_minimum_sequence_count(spark, folder_of):
    rows = make_sample_rows()
    actual = collect_rows(queries.sequence_packing(spark, folder_of(documents=rows)))
    pieces = expected_pieces(rows, tokenizer_path(), 2048)
    expected = [(*metadata, zlib.crc32(ids)) for *metadata, ids in pieces]
    assert_same_rows([list(row.values())[:5] for row in actual], expected)
    assert assert_no_gaps(actual, 2048) == -(
        -sum(row["length"] for row in actual) // 2048
    )


def test_multi_shard_packing_round_trips_all_documents(documents_of):
    rows = make_sample_rows()[100:]
    tokenizer_file = tokenizer_path("byte_bpe_50k.json")
    pieces_df = tokens.tokenize_into_pieces(
        documents_of(rows, "ids", "length"), tokenizer_file, 256, end_id=0
    )
    conflicting_df = pieces_df.selectExpr(
        "*", "'mine' AS row", "'mine' AS shard", "'old' AS offset"
    )
    packed_df = packing.pack_pieces(conflicting_df, 256, shard_pieces=200)
    assert {(row["row"], row["shard"]) for row in collect_rows(packed_df)} == {
        ("mine", "mine")
    }
    assert_no_gaps(collect_rows(packed_df), 256)
    recovered = [
        (doc_id, ids.tobytes())
        for row in collect_rows(packing.assemble_sequences(packed_df))
        for doc_id, ids in zip(
            row["doc_ids"],
            np.split(np.frombuffer(row["ids"], "<u4"), np.cumsum(row["lengths"])),
        )
    ]
    expected = [
        (doc_id, ids) for doc_id, *_, ids in expected_pieces(rows, tokenizer_file, 256)
    ]
    assert Counter(recovered) == Counter(expected)


def test_empty_input_returns_no_rows(documents_of):
    assert collect_rows(queries.build_packing_plan(documents_of([]))) == []


def test_rejects_invalid_lengths_and_unsupported_tokenizers(spark, documents_of):
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack_pieces(
            spark.sql("SELECT explode(array(0, 5, 11, NULL)) AS length"), 10
        )
    with pytest.raises(ValueError, match="white space"):
        tokenizer_file = tokenizer_path("byte_bpe_50k.json")
        tokens.tokenize_into_pieces(
            documents_of([]), tokenizer_file, 9, end_id=0, by_word=True
        )


@pytest.mark.parametrize(("slots", "cache_bytes"), [(7, 1 << 20), (1 << 12, 6000)])
def test_word_cache_collisions_and_overflow_preserve_token_ids(
    monkeypatch, slots, cache_bytes
):
    monkeypatch.setattr(tokens, "_CACHE_SLOTS", slots)
    monkeypatch.setattr(tokens, "_CACHE_BYTES", cache_bytes)
    tokenizer = Tokenizer.from_file(tokenizer_path())
    rng = random.Random(6)
    encoder = tokens._CachedWordEncoder(tokenizer.to_str())
    for text in [*(corpus.random_text(rng, 80) for _ in range(20)), "", "ta", "ta"]:
        assert (
            encoder.encode(pa.array([text]))[0].tolist() == tokenizer.encode(text).ids
        )


def optimal_bin_count(sizes: list[int], capacity: int) -> int:
    @functools.cache
    def solve(remaining: frozenset[int]) -> tuple[int, int]:
        """Return the minimum bin count for these pieces and the minimum load of the last bin."""
        candidates = [(*solve(remaining - {last}), sizes[last]) for last in remaining]
        packings = [
            (num_bins, load + size) if load + size <= capacity else (num_bins + 1, size)
            for num_bins, load, size in candidates
        ]
        return min(packings, default=(0, capacity))

    return solve(frozenset(range(len(sizes))))[0]


@settings(max_examples=300)
@given(
    st.lists(st.integers(8, 24) | st.integers(1, 50), max_size=10),
    st.sampled_from([50, 51]),
)
def test_bin_completion_is_optimal(sizes, capacity):
    bins = bin_completion.pack_by_bin_completion(sizes, capacity, search_steps=10**6)
    assert sorted(size for contents in bins for size in contents) == sorted(sizes)
    assert all(sum(contents) <= capacity for contents in bins)
    assert len(bins) == optimal_bin_count(sizes, capacity)


def test_bin_completion_improves_on_best_fit_and_never_uses_more_bins():
    rng, bins_saved = random.Random(7), Counter()
    for _ in range(40):
        sizes = [rng.randint(20, 50) for _ in range(24)]
        best_fit_count = len(bin_completion.best_fit_decreasing(sizes, 100))
        for steps in (0, 10_000):
            bins = bin_completion.pack_by_bin_completion(sizes, 100, steps)
            assert len(bins) <= best_fit_count and sorted(sum(bins, ())) == sorted(
                sizes
            )
            bins_saved[steps] += best_fit_count - len(bins)
    assert 0 < bins_saved[0] < bins_saved[10_000]


def test_dominated_completions_are_pruned():
    counts = np.bincount([7, 5, 4, 3, 1], minlength=21)
    completions = bin_completion.generate_completions(counts, 10, max_waste=10)
    undominated = [
        sizes
        for sizes in completions
        if not bin_completion.is_dominated(sizes, counts, 10)
    ]
    assert undominated == [(7, 3), (5, 4, 1)]
