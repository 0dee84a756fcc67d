"""Test near-duplicate detection against brute-force pairwise Jaccard similarity."""

import itertools
import random
import string
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from conceptspace.functions.blocks import list_column_to_matrix
from conceptspace.llm import near_duplicates
from conceptspace.llm.minhash import MinHashScheme
from conceptspace.operators import joins
from tests.llm import corpus
from tests.support.compare import assert_same_rows, collect_rows

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None) -> set[tuple]:
    words = corpus.WORD_PATTERN.findall((text or "").translate(ASCII_LOWER))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def expected_components(rows: list[dict], threshold_pct: int) -> list[tuple]:
    shingle_sets = [shingles(row["text"]) for row in rows]
    components = [{i} for i in range(len(rows))]
    eligible_indices = [
        i for i, row in enumerate(rows) if row["doc_id"] is not None and shingle_sets[i]
    ]
    for left, right in itertools.combinations(eligible_indices, 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if 100 * overlap >= threshold_pct * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            merged = components[left] | components[right]
            components = [
                merged if i in merged else component
                for i, component in enumerate(components)
            ]
    component_ids = [
        min(rows[i]["doc_id"] for i in component) for component in components
    ]
    return [
        (row["doc_id"], len(shingle_set), component_id, row["doc_id"] == component_id)
        for row, shingle_set, component_id in zip(rows, shingle_sets, component_ids)
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> str:
    positions = rng.sample(range(len(words)), n_edits)
    return " ".join(
        f"new{rng.random()}" if i in positions else word for i, word in enumerate(words)
    )


def make_sample_rows() -> list[dict]:
    """Build a large near-threshold cluster, a long chain, borderline pairs and exact duplicates."""
    rng = random.Random(4)
    base_words = corpus.words(rng, 150)
    chain_words = corpus.words(rng, 400)
    cluster = [
        apply_random_edits(rng, base_words, rng.randrange(6)) for _ in range(150)
    ]
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    unique_words = [f"w{i}" for i in range(24)]
    borderline = [
        " ".join(unique_words),
        " ".join(unique_words[:21]),
        " ".join(unique_words[4:]),
    ]
    short_texts = [
        "Two words",
        "two\tWORDS ",
        "two",
        "É",
        "é",
        "a b c d",
        "a b c d e",
        "na " * 9,
    ]
    texts = [*cluster, *[" ".join(base_words)] * 60, *chain, *borderline, *short_texts]
    texts += corpus.edge_case_texts() * 2
    texts += [texts[-3] + " more", *(corpus.random_text(rng, 50) for _ in range(20))]
    rng.shuffle(texts)
    return corpus.with_edge_case_ids(
        corpus.make_documents(texts, -5), corpus.random_text(rng, 30), cluster[0]
    )


@pytest.mark.parametrize(
    ("percent", "block_shingles", "broadcast_bytes"),
    [(85, near_duplicates.BLOCK_SHINGLES, joins.BROADCAST_BYTES), (80, 2500, 0)],
    ids=["default sizes", "tiled buckets and salted joins"],
)
def test_connected_components_match_brute_force(
    documents_of, monkeypatch, percent, block_shingles, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rows = make_sample_rows()
    documents_df = documents_of(
        rows, "kept", "component_id", "n_shingles", "node", "digest"
    )
    results = collect_rows(
        near_duplicates.find_near_duplicates(
            documents_df, percent / 100, block_shingles=block_shingles
        )
    )
    corpus.assert_rows_pass_through(results, rows)
    columns = ("doc_id", "n_shingles", "component_id", "kept")
    assert_same_rows(
        [[row[name] for name in columns] for row in results],
        expected_components(rows, percent),
    )


def test_keeps_one_row_per_cluster_with_duplicate_rows(documents_of):
    rows = corpus.with_edge_case_ids(
        corpus.make_documents(["a b c", "A B C", None, ""]), "d e f", "g h"
    )
    deduped_rows = collect_rows(
        near_duplicates.drop_near_duplicates(documents_of(rows))
    )
    corpus.assert_rows_pass_through(
        deduped_rows, [rows[i] for i in (0, 2, 3, 4, 7, 8, 9)]
    )


def test_empty_input_returns_no_rows(documents_of):
    assert collect_rows(near_duplicates.find_near_duplicates(documents_of([]))) == []


def test_skewed_bucket_is_tiled_and_pairs_only_across_components(spark):
    labels = [0] * 600 + list(range(600, 640))
    members = [(node, label, 1 / 16, [(0, 77)]) for node, label in enumerate(labels)]
    schema = "node long, label long, load double, buckets array<struct<band: int, bucket: long>>"
    tiles = defaultdict(list)
    for row in near_duplicates._build_bucket_tiles(
        spark.createDataFrame(members, schema)
    ).collect():
        tiles[row.tile].append(row)
    pair_counts = Counter(
        pair
        for rows in tiles.values()
        for pair in {
            frozenset((a.node, b.node))
            for a in rows
            for b in rows
            if a.is_left and b.is_right
        }
        if len(pair) == 2
    )
    assert max(map(len, tiles.values())) < 4 * 16
    assert (
        set(pair_counts.values()) == {1} and len(pair_counts) == 600 * 40 + 40 * 39 // 2
    )


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
def test_packed_signatures_estimate_similarity_without_bias(bits):
    scheme = MinHashScheme.tuned(0.8, 5, 256, bits)
    rng = random.Random(bits)
    errors = []
    for n_edits in range(60):
        words = corpus.words(rng, 300)
        texts = [" ".join(words), apply_random_edits(rng, words, n_edits)]
        signatures = list_column_to_matrix(scheme.sketch(pa.array(texts))["signature"])
        left, right = map(shingles, texts)
        similarity = len(left & right) / len(left | right)
        errors.append(scheme.estimate(signatures[:1], signatures[1:]) - similarity)
    assert signatures[0].nbytes == 256 * bits // 8
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.065


def test_rejects_low_recall_or_invalid_minhash_parameters():
    with pytest.raises(ValueError, match="cannot find"):
        MinHashScheme.tuned(0.1, 5, 16, 4)
    with pytest.raises(ValueError, match="bits"):
        MinHashScheme.tuned(0.8, 5, 256, 3)
