"""Test language ID models against the reference formula and for accuracy on held-out texts."""

import random
import string
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from conceptspace.llm import kneser_ney, queries
from tests.llm import corpus

SYMBOLS = kneser_ney.build_symbol_table()


def make_labelled_rows(seed: int, count: int) -> list[dict]:
    rng = random.Random(seed)
    languages = rng.choices(list(corpus.SYLLABLES), [6, 2, 2], k=count)
    return [
        corpus.make_document(
            doc_id, corpus.random_text(rng, rng.randint(3, 120), lang), lang
        )
        for doc_id, lang in enumerate(languages)
    ]


def reference_probability(counts: Counter, ngram: str) -> float:
    if not ngram:
        return 2.0**-16
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - 0.75, 0) + 0.75 * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def test_hashed_model_matches_interpolated_kneser_ney():
    def extract_char_ngrams(text: str) -> list[str]:
        padded = f"^^ {' '.join(text.lower().replace(',', ' ').split())} "
        return [padded[start : start + 4] for start in range(len(padded) - 3)]

    train_texts = [corpus.random_text(random.Random(1), 200), "Ko,  ta"]
    test_texts = ["tako zumi", "Rara, q"]
    _, ngrams = kneser_ney.extract_ngrams(pa.array(train_texts), SYMBOLS)
    model = kneser_ney.estimate(*np.unique(ngrams, return_counts=True))
    counts = Counter(
        ngram for text in train_texts for ngram in extract_char_ngrams(text)
    )
    expected = [
        -np.mean(
            [
                np.log2(reference_probability(counts, ngram))
                for ngram in extract_char_ngrams(text)
            ]
        )
        for text in test_texts
    ]
    actual = kneser_ney.cross_entropies(
        [model], *kneser_ney.extract_ngrams(pa.array(test_texts), SYMBOLS)
    )
    assert actual[:, 0] == pytest.approx(expected, rel=1e-5)
    all_successors = ngrams[7] >> 16 << 16 | np.arange(1 << 16, dtype=np.uint64)
    assert kneser_ney.ngram_probabilities(
        [model], all_successors
    ).sum() == pytest.approx(1, abs=1e-5)


def fit_full_models(rows: list[dict]) -> list[tuple[np.ndarray, kneser_ney.NgramModel]]:
    """Return each language's distinct n-grams and a model fitted on all of them."""
    results = []
    for lang in corpus.SYLLABLES:
        texts = pa.array([row["text"] for row in rows if row["lang"] == lang])
        ngrams, counts = np.unique(
            kneser_ney.extract_ngrams(texts, SYMBOLS)[1], return_counts=True
        )
        results.append((ngrams, kneser_ney.estimate(ngrams, counts)))
    return results
