"""Interpolated Kneser-Ney character models (Chen and Goodman 1998) stored in sorted hash arrays.

An n-gram packs four 16-bit symbols into one unsigned integer, with the last symbol in the lowest
bits. A right shift then gives its context, and a bit mask gives its lower-order suffix.
"""

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from conceptspace.llm.batches import offsets
from conceptspace.llm.words import mix64

ORDER = 4
DISCOUNT = 0.75
SYMBOL_BITS = 16

_START, _BREAK = 1, 2
# Unicode has no letters beyond its fourth plane. Letters beyond the first plane share the 16-bit
# codes that are reserved for surrogates and private use.
_NUM_CODE_POINTS = 0x40000
_UNUSED_CODE_POINTS = range(0xD800, 0xF900)


def build_symbol_table() -> np.ndarray:
    """Map each code point to a symbol: lowercase for letters and marks, otherwise a word break."""
    table = np.full(_NUM_CODE_POINTS, _BREAK, np.uint16)
    for code in range(_NUM_CODE_POINTS):
        if unicodedata.category(chr(code))[0] in "LM":
            lower = ord(chr(code).lower()[0])
            table[code] = (
                lower
                if lower <= 0xFFFF
                else _UNUSED_CODE_POINTS[lower % len(_UNUSED_CODE_POINTS)]
            )
    return table


def extract_ngrams(
    texts: pa.Array, symbol_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram count per text and the concatenated n-grams, one per letter and word end."""
    context_len = ORDER - 1
    padded = [f"{' ' * context_len}{text} " for text in texts.to_pylist()]
    boundaries = offsets(np.array([len(text) for text in padded]))
    symbols = symbol_table.take(
        np.frombuffer("".join(padded).encode("utf-32-le"), "<i4"), mode="clip"
    )
    symbols[boundaries[:-1, None] + np.arange(context_len - 1)] = _START
    is_break = symbols == _BREAK
    repeated_breaks = np.flatnonzero(is_break[1:] & is_break[:-1]) + 1
    symbols = np.delete(symbols, repeated_breaks)
    boundaries = boundaries - np.searchsorted(repeated_breaks, boundaries)

    ngrams = symbols[: len(symbols) - context_len].astype(np.uint64)
    for shift in range(1, ORDER):
        ngrams <<= SYMBOL_BITS
        ngrams |= symbols[shift : len(symbols) - context_len + shift]
    cross_text_indices = boundaries[1:-1, None] - 1 - np.arange(context_len)
    return np.diff(boundaries) - context_len, np.delete(
        ngrams, cross_text_indices.ravel()
    )


class SortedHashMap(NamedTuple):
    """A read-only map stored as sorted key hashes, with the values in the same order."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> Self:
        """Build a map from distinct ``keys``. The hash is one-to-one, so there are no collisions."""
        order = np.argsort(mix64(keys))
        return cls(mix64(keys)[order], values[order].astype(np.float32))

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        """Look up the value for each of ``hashes``, using ``default`` for missing keys."""
        if len(self.hashes) == 0:
            return np.full(len(hashes), default)
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


class NgramLevel(NamedTuple):
    """One order of a model: discounted probabilities by n-gram and backoff weights by context."""

    shares: SortedHashMap
    backoffs: SortedHashMap


NgramModel = list[NgramLevel]


def _ngram_suffixes(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & (1 << SYMBOL_BITS * order) - 1


def level(
    ngrams: np.ndarray, counts: np.ndarray, totals: np.ndarray | None = None
) -> NgramLevel:
    """Build one order of a model from the ``counts`` of distinct ``ngrams``.

    If some n-grams were pruned, ``totals`` gives the full count of each remaining n-gram's context.
    The pruned probability mass then goes to the backoff weight, so the probabilities still sum to 1.
    """
    is_seen = counts > 0
    ngrams, counts = ngrams[is_seen], counts[is_seen]
    contexts, first_indices, context_ids = np.unique(ngrams >> SYMBOL_BITS, True, True)
    totals = (
        np.bincount(context_ids, counts)
        if totals is None
        else totals[is_seen][first_indices]
    )
    backoff_mass = totals - np.bincount(context_ids, counts - DISCOUNT)
    discounted_probs = SortedHashMap.of(
        ngrams, (counts - DISCOUNT) / totals[context_ids]
    )
    return NgramLevel(
        discounted_probs, SortedHashMap.of(contexts, backoff_mass / totals)
    )


def estimate(ngrams: np.ndarray, counts: np.ndarray) -> NgramModel:
    """Estimate a model, lowest order first, from the ``counts`` of all distinct ``ngrams``.

    Lower orders use continuation counts: the number of distinct symbols seen before each n-gram.
    """
    ngrams = ngrams[counts > 0]
    counts = counts[counts > 0]
    levels = []
    for order in range(ORDER, 0, -1):
        levels.append(level(ngrams, counts))
        ngrams, counts = np.unique(
            _ngram_suffixes(ngrams, order - 1), return_counts=True
        )
    return levels[::-1]


def _unique_by_hash(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``keys``, sorted by hash for fast lookups, and the inverse indices."""
    encoded = pa.array(keys).dictionary_encode()
    unique_keys = np.asarray(encoded.dictionary)
    order = np.argsort(mix64(unique_keys))
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    return unique_keys[order], ranks.take(np.asarray(encoded.indices))


def ngram_probabilities(
    models: Sequence[NgramModel], ngrams: np.ndarray, order: int = ORDER
) -> np.ndarray:
    """Return the probability of each n-gram's last symbol given its context, one row per model."""
    if order == 0:
        return np.full((len(models), len(ngrams)), 2.0**-SYMBOL_BITS)
    suffixes, suffix_indices = _unique_by_hash(_ngram_suffixes(ngrams, order - 1))
    contexts, context_indices = _unique_by_hash(ngrams >> SYMBOL_BITS)
    ngram_hashes = mix64(ngrams)
    context_hashes = mix64(contexts)
    probs = ngram_probabilities(models, suffixes, order - 1).take(
        suffix_indices, axis=1
    )
    for row, model in zip(probs, models):
        row *= model[order - 1].backoffs.get(context_hashes, 1.0)[context_indices]
        row += model[order - 1].shares.get(ngram_hashes, 0.0)
    return probs


def cross_entropies(
    models: Sequence[NgramModel], counts: np.ndarray, ngrams: np.ndarray
) -> np.ndarray:
    """Return bits per symbol for each text (rows) and model (columns); 0 for texts without n-grams."""
    unique_ngrams, inverse = _unique_by_hash(ngrams)
    nonempty_rows = np.flatnonzero(counts)
    starts = offsets(counts)[nonempty_rows]
    entropies = np.zeros((len(counts), len(models)))
    for column, probs in enumerate(ngram_probabilities(models, unique_ngrams)):
        bits = np.add.reduceat((-np.log2(probs)).take(inverse), starts)
        entropies[nonempty_rows, column] = bits / counts[nonempty_rows]
    return entropies


def uniform_entropy(model: NgramModel) -> float:
    """Return the entropy in bits of a uniform distribution over the model's symbols plus an unknown."""
    return float(np.log2(len(model[0].shares.hashes) + 1))
