"""b-bit MinHash sketches (Li and König 2010) and exact sets of word shingles."""

import math
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from conceptspace.functions.blocks import matrix_to_list_column
from conceptspace.llm.batches import offsets, concat_ranges, run_boundaries
from conceptspace.llm.words import (
    LOWERCASE_TABLE,
    TokenizedTexts,
    mix64,
    ngram_hashes,
    split_bytes,
)

SKETCH_SCHEMA = (
    "n_shingles bigint, digest binary, signature array<bigint>, bands array<bigint>"
)

# For a pair exactly at the threshold: the maximum probability of sharing no LSH band, and how many
# standard errors its estimate may fall short. More similar pairs are far less likely to be missed.
_FALSE_NEGATIVE_RATE = 1e-5
_MARGIN_STANDARD_ERRORS = 5


class MinHashScheme(NamedTuple):
    """MinHash LSH parameters, with ``rows`` values per band and ``bits`` per signature value."""

    threshold: float
    shingle_words: int
    permutations: int
    bits: int
    rows: int

    @classmethod
    def tuned(
        cls, threshold: float, shingle_words: int, permutations: int, bits: int
    ) -> Self:
        """Build a scheme with the longest bands (fewest candidates) within the false negative rate."""
        if bits not in (1, 2, 4, 8) or permutations * bits % 64:
            raise ValueError(
                "bits must be 1, 2, 4 or 8, and a signature must fill 64-bit words"
            )
        for rows in range(permutations, 0, -1):
            if (
                0 < threshold <= 1
                and (1 - threshold**rows) ** (permutations // rows)
                <= _FALSE_NEGATIVE_RATE
            ):
                return cls(threshold, shingle_words, permutations, bits, rows)
        raise ValueError(
            f"{permutations} permutations cannot find a similarity of {threshold}"
        )

    def _shingles(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's shingle count, including duplicates, and shingle length in words."""
        lengths = np.minimum(words.counts, self.shingle_words)
        return np.where(lengths > 0, words.counts - lengths + 1, 0), lengths

    def exact_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's shingle set size and the concatenated sets of batch-local shingle ids."""
        words = TokenizedTexts(texts, LOWERCASE_TABLE)
        counts, lengths = self._shingles(words)
        text_indices = np.repeat(np.arange(len(texts)), counts)
        shingles = words.phrases(
            concat_ranges(words.firsts, counts), lengths[text_indices]
        ).dictionary_encode()
        packed_keys = np.sort(text_indices << 32 | np.asarray(shingles.indices))
        packed_keys = packed_keys[run_boundaries(packed_keys)[:-1]]
        return (
            np.bincount(packed_keys >> 32, minlength=len(texts)),
            packed_keys & 0xFFFFFFFF,
        )

    def _hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like ``exact_sets``, but return shingle hashes that are stable across batches."""
        words = TokenizedTexts(texts, LOWERCASE_TABLE)
        counts, _ = self._shingles(words)
        # Zero-pad between texts so that a short text's shingle cannot extend into the next text.
        starts = words.firsts + self.shingle_words * np.arange(len(texts))
        padded = np.zeros(
            words.counts.sum() + self.shingle_words * len(texts), np.uint64
        )
        padded[concat_ranges(starts, words.counts)] = words.hashes()
        hashes = ngram_hashes(padded, self.shingle_words)[concat_ranges(starts, counts)]
        for text_hashes in np.split(hashes, offsets(counts)[1:-1]):
            text_hashes.sort()
        text_indices = np.repeat(np.arange(len(texts)), counts)
        unique_indices = run_boundaries(hashes, text_indices)[:-1]
        return (
            np.bincount(text_indices[unique_indices], minlength=len(texts)),
            hashes[unique_indices],
        )

    def sketch(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Compute the ``SKETCH_SCHEMA`` columns. Identical shingle sets share a 128-bit ``digest``."""
        sizes, hashes = self._hashed_sets(texts)
        non_empty = np.flatnonzero(sizes)
        starts = offsets(sizes)[non_empty]
        digests = np.zeros((len(texts), 2), np.uint64)
        digests[non_empty] = np.add.reduceat([hashes, mix64(hashes)], starts, axis=1).T

        seeds = mix64(np.arange(self.permutations, dtype=np.uint64))
        values = hashes.astype(np.uint32)
        permuted = np.empty(len(hashes), np.uint32)
        minhashes = np.zeros((len(texts), self.permutations), np.uint64)
        for index, multiplier in enumerate(seeds.astype(np.uint32) | 1):
            np.multiply(values, multiplier, out=permuted)
            minhashes[non_empty, index] = np.minimum.reduceat(permuted, starts)
        # The low bits of a multiplicative hash are poorly mixed, so rehash before truncating.
        minhashes = mix64(minhashes ^ seeds)

        banded = minhashes[:, : self.permutations // self.rows * self.rows]
        bands = banded.reshape(len(texts), -1, self.rows).sum(axis=2)
        low_bits = (minhashes & (1 << self.bits) - 1).reshape(
            len(texts), -1, 64 // self.bits
        )
        packed = (low_bits << np.arange(0, 64, self.bits, dtype=np.uint64)).sum(axis=2)
        return {
            "n_shingles": pa.array(sizes),
            "digest": split_bytes(digests.tobytes(), np.full(len(texts), 16)).cast(
                pa.binary()
            ),
            "signature": matrix_to_list_column(packed.view(np.int64)),
            "bands": matrix_to_list_column(bands.view(np.int64)),
        }

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate pairwise Jaccard similarity from signatures, correcting for chance collisions."""
        differences = (left[:, None] ^ right[None]).view(np.uint64)
        for shift in (1, 2, 4)[: self.bits.bit_length() - 1]:
            differences |= differences >> shift
        differences &= (2**64 - 1) // (2**self.bits - 1)
        match_rate = 1 - np.bitwise_count(differences).sum(axis=2) / self.permutations
        collision_prob = 2.0**-self.bits
        return (match_rate - collision_prob) / (1 - collision_prob)

    def lowest_plausible_estimate(self) -> float:
        """Return the minimum estimated similarity for a pair to remain a candidate."""
        collision_prob = 2.0**-self.bits
        match_rate = collision_prob + (1 - collision_prob) * self.threshold
        standard_error = math.sqrt(
            match_rate * (1 - match_rate) / self.permutations
        ) / (1 - collision_prob)
        return self.threshold - _MARGIN_STANDARD_ERRORS * standard_error
