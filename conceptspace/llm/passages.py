"""Split texts into overlapping passages and compute their TF-IDF vectors."""

import string
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from conceptspace.llm.batches import offsets, concat_ranges, run_boundaries
from conceptspace.llm.words import TokenizedTexts, build_translation_table, ngram_hashes

# Feature hashing maps each term to a slot, so the term statistics have a fixed size.
NUM_SLOTS = 1 << 20
PADDING_SLOT = 0

_TERM_TRANSLATION_TABLE = build_translation_table(
    string.whitespace + string.punctuation, lower_case=False
)
# Non-ASCII text: each character of an unspaced script is a term, and punctuation is a delimiter.
_WIDE_CHARACTER_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\pL\pN\pM\x21-\x7E\s]"


def terms(texts: pa.Array) -> TokenizedTexts:
    """Tokenize ``texts`` into lowercase terms with punctuation removed."""
    spaced_texts = pc.replace_substring_regex(texts, _WIDE_CHARACTER_PATTERN, r" \1 ")
    return TokenizedTexts(pc.utf8_lower(spaced_texts), _TERM_TRANSLATION_TABLE)


def term_counts(slots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``(row, slot, count)`` for each distinct slot in each row of a matrix."""
    keys = (np.sort(slots, axis=1) + NUM_SLOTS * np.arange(len(slots))[:, None]).ravel()
    boundaries = run_boundaries(keys)
    unique_keys = keys[boundaries[:-1]]
    return unique_keys // NUM_SLOTS, unique_keys & NUM_SLOTS - 1, np.diff(boundaries)


def lengths(slots: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return the L2 norm of the TF-IDF vector for each row of ``slots``."""
    rows, unique_slots, counts = term_counts(slots)
    return np.sqrt(np.bincount(rows, (counts * idf[unique_slots]) ** 2)).astype(
        np.float32
    )


class Passages(NamedTuple):
    """Texts split into fixed-size term blocks, where each pair of adjacent blocks is a passage.

    The overlap ensures that any n-gram no longer than a block is fully contained in a passage.
    """

    hashes: np.ndarray
    borders: np.ndarray
    blocks: np.ndarray
    first_blocks: np.ndarray
    texts: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, block_terms: int) -> Self:
        """Split ``texts`` into passages. A text with no terms produces no passages."""
        tokenized = terms(texts)
        hashes = tokenized.hashes()
        passage_counts = np.maximum(
            (tokenized.counts - 1) // block_terms, np.minimum(tokenized.counts, 1)
        )
        block_offsets = offsets(passage_counts + 1)
        slots = np.full(block_offsets[-1] * block_terms, PADDING_SLOT, np.int32)
        term_positions = concat_ranges(
            block_offsets[:-1] * block_terms, tokenized.counts
        )
        slots[term_positions] = np.maximum(hashes % NUM_SLOTS, PADDING_SLOT + 1)
        return cls(
            hashes,
            offsets(tokenized.counts),
            slots.reshape(-1, block_terms),
            first_blocks=concat_ranges(block_offsets[:-1], passage_counts),
            texts=np.repeat(np.arange(len(passage_counts)), passage_counts),
            starts=concat_ranges(np.zeros_like(passage_counts), passage_counts)
            * block_terms,
        )

    def slots(self, rows: slice = slice(None)) -> np.ndarray:
        """Return the distinct slots of each passage in ``rows``, padded to equal length.

        Terms are deduplicated so that a repeated term cannot dominate the vector.
        """
        block_ids = self.first_blocks[rows]
        slots = np.sort(
            np.hstack([self.blocks[block_ids], self.blocks[block_ids + 1]]), axis=1
        )
        slots[:, 1:][slots[:, 1:] == slots[:, :-1]] = PADDING_SLOT
        return slots

    def runs(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting passage index and the hash of every n-gram within each text."""
        ngram_starts = concat_ranges(
            self.borders[:-1], np.maximum(np.diff(self.borders) - ngram_size + 1, 0)
        )
        strides = np.diff(
            self.borders[self.texts] + self.starts, append=len(self.hashes)
        )
        passage_ids = np.repeat(np.arange(len(strides)), strides)
        return (
            passage_ids[ngram_starts],
            ngram_hashes(self.hashes, ngram_size)[ngram_starts],
        )

    def terms_of(self, text_index: int) -> np.ndarray:
        """Return all term hashes for the text at ``text_index``."""
        return self.hashes[self.borders[text_index] : self.borders[text_index + 1]]
