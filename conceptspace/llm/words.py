"""Vectorized word tokenization and 64-bit hashing of words and n-grams with NumPy."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from conceptspace.llm.batches import offsets, concat_ranges

# Matches the words that ``TokenizedTexts`` extracts with the two translation tables below.
WORD = r"[^\x20\x09-\x0D]+"


def build_translation_table(separators: str, lower_case: bool) -> bytes:
    """Build a table that maps ASCII ``separators`` to spaces and optionally lowercases A-Z."""
    letters = string.ascii_uppercase if lower_case else ""
    return bytes.maketrans(
        (separators + letters).encode(),
        (" " * len(separators) + letters.lower()).encode(),
    )


CASE_SENSITIVE_TABLE = build_translation_table(string.whitespace, lower_case=False)
LOWERCASE_TABLE = build_translation_table(string.whitespace, lower_case=True)

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + _GOLDEN_RATIO
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each position, zero-padding past the end of ``hashes``."""
    combined = hashes.copy()
    for shift in range(1, ngram_size):
        combined *= _GOLDEN_RATIO
        combined[:-shift] += hashes[shift:]
    return mix64(combined)


class TokenizedTexts:
    """A batch of texts split into words, indexed from 0 across the whole batch.

    ``counts`` holds each text's word count, and ``firsts`` the index of its first word.
    """

    def __init__(
        self, texts: pa.Array, translation_table: bytes = CASE_SENSITIVE_TABLE
    ):
        empty, space = pa.array([b"", b" "], pa.large_binary())
        padded_texts = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()), empty, space
        )
        data = np.frombuffer(
            (b" " + concat_bytes(padded_texts)).translate(translation_table), np.uint8
        )
        is_space = data == _SPACE
        is_extra_space = is_space[1:] & is_space[:-1]
        # Store each word with one trailing space; the zero padding allows 8-byte reads.
        self._data = np.concatenate([data[1:][~is_extra_space], np.zeros(8, np.uint8)])
        self._starts = np.concatenate([[0], np.flatnonzero(self._data == _SPACE) + 1])

        text_starts = offsets(np.asarray(pc.binary_length(padded_texts)))
        text_starts -= np.searchsorted(np.flatnonzero(is_extra_space), text_starts)
        boundaries = np.searchsorted(self._starts, text_starts)
        self.firsts = boundaries[:-1]
        self.counts = np.diff(boundaries)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        starts = self._starts[:-1]
        lengths = np.diff(self._starts)
        hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))

        long_words = np.flatnonzero(lengths > 8)
        chunk_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, chunk_counts)
        byte_offsets = 8 * concat_ranges(np.ones_like(chunk_counts), chunk_counts)
        masks = _LOW_BYTE_MASKS.take(lengths[word_indices] - byte_offsets, mode="clip")
        tail_chunks = uint64_view[starts[word_indices] + byte_offsets] & masks
        np.add.at(
            hashes,
            word_indices,
            mix64(tail_chunks + byte_offsets.view(np.uint64) * _GOLDEN_RATIO),
        )
        return hashes

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text and first-word indices of each ``length``-word window within a text."""
        counts = np.maximum(self.counts - length + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.firsts, counts
        )

    def phrases(
        self, starts: np.ndarray, lengths: np.ndarray | int
    ) -> pa.LargeBinaryArray:
        """Return the bytes of ``lengths`` words from each start index, each word ending in a space."""
        lengths = np.broadcast_to(lengths, starts.shape)
        data = (
            _to_binary_array(self._starts, self._data)
            .take(concat_ranges(starts, lengths))
            .buffers()[2]
        )
        return _to_binary_array(
            offsets(self._starts[starts + lengths] - self._starts[starts]), data
        )


def _to_binary_array(
    byte_offsets: np.ndarray, data: np.ndarray | pa.Buffer | bytes
) -> pa.LargeBinaryArray:
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)


def concat_bytes(strings: pa.LargeBinaryArray) -> pa.Buffer:
    """Return a zero-copy view of the concatenated bytes of ``strings``."""
    _, byte_offsets, data = strings.buffers()
    start, end = np.frombuffer(byte_offsets, np.int64)[
        [strings.offset, strings.offset + len(strings)]
    ]
    return data[start:end]


def split_bytes(data: pa.Buffer | bytes, sizes: np.ndarray) -> pa.LargeBinaryArray:
    """Split ``data`` into binary values of the given ``sizes``; the inverse of ``concat_bytes``."""
    return _to_binary_array(offsets(sizes), data)
