"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import string
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from conceptspace.functions.blocks import flatten_list_column
from conceptspace.llm.batches import offsets, concat_ranges, slice_by_bytes
from conceptspace.llm.rows import select_keyed_texts
from conceptspace.llm.words import TokenizedTexts, split_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_BATCH_BYTES = 3 << 20
# The tokenizer uses a few hundred bytes of memory per token, so encode in smaller batches.
_ENCODE_BATCH_BYTES = 1 << 18
_CACHE_SLOTS = 1 << 22
_CACHE_BYTES = 64 << 20
_PLAIN_WORD_PATTERN = "^[a-z]+$"
_WHITESPACE_PROBE_TEXT = "Two  words,\n\tit's 42 . Done "


class _TextEncoder:
    """Encodes whole texts. Works with any tokenizer."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the end offset of each text."""
        ids = []
        for rows in slice_by_bytes(texts, _ENCODE_BATCH_BYTES):
            text_batch = texts[rows].to_pylist()
            encodings = self.tokenizer.encode_batch_fast(
                text_batch, add_special_tokens=False
            )
            ids += [np.array(encoding.ids, TOKEN_ID_DTYPE) for encoding in encodings]
        return np.concatenate(ids), np.cumsum([len(token_ids) for token_ids in ids])


class _CachedWordEncoder(_TextEncoder):
    """Encodes each distinct word once and stores the results in a bounded cache.

    Cache slots are looked up by word hash, and hits are verified byte by byte.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        self._skips_steps = _preserves_plain_words(self.tokenizer)
        self._slots = np.zeros(_CACHE_SLOTS, np.int32)
        self._words = pa.array([""], pa.large_string())
        self._ids = pa.array([[]], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
        encoded_words = words.flatten().dictionary_encode()
        ids = self._recall(encoded_words.dictionary).take(encoded_words.indices)
        return (
            flatten_list_column(ids),
            np.asarray(ids.offsets)[np.asarray(words.offsets)[1:]],
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        slots = np.zeros(len(words), np.int64)
        parsed = TokenizedTexts(words)
        slots[parsed.counts > 0] = parsed.hashes() % _CACHE_SLOTS
        entries = self._slots[slots]
        misses = np.flatnonzero(pc.not_equal(self._words.take(entries), words))
        empty_slot_misses = misses[entries[misses] == 0]
        entries[misses] = len(self._words) + np.arange(len(misses))

        new_words = words.take(misses)
        new_ids = (
            self._tokenize(new_words[rows])
            for rows in slice_by_bytes(new_words, _ENCODE_BATCH_BYTES)
        )
        ids = pa.concat_arrays([self._ids, *new_ids])
        if self._words.nbytes + ids.nbytes < _CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
            self._slots[slots[empty_slot_misses]] = entries[empty_slot_misses]
        return ids.take(entries)

    def _tokenize(self, words: pa.Array) -> pa.ListArray:
        """Tokenize ``words``, skipping preprocessing for a-z words when it would be a no-op."""
        is_plain = (
            np.asarray(pc.match_substring_regex(words, _PLAIN_WORD_PATTERN))
            & self._skips_steps
        )
        word_array = words.to_numpy(zero_copy_only=False)
        plain_tokens = list(map(self.tokenizer.model.tokenize, word_array[is_plain]))
        fallback_encoding = self.tokenizer.encode(
            word_array[~is_plain].tolist(),
            is_pretokenized=True,
            add_special_tokens=False,
        )
        ids = np.array(
            [token.id for tokens in plain_tokens for token in tokens]
            + fallback_encoding.ids,
            TOKEN_ID_DTYPE,
        )
        word_indices = np.concatenate(
            [
                np.repeat(np.flatnonzero(is_plain), list(map(len, plain_tokens))),
                np.flatnonzero(~is_plain)[fallback_encoding.word_ids],
            ]
        )
        counts = np.bincount(word_indices, minlength=len(words))
        return pa.ListArray.from_arrays(
            offsets(counts), ids[np.argsort(word_indices, kind="stable")]
        )


def _preserves_plain_words(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer's preprocessing leaves words containing only a-z unchanged."""
    letters = string.ascii_lowercase
    model_ids = [token.id for token in tokenizer.model.tokenize(letters)]
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_unchanged = model_ids == tokenizer.encode(letters, add_special_tokens=False).ids
    return is_unchanged and not any(token.content.isalpha() for token in added_tokens)


def _validate_word_tokenizer(definition: str) -> None:
    tokenizer = Tokenizer.from_str(definition)
    text_encoding = tokenizer.encode(_WHITESPACE_PROBE_TEXT, add_special_tokens=False)
    word_encoding = tokenizer.encode(
        _WHITESPACE_PROBE_TEXT.split(), is_pretokenized=True, add_special_tokens=False
    )
    if text_encoding.ids != word_encoding.ids:
        raise ValueError(
            "by_word needs a tokenizer that splits at white space and drops it"
        )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, end_offsets: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    token_counts = np.diff(end_offsets, prepend=0)
    piece_counts = -(-token_counts // max_tokens)
    doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(
        token_counts[doc_indices] - piece_indices * max_tokens, max_tokens
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_tokens,
            "length": lengths,
            "ids": split_bytes(ids.tobytes(), lengths * TOKEN_ID_DTYPE.itemsize).cast(
                pa.binary()
            ),
        }
    )


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    max_tokens: int,
    end_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into pieces of at most ``max_tokens``.

    Returns ``(doc_id, piece, start, length, ids)``. Every piece except a document's last has
    ``max_tokens`` ids, and ``start`` is its token offset in the document. ``ids`` holds
    little-endian unsigned 32-bit integers. ``tokenizer_file`` is a ``tokenizers`` library
    definition, read on the driver and broadcast to the executors. ``by_word`` produces the same ids
    several times faster, but requires a tokenizer that drops whitespace and never merges across it.

    Texts are not truncated. A null or empty text produces one piece containing only ``end_id``.
    Each row is a separate document, even if it is a duplicate or has a null id. Empty input
    produces empty output, and other columns are dropped.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    if by_word:
        _validate_word_tokenizer(definition)
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so the encoder and its word cache persist.
        if "encoder" not in broadcast_state.value:
            encoder_cls = _CachedWordEncoder if by_word else _TextEncoder
            broadcast_state.value["encoder"] = encoder_cls(
                broadcast_state.value["definition"]
            )
        for batch in batches:
            for rows in slice_by_bytes(batch["text"], _BATCH_BYTES):
                ids, end_offsets = broadcast_state.value["encoder"].encode(
                    batch["text"][rows]
                )
                ids = np.insert(ids, end_offsets, end_id)
                end_offsets = end_offsets + np.arange(1, len(end_offsets) + 1)
                yield _split_into_pieces(
                    batch["doc_id"][rows], ids, end_offsets, max_tokens
                )

    texts = select_keyed_texts(documents).select(
        "doc_id", make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(tokenize, _PIECE_SCHEMA)
