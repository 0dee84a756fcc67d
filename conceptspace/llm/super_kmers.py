"""Extract, pack and deduplicate word-level super-k-mers, and find their repeated spans.

A window's minimiser is the smallest hash among its short word n-grams. Identical windows share a
minimiser, as do most adjacent windows. A super-k-mer is a run of consecutive windows with the same
minimiser, stored as a single string. Super-k-mer tables have the columns ``doc_id``, ``text_hash``,
``start`` and ``end`` (word offsets) and ``words``.
"""

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from conceptspace.llm.batches import concat_ranges, run_boundaries, runs
from conceptspace.llm.words import (
    TokenizedTexts,
    concat_bytes,
    mix64,
    ngram_hashes,
    split_bytes,
)

SPAN_COLUMNS = ["doc_id", "text_hash", "start", "end"]
PACKED_SCHEMA = "bucket int, is_compressed boolean, places binary, words binary"
MINIMISER_WORDS = 3

# Repetitive text has one minimiser throughout. Capping the run length splits it into duplicates.
_MAX_WINDOWS = 64
_MIN_COMPRESSED_KMERS = 4
_LOCATION_DTYPE = np.dtype(
    list(zip([*SPAN_COLUMNS, "bytes"], ["<i8", "<i8", "<i4", "<i4", "<i4"]))
)


def compute_minimisers(word_hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the minimiser of the window starting at each word; valid only for full windows."""
    ngram_size = min(MINIMISER_WORDS, window)
    hashes = ngram_hashes(word_hashes, ngram_size)
    minimisers = hashes.copy()
    for shift in range(1, window - ngram_size + 1):
        np.minimum(minimisers[:-shift], hashes[shift:], out=minimisers[:-shift])
    return minimisers


def cut(
    batch: pa.RecordBatch, window: int, crowded: np.ndarray, buckets: int
) -> pa.Table:
    """Split a batch of keyed texts into super-k-mers and assign each a ``bucket``.

    ``crowded`` is a sorted array of skewed minimisers. Their windows are bucketed by the hash of
    the full window instead.
    """
    words = TokenizedTexts(batch["text"])
    hashes = words.hashes()
    text_indices, window_starts = words.windows(window)
    keys = compute_minimisers(hashes, window)[window_starts]
    if len(crowded):
        is_skewed = crowded.take(np.searchsorted(crowded, keys), mode="clip") == keys
        keys[is_skewed] = ngram_hashes(hashes, window)[window_starts[is_skewed]]

    run_lengths = np.diff(run_boundaries(keys, text_indices))
    first_windows = np.flatnonzero(
        concat_ranges(np.zeros_like(run_lengths), run_lengths) % _MAX_WINDOWS == 0
    )
    lengths = np.diff(first_windows, append=len(keys)) + window - 1
    starts = window_starts[first_windows] - words.firsts[text_indices[first_windows]]
    return pa.table(
        {
            "doc_id": batch["doc_id"].take(text_indices[first_windows]),
            "text_hash": batch["text_hash"].take(text_indices[first_windows]),
            "start": starts.astype(np.int32),
            "end": (starts + lengths).astype(np.int32),
            "words": words.phrases(window_starts[first_windows], lengths),
            "bucket": (mix64(keys[first_windows]) % buckets).astype(np.int32),
        }
    )


def _has_earlier_document(group_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Flag rows whose group contains a smaller document id. Group ids must be dense."""
    min_doc_ids = np.full(len(group_ids) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return doc_ids > min_doc_ids[group_ids]


def deduplicate_kmers(kmers: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return the distinct unresolved super-k-mers and the spans of those in an earlier document."""
    string_ids = kmers["words"].combine_chunks().dictionary_encode().indices
    is_duplicate = _has_earlier_document(
        np.asarray(string_ids), np.asarray(kmers["doc_id"])
    )
    spans = kmers.select(SPAN_COLUMNS)
    indexed_spans = spans.append_column("row", pa.array(np.arange(len(spans)))).filter(
        ~is_duplicate
    )
    first_rows = indexed_spans.group_by(SPAN_COLUMNS, use_threads=False).aggregate(
        [("row", "min")]
    )
    is_unresolved = np.zeros(len(kmers), dtype=bool)
    is_unresolved[np.asarray(first_rows["row_min"])] = True
    return kmers.filter(is_unresolved), spans.filter(is_duplicate)


def _apply_codec(
    blocks: pa.Array, mask: pa.Array, codec: Callable[[pa.Buffer], bytes]
) -> pa.Array:
    """Apply ``codec`` to the blocks selected by ``mask``, leaving the rest unchanged."""
    transformed = [
        codec(blocks[row].as_buffer()) for row in np.flatnonzero(mask).tolist()
    ]
    return pc.replace_with_mask(blocks, mask, pa.array(transformed, blocks.type))


def pack(kmers: pa.Table, buckets: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Serialize each bucket into one ``PACKED_SCHEMA`` row. Span-only rows have null ``words``.

    As the corpus grows, each task has less data per bucket. Rows too small to benefit from
    compression are sliced uncompressed from a single array, avoiding a codec call per row.
    """
    if len(kmers) == 0:
        return
    order = np.argsort(buckets, kind="stable")
    kmers, buckets = kmers.take(order), buckets[order]
    boundaries = run_boundaries(buckets)
    counts = np.diff(boundaries)
    is_compressed = pa.array(counts >= _MIN_COMPRESSED_KMERS)
    compress = zstandard.ZstdCompressor(level=1).compress

    def encode_blocks(data: pa.Buffer | bytes, sizes: np.ndarray) -> pa.BinaryArray:
        return _apply_codec(split_bytes(data, sizes), is_compressed, compress).cast(
            pa.binary()
        )

    locations = np.zeros(len(kmers), _LOCATION_DTYPE)
    for name in SPAN_COLUMNS:
        locations[name] = kmers[name]
    packed_words = pa.nulls(len(counts), pa.binary())
    if "words" in kmers.column_names:
        words = kmers["words"].combine_chunks()
        locations["bytes"] = pc.binary_length(words)
        packed_words = encode_blocks(
            concat_bytes(words), np.add.reduceat(locations["bytes"], boundaries[:-1])
        )
    yield pa.record_batch(
        {
            "bucket": buckets[boundaries[:-1]].astype(np.int32),
            "is_compressed": is_compressed,
            "places": encode_blocks(
                locations.tobytes(), counts * _LOCATION_DTYPE.itemsize
            ),
            "words": packed_words,
        }
    )


def _decompress_column(batch: pa.RecordBatch, column: str) -> pa.Buffer:
    blocks = batch[column].cast(pa.large_binary())
    decompress = zstandard.ZstdDecompressor().decompress
    return concat_bytes(_apply_codec(blocks, batch["is_compressed"], decompress))


def _places(batch: pa.RecordBatch) -> pa.Table:
    locations = np.frombuffer(_decompress_column(batch, "places"), _LOCATION_DTYPE)
    return pa.table(
        {name: np.ascontiguousarray(locations[name]) for name in _LOCATION_DTYPE.names}
    )


def unpack_kmers(batch: pa.RecordBatch) -> tuple[pa.Table, pa.Table]:
    """Deserialize a batch of packed rows into super-k-mers and span-only records."""
    kmer_rows = batch.filter(batch["words"].is_valid())
    span_rows = batch.filter(batch["words"].is_null())
    kmers = _places(kmer_rows)
    spans = _places(span_rows)
    words = split_bytes(
        _decompress_column(kmer_rows, "words"), np.asarray(kmers["bytes"])
    )
    return kmers.select(SPAN_COLUMNS).append_column("words", words), spans.select(
        SPAN_COLUMNS
    )


def repeated_spans(kmers: pa.Table, window: int) -> pa.Table:
    """Return the spans of windows in a deduplicated bucket that occur in an earlier document.

    Sorting by hash filters out windows that occur only once. The remaining candidates are sorted
    by their bytes, so a hash collision never causes text to be removed.
    """
    encoded = kmers["words"].combine_chunks().dictionary_encode()
    doc_ids = np.empty(len(encoded.dictionary), np.int64)
    doc_ids[np.asarray(encoded.indices)] = kmers["doc_id"]
    words = TokenizedTexts(encoded.dictionary)
    string_ids, window_starts = words.windows(window)

    hashes = ngram_hashes(words.hashes(), window)[window_starts]
    order = np.argsort(hashes)
    counts = np.diff(run_boundaries(hashes[order]))
    candidates = np.sort(order[np.repeat(counts > 1, counts)])
    ranks = pc.rank(
        words.phrases(window_starts[candidates], window), tiebreaker="dense"
    )
    duplicates = candidates[
        _has_earlier_document(np.asarray(ranks), doc_ids[string_ids[candidates]])
    ]

    string_ids, word_offsets = (
        string_ids[duplicates],
        window_starts[duplicates] - words.firsts[string_ids[duplicates]],
    )
    boundaries = run_boundaries(string_ids, word_offsets - np.arange(len(word_offsets)))
    relative_spans = pa.table(
        {
            "string": string_ids[boundaries[:-1]].astype(np.int32),
            "from": word_offsets[boundaries[:-1]].astype(np.int32),
            "to": (word_offsets[boundaries[1:] - 1] + window).astype(np.int32),
        }
    )
    locations = kmers.select(SPAN_COLUMNS).append_column("string", encoded.indices)
    matches = locations.join(
        relative_spans, "string", join_type="inner", use_threads=False
    )
    to_absolute = functools.partial(pc.add, matches["start"])
    columns = [
        matches["doc_id"],
        matches["text_hash"],
        to_absolute(matches["from"]),
        to_absolute(matches["to"]),
    ]
    return pa.table(columns, SPAN_COLUMNS)
