"""Exact substring deduplication across documents using super-k-mer partitioning.

Shuffling every 13-word window would shuffle each word 13 times. As in genomic k-mer counters
(Deorowicz et al. 2015), consecutive windows that share a minimiser are combined into one string, so
each word is shuffled about three times, compressed. Identical windows still map to the same bucket.

Two kinds of skew are handled. Identical strings are deduplicated on the map side and again on the
reduce side, so only the earliest copy is shuffled and held in memory. Hot minimisers, shared by
many distinct strings, are detected by sampling, and their windows are distributed across all
buckets. Sampling only affects how a window is partitioned, never whether it is counted.
"""

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    desc,
    get,
    lit,
    octet_length,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from conceptspace.llm import super_kmers
from conceptspace.llm.batches import run_boundaries, split_batches_by_text_size
from conceptspace.llm.rows import ROW_KEY, join_list_findings, select_keyed_texts
from conceptspace.llm.spans import bind_once, remove_ranges
from conceptspace.llm.words import WORD, TokenizedTexts, mix64
from conceptspace.operators.partitioning import get_parallelism
from conceptspace.sources.scratch import materialize

WINDOW_WORDS = 13
# Target bytes of input text per bucket.
BUCKET_TEXT_BYTES = 3 << 19

_BUFFER_BYTES = 24 << 20
_SPAN_SCHEMA = "doc_id bigint, text_hash bigint, start int, end int"
_SAMPLE_MODULUS = 32
# Capped because hot minimisers are sent to every task, at eight bytes each.
_MAX_HOT_MINIMISERS = 1 << 21
_SHUFFLED_WORDS_PER_BYTE = 0.5
_BUCKETS_PER_TASK = 16
_MAX_TASKS = 1 << 17


def find_hot_minimisers(
    texts: DataFrame, window: int, bucket_text_bytes: int
) -> np.ndarray:
    """Return the top minimisers estimated from a sample to fill at least a quarter of a bucket."""

    def count_shuffled_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches):
            tokenized = TokenizedTexts(batch["text"])
            text_indices, window_starts = tokenized.windows(window)
            keys = super_kmers.compute_minimisers(tokenized.hashes(), window)[
                window_starts
            ]
            boundaries = run_boundaries(keys, text_indices)
            word_counts = np.diff(boundaries) + window - 1
            yield pa.record_batch(
                {
                    "minimiser": keys[boundaries[:-1]].view(np.int64),
                    "words": word_counts,
                }
            )

    hot_minimisers_df = (
        texts.select("text")
        .sample(1 / _SAMPLE_MODULUS, seed=0)
        .mapInArrow(count_shuffled_words, "minimiser bigint, words bigint")
        .groupBy("minimiser")
        .agg((F.sum("words") * _SAMPLE_MODULUS).alias("words"))
        .filter(col("words") >= bucket_text_bytes * _SHUFFLED_WORDS_PER_BYTE / 4)
        .orderBy(desc("words"))
        .limit(_MAX_HOT_MINIMISERS)
    )
    return np.sort(np.asarray(hot_minimisers_df.toArrow()["minimiser"]).view(np.uint64))


def _bucket_super_kmers(
    batches: Iterator[pa.RecordBatch], window: int, crowded: np.ndarray, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into super-k-mers, then deduplicate each buffer and pack it by bucket."""

    def flush() -> Iterator[pa.RecordBatch]:
        kmers, duplicate_spans = super_kmers.deduplicate_kmers(pa.concat_tables(buffer))
        buffer.clear()
        yield from super_kmers.pack(kmers, np.asarray(kmers["bucket"]))
        doc_buckets = (
            mix64(np.asarray(duplicate_spans["doc_id"]).view(np.uint64)) % buckets
        )
        yield from super_kmers.pack(duplicate_spans, doc_buckets)

    buffer: list[pa.Table] = []
    for batch in split_batches_by_text_size(batches):
        buffer.append(super_kmers.cut(batch, window, crowded, buckets))
        if sum(table.nbytes for table in buffer) >= _BUFFER_BYTES:
            yield from flush()
    if buffer:
        yield from flush()


def build_packed_kmers(
    texts: DataFrame, window: int, crowded: np.ndarray, buckets: int
) -> DataFrame:
    """Build the packed map-side output for each bucket, deterministically across task retries.

    A duplicate's bucket depends on whether it shares a buffer with its original. Without sorting
    the texts, a retried task could route it to a bucket that has already been processed.
    """
    bucket_kmers = functools.partial(
        _bucket_super_kmers, window=window, crowded=crowded, buckets=buckets
    )
    return texts.sortWithinPartitions(*ROW_KEY).mapInArrow(
        bucket_kmers, super_kmers.PACKED_SCHEMA
    )


def find_repeated_spans(
    documents: DataFrame, window: int, bucket_text_bytes: int
) -> DataFrame:
    """Return ``(doc_id, text_hash, start, end)`` spans of duplicate windows. Spans may overlap."""
    texts = select_keyed_texts(documents).filter(col("doc_id").isNotNull())
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = max(math.ceil(text_bytes / bucket_text_bytes), get_parallelism(texts))
    num_partitions = min(
        max(num_buckets // _BUCKETS_PER_TASK, get_parallelism(texts)), _MAX_TASKS
    )
    hot_minimisers = find_hot_minimisers(texts, window, bucket_text_bytes)

    def find_bucket_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending: list[pa.Table] = []
        for batch in batches:
            new_kmers, map_side_spans = super_kmers.unpack_kmers(batch)
            deduped_kmers, reduce_side_spans = super_kmers.deduplicate_kmers(
                pa.concat_tables([*pending, new_kmers])
            )
            pending = [deduped_kmers]
            yield from pa.concat_tables(
                [map_side_spans, reduce_side_spans]
            ).to_batches()
        yield from super_kmers.repeated_spans(*pending, window).to_batches()

    return (
        build_packed_kmers(texts, window, hot_minimisers, num_buckets)
        .repartitionById(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(find_bucket_duplicates, _SPAN_SCHEMA)
    )


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. The input must be sorted and have no nested spans."""

    def has_gap_before(index: Column) -> Column:
        has_gap = get(spans, index - 1)["end"] < get(spans, index)["start"]
        return coalesce(has_gap, lit(True))

    return zip_with(
        F.filter(spans, lambda _, index: has_gap_before(index)),
        F.filter(spans, lambda _, index: has_gap_before(index + 1)),
        lambda first, last: first.withField("end", last["end"]),
    )


def remove_repeated_passages(
    documents: DataFrame,
    window: int = WINDOW_WORDS,
    bucket_text_bytes: int = BUCKET_TEXT_BYTES,
) -> DataFrame:
    """Remove from ``text`` each ``window``-word sequence that also occurs under a lower ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched
    against the original input, before any removal. Each word is removed with its leading
    whitespace, preserving the layout of the remaining text. ``removed_spans`` lists
    ``(start, end)`` as zero-based word offsets with an exclusive end.

    All rows are returned, and texts are read without truncation. Null texts and texts shorter than
    a window are unchanged. Rows with the same ID, including duplicate rows, are not deduplicated
    against each other, nor are repeats within a text. Rows with a null ID are excluded from
    matching. Empty input produces empty output. Other columns pass through, except that an
    existing ``removed_spans`` column is replaced.
    """
    spans = sort_array(collect_set(struct("start", "end")))
    findings = materialize(
        find_repeated_spans(documents, window, bucket_text_bytes)
        .groupBy(*ROW_KEY)
        .agg(bind_once(spans, _merge_spans).alias("removed_spans"))
    )
    removed_spans = col("removed_spans")
    spaced_words = regexp_extract_all("text", lit(rf"\G[\x20\x09-\x0D]*+{WORD}"), 0)
    deduped_text = array_join(
        remove_ranges(spaced_words, removed_spans["start"], removed_spans["end"]), ""
    )
    return join_list_findings(documents, findings, "removed_spans").withColumn(
        "text", when(size(removed_spans) > 0, deduped_text).otherwise(col("text"))
    )
