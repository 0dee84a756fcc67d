"""Compute term statistics and build a vocabulary of the most frequent terms with IDF weights."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    log,
    row_number,
    sqrt,
    struct,
    when,
)

from conceptspace.defaults import VOCABULARY_SIZE
from conceptspace.operators.joins import SkewAwareLookup
from conceptspace.sources.scratch import materialize

# Cap the partition count, since a single task merges the top terms from every partition.
_TOP_TERMS_TASKS = 256


def smoothed_idf(num_documents: Column, doc_freq: Column) -> Column:
    """Compute inverse document frequency: never negative, and 0 for a term in every document."""
    return log((num_documents + 1) / (doc_freq + 1))


def frequency_order() -> list[Column]:
    """Return the vocabulary sort order: count descending, then term by code point."""
    return [desc("term_count"), asc("term")]


def compute_term_statistics(bags: DataFrame) -> DataFrame:
    """Aggregate ``(term, term_count, doc_freq, squared_tf)`` over all documents.

    As in a rollup, the row with a null term holds the totals: its ``doc_freq`` is the number of
    documents. All metrics are additive, so the statistics of two corpora can be summed by term.
    """
    total_entry = struct(
        lit(None).cast("string").alias("term"), col("n_terms").alias("tf")
    )
    return (
        bags.select(inline(array_append("bag", total_entry)))
        .groupBy("term")
        .agg(
            F.sum("tf").alias("term_count"),
            count("*").alias("doc_freq"),
            F.sum(col("tf") * col("tf")).alias("squared_tf"),
        )
    )


def with_idf(statistics: DataFrame) -> DataFrame:
    """Add ``idf`` to materialized :func:`compute_term_statistics` output and drop the totals."""
    totals = statistics.filter(col("term").isNull()).agg(F.sum("doc_freq")).first()
    num_documents = lit(totals[0] or 0).cast("bigint")
    terms = statistics.filter(col("term").isNotNull())
    return terms.withColumn("idf", smoothed_idf(num_documents, col("doc_freq")))


def select_top_terms(terms: DataFrame, size: int) -> DataFrame:
    """Select the top ``size`` terms by ``term_count`` and assign a zero-based ``term_idx``.

    The limit is applied first, so only the selected rows reach the unpartitioned window.
    """
    if size < 1:
        raise ValueError(f"the vocabulary size must be positive, not {size}")
    term_idx = row_number().over(Window.orderBy(*frequency_order())) - 1
    top_terms = terms.coalesce(_TOP_TERMS_TASKS).orderBy(*frequency_order()).limit(size)
    return top_terms.withColumn("term_idx", term_idx)


def fit_vocabulary(bags: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """Return the most frequent terms as ``(term_idx, term, term_count, doc_freq, idf, tfidf_norm)``.

    ``tfidf_norm`` is the L2 norm of the term's column in the TF-IDF matrix. The documents are
    scanned once.
    """
    terms = select_top_terms(with_idf(materialize(compute_term_statistics(bags))), size)
    column_norm = (sqrt("squared_tf") * col("idf")).alias("tfidf_norm")
    return terms.select(
        "term_idx", "term", "term_count", "doc_freq", "idf", column_norm
    )


def term_name_lookup(vocabulary: DataFrame) -> SkewAwareLookup:
    """Build a lookup from ``term_idx`` to ``term``."""
    return SkewAwareLookup(vocabulary.select("term_idx", "term"), "term_idx")


def term_weight_lookup(vocabulary: DataFrame) -> SkewAwareLookup:
    """Build a lookup from ``term`` to ``term_idx`` and ``idf``."""
    return SkewAwareLookup(vocabulary.select("term", "term_idx", "idf"), "term")


def coverage(bags: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Measure coverage of the materialized ``bags`` for each vocabulary size.

    A smaller vocabulary is a prefix of a larger one, so one pass measures all sizes.
    """
    vocabulary = materialize(fit_vocabulary(bags, max(sizes)))
    fitted_size = vocabulary.count()
    counts = term_weight_lookup(vocabulary).join(
        bags.select("record_id", inline("bag")), "left"
    )

    def aggregate_per_size(agg_fn) -> Column:
        return array(*(agg_fn(col("term_idx") < size) for size in sizes))

    document_stats = counts.groupBy("record_id").agg(
        F.sum("tf").alias("n_terms"),
        aggregate_per_size(
            lambda in_vocab: F.sum(when(in_vocab, col("tf")).otherwise(0))
        ).alias("covered"),
        aggregate_per_size(count_if).alias("entries"),
    )
    metrics = [
        struct(
            lit(size).alias("vocab_size"),
            lit(min(size, fitted_size)).alias("terms"),
            (F.sum(col("covered")[i]) / F.sum("n_terms")).alias("occurrence_share"),
            coalesce(F.sum(col("entries")[i]), lit(0)).alias("entries"),
            count_if(col("entries")[i] == 0).alias("empty_documents"),
        )
        for i, size in enumerate(sizes)
    ]
    return document_stats.agg(array(*metrics).alias("figures")).select(
        inline("figures")
    )


def drift(old: DataFrame, new: DataFrame) -> DataFrame:
    """Label each vocabulary term as kept, added or dropped, with its old and new index and IDF."""

    def prefix_columns(vocabulary: DataFrame, prefix: str) -> DataFrame:
        return vocabulary.select("term", "term_idx", "idf").toDF(
            "term", f"{prefix}_idx", f"{prefix}_idf"
        )

    status = (
        when(col("old_idx").isNull(), "added")
        .when(col("new_idx").isNull(), "dropped")
        .otherwise("kept")
    )
    joined = prefix_columns(old, "old").join(prefix_columns(new, "new"), "term", "full")
    return joined.select(
        "term", status.alias("status"), "old_idx", "new_idx", "old_idf", "new_idf"
    )
