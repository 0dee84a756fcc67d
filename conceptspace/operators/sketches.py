"""Approximate term statistics in bounded memory."""

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    inline,
    lit,
    posexplode,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from conceptspace.defaults import VOCABULARY_SIZE
from conceptspace.operators.partitioning import get_parallelism
from conceptspace.operators.vocabulary import select_top_terms

# 2^14 hashes per sketch: exact below that many terms, and a standard error of 0.8% above.
_SKETCH_BITS = 14
_MERGE_FAN_IN = 16
_SUMMARIES_PER_CORE = 4


def _merge_and_prune_counts(counts: pa.Table, capacity: int) -> pa.Table:
    """Sum counts by term and keep the top ``capacity``, subtracting the largest pruned count."""
    merged = counts.group_by("term", use_threads=False).aggregate([("tf", "sum")])
    merged = (
        merged.rename_columns({"tf_sum": "tf"})
        .select(["term", "tf"])
        .cast(counts.schema)
    )
    if merged.num_rows <= capacity:
        return merged
    ranked = merged.sort_by([("tf", "descending"), ("term", "ascending")])
    top_terms = ranked.slice(0, capacity)
    decremented = pc.subtract(top_terms["tf"], ranked["tf"][capacity])
    return pa.table([top_terms["term"], decremented], schema=counts.schema)


def approx_frequent_terms(
    bags: DataFrame, vocab_size: int = VOCABULARY_SIZE, error: float = 1e-6
) -> DataFrame:
    """Build a ``(term, term_idx, term_count)`` vocabulary from approximate counts.

    The counts come from a summary of at least ``1 / error`` counters, so each is underestimated by
    at most ``error`` times the total occurrences. Spark's ``approx_top_k`` cannot be configured to
    give such a tight bound.
    """
    summary = build_misra_gries_summary(
        bags.select(inline("bag")), max(vocab_size, math.ceil(1 / error))
    )
    estimates = summary.select("term", greatest("tf", lit(1)).alias("term_count"))
    return select_top_terms(estimates, vocab_size).select(
        "term", "term_idx", "term_count"
    )


def build_misra_gries_summary(counts: DataFrame, capacity: int) -> DataFrame:
    """Build a Misra-Gries summary of ``(term, tf)`` with at most ``capacity`` rows.

    Each task summarizes its own rows. The summaries are merged in a tree and pruned at every level,
    which preserves the error bound of a single summary (Agarwal et al. 2012).
    """

    def summarize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, num_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            num_rows += batch.num_rows
            if num_rows > 2 * capacity:
                summary = _merge_and_prune_counts(
                    pa.Table.from_batches(buffer), capacity
                )
                buffer = summary.to_batches()
                num_rows = summary.num_rows
        if buffer:
            yield from _merge_and_prune_counts(
                pa.Table.from_batches(buffer), capacity
            ).to_batches()

    # A few large partitions each hold enough terms to prune, so most rare terms are never shuffled.
    num_partitions = _SUMMARIES_PER_CORE * get_parallelism(counts)
    summaries = counts.coalesce(num_partitions).mapInArrow(
        summarize_partition, counts.schema
    )
    while num_partitions > 1:
        num_partitions = math.ceil(num_partitions / _MERGE_FAN_IN)
        with_partition_id = summaries.withColumn("part", spark_partition_id())
        repartitioned = with_partition_id.repartitionById(num_partitions, "part")
        summaries = repartitioned.drop("part").mapInArrow(
            summarize_partition, counts.schema
        )
    return summaries


def estimate_vocabulary_growth(bags: DataFrame, period: str) -> DataFrame:
    """Return ``(period, documents, occurrences, period_terms, total_terms)`` per calendar period.

    The last two are approximate distinct term counts, per period and cumulative. Theta sketches
    depend only on the set of terms, so duplicates and row order do not affect the estimates.
    The cumulative union processes only one small sketch per period.
    """
    counts = bags.select(period, posexplode("bag").alias("place", "entry"))
    period_stats = counts.groupBy(period).agg(
        count_if(col("place") == 0).alias("documents"),
        F.sum("entry.tf").alias("occurrences"),
        theta_sketch_agg("entry.term", _SKETCH_BITS).alias("terms"),
    )
    cumulative_sketch = theta_union_agg("terms", _SKETCH_BITS).over(
        Window.orderBy(period)
    )
    return period_stats.select(
        period,
        "documents",
        "occurrences",
        theta_sketch_estimate("terms").alias("period_terms"),
        theta_sketch_estimate(cumulative_sketch).alias("total_terms"),
    )
