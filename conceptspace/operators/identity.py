"""Map between row indices, record keys and public ids.

``record_id`` is the unique key of a document. ``id`` is the public identifier used by tasks and
results; it may be null or duplicated, and is always matched exactly.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from conceptspace.operators.joins import SkewAwareLookup, filter_by_keys
from conceptspace.sources.scratch import materialize

_BUCKET_ROWS = 1_000_000
_MIN_BUCKETS = 64


def index_documents(
    documents: DataFrame, count: int, key_col: str = "record_id"
) -> DataFrame:
    """Add a contiguous, zero-based ``doc_idx`` to the ``count`` materialized ``documents``.

    Records are hashed into buckets of bounded size and numbered within each bucket. This avoids a
    global sort and makes the indices depend only on the keys, not on partitioning or retries.
    """
    num_buckets = max(_MIN_BUCKETS, count // _BUCKET_ROWS)
    bucketed_df = documents.withColumn(
        "bucket", pmod(xxhash64(key_col), lit(num_buckets))
    )
    bucket_offset = F.sum("count").over(Window.orderBy("bucket")) - col("count")
    offsets = (
        bucketed_df.groupBy("bucket")
        .count()
        .select("bucket", bucket_offset.alias("offset"))
    )
    index_in_bucket = (
        row_number().over(Window.partitionBy("bucket").orderBy(key_col)) - 1
    )
    joined_df = bucketed_df.join(offsets, "bucket")
    return joined_df.select(
        *documents.columns, (col("offset") + index_in_bucket).alias("doc_idx")
    )


def resolve_documents(
    rows: DataFrame, index: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``record_id`` and ``id`` to ``rows`` by joining on ``doc_idx``.

    Unmatched rows are dropped, or get nulls with ``how="left"``.
    """
    lookup_df = materialize(index.select("doc_idx", "record_id", "id"))
    return SkewAwareLookup(lookup_df, "doc_idx").join(rows, how)


def assign_unique_keys(rows: DataFrame, documents: DataFrame, unique: str) -> DataFrame:
    """Give each row an integer ``record_id`` that is unique across ``rows`` and ``documents``.

    If a ``record_id`` is not in ``documents``, the first row ordered by the column ``unique`` keeps
    it. All other rows get new keys above the current maximum.
    """
    row_num = row_number().over(Window.partitionBy("record_id").orderBy(unique))
    rows = materialize(rows)
    existing_keys = documents.select("record_id")
    deduplicated_df = (
        rows.withColumn("place", row_num).filter(col("place") == 1).drop("place")
    )
    unchanged_df = deduplicated_df.join(existing_keys, "record_id", "left_anti")
    conflicting_df = materialize(rows.join(unchanged_df, unique, "left_anti"))
    max_key = (
        existing_keys.union(rows.select("record_id")).agg(F.max("record_id")).first()[0]
        or 0
    )
    indexed_df = index_documents(conflicting_df, conflicting_df.count(), unique)
    rekeyed_df = indexed_df.withColumn("record_id", col("doc_idx") + max_key + 1)
    return unchanged_df.unionByName(rekeyed_df.drop("doc_idx"))


def get_canonical_records(documents: DataFrame) -> DataFrame:
    """Return ``(id, record_id)`` with the highest ``record_id`` for each non-null id."""
    non_null_df = documents.filter(col("id").isNotNull())
    return non_null_df.groupBy("id").agg(F.max("record_id").alias("record_id"))


def flag_canonical_records(documents: DataFrame) -> DataFrame:
    """Add ``owns_id``, which is true if the document is the canonical record for its id."""
    canonical_df = get_canonical_records(documents).select(
        "record_id", lit(True).alias("owns_id")
    )
    flagged_df = documents.join(canonical_df, "record_id", "left")
    return flagged_df.withColumn("owns_id", col("owns_id").isNotNull())


def resolve_task_ids(tasks: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the canonical ``(id, record_id)`` for each distinct requested id in ``documents``."""
    return filter_by_keys(get_canonical_records(documents), tasks.select("id"))


def get_task_status(tasks: DataFrame, questions: DataFrame) -> DataFrame:
    """Return ``(task_id, id, status, record_id)``: each task's document, or why none matched.

    ``questions`` is ``(record_id, id, kept)``, where ``kept`` flags those retained as documents.
    """
    status_by_id = (
        questions.filter(col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.max(when(col("kept"), col("record_id"))).alias("record_id"),
            when(bool_or("kept"), "known").otherwise("too_short").alias("status"),
        )
    )
    requested_df = materialize(filter_by_keys(status_by_id, tasks.select("id")))
    unmatched_status = when(col("id").isNull(), "null_id").otherwise("unknown")
    joined_df = SkewAwareLookup(requested_df, "id").join(
        tasks.select("task_id", "id"), "left"
    )
    return joined_df.select(
        "task_id",
        "id",
        coalesce("status", unmatched_status).alias("status"),
        "record_id",
    )
