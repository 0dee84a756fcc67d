"""Join operator findings back to their source rows, handling duplicate and null IDs."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, xxhash64

# The text hash disambiguates rows with the same ID. Rows with the same key get the same findings.
ROW_KEY = ("doc_id", "text_hash")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def select_keyed_texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``(doc_id, text_hash, text)`` and ``extra_cols``. The output text is never null."""
    return documents.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
        text_or_empty().alias("text"),
        *extra_cols,
    )


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def join_findings(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join ``documents`` to ``findings``, which must have at most one row per ``ROW_KEY``.

    Unmatched rows get nulls. If ``findings`` is materialized, Spark knows its size and can split
    skewed join partitions caused by heavily duplicated rows.
    """
    finding_cols = [name for name in findings.columns if name not in ROW_KEY]
    left_hash = temp_column_name()
    right_id = temp_column_name()
    right_hash = temp_column_name()
    left_df = documents.withColumn(left_hash, xxhash64(text_or_empty())).drop(
        *finding_cols
    )
    right_df = findings.withColumnsRenamed(
        {"doc_id": right_id, "text_hash": right_hash}
    )
    join_condition = col("doc_id").eqNullSafe(col(right_id)) & (
        col(left_hash) == col(right_hash)
    )
    return left_df.join(right_df, join_condition, "left").drop(
        left_hash, right_id, right_hash
    )


def join_list_findings(
    documents: DataFrame, findings: DataFrame, array_col: str
) -> DataFrame:
    """Apply ``join_findings`` and fill ``array_col`` with an empty array for unmatched rows."""
    return join_findings(documents, findings).withColumn(
        array_col, coalesce(array_col, array())
    )
