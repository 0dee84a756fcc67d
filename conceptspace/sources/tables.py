"""Read questions, tasks and stop words from, and write results to, any Spark data source."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id
from pyspark.sql.types import StringType

from conceptspace.sources.scratch import materialize

RESULT_SCHEMA = "id string, relateId string, weight double"


@dataclass(frozen=True)
class Table:
    """A table location: a path and file format, or a connector format and its options."""

    path: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    schema: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the full table. The source infers the schema if none is declared."""
        return spark.read.load(self.path, self.format, self.schema, **self.options)

    def read_stream(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the table as a stream, falling back to ``schema`` if the table declares none."""
        return spark.readStream.load(
            self.path, self.format, self.schema or schema, **self.options
        )

    def append(self, df: DataFrame) -> None:
        """Append the rows of ``df`` to the table."""
        df.write.save(self.path, self.format, "append", **self.options)


def require_columns(df: DataFrame, table_name: str, *columns: str) -> None:
    """Raise a ``ValueError`` listing any of ``columns`` that are missing from ``df``."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise ValueError(
            f"{table_name} lacks the columns {missing}; it has {df.columns}"
        )


def require_strings(df: DataFrame, table_name: str, *columns: str) -> None:
    """Raise an error unless all ``columns`` exist and have string type."""
    require_columns(df, table_name, *columns)
    for column in columns:
        data_type = df.schema[column].dataType
        if not isinstance(data_type, StringType):
            raise TypeError(
                f"{table_name}.{column} must be a string, not {data_type.simpleString()}"
            )


def _with_key(df: DataFrame, output_column: str, key_column: str | None) -> DataFrame:
    """Copy ``key_column`` to ``output_column``, or generate a surrogate key if it is ``None``.

    Generated keys are materialized so that they stay stable across actions.
    """
    if key_column is None:
        return materialize(df.withColumn(output_column, monotonically_increasing_id()))
    return df.withColumn(output_column, col(key_column))


def select_documents(
    df: DataFrame,
    key_column: str | None = "record_id",
    id_column: str = "id",
    title_column: str | None = "title",
    text_column: str = "text",
) -> DataFrame:
    """Map a table of texts to the corpus schema ``(record_id, id, title, text)``.

    ``key_column`` must be unique and keeps its type; if ``None``, a surrogate key is generated.
    ``id_column`` identifies a document in tasks and results. It may contain duplicates or nulls,
    and may be the key column itself.
    """
    required_columns = sorted(
        {key_column, id_column, title_column, text_column} - {None}
    )
    require_columns(df, "the corpus", *required_columns)
    title = col(title_column) if title_column else lit(None)
    return _with_key(df.select(required_columns), "record_id", key_column).select(
        "record_id",
        col(id_column).cast("string").alias("id"),
        title.cast("string").alias("title"),
        col(text_column).cast("string").alias("text"),
    )


def read_documents(
    spark: SparkSession, source: Table, **columns: str | None
) -> DataFrame:
    """Read the corpus from ``source``, passing ``columns`` to :func:`select_documents`."""
    return select_documents(source.read(spark), **columns)


def read_tasks(
    spark: SparkSession, source: Table, key_column: str | None = "task_id"
) -> DataFrame:
    """Read the related-question requests from ``source`` as ``(task_id, id)``."""
    tasks_df = source.read(spark)
    required_columns = sorted({key_column, "id"} - {None})
    require_columns(tasks_df, "the task table", *required_columns)
    keyed_df = _with_key(tasks_df.select(required_columns), "task_id", key_column)
    return keyed_df.select("task_id", col("id").cast("string"))


def read_stop_words(spark: SparkSession, source: Table) -> DataFrame:
    """Read the raw lines of a stop word list, from a text file or table, as a ``value`` column."""
    lines_df = source.read(spark)
    require_strings(lines_df, "the stop list", "value")
    return lines_df.select("value")


def write_related(related_df: DataFrame, sink: Table) -> None:
    """Append one ``(id, relateId, weight)`` record per neighbour to the results table."""
    sink.append(related_df.select("id", col("related_id").alias("relateId"), "weight"))
