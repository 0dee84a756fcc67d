"""Jobs that prepare the corpus: ingest an export, validate the records, merge the change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from conceptspace.operators.changes import (
    CONTENT_COLUMNS,
    VERSION_SCHEMA,
    snapshot_to_versions,
    changes_to_versions,
    latest_versions,
    get_active_records,
)
from conceptspace.operators.terms import Lexicon
from conceptspace.operators.validation import find_validation_issues
from conceptspace.sources.export import STATUS_OK, parse_lines, read_lines
from conceptspace.sources.scratch import materialize
from conceptspace.sources.stored import KeyedTable
from conceptspace.sources.tables import Table, require_columns, require_strings


def ingest_export(
    spark: SparkSession, export: Table, corpus: Table, quarantine: Table
) -> DataFrame:
    """Append an export's valid lines to ``corpus`` and invalid ones, unchanged, to ``quarantine``.

    Returns ``(line_id, status, id, title, text)`` for all lines. Each line is parsed only once.
    """
    is_valid = col("status") == STATUS_OK
    parsed_df = parse_lines(read_lines(spark, export))
    lines_df = materialize(parsed_df.withColumn("line", when(~is_valid, col("line"))))
    corpus.append(lines_df.filter(is_valid).select("line_id", "id", "title", "text"))
    quarantine.append(lines_df.filter(~is_valid).select("line_id", "line", "status"))
    return lines_df.drop("line")


def check_corpus(questions: DataFrame, lexicon: Lexicon, report: Table) -> DataFrame:
    """Append all validation issues to ``report``. Raise if a column is missing or mistyped."""
    require_columns(questions, "the corpus", "record_id")
    require_strings(questions, "the corpus", "id", "title", "text")
    issues_df = materialize(find_validation_issues(questions, lexicon))
    report.append(issues_df)
    return issues_df


class CorpusStore:
    """A persisted corpus with idempotent, order-independent merging of changes."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = ", ".join(
            [VERSION_SCHEMA, *(f"{name} string" for name in CONTENT_COLUMNS)]
        )
        self._table = KeyedTable(spark, folder, schema, "record_id", latest_versions)

    def start_from(self, questions: DataFrame) -> None:
        """Initialize a new store from a snapshot that predates every change."""
        self._table.start_from(snapshot_to_versions(questions))

    def merge(self, changes: DataFrame, label: str | None = None) -> None:
        """Upsert and delete records. Readers see the previous state until the merge completes."""
        self._table.append(changes_to_versions(changes), label)

    def versions(self) -> DataFrame:
        """Return the latest version of every record, including deleted records."""
        return self._table.read()

    def read(self) -> DataFrame:
        """Return ``(record_id, id, title, text, forum, last_change_id)`` for the active records."""
        return get_active_records(self.versions())
