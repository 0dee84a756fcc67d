"""Persisted term statistics that are updated incrementally as the corpus changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from conceptspace.operators.changes import (
    VERSION_COLUMNS,
    VERSION_SCHEMA,
    snapshot_to_versions,
    changes_to_versions,
    latest_versions,
)
from conceptspace.operators.terms import Lexicon, build_term_bags
from conceptspace.operators.vocabulary import compute_term_statistics, with_idf
from conceptspace.sources.stored import AppendTable, KeyedTable

_COUNT_COLUMNS = ("term_count", "doc_freq")
_JOURNAL_SCHEMA = (
    f"{VERSION_SCHEMA}, title string, text string, old_title string, old_text string"
)


def _aggregate_statistics(statistics: DataFrame) -> DataFrame:
    totals_df = statistics.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    return totals_df.filter((col("term_count") != 0) | (col("doc_freq") != 0))


class TermStatisticsStore:
    """Term counts and document frequencies, updated as documents are added or removed."""

    def __init__(self, spark: SparkSession, folder: str, lexicon: Lexicon):
        self._lexicon = lexicon
        schema = "term string, term_count bigint, doc_freq bigint"
        self._counts = KeyedTable(
            spark, f"{folder}/counts", schema, "term", _aggregate_statistics
        )
        self._journal = AppendTable(spark, f"{folder}/journal", _JOURNAL_SCHEMA)

    def start_from(self, questions: DataFrame) -> None:
        """Initialize a new store with the statistics of a snapshot."""
        self._counts.start_from(self._count(questions))

    def add(self, questions: DataFrame, label: str) -> None:
        """Add the counts for a batch of questions, unless ``label`` has already been applied."""
        self._counts.append(self._count(questions), label)

    def apply_changes(self, snapshot: DataFrame, changes: DataFrame) -> None:
        """Apply the change log of the ``snapshot`` that the store was initialized from.

        Only changed records are processed. Those with a newer version than any applied so far are
        written to a journal along with the text they replace, and each journal entry is then counted
        exactly once. Replayed, late and interrupted updates therefore converge to the same counts.
        """
        self._count_last_entry()
        self._journal.append(self._replacements(snapshot, changes))
        self._count_last_entry()

    def read(self) -> DataFrame:
        """Return ``(term, term_count, doc_freq, idf)``, with IDF based on the current corpus."""
        return with_idf(self._counts.read())

    def _count_last_entry(self) -> None:
        for label in self._journal.recent_labels()[-1:]:
            entry_df = self._journal.read_part(label)
            retractions_df = self._count(entry_df, "old_title", "old_text")
            retractions_df = retractions_df.withColumns(
                {name: -col(name) for name in _COUNT_COLUMNS}
            )
            self._counts.append(
                self._count(entry_df).unionByName(retractions_df), label
            )

    def _count(
        self, records: DataFrame, title_col: str = "title", text_col: str = "text"
    ) -> DataFrame:
        texts_df = records.select(
            "record_id", col(title_col).alias("title"), col(text_col).alias("text")
        )
        return compute_term_statistics(build_term_bags(texts_df, self._lexicon))

    def _replacements(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        columns = (*VERSION_COLUMNS, "title", "text")
        history_df = (
            snapshot_to_versions(snapshot)
            .select(*columns)
            .union(self._journal.read().select(*columns))
        )
        changed_ids_df = changes.select("record_id").distinct()
        current_df = latest_versions(
            history_df.join(changed_ids_df, "record_id", "left_semi")
        )
        old_df = current_df.toDF("record_id", *(f"old_{name}" for name in columns[1:]))
        is_newer = col("old_changed_at").isNull() | expr(
            "(changed_at, last_change_id) > (old_changed_at, old_last_change_id)"
        )
        return (
            latest_versions(changes_to_versions(changes))
            .join(old_df, "record_id", "left")
            .filter(is_newer)
        )
