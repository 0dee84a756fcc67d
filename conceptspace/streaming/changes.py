"""Streaming jobs that consume the change log, which may contain late and duplicate events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    posexplode_outer,
    to_date,
    try_divide,
)

from conceptspace.jobs.corpus import CorpusStore
from conceptspace.jobs.vectors import VectorStore
from conceptspace.model import LsaModel
from conceptspace.operators.changes import CHANGE_SCHEMA, is_deletion
from conceptspace.operators.joins import filter_by_keys
from conceptspace.operators.terms import Lexicon, extract_terms
from conceptspace.operators.vocabulary import term_weight_lookup
from conceptspace.sources.scratch import materialize
from conceptspace.sources.stored import AppendTable, KeyedTable
from conceptspace.streaming.base import StreamJob

_DAILY_METRICS = ("changes", "n_terms", "missed")


class QuestionStateStream(StreamJob):
    """Maintains the latest state of every changed question."""

    input_schema = CHANGE_SCHEMA

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._store = CorpusStore(spark, f"{folder}/questions")

    def process(self, batch_df: DataFrame, batch_label: str) -> None:
        self._store.merge(batch_df, batch_label)

    def read(self) -> DataFrame:
        """Return ``(record_id, last_change_id, deleted, id, title, text, forum)`` per question."""
        return self._store.versions().drop("changed_at")


class FoldInStream(StreamJob):
    """Incrementally updates document vectors between fits, starting from the model's vectors."""

    input_schema = CHANGE_SCHEMA

    def __init__(
        self, spark: SparkSession, folder: str, model: LsaModel, lexicon: Lexicon
    ):
        super().__init__(spark, folder)
        self._vectors = VectorStore(spark, f"{folder}/vectors", model, lexicon)

    def process(self, batch_df: DataFrame, batch_label: str) -> None:
        self._vectors.merge(batch_df, batch_label)

    def read(self) -> DataFrame:
        """Return the current vectors as ``(record_id, last_change_id, norm, vec)``."""
        return self._vectors.read()


def _aggregate_daily_metrics(figures: DataFrame) -> DataFrame:
    return figures.groupBy("change_day").agg(
        *(F.sum(name).alias(name) for name in _DAILY_METRICS)
    )


class VocabularyMissStream(StreamJob):
    """Counts incoming out-of-vocabulary terms per day, to signal when the model needs a refit."""

    input_schema = CHANGE_SCHEMA

    def __init__(
        self, spark: SparkSession, folder: str, vocabulary: DataFrame, lexicon: Lexicon
    ):
        super().__init__(spark, folder)
        self._vocabulary = term_weight_lookup(vocabulary)
        self._lexicon = lexicon
        schema = "change_day date, changes bigint, n_terms bigint, missed bigint"
        self._days = KeyedTable(
            spark, f"{folder}/days", schema, "change_day", _aggregate_daily_metrics
        )
        self._seen = AppendTable(spark, f"{folder}/seen", "change_id bigint")

    def process(self, batch_df: DataFrame, batch_label: str) -> None:
        """Deduplicate the batch by ``change_id`` and update the daily metrics.

        Duplicates can arrive at any time, so processed IDs are stored in a table, not in memory.
        The IDs are written last, so a batch replayed before then treats the same changes as new.
        """
        upserts_df = batch_df.filter(~is_deletion()).select(
            "change_id", "changed_at", "title", "text"
        )
        deduped_df = materialize(upserts_df.dropDuplicates(["change_id"]))
        min_id, max_id = deduped_df.agg(F.min("change_id"), F.max("change_id")).first()
        in_range = col("change_id").between(min_id, max_id)
        seen_ids_df = filter_by_keys(
            self._seen.read().filter(in_range), deduped_df.select("change_id")
        )
        new_changes_df = deduped_df.join(
            materialize(seen_ids_df), "change_id", "left_anti"
        )
        self._days.append(self._figures(new_changes_df), batch_label)
        self._seen.append(new_changes_df, batch_label)

    def read(self) -> DataFrame:
        """Return the daily metrics as ``(change_day, changes, n_terms, missed, miss_share)``."""
        return self._days.read().withColumn(
            "miss_share", try_divide("missed", "n_terms")
        )

    def _figures(self, changes_df: DataFrame) -> DataFrame:
        day = to_date("changed_at").alias("change_day")
        terms_df = extract_terms(
            changes_df.select("change_id", day, "title", "text"), self._lexicon
        )
        occurrences_df = terms_df.select(
            "change_day", posexplode_outer("terms").alias("pos", "term")
        )
        return (
            self._vocabulary.join(occurrences_df, "left")
            .groupBy("change_day")
            .agg(
                count_if(col("pos").isNull() | (col("pos") == 0)).alias("changes"),
                count("term").alias("n_terms"),
                (count("term") - count("term_idx")).alias("missed"),
            )
        )
