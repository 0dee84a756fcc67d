"""Queries that load, validate and update the stored corpus and its statistics."""

from pyspark.sql import DataFrame, SparkSession

from conceptspace.jobs.corpus import CorpusStore, check_corpus, ingest_export
from conceptspace.jobs.statistics import TermStatisticsStore
from conceptspace.plans.forum import ForumDataset
from conceptspace.sources.export import profile_field_types, read_lines
from conceptspace.sources.tables import Table


def load_question_export(spark: SparkSession, folder: str) -> DataFrame:
    """Split the raw export into a typed corpus and a quarantine; return each line's status."""
    forum = ForumDataset(spark, folder)
    corpus = Table(forum.output("corpus"))
    quarantine = Table(forum.output("quarantine"))
    return ingest_export(spark, forum.source("question_export"), corpus, quarantine)


def export_field_types(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the schemaless export: its fields, their JSON types and their frequencies."""
    return profile_field_types(
        read_lines(spark, ForumDataset(spark, folder).source("question_export"))
    )


def validate_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Report records that are incomplete, ambiguous or would be dropped during fitting."""
    forum = ForumDataset(spark, folder)
    return check_corpus(forum.questions, forum.lexicon, Table(forum.output("findings")))


def merge_question_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Store the corpus, merge the change log into it and read it back."""
    forum = ForumDataset(spark, folder)
    store = CorpusStore(spark, forum.output("corpus"))
    store.start_from(forum.questions)
    store.merge(forum.table("question_changes"))
    return store.read()


def update_term_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Store the corpus's term statistics, apply the change log to them and read them back."""
    forum = ForumDataset(spark, folder)
    store = TermStatisticsStore(spark, forum.output("statistics"), forum.lexicon)
    store.start_from(forum.questions)
    store.apply_changes(forum.questions, forum.table("question_changes"))
    return store.read()
