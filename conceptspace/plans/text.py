"""Text preprocessing queries: tokens, lemmas, stop words and terms."""

from pyspark.sql import DataFrame, SparkSession

from conceptspace.jobs.fit import read_lexicon
from conceptspace.operators import morphology, terms
from conceptspace.plans.forum import ForumDataset
from conceptspace.sources.stop_lists import ENGLISH
from conceptspace.sources.tables import read_stop_words, select_documents


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the questions as a corpus: a record key, plus id, title and text as strings."""
    return ForumDataset(spark, folder).corpus


def tokenize_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Return every token in each title and text, with its position."""
    return terms.tokenize(ForumDataset(spark, folder).texts)


def lemmatize_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct token with its lemma, frequency and whether it is in the dictionary."""
    forum = ForumDataset(spark, folder)
    return terms.lemmatize(
        forum.texts, terms.Lexicon(lemma_forms=forum.table("lemma_forms"))
    )


def lemmatize_in_context(spark: SparkSession, folder: str) -> DataFrame:
    """Return each token's sentence, part of speech and lemma, inferred without the dictionary."""
    return morphology.tag_and_lemmatize(ForumDataset(spark, folder).texts)


def read_stop_list(spark: SparkSession, folder: str) -> DataFrame:
    """Report which stop list entries are usable and how many tokens each removes."""
    forum = ForumDataset(spark, folder)
    stop_words = read_stop_words(spark, forum.source("stop_words"))
    return terms.measure_stop_list_effect(forum.texts, stop_words, forum.lexicon)


def extract_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned terms of each question in their original order."""
    forum = ForumDataset(spark, folder)
    return terms.extract_terms(forum.corpus, forum.lexicon)


def remove_english_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the terms in the ``documents`` table, excluding the built-in English stop words."""
    texts = ForumDataset(spark, folder).table("documents")
    corpus = select_documents(
        texts, key_column="doc_id", id_column="doc_id", title_column=None
    )
    cleaned = terms.remove_stop_words(
        corpus.drop("id"), read_lexicon(spark, ENGLISH, None)
    )
    return cleaned.withColumnRenamed("record_id", "doc_id")


def drop_short_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the term lists of questions with enough terms to be included in the model."""
    return terms.drop_short_documents(extract_terms(spark, folder))


def term_filter_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens removed by each cleaning rule, per question."""
    forum = ForumDataset(spark, folder)
    return terms.count_filtered_tokens(forum.texts, forum.lexicon)
