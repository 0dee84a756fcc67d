"""Vocabulary and TF-IDF queries that do not require matrix factorization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, unwrap_udt

from conceptspace.jobs.features import export_features, load_features
from conceptspace.jobs.fit import fit_and_save_vocabulary
from conceptspace.operators import (
    identity,
    matrix,
    search,
    sketches,
    thesaurus,
    vocabulary,
)
from conceptspace.operators.changes import apply_changes
from conceptspace.operators.pairs import explain_pairs
from conceptspace.operators.related import find_related_by_tfidf
from conceptspace.operators.terms import (
    count_filtered_tokens,
    extract_terms,
    build_term_bags,
)
from conceptspace.plans.forum import ForumDataset, asked_month
from conceptspace.sources.scratch import materialize
from conceptspace.sources.tables import read_tasks

COMPARED_VOCABULARY_SIZES = (1_000, 5_000, 10_000, 25_000, 50_000, 100_000)


def save_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Save the most frequent terms with their indices and read them back."""
    return ForumDataset(spark, folder).vocabulary.select(
        "term_idx", "term", "term_count"
    )


def inverse_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Return the document frequency and IDF weight of each vocabulary term."""
    return ForumDataset(spark, folder).vocabulary.select(
        "term_idx", "term", "doc_freq", "idf"
    )


def tfidf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and TF-IDF weight per document and vocabulary term, in long format."""
    bags = materialize(ForumDataset(spark, folder).bags)
    return matrix.compute_term_weights(
        bags, materialize(vocabulary.fit_vocabulary(bags))
    )


def document_term_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return one sparse TF-IDF row per document; ``n_terms`` is the number of matrix columns."""
    term_matrix = ForumDataset(spark, folder).matrix
    n_terms = lit(term_matrix.vocabulary.count()).alias("n_terms")
    return term_matrix.rows.select("record_id", "id", n_terms, "indices", "weights")


def export_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Export the matrix and a count vectorizer for MLlib, reload both and return their vectors."""
    forum = ForumDataset(spark, folder)
    export_path = forum.output("features")
    export_features(forum.matrix, export_path)
    vectors, vectorizer = load_features(spark, export_path)
    if vectorizer is None:
        features = vectors.withColumn("termFreqs", col("tfidfVec"))
    else:
        terms = extract_terms(forum.texts, forum.lexicon)
        features = vectorizer.transform(vectors.join(terms, "record_id"))
    counts = unwrap_udt("termFreqs")
    weights = unwrap_udt("tfidfVec")
    return features.select(
        "record_id",
        "id",
        weights["size"].alias("size"),
        counts["indices"].alias("count_indices"),
        counts["values"].cast("array<bigint>").alias("counts"),
        weights["indices"].alias("indices"),
        weights["values"].alias("weights"),
    )


def index_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's row index and whether it is the canonical record for its id."""
    index = ForumDataset(spark, folder).document_index
    return identity.flag_canonical_records(index).select(
        "record_id", "doc_idx", "id", "owns_id"
    )


def resolve_row_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Look up documents by row index, using indices derived from ``task_id``."""
    forum = ForumDataset(spark, folder)
    doc_idx = pmod("task_id", lit(forum.questions.count() + 1)).alias("doc_idx")
    requests = forum.table("related_tasks").select("task_id", doc_idx)
    resolved = identity.resolve_documents(requests, forum.document_index, "left")
    found = col("record_id").isNotNull().alias("found")
    return resolved.select("task_id", "doc_idx", found, "record_id", "id")


def known_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct requested id present in the model, with its record id and row index."""
    forum = ForumDataset(spark, folder)
    tasks = read_tasks(spark, forum.source("related_tasks"))
    resolved_ids = identity.resolve_task_ids(tasks, forum.document_index)
    return resolved_ids.join(forum.document_index, ["id", "record_id"])


def resolve_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each task to its document, or report why it has no match."""
    forum = ForumDataset(spark, folder)
    questions = count_filtered_tokens(forum.corpus, forum.lexicon)
    return identity.get_task_status(forum.table("related_tasks"), questions)


def resolve_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Count requests and searches per word, and look up its vocabulary index, if any."""
    forum = ForumDataset(spark, folder)
    requests = forum.table("term_requests")
    searches = forum.table("keyword_queries")
    return search.term_demand(requests, searches, forum.vocabulary)


def query_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Vectorize each keyword query as IDF weights over the vocabulary."""
    forum = ForumDataset(spark, folder)
    return search.query_vectors(forum.table("keyword_queries"), forum.vocabulary)


def question_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return each question's top 10 terms by TF-IDF weight."""
    return matrix.extract_keywords(ForumDataset(spark, folder).matrix)


def vectorize_changed_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute term weights for upserted questions using the saved vocabulary and IDF."""
    forum = ForumDataset(spark, folder)
    bags = forum.change_bags(forum.table("question_changes"))
    return matrix.compute_term_weights(bags, forum.vocabulary).drop("id", "term")


def vocabulary_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Measure corpus coverage at several vocabulary sizes."""
    return vocabulary.coverage(
        materialize(ForumDataset(spark, folder).bags), COMPARED_VOCABULARY_SIZES
    )


def vocabulary_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the saved vocabulary with one refitted on the updated corpus."""
    forum = ForumDataset(spark, folder)
    updated_questions = apply_changes(forum.questions, forum.table("question_changes"))
    refitted = fit_and_save_vocabulary(
        updated_questions, forum.lexicon, forum.output("vocabulary")
    )
    return vocabulary.drift(forum.vocabulary, refitted)


def related_by_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 matches for each requested question by TF-IDF cosine similarity."""
    forum = ForumDataset(spark, folder)
    return find_related_by_tfidf(forum.matrix, forum.table("related_tasks"))


def keyword_search_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """For each keyword query, return the top 10 questions containing at least one of its terms."""
    forum = ForumDataset(spark, folder)
    return search.literal_search(forum.matrix, forum.table("keyword_queries"))


def explain_question_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the shared terms that contribute most to each judged pair's similarity."""
    forum = ForumDataset(spark, folder)
    return explain_pairs(forum.matrix, forum.table("pair_judgments"))


def approx_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the vocabulary in bounded memory; count error is within 1e-6 of all occurrences."""
    return sketches.approx_frequent_terms(ForumDataset(spark, folder).bags)


def approx_distinct_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the monthly growth in the number of distinct terms."""
    forum = ForumDataset(spark, folder)
    dated = forum.questions.filter(col("asked_at").isNotNull())
    bags = build_term_bags(
        dated.select("record_id", asked_month(), "title", "text"), forum.lexicon
    )
    growth = sketches.estimate_vocabulary_growth(bags, "asked_month")
    return growth.withColumnRenamed("period_terms", "month_terms")


def approx_term_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Build a thesaurus of terms that tend to co-occur in questions."""
    return thesaurus.find_co_occurring_terms(ForumDataset(spark, folder).matrix)
