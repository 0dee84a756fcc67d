"""Queries that factorize the corpus and describe its concepts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from conceptspace.defaults import NUM_REPORTED_CONCEPTS
from conceptspace.jobs.fit import fit_and_save_model
from conceptspace.model import LsaModel
from conceptspace.operators import concepts
from conceptspace.operators.extension import extend_model
from conceptspace.operators.group_models import top_terms_by_group
from conceptspace.operators.identity import assign_unique_keys
from conceptspace.operators.lanczos import APPROXIMATE
from conceptspace.operators.matrix import vectorize
from conceptspace.plans.forum import ForumDataset, asked_month


def _fit_leading_concepts(forum: ForumDataset) -> LsaModel:
    """Fit only the leading concepts used in reports, as they do not depend on the model's rank."""
    return LsaModel.factorize(forum.matrix, NUM_REPORTED_CONCEPTS)


def fit_lsa_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the full model, and return a one-row summary of the saved copy."""
    forum = ForumDataset(spark, folder)
    saved_model = fit_and_save_model(forum.corpus, forum.lexicon, forum.output("model"))
    return saved_model.describe().withColumnRenamed("rows_read", "questions_read")


def truncated_svd(spark: SparkSession, folder: str) -> DataFrame:
    """Return the TF-IDF matrix's leading singular values and the share of energy they capture."""
    return ForumDataset(spark, folder).model.concepts


def document_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the orthonormal SVD factor ``U``, one row per document."""
    return ForumDataset(spark, folder).model.document_factors


def term_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the orthonormal SVD factor ``V``, one row per vocabulary term."""
    return ForumDataset(spark, folder).model.term_factors


def approx_svd(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the leading concepts in a few passes and measure the energy each captures."""
    model = LsaModel.factorize(ForumDataset(spark, folder).matrix, effort=APPROXIMATE)
    return concepts.captured_energy(model)


def extend_model_with_inserts(spark: SparkSession, folder: str) -> DataFrame:
    """Save a model, extend it with the inserted questions, and compare the singular values."""
    forum = ForumDataset(spark, folder)
    old_model = forum.model.save(forum.output("model"))
    inserts = forum.table("question_changes").filter(col("op") == "insert")
    new_rows = vectorize(forum.change_bags(inserts), old_model.matrix.vocabulary)
    new_rows = assign_unique_keys(
        new_rows, old_model.matrix.documents, unique="change_id"
    )
    new_model = extend_model(old_model, new_rows, folder=forum.output("model"))
    old_sigmas = old_model.concepts.select("concept", col("sigma").alias("old_sigma"))
    return new_model.concepts.select("concept", "sigma").join(
        old_sigmas, "concept", "left"
    )


def match_concepts_after_refit(spark: SparkSession, folder: str) -> DataFrame:
    """Match each concept of the updated corpus to the most similar original concept."""
    forum = ForumDataset(spark, folder)
    return concepts.match_concepts(forum.refitted_model, forum.model)


def document_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each question's unit vector in concept space."""
    return ForumDataset(spark, folder).model.document_vectors


def term_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vocabulary term's unit vector in concept space."""
    return ForumDataset(spark, folder).model.term_vectors


def document_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how well the concepts reconstruct each question.

    Similarity results are unreliable for poorly reconstructed questions.
    """
    return concepts.residuals(ForumDataset(spark, folder).model)


def concept_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten leading concepts, each with its top terms and top questions."""
    return concepts.summarize(_fit_leading_concepts(ForumDataset(spark, folder)))


def top_terms_per_concept(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten highest-weighted terms for each leading concept."""
    return concepts.top_terms(_fit_leading_concepts(ForumDataset(spark, folder))).drop(
        "sigma"
    )


def top_documents_per_concept(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten highest-weighted questions for each leading concept, with their titles."""
    forum = ForumDataset(spark, folder)
    top_documents = broadcast(concepts.top_documents(_fit_leading_concepts(forum)))
    with_titles = forum.corpus.select("record_id", "title").join(
        top_documents, "record_id"
    )
    return with_titles.select("concept", "rank", "record_id", "id", "title", "weight")


def dominant_concepts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the strongest leading concept for each question."""
    return concepts.dominant(_fit_leading_concepts(ForumDataset(spark, folder)))


def concept_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Return the strength of each leading concept by month."""
    forum = ForumDataset(spark, folder)
    months = forum.questions.select("record_id", asked_month())
    return concepts.strength_by_group(
        _fit_leading_concepts(forum), months, "asked_month"
    )


def forum_concepts(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a separate model per forum and return the top terms of its leading concepts."""
    forum = ForumDataset(spark, folder)
    return top_terms_by_group(forum.questions, forum.lexicon, "forum")
