"""Queries that find related questions by cosine similarity in concept space."""

from pyspark.sql import DataFrame, SparkSession

from conceptspace.jobs.related import (
    RelatedResults,
    TaskBacklog,
    precompute_lists,
    run_related_job,
)
from conceptspace.jobs.vectors import RelatedListStore
from conceptspace.model import LsaModel
from conceptspace.operators import cells, graph, related
from conceptspace.operators.matrix import vectorize
from conceptspace.plans.forum import ForumDataset, is_before
from conceptspace.sources.tables import RESULT_SCHEMA, Table, select_documents

LINK_THRESHOLD = 0.95
GROUP_THRESHOLD = 0.5
REFIT_DAY = "2025-01-20"


def _run_main_job(forum: ForumDataset, results: Table) -> DataFrame:
    return run_related_job(
        forum.spark,
        questions=forum.source("questions"),
        tasks=forum.source("related_tasks"),
        results=results,
        stop_list=forum.source("stop_words"),
        dictionary=forum.source("lemma_forms"),
    )


def related_questions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the main job: fit on all questions and append the top 10 related ones for each task."""
    forum = ForumDataset(spark, folder)
    return _run_main_job(forum, Table(forum.output("results")))


def write_related(spark: SparkSession, folder: str) -> DataFrame:
    """Run the main job with a JSON results table and read back the written records."""
    forum = ForumDataset(spark, folder)
    results = Table(forum.output("results"), "json", schema=RESULT_SCHEMA)
    _run_main_job(forum, results)
    return results.read(spark)


def refresh_related_results(spark: SparkSession, folder: str) -> DataFrame:
    """Serve early tasks from the snapshot and later ones from the updated corpus, in one table."""
    forum = ForumDataset(spark, folder)
    tasks = forum.table("related_tasks")
    is_before_refit = is_before("requested_at", REFIT_DAY)
    results = RelatedResults(spark, forum.output("results"))
    results.refresh(forum.model, tasks.filter(is_before_refit), run=1)
    results.refresh(forum.refitted_model, tasks.filter(~is_before_refit), run=2)
    return results.read()


def resume_related_job(spark: SparkSession, folder: str) -> DataFrame:
    """Process one day of the backlog with a saved model, then restart and process the rest."""
    forum = ForumDataset(spark, folder)
    model_folder = forum.output("model")
    backlog_folder = forum.output("backlog")
    forum.model.save(model_folder)
    tasks = forum.table("related_tasks")
    TaskBacklog(spark, model_folder, backlog_folder).serve(tasks, max_days=1)
    resumed_backlog = TaskBacklog(spark, model_folder, backlog_folder)
    resumed_backlog.serve(tasks)
    return resumed_backlog.read()


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 10 questions most similar to the most requested one, with their titles."""
    forum = ForumDataset(spark, folder)
    most_requested = related.get_most_requested_id(
        forum.model, forum.table("related_tasks")
    )
    matches = related.with_titles(
        related.find_related(forum.model, most_requested), forum.corpus
    )
    return matches.select(
        "id", "rank", "related_record_id", "related_id", "related_title", "weight"
    )


def related_for_all_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Precompute the top 10 related questions for every question and write them to a table."""
    forum = ForumDataset(spark, folder)
    return precompute_lists(forum.model, forum.output("lists"))


def update_related_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Store the related-question lists, then apply the change log without refitting the model."""
    forum = ForumDataset(spark, folder)
    store = RelatedListStore(spark, forum.output("lists"), forum.model, forum.lexicon)
    store.apply_changes(forum.table("question_changes"))
    return store.read()


def approx_related_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Find related questions for every question using approximate nearest neighbour search."""
    return related.find_related_for_all(ForumDataset(spark, folder).model, exact=False)


def related_within_forum(spark: SparkSession, folder: str) -> DataFrame:
    """Return each question's top 10 related questions within the same forum."""
    forum = ForumDataset(spark, folder)
    return related.find_related_within_group(forum.model, forum.questions, "forum")


def related_answered_earlier(spark: SparkSession, folder: str) -> DataFrame:
    """For each unanswered question, return the top 10 related answered ones asked before it."""
    forum = ForumDataset(spark, folder)
    return related.find_related_answered_earlier(forum.model, forum.questions)


def related_pairs_above_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Return all question pairs similar enough for a moderator to link them."""
    return cells.pairs_above(
        ForumDataset(spark, folder).model.document_vectors, LINK_THRESHOLD
    )


def fold_in_related(spark: SparkSession, folder: str) -> DataFrame:
    """Find related questions for each upsert, using the model fitted on the original corpus."""
    forum = ForumDataset(spark, folder)
    rows = vectorize(
        forum.change_bags(forum.table("question_changes")), forum.matrix.vocabulary
    )
    return related.find_related_to_rows(forum.model, rows, "change_id")


def related_documents_any_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline on the ``documents`` table, which has no titles or lexicon."""
    texts = ForumDataset(spark, folder).table("documents")
    corpus = select_documents(
        texts, key_column="doc_id", id_column="doc_id", title_column=None
    )
    related_lists = related.find_related_for_all(LsaModel.fit(corpus))
    return related_lists.toDF("doc_id", "rank", "related_doc_id", "weight")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 10 nearest neighbours of each precomputed vector in the ``embeddings`` table."""
    return related.find_similar_vectors(
        ForumDataset(spark, folder).table("embeddings"), "vec_id", "embedding"
    )


def similar_forums(spark: SparkSession, folder: str) -> DataFrame:
    """For each forum, return the 10 other forums with the most semantically similar questions."""
    forum = ForumDataset(spark, folder)
    return related.find_similar_groups(forum.model, forum.questions, "forum")


def related_question_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of questions that appear in each other's related lists."""
    return graph.linked_groups(
        related_for_all_questions(spark, folder), GROUP_THRESHOLD
    )


def central_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each question's random-walk centrality in the related-question graph."""
    return graph.centrality(related_for_all_questions(spark, folder))
