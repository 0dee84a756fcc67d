"""Related-document search for requested ids, for whole corpora, within groups and for new texts."""

from collections.abc import Callable

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, desc, size, when

from conceptspace.defaults import ZERO_TOLERANCE, TOP_N
from conceptspace.functions.ranking import top_n_per_group
from conceptspace.functions.vectors import fingerprint, length, scale_vector
from conceptspace.model import LsaModel
from conceptspace.operators.identity import (
    get_canonical_records,
    resolve_task_ids,
    resolve_documents,
)
from conceptspace.operators.joins import (
    SkewAwareLookup,
    broadcast_if_small,
    filter_by_keys,
)
from conceptspace.operators.matrix import TermMatrix, normalize_rows
from conceptspace.operators.neighbours import earlier_only, exclude_listed, nearest
from conceptspace.operators.postings import nearest_sparse
from conceptspace.operators.probing import nearly_nearest
from conceptspace.operators.screening import knn_self_join, nearest_by_cosine
from conceptspace.sources.scratch import materialize

LIST_COLUMNS = ("id", "rank", "related_record_id", "related_id", "weight")
NEIGHBOUR_SCHEMA = (
    "rank int, related_record_id bigint, related_id string, weight double"
)
_NEIGHBOUR_RENAMES = {"record_id": "related_record_id", "id": "related_id"}

SearchFn = Callable[[DataFrame, DataFrame, int], DataFrame]


def _find_neighbours_by_id(
    vectors: DataFrame, requested: DataFrame, top_n: int, search: SearchFn
) -> DataFrame:
    """Find the neighbours of each ``requested`` record among ``(record_id, id, <vector>)``."""
    queries = filter_by_keys(vectors, requested.select("record_id")).drop("record_id")
    return search(
        queries, vectors.withColumnsRenamed(_NEIGHBOUR_RENAMES), top_n
    ).select(*LIST_COLUMNS)


def _find_all_neighbours(
    vectors: DataFrame, top_n: int, within: str | None = None, exact: bool = True
) -> DataFrame:
    """Find the neighbours of each ``(record_id, vec)``, optionally grouped by ``within``.

    Each group of duplicate vectors is queried once and contributes as candidates only the ``top_n``
    members that could win a tie, so its search cost does not grow with its size.
    """
    group_columns = [within] if within else []
    vectors = vectors.select("record_id", *group_columns, "vec")
    if within:
        vectors = materialize(vectors)
    fingerprints = materialize(
        vectors.select("record_id", fingerprint(*group_columns, "vec").alias("copies"))
    )
    candidate_ids = materialize(
        top_n_per_group(fingerprints, ["copies"], [desc("record_id")], top_n)
    )
    query_ids = candidate_ids.filter(col("rank") == 1)

    def select_vectors(selected_ids: DataFrame) -> DataFrame:
        """Anti-join on the excluded ids, which are usually few, to avoid shuffling the vectors."""
        excluded_ids = fingerprints.join(selected_ids, "record_id", "left_anti").select(
            "record_id"
        )
        return SkewAwareLookup(materialize(excluded_ids), "record_id").join(
            vectors, "left_anti"
        )

    candidates = select_vectors(candidate_ids)
    if exact:
        neighbours = knn_self_join(candidates, "related_record_id", top_n, within)
    else:
        neighbours = nearly_nearest(
            select_vectors(query_ids),
            candidates.withColumnsRenamed(_NEIGHBOUR_RENAMES),
            top_n,
        )
    neighbours = neighbours.join(
        query_ids.select("record_id", "copies"), "record_id"
    ).drop("record_id")
    expanded = SkewAwareLookup(materialize(neighbours), "copies").join(
        fingerprints.select("copies", "record_id")
    )
    return expanded.select(
        "record_id", *group_columns, "rank", "related_record_id", "weight"
    )


def find_related(
    model: LsaModel, tasks: DataFrame, top_n: int = TOP_N, exact: bool = True
) -> DataFrame:
    """Return ``(id, rank, related_record_id, related_id, weight)`` rows per distinct task ``id``.

    The weight is the cosine similarity in concept space. A document can be its own neighbour.
    Unknown ids and documents without a vector produce no rows. With ``exact=False``, a few percent
    of the neighbours may be missed, but the search is much cheaper on a large corpus.
    """
    requested = resolve_task_ids(tasks, model.matrix.documents)
    search = nearest_by_cosine if exact else nearly_nearest
    return _find_neighbours_by_id(
        model.document_vectors.drop("norm"), requested, top_n, search
    )


def find_related_by_row_index(
    model: LsaModel, row_indices: DataFrame, top_n: int = TOP_N
) -> DataFrame:
    """Like :func:`find_related`, but look up documents by their matrix row index, ``doc_idx``."""
    requested = resolve_documents(
        row_indices.select("doc_idx").distinct(), model.matrix.document_index
    )
    vectors = model.document_vectors.drop("norm")
    queries = (
        materialize(requested.drop("id")).join(vectors, "record_id").drop("record_id")
    )
    neighbours = nearest_by_cosine(
        queries, vectors.withColumnsRenamed(_NEIGHBOUR_RENAMES), top_n
    )
    return neighbours.select("doc_idx", *LIST_COLUMNS)


def find_related_for_tasks(
    model: LsaModel, tasks: DataFrame, top_n: int = TOP_N, exact: bool = True
) -> DataFrame:
    """Join each row of ``tasks`` to the neighbours of its ``id``, computed once per id."""
    neighbour_lookup = SkewAwareLookup(
        materialize(find_related(model, tasks, top_n, exact)), "id"
    )
    return neighbour_lookup.join(tasks).select(*tasks.drop("id").columns, *LIST_COLUMNS)


def find_related_by_tfidf(
    matrix: TermMatrix, tasks: DataFrame, top_n: int = TOP_N
) -> DataFrame:
    """Like :func:`find_related`, but rank documents sharing a term by TF-IDF cosine similarity."""
    vectors = normalize_rows(matrix.rows).select(
        "record_id", "id", "indices", "weights"
    )
    return _find_neighbours_by_id(
        vectors, resolve_task_ids(tasks, matrix.documents), top_n, nearest_sparse
    )


def get_most_requested_id(model: LsaModel, tasks: DataFrame) -> DataFrame:
    """Return the most frequent ``id`` in ``tasks``, among those that have a document vector."""
    return (
        get_canonical_records(model.matrix.documents)
        .join(tasks.groupBy("id").count(), "id")
        .join(model.document_vectors.select("record_id"), "record_id", "left_semi")
        .orderBy(desc("count"), desc("record_id"))
        .limit(1)
        .select("id")
    )


def with_titles(neighbours: DataFrame, corpus: DataFrame) -> DataFrame:
    """Add the ``related_title`` of each neighbour."""
    neighbours = materialize(neighbours)
    key = "related_record_id"
    titles = corpus.select("record_id", "title").toDF(key, "related_title")
    return SkewAwareLookup(
        materialize(filter_by_keys(titles, neighbours.select(key))), key
    ).join(neighbours)


def find_related_for_all(
    model: LsaModel, top_n: int = TOP_N, exact: bool = True
) -> DataFrame:
    """Return ``(record_id, rank, related_record_id, weight)`` for every document with a vector.

    With ``exact=False`` the search is much cheaper, but may miss a few percent of the neighbours.
    """
    vectors = model.document_vectors.select("record_id", "vec")
    return _find_all_neighbours(vectors, top_n, exact=exact)


def _vectors_with_attributes(model: LsaModel, attributes: DataFrame) -> DataFrame:
    """Join the document vectors to ``attributes``, dropping records with any null attribute."""
    non_null_attributes = broadcast_if_small(attributes.dropna())
    return model.document_vectors.select("record_id", "vec").join(
        non_null_attributes, "record_id"
    )


def find_related_within_group(
    model: LsaModel, groups: DataFrame, group_key: str, top_n: int = TOP_N
) -> DataFrame:
    """Find each document's nearest neighbours among those with the same ``group_key`` value."""
    members = _vectors_with_attributes(model, groups.select("record_id", group_key))
    return _find_all_neighbours(members, top_n, within=group_key)


def find_related_answered_earlier(
    model: LsaModel, questions: DataFrame, top_n: int = TOP_N
) -> DataFrame:
    """For each unanswered question, find the nearest answered ones that were asked before it."""
    vectors = materialize(
        _vectors_with_attributes(
            model, questions.select("record_id", "answered", "asked_at")
        )
    )
    unanswered = vectors.filter(~col("answered")).drop("answered")
    answered = (
        vectors.filter("answered")
        .drop("answered")
        .withColumnsRenamed(_NEIGHBOUR_RENAMES)
    )
    neighbours = nearest_by_cosine(
        unanswered, answered, top_n, restriction=earlier_only("asked_at")
    )
    return neighbours.select("record_id", "rank", "related_record_id", "weight")


def find_related_to_rows(
    model: LsaModel, rows: DataFrame, key: str, top_n: int = TOP_N
) -> DataFrame:
    """Fold in the TF-IDF ``rows`` of unseen texts and find the model's nearest documents to each."""
    queries = materialize(model.fold_in(rows).select(key, "vec"))
    documents = model.document_vectors.select("record_id", "vec").withColumnsRenamed(
        _NEIGHBOUR_RENAMES
    )
    neighbours = nearest_by_cosine(queries, documents, top_n)
    return neighbours.select(key, "rank", "related_record_id", "weight")


def _normalize_vectors(vectors: DataFrame, min_norm: float) -> DataFrame:
    """L2-normalize ``vec``, keeping only rows whose norm is finite and above ``min_norm``."""
    norm = col("norm")
    is_valid = (norm > min_norm) & (norm < float("inf"))
    unit_vector = when(is_valid, scale_vector(col("vec"), 1 / norm))
    valid_vectors = vectors.withColumn("norm", length(col("vec"))).filter(is_valid)
    return valid_vectors.withColumn("vec", unit_vector).drop("norm")


def find_similar_groups(
    model: LsaModel, groups: DataFrame, group_key: str, top_n: int = TOP_N
) -> DataFrame:
    """For each group, find the most similar other groups by their mean document vectors."""
    centroid = vector_to_array(Summarizer.mean(array_to_vector("vec")))
    members = _vectors_with_attributes(model, groups.select("record_id", group_key))
    means = members.groupBy(group_key).agg(
        centroid.alias("vec"), count("*").alias("documents")
    )
    centroids = _normalize_vectors(materialize(means), ZERO_TOLERANCE)
    neighbour_key = f"similar_{group_key}"
    neighbours = nearest(
        centroids.withColumn("itself", array(group_key)),
        centroids.select(col(group_key).alias(neighbour_key), "vec"),
        top_n,
        restriction=exclude_listed("itself"),
        ties_to_lower=True,
    )
    return neighbours.select(group_key, "rank", neighbour_key, "weight", "documents")


def find_similar_vectors(
    vectors: DataFrame, key: str, vector_column: str, top_n: int = TOP_N
) -> DataFrame:
    """Find nearest neighbours by cosine similarity, comparing only ``vectors`` of equal dimension.

    Vectors that are null, zero or contain an entry that is not a finite number are excluded.
    """
    input_vectors = vectors.select(
        col(key).alias("record_id"),
        col(vector_column).cast("array<double>").alias("vec"),
    )
    unit_vectors = _normalize_vectors(input_vectors, 0.0).withColumn(
        "dimension", size("vec")
    )
    neighbours = _find_all_neighbours(unit_vectors, top_n, within="dimension").drop(
        "dimension"
    )
    return neighbours.toDF(key, "rank", f"related_{key}", "weight")
