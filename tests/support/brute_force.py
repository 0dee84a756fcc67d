"""Reference implementation in plain Python and dense NumPy, sharing no code with the library."""

import json
from collections import Counter
from functools import cached_property

import numpy as np
import pyarrow.parquet as pq
import regex

TOKEN = regex.compile(r"[\p{L}\p{Nd}]+(?:[.\-_'][\p{L}\p{Nd}]+)*")
ALPHANUMERIC = regex.compile(r"[\p{L}\p{Nd}]*")


def lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("...i,...i->...", vectors, vectors))


def normalize_embeddings(
    embeddings: np.ndarray, source_norms: np.ndarray | None = None
) -> np.ndarray:
    """L2-normalize the embeddings, returning NaN for those with a zero or negligible norm."""
    norms = lengths(embeddings)
    min_norm = (
        0
        if source_norms is None
        else np.where(source_norms, 1e-6 * source_norms, np.inf)
    )
    return embeddings / np.where(norms > min_norm, norms, np.nan)[..., None]


def top_n_indices(scores: np.ndarray, top_n: int = 10) -> np.ndarray:
    """Return the indices of the highest non-NaN scores, breaking ties by lowest index."""
    order = np.argsort(-np.round(scores, 9), kind="stable")[:top_n]
    return order[~np.isnan(scores[order])]


def parse_object(line: str) -> dict | None:
    """Parse a line as a JSON object, returning None if it is malformed or not an object."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def parse_export_line(line: str) -> tuple:
    """Parse one export line into ``(status, id, title, text)``."""
    fields = parse_object(line)
    if fields is None:
        return "malformed", None, None, None
    id_, title, text = (fields.get(name) for name in ("id", "title", "text"))
    if not isinstance(id_, str) or not id_:
        return "bad_id", None, None, None
    if not isinstance(title, str | None) or not isinstance(text, str | None):
        return "bad_field", None, None, None
    return "ok", id_, title or "", text or ""


class BruteForceModel:
    """Reference LSA model. Documents are sorted by descending key, so ties go to earlier rows."""

    def __init__(
        self,
        questions,
        stop_words=(),
        lemmas=None,
        vocabulary_size=50_000,
        concepts=500,
    ):
        self.questions = questions
        self.stop_words = set(stop_words)
        self.lemmas = lemmas or {}
        self.concepts = concepts
        sorted_questions = sorted(questions, key=lambda row: -row["record_id"])
        rows_with_bags = [
            (row, Counter(self.terms_of(row))) for row in sorted_questions
        ]
        self.documents = [row for row, bag in rows_with_bags if bag.total() >= 2]
        self.bags = [bag for _, bag in rows_with_bags if bag.total() >= 2]
        self.records = [row["record_id"] for row in self.documents]
        self.row_of = {record_id: row for row, record_id in enumerate(self.records)}
        self.owner_of = {
            row["id"]: self.row_of[row["record_id"]] for row in self.documents[::-1]
        }
        self.owner_of.pop(None, None)
        self.counts = Counter(term for bag in self.bags for term in bag.elements())
        self.doc_freq = Counter(term for bag in self.bags for term in bag)
        self.ranked_terms = sorted(
            self.counts, key=lambda term: (-self.counts[term], term)
        )
        self.vocabulary = self.ranked_terms[:vocabulary_size]
        self.column_of = {term: column for column, term in enumerate(self.vocabulary)}

    def lemmas_of(self, row) -> list[str]:
        tokens = TOKEN.findall(row["title"] or "") + TOKEN.findall(row["text"] or "")
        return [self.lemmas.get(token.lower(), token) for token in tokens]

    def terms_of(self, row) -> list[str]:
        return [
            lemma.lower()
            for lemma in self.lemmas_of(row)
            if len(lemma) >= 3
            and lemma not in self.stop_words
            and ALPHANUMERIC.fullmatch(lemma)
        ]

    def idf(self, term: str) -> float:
        return float(np.log((len(self.documents) + 1) / (self.doc_freq[term] + 1)))

    def weights(self, bag: Counter) -> np.ndarray:
        row = np.zeros(len(self.vocabulary))
        for term in bag.keys() & self.column_of.keys():
            row[self.column_of[term]] = bag[term] * self.idf(term)
        return row

    @cached_property
    def a(self) -> np.ndarray:
        rows = [self.weights(bag) for bag in self.bags]
        return np.reshape(rows, (len(self.bags), len(self.vocabulary)))

    @cached_property
    def decomposition(self) -> tuple[np.ndarray, np.ndarray]:
        v, sigma, _ = np.linalg.svd(self.a.T, full_matrices=False)
        rank = min(self.concepts, np.sum(sigma > 1e-6 * sigma.max(initial=0)))
        signs = [
            np.sign(column[np.argmax(np.round(np.abs(column), 9))])
            for column in v.T[:rank]
        ]
        return sigma[:rank], v[:, :rank] * signs

    @property
    def sigma(self) -> np.ndarray:
        return self.decomposition[0]

    @property
    def v(self) -> np.ndarray:
        return self.decomposition[1]

    @cached_property
    def embeddings(self) -> np.ndarray:
        return self.a @ self.v

    @cached_property
    def vectors(self) -> np.ndarray:
        return normalize_embeddings(self.embeddings, lengths(self.a))

    @cached_property
    def has_vector(self) -> np.ndarray:
        return lengths(self.vectors) > 0

    @cached_property
    def cosines(self) -> np.ndarray:
        return np.where(self.has_vector, self.vectors @ self.vectors.T, np.nan)

    @cached_property
    def tfidf_vectors(self) -> np.ndarray:
        return normalize_embeddings(self.a)

    @cached_property
    def term_vectors(self) -> np.ndarray:
        return normalize_embeddings(self.v * self.sigma, lengths(self.a.T))

    def embed(self, bag: Counter) -> tuple[float, np.ndarray]:
        """Embed a new bag of words and return its norm and unit vector."""
        weights = self.weights(bag)
        nonzero = np.flatnonzero(weights)
        embedding = weights[nonzero] @ self.v[nonzero]
        return lengths(embedding), normalize_embeddings(embedding, lengths(weights))

    def tfidf_cosines(self, bag: Counter) -> np.ndarray:
        """Return the cosine similarity to each document, or NaN if no weighted term is shared."""
        weights = self.weights(bag)
        nonzero = np.flatnonzero(weights)
        cosines = (
            self.tfidf_vectors[:, nonzero] @ normalize_embeddings(weights)[nonzero]
        )
        return np.where(cosines > 0, cosines, np.nan)

    def labels(self, *columns: str) -> list[tuple]:
        return [tuple(row[column] for column in columns) for row in self.documents]

    def scores_by_id(self, id_: str | None) -> np.ndarray:
        return self.cosines[self.owner_of[id_]] if id_ in self.owner_of else np.zeros(0)

    def statistics(self) -> list[tuple]:
        return [
            (term, n, self.doc_freq[term], self.idf(term))
            for term, n in self.counts.items()
        ]


class BruteForceForum(BruteForceModel):
    """Reference model built from a folder of forum tables, with access to the auxiliary tables."""

    def __init__(self, folder: str, **model_params):
        self.folder = folder
        stop_words = [row["value"] for row in self.table("stop_words")]
        lemmas = {row["form"]: row["lemma"] for row in self.table("lemma_forms")}
        super().__init__(self.table("questions"), stop_words, lemmas, **model_params)

    def table(self, name: str) -> list[dict]:
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    def model_of(self, questions, **model_params) -> BruteForceModel:
        return BruteForceModel(questions, self.stop_words, self.lemmas, **model_params)

    @cached_property
    def changes(self) -> list[dict]:
        """Change events deduplicated by ``change_id``, oldest first."""
        distinct = {row["change_id"]: row for row in self.table("question_changes")}
        return sorted(
            distinct.values(), key=lambda row: (row["changed_at"], row["change_id"])
        )

    @cached_property
    def latest_changes(self) -> dict[int, dict]:
        return {row["record_id"]: row for row in self.changes}

    @cached_property
    def changed_documents(self) -> list[tuple[dict, Counter]]:
        bags = [
            (row, Counter(self.terms_of(row)))
            for row in self.changes
            if row["op"] != "delete"
        ]
        return [(row, bag) for row, bag in bags if bag.total() >= 2]

    @cached_property
    def merged(self) -> BruteForceModel:
        """The model of the corpus after applying all changes."""
        records = {
            row["record_id"]: row for row in self.questions
        } | self.latest_changes
        return self.model_of(
            [row for row in records.values() if row.get("op") != "delete"]
        )

    @cached_property
    def searches(self) -> dict[int, Counter]:
        rows = self.table("keyword_queries")
        return {row["query_id"]: Counter(set(row["terms"] or [])) for row in rows}

    @cached_property
    def requested_terms(self) -> dict[str, int]:
        requested = {row["term"] for row in self.table("term_requests")}
        return {
            term: self.column_of[term] for term in requested & self.column_of.keys()
        }

    @cached_property
    def requested_rows(self) -> dict[str, int]:
        requested = {row["id"] for row in self.table("related_tasks")}
        return {id_: self.owner_of[id_] for id_ in requested & self.owner_of.keys()}
