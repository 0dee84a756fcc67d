"""Find benchmark items that have leaked into a corpus, verbatim or paraphrased.

Every passage of every document is compared with the items' passages in a latent semantic space.
If the cosine similarity is high enough, or the two share an n-gram, the item is aligned with the
text around that passage, so a verbatim leak is found regardless of its context. Search and
alignment run in the task that reads the document, so they shuffle no text, and neither a heavily
duplicated document nor a frequently leaked item causes skew. The items are sent to the tasks in
blocks of bounded size.
"""

import functools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from conceptspace.llm.alignment import AlignmentPattern
from conceptspace.llm.batches import (
    concat_ranges,
    run_boundaries,
    split_batches_by_text_size,
)
from conceptspace.llm.latent_space import (
    CORPUS_BLOCK_TERMS,
    QUERY_BLOCK_TERMS,
    RANK,
    LatentSpace,
    fit_latent_space,
)
from conceptspace.llm.passages import NUM_SLOTS, Passages
from conceptspace.llm.rows import (
    ROW_KEY,
    join_findings,
    join_list_findings,
    select_keyed_texts,
    text_or_empty,
    temp_column_name,
)
from conceptspace.sources.scratch import materialize, short_lived_tables

BLOCK_BYTES = 1 << 20

_LEAK_FIELDS = {
    "item_id": "bigint",
    "cosine": "double",
    "coverage": "double",
    "evidence": "string",
}
_MAX_COSINES_PER_BATCH = 1 << 20
_MAX_PASSAGES_PER_BATCH = 4096


class LeakCriteria(NamedTuple):
    """Thresholds that decide whether an item counts as leaked.

    A passage is a candidate if it reaches ``min_cosine`` with one of the item's passages, or shares
    ``min_matched`` consecutive terms with the item (all terms, for a shorter item). The surrounding
    text must then satisfy one of these rules:

    - ``subsequence``: it contains ``min_coverage`` of the item's terms, in order.
    - ``answer``: it contains ``answered_coverage`` of them, in order, and the whole answer.
    - ``run``: it contains ``run_terms`` consecutive terms of the item.

    The first two also require ``min_matched`` terms (all, for a shorter item) and ``min_weight`` of
    the total weight of the item's distinct terms, which stop words alone do not reach. If an item
    has no answer, its last ``answer_terms`` terms are used instead. Items shorter than
    ``min_item_terms`` match by chance and are ignored. Items of ``section_terms`` or more are
    evaluated in shorter sections, any of which may count as a leak.
    """

    min_cosine: float = 0.25
    min_coverage: float = 0.6
    answered_coverage: float = 0.4
    run_terms: int = 13
    min_matched: int = 8
    min_weight: float = 0.4
    answer_terms: int = 5
    min_item_terms: int = 5
    section_terms: int = 256


class _BenchmarkItem:
    """A benchmark item or a section of one, prepared for alignment."""

    def __init__(
        self,
        terms: np.ndarray,
        answer: np.ndarray,
        weights: np.ndarray,
        criteria: LeakCriteria,
    ):
        self.criteria = criteria
        self.text = AlignmentPattern(terms.tolist())
        self.answer = AlignmentPattern(
            (answer if len(answer) else terms[-criteria.answer_terms :]).tolist()
        )
        self.weights = dict(
            zip(terms.tolist(), np.abs(weights[terms % NUM_SLOTS]).tolist())
        )
        self.min_weight = criteria.min_weight * sum(self.weights.values())

    def surroundings(self, terms: np.ndarray, start: int) -> list[int]:
        """Return the window of ``terms`` that could hold the item and its answer near ``start``."""
        padding = 2 * QUERY_BLOCK_TERMS + self.text.length // 3
        end = (
            start + CORPUS_BLOCK_TERMS + self.text.length + self.answer.length + padding
        )
        return terms[max(start - padding, 0) : end].tolist()

    def judge(self, terms: list[int]) -> tuple[float, str] | None:
        """Return ``(coverage, evidence)`` if ``terms`` meet the leak criteria, otherwise ``None``.

        Coverage is the fraction of the item's terms that appear in ``terms`` in order.
        """
        criteria, length = self.criteria, self.text.length
        num_matched = self.text.common_subsequence(terms)
        if num_matched < min(criteria.min_matched, length):
            return None
        coverage = num_matched / length
        if (
            sum(self.weights[term] for term in self.weights.keys() & terms)
            >= self.min_weight
        ):
            if coverage >= criteria.min_coverage:
                return coverage, "subsequence"
            has_answer = self.answer.shares_run(terms, self.answer.length)
            if has_answer and coverage >= criteria.answered_coverage:
                return coverage, "answer"
        return (
            (coverage, "run")
            if self.text.shares_run(terms, criteria.run_terms)
            else None
        )


class _NgramIndex:
    """Inverted index from the hash of an n-gram of ``length`` terms to the probes it starts in."""

    def __init__(self, length: int, hashes: np.ndarray, probes: np.ndarray):
        hashes, probes = np.unique([hashes.view(np.int64), probes], axis=1)
        self.length = length
        self.probes = probes
        self.borders = run_boundaries(hashes)
        self.hashes = hashes[self.borders[:-1]]

    def find(self, passages: Passages) -> np.ndarray:
        """Return the distinct ``(passage, n-gram)`` matches as two rows, sorted by passage."""
        rows, hashes = passages.runs(self.length)
        ngram_ids = np.searchsorted(self.hashes, hashes.view(np.int64))
        is_indexed = self.hashes.take(ngram_ids, mode="clip") == hashes.view(np.int64)
        return np.unique([rows[is_indexed], ngram_ids[is_indexed]], axis=1)

    def pairs(
        self, matches: np.ndarray, start: int, end: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(passage - start, probe)`` for the ``matches`` in passages ``start`` to ``end``."""
        rows, ngram_ids = matches[:, slice(*np.searchsorted(matches[0], [start, end]))]
        counts = self.borders[ngram_ids + 1] - self.borders[ngram_ids]
        return (
            np.repeat(rows - start, counts),
            self.probes[concat_ranges(self.borders[ngram_ids], counts)],
        )


class _LeakScanner:
    """Scans batches of documents for one block of benchmark items."""

    def __init__(self, items: pa.Table, space: LatentSpace, criteria: LeakCriteria):
        self.space, self.criteria = space, criteria
        self.item_ids = items["item_id"].combine_chunks()
        self.passages = Passages.of(items["text"].combine_chunks(), QUERY_BLOCK_TERMS)
        self.answers = Passages.of(items["answer"].combine_chunks(), QUERY_BLOCK_TERMS)
        self._prepared: dict[tuple[int, int], _BenchmarkItem] = {}

        # Divide by the squared norm so that a probe scores 1 against its own passage. Against any
        # other it scores the cosine of their TF-IDF vectors, as far as the latent space preserves it.
        vectors = space.embed(self.passages)
        lengths = np.diff(self.passages.borders)
        squared_norms = np.einsum("ij,ij->i", vectors, vectors)
        squared_norms[squared_norms == 0] = 1
        self.probed = np.flatnonzero(
            lengths[self.passages.texts] >= criteria.min_item_terms
        )
        self.probes = (vectors[self.probed] / squared_norms[self.probed, None]).T.copy()
        self.section_terms = 1 + lengths // (1 + lengths // criteria.section_terms)

        # No leak has fewer terms than this, so every verbatim leak contains an indexed n-gram.
        min_leak_terms = np.minimum(
            lengths, min(criteria.min_matched, criteria.run_terms)
        ).clip(1)
        ngram_lengths = np.where(lengths >= criteria.min_item_terms, min_leak_terms, 0)[
            self.passages.texts
        ]
        self.indexes = []
        for length in np.unique(ngram_lengths[self.probed]).tolist():
            rows, hashes = self.passages.runs(length)
            mask = ngram_lengths[rows] == length
            self.indexes.append(
                _NgramIndex(length, hashes[mask], self.probed.searchsorted(rows[mask]))
            )

    def _section(self, item_idx: int, start: int) -> _BenchmarkItem:
        if (item_idx, start) not in self._prepared:
            end = start + self.section_terms[item_idx] + 2 * QUERY_BLOCK_TERMS
            terms = self.passages.terms_of(item_idx)[start:end]
            answer = self.answers.terms_of(item_idx)
            self._prepared[item_idx, start] = _BenchmarkItem(
                terms, answer, self.space.weights, self.criteria
            )
        return self._prepared[item_idx, start]

    def candidates(self, passages: Passages) -> dict[tuple[int, int, int, int], float]:
        """Return the highest cosine per ``(document, item, section start, estimated match start)``."""
        best_cosines: dict[tuple[int, int, int, int], float] = {}
        batch_size = min(
            1 + _MAX_COSINES_PER_BATCH // (1 + len(self.probed)),
            _MAX_PASSAGES_PER_BATCH,
        )
        ngram_matches = [index.find(passages) for index in self.indexes]
        for start in range(0, len(passages.texts), batch_size):
            cosines = (
                self.space.embed(passages, slice(start, start + batch_size))
                @ self.probes
            )
            is_candidate = cosines >= self.criteria.min_cosine
            for index, matches in zip(self.indexes, ngram_matches):
                is_candidate[index.pairs(matches, start, start + batch_size)] = True
            flat_indices = np.flatnonzero(is_candidate)
            rows, probes = np.divmod(flat_indices, max(len(self.probed), 1))
            rows, probes = rows + start, self.probed[probes]
            items = self.passages.texts[probes]
            probe_starts = self.passages.starts[probes]
            section_offsets = probe_starts % self.section_terms[items]
            keys = [
                passages.texts[rows],
                items,
                probe_starts - section_offsets,
                passages.starts[rows] - section_offsets,
            ]
            for key, cosine in zip(
                zip(*np.array(keys).tolist()), cosines.flat[flat_indices].tolist()
            ):
                best_cosines[key] = max(best_cosines.get(key, 0.0), min(cosine, 1.0))
        return best_cosines

    def leaks(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return the highest-coverage leak for each document and item pair in ``batch``."""
        passages = Passages.of(batch["text"], CORPUS_BLOCK_TERMS)
        best_leaks: dict[tuple[int, int], tuple[float, str, float]] = {}
        for (doc_idx, item_idx, section_start, match_start), cosine in self.candidates(
            passages
        ).items():
            section = self._section(item_idx, section_start)
            if leak := section.judge(
                section.surroundings(passages.terms_of(doc_idx), match_start)
            ):
                best_leaks[doc_idx, item_idx] = max(
                    best_leaks.get((doc_idx, item_idx), ()), (*leak, cosine)
                )
        doc_indices, item_indices = (
            np.array(list(best_leaks), np.int64).reshape(-1, 2).T
        )
        coverages, evidence, cosines = (
            zip(*best_leaks.values()) if best_leaks else ((), (), ())
        )
        return pa.record_batch(
            {name: batch[name].take(doc_indices) for name in ROW_KEY}
            | {
                "item_id": self.item_ids.take(item_indices),
                "cosine": pa.array(cosines, pa.float64()),
                "coverage": pa.array(coverages, pa.float64()),
                "evidence": pa.array(evidence, pa.string()),
            }
        )


def _prepare_benchmark_items(benchmark: DataFrame, answer_col: str | None) -> DataFrame:
    answers = (
        coalesce(col(answer_col).cast("string"), lit("")) if answer_col else lit("")
    )
    return benchmark.select(
        col("item_id").cast("bigint"),
        make_valid_utf8(text_or_empty()).alias("text"),
        make_valid_utf8(answers).alias("answer"),
    ).distinct()


def _blocks(items: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Collect the materialized ``items`` as Arrow tables of about ``block_bytes``, one at a time."""
    total_bytes = items.agg(
        F.sum(octet_length("text") + octet_length("answer") + 8)
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    for block_id in range(num_blocks):
        yield items.filter(
            pmod(xxhash64(*items.columns), lit(num_blocks)) == block_id
        ).toArrow()


def _scan_for_leaks(
    texts: DataFrame, items: pa.Table, space: LatentSpace, criteria: LeakCriteria
) -> DataFrame:
    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(
            _LeakScanner(items, space, criteria).leaks,
            split_batches_by_text_size(batches),
        )

    leak_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _LEAK_FIELDS.items()
    )
    return materialize(
        texts.mapInArrow(
            scan_partition, f"doc_id bigint, text_hash bigint, {leak_schema}"
        )
    )


def _compute_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    answer_col: str | None,
    criteria: LeakCriteria,
    rank: int = RANK,
    fit_passages: int | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    texts = select_keyed_texts(documents).withColumn("text", make_valid_utf8("text"))
    with short_lived_tables(documents.sparkSession) as persist_result:
        items = materialize(_prepare_benchmark_items(benchmark, answer_col))
        space = fit_latent_space(texts, items, rank, fit_passages)
        block_leaks = (
            _scan_for_leaks(texts, block, space, criteria)
            for block in _blocks(items, block_bytes)
        )
        leaks = sort_array(collect_set(struct(*_LEAK_FIELDS))).alias("leaks")
        return persist_result(
            functools.reduce(DataFrame.union, block_leaks).groupBy(*ROW_KEY).agg(leaks)
        )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    answer_col: str | None = None,
    criteria: LeakCriteria = LeakCriteria(),
    rank: int = RANK,
    fit_passages: int | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``leaks`` to ``documents``: a sorted array of ``(item_id, cosine, coverage, evidence)``.

    ``benchmark`` has ``item_id`` and ``text``, and optionally the column named by ``answer_col``.
    Case and punctuation are ignored. ``evidence`` names the ``criteria`` rule that matched. The
    latent space has ``rank`` dimensions and is fitted on all passages, unless ``fit_passages``
    requests a sample from each side. All passages of all texts are searched. Every ``block_bytes``
    of items costs one scan of the corpus.

    Null and empty texts have no leaks, and null or empty items never match. Duplicate rows and rows
    with a null or shared id each get the findings for their own text. Duplicate items count once,
    and tied items are all listed. Empty input gives empty output, and an empty benchmark gives no
    leaks. Other columns pass through, unless named ``leaks``.
    """
    findings = _compute_leaks(
        documents, benchmark, answer_col, criteria, rank, fit_passages, block_bytes
    )
    return join_list_findings(documents, findings, "leaks")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    answer_col: str | None = None,
    criteria: LeakCriteria = LeakCriteria(),
) -> DataFrame:
    """Drop the rows in which ``find_leaks`` finds a leak, without adding any columns."""
    leaks_col = temp_column_name()
    findings = _compute_leaks(
        documents, benchmark, answer_col, criteria
    ).withColumnRenamed("leaks", leaks_col)
    return (
        join_findings(documents, findings)
        .filter(col(leaks_col).isNull())
        .drop(leaks_col)
    )
