"""Tokenize, lemmatize and filter raw text into terms.

Every function takes a DataFrame with ``title`` and ``text``. The remaining columns must together
form a unique key and are passed through to the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
)

from conceptspace.defaults import MIN_DOCUMENT_TERMS, MIN_TERM_LENGTH
from conceptspace.functions.text import (
    TOKEN_PATTERN,
    is_alphanumeric,
    has_min_length,
    tokens,
)
from conceptspace.operators.joins import SkewAwareLookup
from conceptspace.operators.partitioning import rebalance_small_scan

TEXT_COLUMNS = ("title", "text")
_FILTER_RULES = ("too_short", "stopped", "not_alphanumeric")


class Lexicon:
    """Language resources for a corpus: a stop list ``(value)`` and a dictionary ``(form, lemma)``.

    Both are optional. Forms must be lowercase and unique. The other arguments set the token
    pattern, the minimum term length and the minimum number of terms per document. With
    ``stop_any_case``, stop word matching is case-insensitive.
    """

    def __init__(
        self,
        stop_words: DataFrame | None = None,
        lemma_forms: DataFrame | None = None,
        *,
        token_pattern: str = TOKEN_PATTERN,
        min_term_length: int = MIN_TERM_LENGTH,
        min_document_terms: int = MIN_DOCUMENT_TERMS,
        stop_any_case: bool = False,
    ):
        if min_document_terms < 1:
            raise ValueError("a document needs at least one term")
        self.token_pattern = token_pattern
        self.min_term_length = min_term_length
        self.min_document_terms = min_document_terms
        self._compared = lower if stop_any_case else col
        self._stop_words = self._lemmas = None
        if stop_words is not None:
            words = stop_words.select(
                self._compared("value").alias("stop_word")
            ).distinct()
            self._stop_words = SkewAwareLookup(
                words.withColumn("stopped", lit(True)), "stop_word"
            )
        if lemma_forms is not None:
            self._lemmas = SkewAwareLookup(lemma_forms.select("form", "lemma"), "form")

    def lemmatize(self, words: DataFrame) -> DataFrame:
        """Add ``lemma`` and ``in_dictionary``. An unknown ``token`` is used as its own lemma."""
        if self._lemmas is None:
            return words.withColumns(
                {"lemma": col("token"), "in_dictionary": lit(False)}
            )
        joined = self._lemmas.join(words.withColumn("form", lower("token")), "left")
        return joined.select(
            *words.columns,
            coalesce("lemma", "token").alias("lemma"),
            col("lemma").isNotNull().alias("in_dictionary"),
        )

    def mark_stop_words(self, lemmas: DataFrame) -> DataFrame:
        """Add a ``stopped`` flag indicating whether ``lemma`` is in the stop list."""
        if self._stop_words is None:
            return lemmas.withColumn("stopped", lit(False))
        keyed = lemmas.withColumn("stop_word", self._compared("lemma"))
        joined = self._stop_words.join(keyed, "left").drop("stop_word")
        return joined.withColumn("stopped", col("stopped").isNotNull())

    def rejection(self) -> Column:
        """Return the first filter rule that rejects ``lemma``, or null. Requires ``stopped``."""
        return (
            when(~has_min_length(col("lemma"), self.min_term_length), "too_short")
            .when(col("stopped"), "stopped")
            .when(~is_alphanumeric(col("lemma")), "not_alphanumeric")
        )


def _passthrough_columns(texts: DataFrame) -> list[str]:
    return [column for column in texts.columns if column not in TEXT_COLUMNS]


def _repartition_by_key(
    texts: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Repartition by key before exploding, so that regrouping tokens needs no further shuffle.

    A text is smaller than its token rows, which makes this the cheapest place for the shuffle.
    """
    keys = _passthrough_columns(texts)
    return (
        texts.repartition(num_partitions, *keys)
        if num_partitions
        else texts.repartition(*keys)
    )


def _explode_lemmas(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return one row per token, title first. A text without tokens yields one null-token row."""
    words = posexplode_outer(
        tokens(concat_ws(" ", *TEXT_COLUMNS), lexicon.token_pattern)
    )
    lemmas = lexicon.lemmatize(
        texts.select(*_passthrough_columns(texts), words.alias("pos", "token"))
    )
    return lexicon.mark_stop_words(lemmas).withColumn("rejection", lexicon.rejection())


def _is_term() -> Column:
    return col("token").isNotNull() & col("rejection").isNull()


def unpivot_text_fields(texts: DataFrame) -> DataFrame:
    """Unpivot title and text into rows, with the name in ``field`` and the value in ``content``."""
    return rebalance_small_scan(texts).unpivot(
        _passthrough_columns(texts), list(TEXT_COLUMNS), "field", "content"
    )


def tokenize(texts: DataFrame, pattern: str = TOKEN_PATTERN) -> DataFrame:
    """Return one row per ``token``, with its ``field`` (title or text) and ``pos`` within it."""
    words = posexplode(tokens(col("content"), pattern)).alias("pos", "token")
    return unpivot_text_fields(texts).select(
        *_passthrough_columns(texts), "field", words
    )


def lemmatize(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return ``(token, lemma, in_dictionary, occurrences)`` for each distinct token."""
    words = tokenize(texts, lexicon.token_pattern)
    counts = words.groupBy("token").agg(count("*").alias("occurrences"))
    return lexicon.lemmatize(counts).select(
        "token", "lemma", "in_dictionary", "occurrences"
    )


def extract_terms(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Extract each row's ``terms``, preserving order and duplicates.

    A term is an alphanumeric lemma that meets the minimum length and is not a stop word. It is
    lowercased only after these checks.
    """
    return remove_stop_words(texts, lexicon).drop("removed")


def remove_stop_words(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Like :func:`extract_terms`, but also count the terms ``removed`` by the stop list."""
    term_with_pos = when(_is_term(), struct("pos", lower("lemma").alias("term")))
    is_removed = (col("rejection") == "stopped") & is_alphanumeric(col("lemma"))
    return (
        _explode_lemmas(_repartition_by_key(texts), lexicon)
        .groupBy(*_passthrough_columns(texts))
        .agg(
            sort_array(collect_list(term_with_pos))["term"].alias("terms"),
            count_if(is_removed).cast("int").alias("removed"),
        )
    )


def drop_short_documents(
    terms: DataFrame, min_terms: int = MIN_DOCUMENT_TERMS
) -> DataFrame:
    """Filter the output of :func:`extract_terms` to rows with at least ``min_terms`` terms."""
    return terms.filter(size("terms") >= min_terms)


def build_term_bags(
    texts: DataFrame, lexicon: Lexicon, num_partitions: int | None = None
) -> DataFrame:
    """Build a bag of words per document, returning ``n_terms`` and a ``bag`` of ``(term, tf)``.

    Rows with fewer than ``lexicon.min_document_terms`` terms, including duplicates, are dropped.
    ``num_partitions`` defaults to the session's shuffle partition count.
    """
    keys = _passthrough_columns(texts)
    return (
        _explode_lemmas(_repartition_by_key(texts, num_partitions), lexicon)
        .filter(_is_term())
        .groupBy(*keys, lower("lemma").alias("term"))
        .agg(count("*").alias("tf"))
        .groupBy(*keys)
        .agg(
            F.sum("tf").alias("n_terms"),
            collect_list(struct("term", "tf")).alias("bag"),
        )
        .filter(col("n_terms") >= lexicon.min_document_terms)
    )


def count_filtered_tokens(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count the tokens each filter rule removes per row, and flag whether the row is ``kept``.

    A token counts under the first rule that applies, or else under ``n_terms``.
    """
    conditions = {
        "n_tokens": col("token").isNotNull(),
        **{rule: col("rejection") == rule for rule in _FILTER_RULES},
        "n_terms": _is_term(),
    }
    return (
        _explode_lemmas(rebalance_small_scan(texts), lexicon)
        .groupBy(*_passthrough_columns(texts))
        .agg(
            *(
                count_if(condition).cast("int").alias(name)
                for name, condition in conditions.items()
            )
        )
        .withColumn("kept", col("n_terms") >= lexicon.min_document_terms)
    )


def measure_stop_list_effect(
    texts: DataFrame, stop_words: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Return ``(word, n_lines, usable, removed)`` for each distinct stop list entry.

    An entry is usable if it passes the other filter rules. ``removed`` counts the tokens it drops.
    """
    word = col("word")
    entries = stop_words.groupBy(col("value").alias("word")).agg(
        count("*").alias("n_lines")
    )
    lemmas = lemmatize(texts, lexicon).withColumnRenamed("lemma", "word")
    occurrences = (
        lemmas.join(entries, "word", "left_semi")
        .groupBy("word")
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    is_usable = has_min_length(word, lexicon.min_term_length) & is_alphanumeric(word)
    return entries.join(occurrences, "word", "left").select(
        "word",
        "n_lines",
        is_usable.alias("usable"),
        coalesce(when(is_usable, col("occurrences")), lit(0)).alias("removed"),
    )
