"""Detect license text by diagonal voting, using only built-in Spark SQL functions.

Each word trigram in a document is joined on its hash to its occurrences in the templates. Copied
text produces many hits on one diagonal (document position minus template position), and each
inserted or deleted word shifts the remaining hits to an adjacent diagonal. Nearby diagonals are
merged into a span, which is verified by its edit distance to the template.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    decode,
    desc,
    explode,
    flatten,
    floor,
    get,
    greatest,
    lag,
    least,
    length,
    levenshtein,
    lit,
    lpad,
    posexplode,
    raise_error,
    regexp_extract_all,
    row_number,
    rpad,
    size,
    sort_array,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from conceptspace.llm.license_templates import build_default_templates
from conceptspace.llm.rows import ROW_KEY, join_list_findings, select_keyed_texts
from conceptspace.operators.joins import SkewAwareLookup
from conceptspace.sources.scratch import materialize, short_lived_tables

# A word is a sequence of ASCII letters, ASCII digits or non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
NGRAM_SIZE = 3

# Base code point for encoding each distinct template word as one character, so that Levenshtein
# distance counts word edits.
_FIRST_SYMBOL = 0x10000
_UNKNOWN_SYMBOL = "?"


def _words(text_col: str) -> Column:
    lowercased = translate(text_col, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)


def _extract_ngrams(texts: DataFrame, ngram_size: int, *keep_cols: str) -> DataFrame:
    """Explode ``words`` into one row per n-gram: ``keep_cols`` plus ``(position, gram, hash)``."""
    num_ngrams = greatest(size("words") - ngram_size + 1, lit(0))
    shifted = (F.slice("words", shift + 1, num_ngrams) for shift in range(ngram_size))
    ngrams = texts.select(
        *keep_cols, posexplode(arrays_zip(*shifted)).alias("position", "gram")
    )
    return ngrams.withColumn("hash", xxhash64("gram"))


def _encode_templates(templates: DataFrame, ngram_size: int) -> DataFrame:
    """Tokenize and encode ``templates`` for matching.

    Adds ``words``, ``spelling`` (one character per word) and ``drift`` (the maximum edit distance).
    """

    def encode_word(word: Column) -> Column:
        code_point = array_position("words", word) + _FIRST_SYMBOL
        return decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32")

    too_short_error = raise_error(
        concat("template", lit(f": fewer than {ngram_size} words"))
    )
    words = when(size(_words("text")) >= ngram_size, _words("text")).otherwise(
        too_short_error
    )
    # Round off floating-point error: 50 words at 0.9 similarity would allow just under five edits.
    max_edits = floor(F.round((1 - col("min_similarity")) * size("words"), 6))
    return (
        templates.dropna(subset=["template", "label", "text", "min_similarity"])
        .select("template", "label", "min_similarity", words.alias("words"))
        .distinct()
        .withColumn("spelling", array_join(transform("words", encode_word), ""))
        .withColumn("drift", max_edits)
    )


def _find_diagonal_hits(
    documents: DataFrame, templates: DataFrame, ngram_size: int
) -> DataFrame:
    """Collect matching n-grams as ``hits`` for each document, template and diagonal."""
    template_ngrams = _extract_ngrams(
        templates, ngram_size, "template", "spelling", "drift"
    ).select(
        "hash",
        "template",
        "drift",
        col("gram").alias("template_gram"),
        col("position").alias("place"),
        substring("spelling", col("position") + 1, ngram_size).alias("symbols"),
        least(length("spelling") - ngram_size + 1, lit(2)).alias("min_votes"),
    )
    texts = select_keyed_texts(documents).withColumn("words", _words("text"))
    return (
        SkewAwareLookup(materialize(template_ngrams), "hash")
        .join(_extract_ngrams(texts, ngram_size, *ROW_KEY))
        .withColumn("diagonal", col("position") - col("place"))
        .withColumn(
            "hit",
            when(col("gram") == col("template_gram"), struct("position", "symbols")),
        )
        .groupBy(*ROW_KEY, "template", "drift", "min_votes", "diagonal")
        .agg(collect_set("hit").alias("hits"))
        .filter(size("hits") >= col("min_votes"))
    )


def _merge_diagonals(diagonals: DataFrame, ngram_size: int) -> DataFrame:
    """Merge diagonals within the template's ``drift`` and encode the span covered by their hits.

    A large gap tolerance can merge spurious hits into a good match, so spans are also generated
    for every smaller tolerance.
    """
    template_window = Window.partitionBy(*ROW_KEY, "template")
    gap = col("diagonal") - lag("diagonal").over(template_window.orderBy("diagonal"))
    gap_tolerance = when(col("gap") <= col("drift"), col("gap")).otherwise(0)
    band_window = Window.partitionBy(*ROW_KEY, "template", "bridged").orderBy(
        "diagonal"
    )

    def encode_hit(hit: Column, index: Column) -> Column:
        distance_to_next = get("hits", index + 1)["position"] - hit["position"]
        return rpad(
            hit["symbols"], coalesce(distance_to_next, lit(ngram_size)), _UNKNOWN_SYMBOL
        )

    return (
        diagonals.withColumn("gap", gap)
        .withColumn("bridged", collect_set(gap_tolerance).over(template_window))
        .withColumn("bridged", explode("bridged"))
        .withColumn("band", count_if(col("gap") > col("bridged")).over(band_window))
        .groupBy(*ROW_KEY, "template", "bridged", "band")
        .agg(sort_array(flatten(collect_list("hits"))).alias("hits"))
        .select(
            *ROW_KEY,
            "template",
            col("hits")[0]["position"].alias("start"),
            array_join(transform("hits", encode_hit), "").alias("found"),
        )
    )


def _verify_matches(spans: DataFrame, templates: DataFrame) -> DataFrame:
    template_length = length("spelling")
    return (
        SkewAwareLookup(templates.drop("words", "drift"), "template")
        .join(spans)
        .withColumn("edits", levenshtein("found", "spelling"))
        .withColumns(
            {
                "end": col("start") + length("found"),
                "similarity": (template_length - col("edits")) / template_length,
                "evidence": template_length - 2 * col("edits"),
            }
        )
        .filter(col("similarity") >= col("min_similarity"))
    )


def _deduplicate_nested_matches(matches: DataFrame) -> DataFrame:
    """Keep the span with the fewest edits among a template's nested spans, the outermost on ties."""
    span_window = Window.partitionBy(*ROW_KEY, "template").orderBy("start", desc("end"))
    nested_window = Window.partitionBy(*ROW_KEY, "template", "reached")
    rank_window = nested_window.orderBy("edits", "start", desc("end"))
    return (
        matches.withColumn("reached", F.max("end").over(span_window))
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") == 1)
    )


def _resolve_overlapping_notices(matches: DataFrame) -> DataFrame:
    """Keep all phrases, and the notices with the highest ``evidence`` in each overlapping group."""
    span_window = Window.partitionBy(*ROW_KEY, "is_phrase").orderBy("start", "template")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    overlap_window = Window.partitionBy(*ROW_KEY, "is_phrase", "passage")
    return (
        matches.withColumn("is_phrase", col("min_similarity") == 1)
        .withColumn("passage", count_if(col("start") >= prev_max_end).over(span_window))
        .withColumn("most", F.max("evidence").over(overlap_window))
        .filter(col("is_phrase") | (col("evidence") == col("most")))
    )


def find_licenses(
    documents: DataFrame,
    templates: DataFrame | None = None,
    ngram_size: int = NGRAM_SIZE,
) -> DataFrame:
    """Add a ``licenses`` column: a sorted array of ``(start, end, label, template, similarity)``.

    Matching ignores ASCII case and punctuation. Positions are zero-based word offsets, and ``end``
    is exclusive. ``templates`` must follow the schema of ``build_default_templates``, each with its
    own name and at least ``ngram_size`` words; rows containing nulls are ignored.

    ``similarity`` is ``1 - word edits / template length``, where words not covered by an n-gram hit
    count as edits. The edits allowed by ``min_similarity`` may all be consecutive. Templates with a
    ``min_similarity`` of 1 are reported at every occurrence. When other templates overlap, only the
    best match is reported, including ties.

    Texts are not truncated. Duplicate rows and rows with a null or non-unique id each get the
    matches for their own text. Null or empty text has no matches, and empty input returns an empty
    DataFrame. Other columns are preserved, but an existing ``licenses`` column is replaced.
    """
    spark = documents.sparkSession
    templates = build_default_templates(spark) if templates is None else templates
    match = struct("start", "end", "label", "template", "similarity")
    with short_lived_tables(spark) as persist_result:
        templates = materialize(_encode_templates(templates, ngram_size))
        spans = _merge_diagonals(
            _find_diagonal_hits(documents, templates, ngram_size), ngram_size
        )
        findings = persist_result(
            _resolve_overlapping_notices(
                _deduplicate_nested_matches(_verify_matches(spans, templates))
            )
            .groupBy(*ROW_KEY)
            .agg(sort_array(collect_list(match)).alias("licenses"))
        )
    return join_list_findings(documents, findings, "licenses")
