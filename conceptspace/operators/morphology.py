"""Sentence splitting, tagging and lemmatization for a language with no dictionary or trained tagger.

Everything is learned from corpus statistics: function words are the most frequent words, and
inflections are the suffixes of many words whose stem also occurs as a word. Each token is then
classified as inflected or not in its sentence context, using naive Bayes on the word itself and
on the classes of its two neighbours.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    get,
    inline,
    least,
    left,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract,
    right,
    sequence,
    split,
    struct,
    transform,
    when,
)

from conceptspace.functions.text import tokens
from conceptspace.operators.joins import SkewAwareLookup
from conceptspace.operators.terms import unpivot_text_fields
from conceptspace.sources.scratch import materialize

_SENTENCE_BREAK = r"(?<=[.!?])\s|[。！？]|\n\h*+\r?\n"
_LETTERS_ONLY = r"\A\p{L}++\z"
_SIDES = ("previous", "next")

NUM_FUNCTION_WORDS = 100
MAX_ENDING_LENGTH = 4
_MIN_STEM_LENGTH = 2

# A suffix is an inflection if stripping it yields a known word for this fraction of the vocabulary,
# and for at least half of the words that have it. So at most 100 suffixes of each length qualify.
_MIN_ENDING_SHARE = 0.01

# Pseudocount added to every neighbour class, to limit the influence of rare classes.
_SMOOTHING = 5.0


def tokenize_sentences(texts: DataFrame) -> DataFrame:
    """Return one row per token: ``field, sentence, pos, token, previous, next``.

    Sentences are numbered within their field, and tokens within their sentence.
    """
    fields = unpivot_text_fields(texts)
    key_columns = fields.drop("content").columns
    tokenized = transform(
        split("content", _SENTENCE_BREAK), lambda sentence: tokens(sentence)
    )
    sentences = F.filter(tokenized, lambda words: F.size(words) > 0)
    token_structs = transform(
        "words",
        lambda word, pos: struct(
            pos.alias("pos"),
            word.alias("token"),
            get("words", pos - 1).alias("previous"),
            get("words", pos + 1).alias("next"),
        ),
    )
    exploded = fields.select(
        *key_columns, posexplode(sentences).alias("sentence", "words")
    )
    return exploded.select(*key_columns, "sentence", inline(token_structs))


def _count_words(words: DataFrame) -> DataFrame:
    """Return ``(word, count, is_name)``; a name is a word usually capitalized mid-sentence."""
    is_mid_sentence = col("pos") > 0
    capitalized_count = count_if(is_mid_sentence & col("token").rlike(r"\A\p{Lu}"))
    is_name = 2 * capitalized_count > count_if(is_mid_sentence) + 1
    return (
        words.filter(col("token").rlike(_LETTERS_ONLY))
        .groupBy(lower("token").alias("word"))
        .agg(count("*").alias("count"), is_name.alias("is_name"))
    )


def _candidate_splits(counts: DataFrame, max_ending_length: int) -> DataFrame:
    """Return every ``stem, ending`` split of each word, with the stem's own count, if any."""
    word, size = col("word"), col("size")
    splits = (
        counts.withColumn("size", explode(sequence(lit(1), lit(max_ending_length))))
        .filter(length(word) - size >= _MIN_STEM_LENGTH)
        .withColumns(
            {"stem": left(word, length(word) - size), "ending": right(word, size)}
        )
    )
    stems = counts.select("word", "count").toDF("stem", "stem_count")
    return splits.join(stems, "stem", "left").select(
        "word", "count", "stem", "ending", "stem_count"
    )


def _score_inflections(splits: DataFrame, vocab_size: int) -> DataFrame:
    """Return ``(ending, reliability)``: the fraction of its repeated words with a known stem."""
    has_known_stem = col("stem_count").isNotNull()
    is_repeated = col("count") > 1
    return (
        splits.groupBy("ending")
        .agg(
            count_if(has_known_stem).alias("support"),
            (
                count_if(has_known_stem & is_repeated) / (count_if(is_repeated) + 1)
            ).alias("reliability"),
        )
        .filter(
            (col("support") >= _MIN_ENDING_SHARE * vocab_size)
            & (col("reliability") > 0.5)
        )
        .drop("support")
    )


def _select_best_splits(
    counts: DataFrame, splits: DataFrame, inflections: DataFrame
) -> DataFrame:
    """Return the likeliest ``stem, ending`` and its ``prior`` per name or possibly inflected word.

    A word much more frequent than its candidate stem is more likely to be a base form.
    """
    plausibility = least(lit(1.0), 4 * col("stem_count") / col("count"))
    scored_split = struct(
        (col("reliability") * plausibility).alias("prior"), "stem", "ending"
    )
    candidates = splits.dropna().join(broadcast(inflections), "ending")
    best = (
        candidates.groupBy("word")
        .agg(F.max(scored_split).alias("best"))
        .select("word", "best.*")
    )
    return counts.filter("is_name").select("word", "is_name").join(best, "word", "full")


def _neighbour_class(
    token: Column, function_words: list[str], endings: list[str]
) -> Column:
    """Classify a neighbouring token as a specific function word, or else by its suffix, if any."""
    word = lower(token)
    ending = regexp_extract(word, f"({'|'.join(endings)})$", 1)
    word_class = when(word.isin(function_words), word).otherwise(
        concat(lit("-"), ending)
    )
    return coalesce(word_class, lit(""))


def _context_odds(words: DataFrame, side: str) -> DataFrame:
    """Compute the smoothed observed-to-expected ratio for each suffix and neighbour class.

    Both the suffixes and the classes have bounded cardinality, so the result is always small.
    """
    counts = words.groupBy("ending", side).agg(
        F.sum("prior").alias("inflected"), count("*").alias("tokens")
    )

    def window_sum(column: str, *partition_by: str) -> Column:
        return F.sum(column).over(Window.partitionBy(*partition_by))

    expected = (
        window_sum("inflected", "ending")
        * window_sum("tokens", side)
        / window_sum("tokens")
    )
    odds = ((col("inflected") + _SMOOTHING) / (expected + _SMOOTHING)).alias(
        f"{side}_odds"
    )
    return counts.select("ending", side, odds)


def tag_and_lemmatize(
    texts: DataFrame,
    num_function_words: int = NUM_FUNCTION_WORDS,
    max_ending_length: int = MAX_ENDING_LENGTH,
) -> DataFrame:
    """Return ``(field, sentence, pos, token, tag, lemma)`` for every token of ``texts``.

    The tag is ``number``, ``symbol``, ``name``, ``function``, ``word`` or a suffix like ``-ed``.
    Numbers, symbols and names are their own lemma; all others are lower-cased, without the suffix.
    Suffixes of up to ``max_ending_length`` letters are considered; increase it for agglutinative
    languages.
    """
    words = tokenize_sentences(texts)
    counts = materialize(_count_words(words))
    splits = materialize(_candidate_splits(counts, max_ending_length))
    inflections = materialize(_score_inflections(splits, counts.count()))
    endings = [row.ending for row in inflections.collect()]
    function_words = [
        row.word
        for row in counts.orderBy(desc("count"), "word").take(num_function_words)
    ]

    classes = {
        side: _neighbour_class(col(side), function_words, endings) for side in _SIDES
    }
    split_lookup = SkewAwareLookup(
        materialize(_select_best_splits(counts, splits, inflections)), "word"
    )
    with_context = words.withColumns({"word": lower("token"), **classes})
    with_odds = with_priors = materialize(split_lookup.join(with_context, "left"))
    for side in _SIDES:
        with_odds = with_odds.join(
            broadcast(_context_odds(with_priors, side)), ["ending", side], "left"
        )

    token, prior = col("token"), col("prior")
    tag = (
        when(token.rlike(r"\A[\p{Nd}.\-]++\z"), "number")
        .when(~token.rlike(_LETTERS_ONLY), "symbol")
        .when(col("is_name") & (token != col("word")), "name")
        .when(
            prior * col("previous_odds") * col("next_odds") > 1 - prior,
            concat(lit("-"), "ending"),
        )
        .when(col("word").isin(function_words), "function")
        .otherwise("word")
    )
    lemma = (
        when(col("tag").isin("number", "symbol", "name"), token)
        .when(col("tag").startswith("-"), col("stem"))
        .otherwise(col("word"))
    )
    tagged = with_odds.withColumn("tag", tag)
    return tagged.select(*words.drop(*_SIDES).columns, "tag", lemma.alias("lemma"))
