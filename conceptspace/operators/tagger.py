"""A count-based part-of-speech tagger and lemmatizer, trained on annotated sentences.

A token's tag distribution is estimated from its word's tag counts, backing off to progressively
shorter suffixes. Naive Bayes then incorporates the most likely tags of its two neighbours, using
separate counts for homographs, whose lemma depends on their tag. The lemma is the most frequent one
for that word and tag, falling back to the dictionary and then to a learned suffix rule. The model
is stored as tables, so training and inference are aggregations and joins.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    count_distinct,
    count_if,
    explode,
    get,
    lead,
    least,
    left,
    length,
    lit,
    lower,
    nullif,
    posexplode,
    right,
    sequence,
    struct,
    substr,
    substring_index,
    transform,
    when,
    zip_with,
)

from conceptspace.functions.vectors import total
from conceptspace.operators.joins import SkewAwareLookup
from conceptspace.sources.filesystem import is_write_complete
from conceptspace.sources.scratch import materialize, short_lived_tables

# Limits row width, since each feature row stores one count per tag.
MAX_TAGS = 256

_ENDING_LENGTHS = (0, 1, 2, 3, 4)
_RULE_ENDING_LENGTH = 3
_SIDES = {"previous": -1, "next": 1}
# Pseudo-counts: observations needed to outweigh the backoff distribution or the dictionary.
_BACKOFF_WEIGHT = 6.0
_WORD_BACKOFF_WEIGHT = 1.0
_DICTIONARY_WEIGHT = 1.5
_WORD_KINDS = ("any", "homograph")
_MODEL_TABLES = ("forms", "clues", "lemmas", "rules", "tag_set")


def _feature_key(*parts: Column) -> Column:
    return concat_ws(":", *parts)


def _word_feature() -> Column:
    return _feature_key(lit("word"), col("word"))


def _spelling_features() -> list[Column]:
    """Build features from each ``token``'s shape, dictionary entry and suffixes, coarsest first."""
    token = col("token")
    shape = (
        when(token.rlike(r"\A[\p{Nd}.\-]++\z"), "number")
        .when(token.rlike(r"\P{L}"), "mixed")
        .when(token.rlike(r"\A\p{Lu}") & (col("pos") > 0), "capitalized")
        .otherwise("plain")
    )
    suffixes = (right("word", lit(size)) for size in _ENDING_LENGTHS)
    return [shape, *(_feature_key(shape, col("entry"), suffix) for suffix in suffixes)]


def _neighbour_feature(side: str, tag: Column) -> Column:
    sentence_window = Window.partitionBy("sentence_id").orderBy("pos")
    return _feature_key(
        col("kind"), lit(side), lead(tag, _SIDES[side]).over(sentence_window)
    )


def _explode_tokens(sentences: DataFrame, words: Column) -> DataFrame:
    """Explode ``words`` to one row per non-null ``token``, with ``pos`` and lowercase ``word``."""
    exploded = sentences.select(
        "sentence_id", posexplode(words).alias("pos", "element")
    )
    tokens = exploded.select("sentence_id", "pos", "element.*").dropna(subset="token")
    return tokens.withColumn("word", lower("token"))


def _count_features(tokens: DataFrame, tags: list[str]) -> DataFrame:
    """Count tags per feature, returning ``(clue, counts)``.

    Spelling features are used to predict unseen words, so they are counted once per word.
    """
    context = (_neighbour_feature(side, coalesce("tag", lit("?"))) for side in _SIDES)
    per_token = tokens.select(
        "tag", array("kind", _word_feature(), *context).alias("clues")
    )
    per_word = (
        tokens.select("tag", array(*_spelling_features()), "word")
        .distinct()
        .drop("word")
    )
    counts = array(*(count_if(col("tag") == tag) for tag in tags)).cast("array<double>")
    observed = (
        per_token.union(per_word).select("tag", explode("clues").alias("clue")).dropna()
    )
    return observed.groupBy("clue").agg(counts.alias("counts"))


def _lemma_key(tag: Column, form: Column) -> Column:
    return struct(coalesce(tag, lit("")).alias("tag"), form.alias("form")).alias(
        "reading"
    )


def _learn_lemmas(tokens: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return ``(reading, lemma)`` for each word and tag. The empty tag is a wildcard."""
    observed = tokens.dropna(subset="lemma").groupBy("word", "tag", "lemma").count()
    observed = observed.dropna().union(observed.withColumn("tag", lit("")))
    dictionary_votes = dictionary.select("form", "lemma", lit(_DICTIONARY_WEIGHT))
    dictionary_votes = dictionary_votes.toDF("word", "lemma", "count")
    word_tags = observed.select("word", "tag").filter(col("tag") != "").distinct()
    votes = observed.unionByName(word_tags.join(dictionary_votes, "word"))
    return (
        votes.unionByName(dictionary_votes.withColumn("tag", lit("")))
        .groupBy(_lemma_key(col("tag"), col("word")), "lemma")
        .agg(F.sum("count").alias("votes"))
        .groupBy("reading")
        .agg(F.max(struct("votes", "lemma"))["lemma"].alias("lemma"))
    )


def _classify_word_forms(lemmas: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Flag homographs and classify dictionary entries, returning ``(word, kind, entry)``."""
    homographs = (
        lemmas.groupBy(col("reading.form").alias("word"))
        .agg(when(count_distinct(lower("lemma")) > 1, "homograph").alias("kind"))
        .dropna()
    )
    length_diff = (length("form") - length("lemma")).cast("string")
    entry = when(col("lemma").rlike(r"\A\p{Lu}"), "name").otherwise(length_diff)
    return homographs.join(
        dictionary.select("form", entry).toDF("word", "entry"), "word", "full"
    )


def _with_forms(tokens: DataFrame, forms: DataFrame) -> DataFrame:
    return (
        SkewAwareLookup(forms, "word")
        .join(tokens, "left")
        .fillna({"kind": "any", "entry": "none"})
    )


def _rule_key() -> Column:
    return _lemma_key(col("tag"), right("word", lit(_RULE_ENDING_LENGTH)))


def _learn_suffix_rules(tokens: DataFrame) -> DataFrame:
    """Return the most common lemmatization rule per tag and suffix as ``(reading, cut, added)``."""
    word, lemma = col("word"), col("lemma")
    strip_lengths = sequence(lit(0), lit(_RULE_ENDING_LENGTH + 1))
    valid_lengths = F.filter(
        strip_lengths, lambda n: lemma.startswith(left(word, length(word) - n))
    )
    strip_length = get(valid_lengths, 0)
    new_suffix = substr(lemma, length(word) - col("cut") + 1)
    return (
        tokens.select("tag", "word", lower("lemma").alias("lemma"))
        .distinct()
        .withColumn("cut", strip_length)
        .dropna()
        .groupBy(_rule_key(), "cut", new_suffix.alias("added"))
        .count()
        .groupBy("reading")
        .agg(F.max(struct("count", "cut", "added")).alias("rule"))
        .select("reading", "rule.cut", "rule.added")
    )


def _smooth_with_backoff(counts_col: str, backoff_col: str, weight: float) -> Column:
    """Convert tag counts to probabilities, smoothing low counts towards ``backoff_col``."""
    totals = array_repeat(total(col(counts_col)) + weight, F.size(backoff_col))
    smoothed = zip_with(
        counts_col, backoff_col, lambda count, prob: count + weight * prob
    )
    return coalesce(
        zip_with(smoothed, totals, lambda count, n: count / n), col(backoff_col)
    )


@dataclass(frozen=True)
class Tagger:
    """A trained tagger and lemmatizer, stored as five tables."""

    forms: DataFrame
    clues: DataFrame
    lemmas: DataFrame
    rules: DataFrame
    tag_set: DataFrame

    @classmethod
    def fit(cls, sentences: DataFrame, dictionary: DataFrame) -> Self:
        """Train on ``(sentence_id, words)``, where each word is ``(token, tag, lemma)``.

        All rows are counted, including duplicate and conflicting ones. Null labels are ignored.
        """
        tokens = materialize(_explode_tokens(sentences, col("words")))
        tag_set = materialize(tokens.select("tag").dropna().distinct())
        lemmas = materialize(_learn_lemmas(tokens, dictionary))
        forms = materialize(_classify_word_forms(lemmas, dictionary))
        feature_counts = _count_features(
            _with_forms(tokens, forms), _sorted_tags(tag_set)
        )
        return cls(forms, feature_counts, lemmas, _learn_suffix_rules(tokens), tag_set)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a saved tagger."""
        if not is_write_complete(spark.sparkContext, f"{folder}/{_MODEL_TABLES[-1]}"):
            raise FileNotFoundError(f"no complete tagger in {folder}")
        return cls(*(spark.read.parquet(f"{folder}/{name}") for name in _MODEL_TABLES))

    def save(self, folder: str) -> Self:
        """Write the tagger to a new folder and return the saved copy."""
        for name in _MODEL_TABLES:
            getattr(self, name).write.parquet(f"{folder}/{name}")
        return self.load(self.clues.sparkSession, folder)

    def annotate(self, sentences: DataFrame) -> DataFrame:
        """Return ``(sentence_id, pos, token, tag, lemma)`` for each sentence's non-null ``tokens``.

        The tag is null only if the training data had no tags. The lemma is never null.
        """
        words = transform("tokens", lambda token: struct(token.alias("token")))
        with short_lived_tables(sentences.sparkSession) as persist_result:
            tagged = materialize(
                self._with_tags(materialize(_explode_tokens(sentences, words)))
            )
            join_key = _lemma_key(col("tag"), col("token"))
            distinct_tokens = materialize(
                tagged.select("token", "word", "tag").distinct()
            )
            lemmas = materialize(
                self._with_lemmas(distinct_tokens).select(join_key, "lemma")
            )
            joined = SkewAwareLookup(lemmas, "reading").join(
                tagged.drop("word").select("*", join_key)
            )
            return persist_result(
                joined.select("sentence_id", "pos", "token", "tag", "lemma")
            )

    def _with_tags(self, tokens: DataFrame) -> DataFrame:
        """Add the predicted ``tag`` to materialized ``tokens``.

        Context-independent tag probabilities are computed once per distinct token.
        """
        tags = _sorted_tags(self.tag_set)
        feature_type = substring_index("clue", ":", 1)
        kind_lookup, word_lookup, spelling_lookup = (
            SkewAwareLookup(materialize(self.clues.filter(condition)), "clue")
            for condition in (
                feature_type.isin(*_WORD_KINDS),
                feature_type == "word",
                ~feature_type.isin("word", *_WORD_KINDS),
            )
        )
        best_pos = array_position("leaning", array_max("leaning")).cast("int")
        best_tag = get(lit(tags).cast("array<string>"), best_pos - 1)

        def with_prior(df: DataFrame) -> DataFrame:
            uniform = df.withColumn(
                "prior", array_repeat(lit(1 / max(len(tags), 1)), len(tags))
            )
            return _with_tag_probabilities(
                uniform, kind_lookup, col("kind"), "prior", "prior"
            )

        # Cap the position at 1: spelling features only check whether a token starts the sentence.
        token_key = struct("token", least("pos", lit(1)).alias("pos")).alias("looks")
        distinct_tokens = materialize(
            tokens.select(token_key, "word").distinct()
        ).select("*", "looks.*")
        df = with_prior(materialize(_with_forms(distinct_tokens, self.forms)))
        df = df.withColumn("leaning", col("prior"))
        for feature in _spelling_features():
            df = _with_tag_probabilities(
                df, spelling_lookup, feature, "leaning", "leaning"
            )
        df = _with_tag_probabilities(
            df, word_lookup, _word_feature(), "leaning", "leaning", _WORD_BACKOFF_WEIGHT
        )
        probability_lookup = SkewAwareLookup(
            materialize(df.select("looks", "kind", "leaning")), "looks"
        )

        df = probability_lookup.join(tokens.select("*", token_key))
        df = df.withColumns(
            {side: _neighbour_feature(side, best_tag) for side in _SIDES}
        )
        df = with_prior(df)
        for side in _SIDES:
            context_factors = zip_with(
                "beside", "prior", lambda prob, prior: prob / prior
            )
            scores = zip_with(
                "leaning", context_factors, lambda score, factor: score * factor
            )
            df = _with_tag_probabilities(df, kind_lookup, col(side), "prior", "beside")
            df = df.withColumn("leaning", scores)
        return df.select(*tokens.columns, best_tag.alias("tag"))

    def _with_lemmas(self, tagged: DataFrame) -> DataFrame:
        word = col("word")
        lemma_lookup = SkewAwareLookup(self.lemmas, "reading")
        for output_col, tag in ("with_tag", col("tag")), ("with_any_tag", lit("")):
            keyed = tagged.withColumn("reading", _lemma_key(tag, word))
            tagged = _join_lookup(keyed, lemma_lookup, lemma=output_col)
        keyed = tagged.withColumn("reading", _rule_key())
        with_rules = _join_lookup(keyed, SkewAwareLookup(self.rules, "reading"))
        rule_lemma = concat(left("token", length("token") - col("cut")), "added")
        lemma = coalesce(
            "with_tag", "with_any_tag", nullif(rule_lemma, lit("")), "token"
        )
        return with_rules.withColumn("lemma", lemma)


def _join_lookup(df: DataFrame, lookup: SkewAwareLookup, **aliases: str) -> DataFrame:
    """Left-join ``lookup`` to ``df``, materializing ``df`` first if the lookup is large.

    A large lookup scans ``df`` twice, which would otherwise recompute every upstream join.
    """
    return lookup.join(df if lookup.is_small else materialize(df), "left", **aliases)


def _with_tag_probabilities(
    df: DataFrame,
    feature_lookup: SkewAwareLookup,
    feature: Column,
    backoff_col: str,
    output_col: str,
    weight: float = _BACKOFF_WEIGHT,
) -> DataFrame:
    """Add ``output_col``: tag probabilities given ``feature``, backed off to ``backoff_col``."""
    joined = _join_lookup(df.withColumn("clue", feature), feature_lookup)
    return joined.withColumn(
        output_col, _smooth_with_backoff("counts", backoff_col, weight)
    ).drop("clue", "counts")


def _sorted_tags(tag_set: DataFrame) -> list[str]:
    tags = sorted(tag for (tag,) in tag_set.take(MAX_TAGS + 1))
    if len(tags) > MAX_TAGS:
        raise ValueError(f"at most {MAX_TAGS} different tags can be learned")
    return tags
