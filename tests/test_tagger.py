"""Tests for the part-of-speech tagger trained on annotated sentences."""

import datetime

import numpy as np
import pyarrow.parquet as pq
import pytest

from conceptspace.operators.joins import SkewAwareLookup
from conceptspace.operators.tagger import Tagger
from tests.support.made_up_forum import generate_forum_tables


@pytest.fixture(scope="module")
def tables(spark):
    forum_tables = generate_forum_tables()
    return [
        spark.createDataFrame(forum_tables[name])
        for name in ("tagged_sentences", "lemma_forms")
    ]


def collect_annotations(spark, tagger, tokens):
    schema = "sentence_id int, tokens array<string>"
    sentences_df = spark.createDataFrame([(1, tokens), (2, None)], schema)
    return [
        (row.pos, row.tag, row.lemma)
        for row in sorted(tagger.annotate(sentences_df).collect())
    ]


def test_tagger_uses_context_suffixes_and_dictionary(spark, tables, tmp_path):
    with pytest.raises(FileNotFoundError):
        Tagger.load(spark, str(tmp_path))
    tagger = Tagger.fit(*tables).save(str(tmp_path))
    annotations = collect_annotations(
        spark, tagger, ["we", "saw", "the", "saw", None, "zuzared", "the", "queries"]
    )
    assert annotations[1::2] == [
        (1, "VERB", "see"),
        (3, "NOUN", "saw"),
        (6, "DET", "the"),
    ]
    assert annotations[4::2] == [(5, "VERB", "zuzar"), (7, "NOUN", "query")]


def test_empty_training_set_yields_lemmas_without_tags(spark, tables, tmp_path):
    tagger = Tagger.fit(tables[0].limit(0), tables[1]).save(str(tmp_path))
    assert collect_annotations(spark, tagger, ["Went", "Far"]) == [
        (0, None, "go"),
        (1, None, "Far"),
    ]


def test_model_too_large_to_broadcast_is_joined_to_distinct_tokens(
    spark, tables, monkeypatch
):
    tagger = Tagger.fit(*tables)
    join_row_counts = []
    original_join = SkewAwareLookup.join

    def join_spy(lookup, df, *args, **kwargs):
        if (
            lookup.key == "clue"
            and not lookup.table.filter("clue LIKE 'word:%'").isEmpty()
        ):
            lookup.is_small = False
            join_row_counts.append(df.count())
        return original_join(lookup, df, *args, **kwargs)

    monkeypatch.setattr(SkewAwareLookup, "join", join_spy)
    annotations = collect_annotations(spark, tagger, ["we", "saw", "the", "saw"] * 50)
    assert len(annotations) == 200 and annotations[1] == (1, "VERB", "see")
    assert join_row_counts == [4]
