"""Tests for text analysis settings and TF-IDF matrix parity with MLlib."""

from pyspark.ml.feature import IDF, CountVectorizerModel

from conceptspace import Lexicon
from conceptspace.operators import terms
from conceptspace.operators.interop import to_count_vectorizer, to_ml_vectors
from conceptspace.sources.stop_lists import english_stop_words
from tests.support.compare import assert_same_rows


def test_lexicon_rules_are_configurable(spark):
    rows = [(1, "The asp.net bug", "C# is not at 404"), (2, "Alone", None)]
    texts_df = spark.createDataFrame(rows, "record_id int, title string, text string")

    def get_first_document_terms(lexicon):
        return min(terms.extract_terms(texts_df, lexicon).collect()).terms

    assert get_first_document_terms(Lexicon()) == ["the", "bug", "not", "404"]
    assert get_first_document_terms(
        Lexicon(english_stop_words(spark), stop_any_case=True)
    ) == ["bug", "404"]
    alphabetic_lexicon = Lexicon(token_pattern=r"\p{L}+", min_term_length=2)
    assert get_first_document_terms(alphabetic_lexicon) == [
        "the",
        "asp",
        "net",
        "bug",
        "is",
        "not",
        "at",
    ]
    assert terms.build_term_bags(texts_df, Lexicon()).count() == 1
    assert terms.build_term_bags(texts_df, Lexicon(min_document_terms=1)).count() == 2


def test_tfidf_weights_match_mllib_with_saved_vocabulary(forum, tmp_path):
    to_count_vectorizer(forum.matrix.vocabulary).save(str(tmp_path / "vocabulary"))
    documents_df = terms.drop_short_documents(
        terms.extract_terms(forum.texts, forum.lexicon)
    )
    counts_df = CountVectorizerModel.load(str(tmp_path / "vocabulary")).transform(
        documents_df
    )
    mllib_df = (
        IDF(inputCol="termFreqs", outputCol="tfidfVec")
        .fit(counts_df)
        .transform(counts_df)
    )
    actual, expected = (
        [(row.record_id, row.tfidfVec.toArray()) for row in df.collect()]
        for df in (to_ml_vectors(forum.matrix), mllib_df)
    )
    assert_same_rows(actual, expected)


def test_matrix_document_index_matches_standalone_index(forum):
    assert sorted(forum.matrix.document_index.collect()) == sorted(
        forum.document_index.collect()
    )
