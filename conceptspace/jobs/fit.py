"""Fit a vocabulary or a full model, and save it for downstream jobs."""

import logging

from pyspark.sql import DataFrame, SparkSession

from conceptspace.defaults import NUM_CONCEPTS, VOCABULARY_SIZE
from conceptspace.model import LsaModel
from conceptspace.operators.concepts import summarize
from conceptspace.operators.lanczos import EXACT, SolverConfig
from conceptspace.operators.terms import Lexicon, build_term_bags
from conceptspace.operators.vocabulary import fit_vocabulary
from conceptspace.sources.filesystem import list_child_names
from conceptspace.sources.scratch import short_lived_tables
from conceptspace.sources.stop_lists import ENGLISH, english_stop_words
from conceptspace.sources.tables import Table, read_stop_words

logger = logging.getLogger(__name__)


def read_lexicon(
    spark: SparkSession, stop_list: Table | str | None, dictionary: Table | None
) -> Lexicon:
    """Build a lexicon from an optional stop list and an optional lemma dictionary.

    Pass ``"english"`` to use the built-in stop list, which is matched case-insensitively.
    """
    lemma_forms = dictionary.read(spark) if dictionary else None
    if stop_list == ENGLISH:
        return Lexicon(english_stop_words(spark), lemma_forms, stop_any_case=True)
    if isinstance(stop_list, str):
        raise ValueError(
            f"the only built-in stop list is {ENGLISH!r}, not {stop_list!r}"
        )
    return Lexicon(
        read_stop_words(spark, stop_list) if stop_list else None, lemma_forms
    )


def fit_and_save_vocabulary(
    corpus: DataFrame,
    lexicon: Lexicon,
    path: str,
    vocabulary_size: int = VOCABULARY_SIZE,
) -> DataFrame:
    """Write the corpus's vocabulary, with its IDF weights, to a new ``path`` and read it back."""
    texts_df = corpus.select("record_id", "title", "text")
    with short_lived_tables(corpus.sparkSession):
        fit_vocabulary(
            build_term_bags(texts_df, lexicon), vocabulary_size
        ).write.parquet(path)
    return load_vocabulary(corpus.sparkSession, path)


def load_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    """Load a saved vocabulary, preserving its fitted term indices."""
    return spark.read.parquet(path)


def log_top_concepts(model: LsaModel) -> None:
    """Log the top ten concepts with their top terms and documents."""
    for row in sorted(summarize(model).collect()):
        logger.info("concept %d terms: %s", row.concept, row.concept_terms)
        logger.info("concept %d documents: %s", row.concept, row.concept_docs)


def fit_and_save_model(
    corpus: DataFrame,
    lexicon: Lexicon,
    folder: str,
    vocabulary_size: int = VOCABULARY_SIZE,
    num_concepts: int = NUM_CONCEPTS,
    solver_config: SolverConfig = EXACT,
) -> LsaModel:
    """Fit a model, save it to a new ``folder``, log its top concepts and return the saved model."""
    if list_child_names(corpus.sparkSession.sparkContext, folder):
        raise FileExistsError(
            f"{folder} is not empty; a model needs a folder of its own"
        )
    with short_lived_tables(corpus.sparkSession):
        saved_model = LsaModel.fit(
            corpus, lexicon, vocabulary_size, num_concepts, solver_config
        ).save(folder)
    log_top_concepts(saved_model)
    return saved_model
