"""Help forum tables and the pipeline stages shared across queries."""

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, to_date, trunc

from conceptspace.jobs.fit import fit_and_save_vocabulary, read_lexicon
from conceptspace.model import LsaModel
from conceptspace.operators.changes import apply_changes, get_upserted_texts
from conceptspace.operators.identity import index_documents
from conceptspace.operators.matrix import TermMatrix, build_matrix
from conceptspace.operators.terms import Lexicon, count_filtered_tokens, build_term_bags
from conceptspace.sources.scratch import materialize, new_scratch_path
from conceptspace.sources.tables import Table, read_documents, select_documents

# Streams process a backlog in micro-batches of this size, so a restart repeats at most one batch.
STREAM_BATCH_BYTES = 64 << 30


def is_before(timestamp_column: str, day: str) -> Column:
    """Return whether ``timestamp_column`` is before the start of ``day``; false if it is null."""
    return coalesce(col(timestamp_column) < lit(day).cast("timestamp_ntz"), lit(False))


def asked_month() -> Column:
    """Truncate ``asked_at`` to the first day of its month."""
    return trunc(to_date("asked_at"), "month").alias("asked_month")


class ForumDataset:
    """Forum tables at ``<folder>/<name>.parquet``, with lazily computed pipeline stages."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def source(self, name: str) -> Table:
        """Return the batch source for the table ``name``."""
        return Table(f"{self.folder}/{name}.parquet")

    def stream_source(self, name: str) -> Table:
        """Return the streaming source as a glob, which works for both a file and a directory."""
        options = {"maxBytesPerTrigger": str(STREAM_BATCH_BYTES)}
        return Table(f"{self.folder}/{{{name}}}.parquet", options=options)

    def table(self, name: str) -> DataFrame:
        """Read the table ``name``."""
        return self.source(name).read(self.spark)

    def output(self, name: str) -> str:
        """Return a new scratch path for a query's output."""
        return new_scratch_path(self.spark, name)

    @functools.cached_property
    def questions(self) -> DataFrame:
        """The questions with all their columns."""
        return self.table("questions")

    @functools.cached_property
    def corpus(self) -> DataFrame:
        """The questions as ``(record_id, id, title, text)``."""
        return read_documents(self.spark, self.source("questions"))

    @functools.cached_property
    def texts(self) -> DataFrame:
        """The questions as ``(record_id, title, text)``."""
        return self.corpus.drop("id")

    @functools.cached_property
    def lexicon(self) -> Lexicon:
        """The forum's stop list and lemma dictionary."""
        return read_lexicon(
            self.spark, self.source("stop_words"), self.source("lemma_forms")
        )

    @functools.cached_property
    def bags(self) -> DataFrame:
        """The term counts of every document."""
        return build_term_bags(self.texts, self.lexicon)

    @functools.cached_property
    def document_index(self) -> DataFrame:
        """The matrix row index ``(record_id, id, doc_idx)``, without building the matrix."""
        token_counts = count_filtered_tokens(self.corpus, self.lexicon)
        documents = materialize(token_counts.filter("kept").select("record_id", "id"))
        return index_documents(documents, documents.count())

    @functools.cached_property
    def vocabulary(self) -> DataFrame:
        """The vocabulary, fitted without the matrix, saved and read back."""
        return fit_and_save_vocabulary(
            self.corpus, self.lexicon, self.output("vocabulary")
        )

    @functools.cached_property
    def matrix(self) -> TermMatrix:
        """The TF-IDF matrix."""
        return build_matrix(self.corpus, self.lexicon)

    @functools.cached_property
    def model(self) -> LsaModel:
        """The LSA model with the default numbers of terms and concepts."""
        return LsaModel.factorize(self.matrix)

    @functools.cached_property
    def refitted_model(self) -> LsaModel:
        """The LSA model refitted on the corpus after applying the full change log."""
        updated_questions = apply_changes(
            self.questions, self.table("question_changes")
        )
        return LsaModel.fit(select_documents(updated_questions), self.lexicon)

    def change_bags(self, changes: DataFrame) -> DataFrame:
        """Return term counts for each upsert in ``changes`` with enough terms to be a document."""
        return build_term_bags(get_upserted_texts(changes), self.lexicon)
