"""Streaming jobs that ingest new questions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from conceptspace.jobs.statistics import TermStatisticsStore
from conceptspace.operators.terms import Lexicon, drop_short_documents, extract_terms
from conceptspace.sources.export import LINE_SCHEMA, STATUS_OK, parse_lines
from conceptspace.sources.scratch import cached
from conceptspace.sources.stored import AppendTable
from conceptspace.streaming.base import StreamJob

_TERMS_SCHEMA = "line_id bigint, id string, terms array<string>"
_QUARANTINE_SCHEMA = f"{LINE_SCHEMA}, reason string"


class ExportStream(StreamJob):
    """Parses raw export lines into term lists and writes rejected lines to a quarantine table."""

    input_schema = LINE_SCHEMA

    def __init__(self, spark: SparkSession, folder: str, lexicon: Lexicon):
        super().__init__(spark, folder)
        self._lexicon = lexicon
        self._terms = AppendTable(spark, f"{folder}/terms", _TERMS_SCHEMA)
        self._quarantine = AppendTable(
            spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA
        )

    def process(self, batch_df: DataFrame, batch_label: str) -> None:
        is_valid = col("status") == STATUS_OK
        with cached(parse_lines(batch_df)) as parsed_df:
            valid_df = parsed_df.filter(is_valid).select(
                "line_id", "id", "title", "text"
            )
            terms_df = extract_terms(valid_df, self._lexicon)
            self._terms.append(
                drop_short_documents(terms_df, self._lexicon.min_document_terms),
                batch_label,
            )
            rejected_df = parsed_df.join(
                self._terms.read_part(batch_label), "line_id", "left_anti"
            )
            reason = when(is_valid, "too_few_terms").otherwise(col("status"))
            self._quarantine.append(
                rejected_df.withColumn("reason", reason), batch_label
            )

    def read(self) -> DataFrame:
        """Return the accepted lines as ``(line_id, id, terms)``."""
        return self._terms.read()

    def read_quarantine(self) -> DataFrame:
        """Return the rejected lines as ``(line_id, line, reason)``."""
        return self._quarantine.read()


class TermStatisticsStream(StreamJob):
    """Incrementally updates term counts, document frequencies and IDF from incoming questions."""

    input_schema = "record_id bigint, title string, text string"

    def __init__(self, spark: SparkSession, folder: str, lexicon: Lexicon):
        super().__init__(spark, folder)
        self._statistics = TermStatisticsStore(spark, folder, lexicon)

    def process(self, batch_df: DataFrame, batch_label: str) -> None:
        self._statistics.add(batch_df, batch_label)

    def read(self) -> DataFrame:
        """Return the term statistics as ``(term, term_count, doc_freq, idf)``."""
        return self._statistics.read()
