"""Predefined queries that each run one operator over a full table and report the results.

The input folder contains ``documents``, ``embeddings`` and ``benchmark`` as ``<name>.parquet``.
Reports use counts and digests instead of full texts, so runs are cheap to compare.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_count,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    transform,
)

from conceptspace.llm import (
    boilerplate,
    credentials,
    decontamination,
    licenses,
    near_duplicates,
    packing,
    pii,
    substrings,
    tokens,
    words,
)
from conceptspace.llm.rows import text_or_empty
from conceptspace.llm.spans import total
from conceptspace.llm.vector_search import VectorIndex

# Context-independent finding types, which the reports count individually.
BASE_SECRET_KINDS = ("assign", "access", "hex")
BASE_PERSONAL_KINDS = ("email", "ip", "card", "phone")
BASE_LICENSE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")

NEAR_DUPLICATE_THRESHOLD = 0.85
HOLDOUT_MODULUS = 5
QUERY_SAMPLE_MODULUS = 100
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 0


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read the Parquet table ``table_name`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def _count(items: Column | str) -> Column:
    return size(items).cast("bigint")


def _span_report_columns(spans_col: str, base_kinds: Sequence[str]) -> list[Column]:
    """Return a count per base kind, a digest of base spans, and all spans as ``kind:start:end``."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span["kind"].isin(*kinds))

    def format_span(span: Column) -> Column:
        return concat_ws(":", span["kind"], span["start"], span["end"])

    def serialize_spans(spans: Column | str) -> Column:
        return array_join(transform(spans, format_span), ",")

    return [
        *(_count(filter_by_kind(kind)).alias(f"n_{kind}") for kind in base_kinds),
        sha2(serialize_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(spans_col).alias("spans"),
    ]


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report the spans of full or partial credentials in each document."""
    annotated_df = credentials.find_credentials(read_table(spark, folder, "documents"))
    return annotated_df.select(
        "doc_id", *_span_report_columns("credentials", BASE_SECRET_KINDS)
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report the licenses each document names or quotes; ``score`` is the highest similarity."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    all_matches = col("licenses")
    base_matches = F.filter(
        all_matches, lambda match: match["template"].isin(*BASE_LICENSE_PHRASES)
    )
    # Count words before joining the findings back to avoid shuffling the text column.
    n_words = regexp_count(text_or_empty(), lit(licenses.WORD_PATTERN)).cast("bigint")
    documents = read_table(spark, folder, "documents").withColumn("n_words", n_words)
    return licenses.find_licenses(documents).select(
        "doc_id",
        "n_words",
        _count(base_matches).alias("n_base"),
        array_min(base_matches["start"]).cast("bigint").alias("first_word"),
        array_max(base_matches["start"]).cast("bigint").alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(all_matches).alias("labels"),
        coalesce(array_max(all_matches["similarity"]), lit(0.0)).alias("score"),
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines shared by ten or more sources from each document."""
    cleaned_df = boilerplate.remove_boilerplate(read_table(spark, folder, "documents"))
    return cleaned_df.select(
        "doc_id", _count("removed_lines").alias("n_removed"), "text"
    )


def personal_data_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report the PII spans in each document."""
    annotated_df = pii.find_personal_data(read_table(spark, folder, "documents"))
    return annotated_df.select(
        "doc_id", *_span_report_columns("personal_data", BASE_PERSONAL_KINDS)
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Report the number of duplicate words removed per document and a digest of the rest."""
    cleaned_df = substrings.remove_repeated_passages(
        read_table(spark, folder, "documents")
    )
    n_removed = total(
        transform("removed_spans", lambda span: span["end"] - span["start"])
    )
    return cleaned_df.select(
        "doc_id",
        regexp_extract_all(text_or_empty(), lit(words.WORD), 0).alias("kept"),
        n_removed.cast("bigint").alias("n_removed"),
    ).select(
        "doc_id",
        (_count("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("kept", " "), 256).alias("kept_sha256"),
    )


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's near-duplicate cluster and whether the document is retained."""
    documents = read_table(spark, folder, "documents")
    clustered_df = near_duplicates.find_near_duplicates(
        documents, NEAR_DUPLICATE_THRESHOLD
    )
    return clustered_df.select("doc_id", "n_shingles", "component_id", "kept")


def _tokenize_documents(
    documents: DataFrame, tokenizer_folder: str | None
) -> DataFrame:
    tokenizer_path = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokens.tokenize_into_pieces(
        documents,
        tokenizer_path,
        packing.MAX_SEQUENCE_LENGTH,
        EOS_TOKEN_ID,
        by_word=True,
    )


def build_packing_plan(
    documents: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return the training sequence, offset and token ID checksum for each document piece.

    ``tokenizer_folder`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    pieces = _tokenize_documents(documents, tokenizer_folder)
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def training_sequences(
    documents: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack token IDs into ``(sequence_id, ids, doc_ids, lengths)``, matching the packing plan."""
    pieces = _tokenize_documents(documents, tokenizer_folder)
    return packing.assemble_sequences(packing.pack_pieces(pieces))


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Build the packing plan for all documents."""
    return build_packing_plan(read_table(spark, folder, "documents"))


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 10 nearest neighbours among all embeddings for each ``vec_id`` divisible by 100."""
    embeddings = read_table(spark, folder, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_SAMPLE_MODULUS == 0)
    return VectorIndex.build(embeddings).search(queries)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report benchmark contamination per document, with item count and maximum item coverage."""
    documents, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(documents, benchmark).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        _count("leaks").alias("n_items"),
        coalesce(array_max("leaks.coverage"), lit(0.0)).alias("coverage"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("items"),
    )
