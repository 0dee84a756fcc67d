"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents`` and ``benchmark`` tables. All but the last return the columns of ``documents`` and
drop any others. Every stage reads the full text and returns an empty table for empty input.

When run as a script, this writes each stage's output and the sequences to a directory:

    spark-submit corpus_pipeline.py --tables /data/raw --output /data/prepared
"""

import argparse
import functools
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from conceptspace.llm.boilerplate import remove_boilerplate
from conceptspace.llm.decontamination import drop_contaminated
from conceptspace.llm.language import identify_languages, learn_languages
from conceptspace.llm.near_duplicates import drop_near_duplicates
from conceptspace.llm.queries import build_packing_plan, read_table, training_sequences
from conceptspace.llm.resume import load_or_compute
from conceptspace.sources.scratch import materialize, release

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language ID on ``lang``, drop rejected documents, and relabel the rest.

    Texts that are null or contain no letters are dropped. A null ``lang`` is replaced by the
    prediction, or ``und`` if no document is labelled. Duplicate rows are kept or dropped together.
    """
    accepted_df = identify_languages(docs, learn_languages(docs)).filter(
        ~col("rejected")
    )
    return accepted_df.withColumn("lang", col("lang_pred")).select(*DOCUMENT_COLUMNS)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each line shared by many sources from all but the first document containing it.

    Documents left blank by the removal are dropped, and ``n_chars`` is recomputed for modified
    texts. Texts that were already null or blank are kept, null sources count as a single source,
    and duplicate rows are cleaned identically.
    """
    has_removed_lines = size("removed_lines") > 0
    return (
        remove_boilerplate(docs, keep_first=True)
        .filter(~has_removed_lines | col("text").rlike(r"\S"))
        .withColumn(
            "n_chars", when(has_removed_lines, length("text")).otherwise(col("n_chars"))
        )
        .select(*DOCUMENT_COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping the document with the smallest ID in each cluster.

    Duplicate rows are reduced to one. Rows with no words or a null ID are unclustered and kept.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk a position in a 2,048-token sequence.

    Every row is packed regardless of ID. Null or empty text yields only the end-of-document token.
    """
    return build_packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_shared_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents`` in order, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    to_release = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        release(*to_release)
        to_release = [docs]
    return docs


def write_training_data(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Like ``run``, but persist each table under ``output`` and return the packed token IDs.

    Each cleaning stage writes to a subdirectory named after it; packed rows go to ``sequences``.
    Completed stages are skipped on a rerun, so use a new ``output`` when the input changes.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        apply_stage = functools.partial(stage, spark, docs, sf_dir)
        docs = load_or_compute(spark, f"{output}/{name}", apply_stage)
    return load_or_compute(
        spark, f"{output}/sequences", functools.partial(training_sequences, docs)
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Write the training data using the Spark session configured by the launcher."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "--tables", required=True, help="the folder of documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder, or that of a stopped run"
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("conceptspace").setLevel(logging.INFO)
    write_training_data(SparkSession.builder.getOrCreate(), args.tables, args.output)


if __name__ == "__main__":
    main()
