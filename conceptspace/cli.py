"""Run the jobs from the command line, with ``python -m conceptspace`` or ``spark-submit``."""

import argparse
import importlib
import json
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from conceptspace.defaults import NUM_CONCEPTS, TOP_N, VOCABULARY_SIZE
from conceptspace.jobs.features import export_features
from conceptspace.jobs.fit import (
    fit_and_save_model,
    fit_and_save_vocabulary,
    read_lexicon,
)
from conceptspace.jobs.related import run_related_job
from conceptspace.model import LsaModel
from conceptspace.operators.lanczos import APPROXIMATE, EXACT
from conceptspace.operators.matrix import build_matrix
from conceptspace.operators.related import (
    find_related_by_row_index,
    find_related_for_tasks,
)
from conceptspace.sources.stop_lists import ENGLISH
from conceptspace.sources.tables import Table, read_documents, read_tasks, write_related

_TABLE_HELP = (
    "A TABLE is the path of a Parquet table, the path of a .txt file, or a JSON object with any of "
    'path, format, options and schema, such as {"path": "questions", "format": "json"}.'
)


def table(argument: str) -> Table:
    """Parse a command-line argument, either a path or a JSON object, into a ``Table``."""
    if argument.lstrip().startswith("{"):
        return Table(**json.loads(argument))
    return Table(argument, "text" if argument.endswith(".txt") else "parquet")


def stop_list(argument: str) -> Table | str:
    """Parse a command-line argument as the name of a built-in stop list or as a ``Table``."""
    return argument if argument == ENGLISH else table(argument)


_OPTIONS = {
    "questions": {
        "type": table,
        "required": True,
        "help": "TABLE with id, title and text",
    },
    "question-key": {
        "default": "record_id",
        "help": "its unique column; empty if it has none",
    },
    "stop-list": {
        "type": stop_list,
        "help": f"{ENGLISH}, or a TABLE with a column value",
    },
    "dictionary": {"type": table, "help": "TABLE with form and lemma"},
    "vocabulary-size": {"type": int, "default": VOCABULARY_SIZE},
    "concepts": {"type": int, "default": NUM_CONCEPTS},
    "approximate": {"action": "store_true", "help": "factorize in a few passes only"},
    "tasks": {"type": table, "required": True, "help": "TABLE with the requested id"},
    "task-key": {
        "default": "task_id",
        "help": "its unique column; empty if it has none",
    },
    "approximate-search": {
        "action": "store_true",
        "help": "miss a few neighbours, but work less",
    },
    "top-n": {"type": int, "default": TOP_N},
    "results": {"type": table, "required": True, "help": "TABLE to append to"},
    "model": {"required": True, "help": "folder of the model"},
    "vocabulary": {"required": True, "help": "new folder for the vocabulary"},
    "features": {
        "required": True,
        "help": "new folder for the vectors and the term counter",
    },
    "rows": {
        "type": table,
        "required": True,
        "help": "TABLE with the row numbers, in doc_idx",
    },
    "name": {
        "required": True,
        "help": "a function of conceptspace.plans, as module.function",
    },
    "tables": {"required": True, "help": "folder of the forum's tables"},
}
_CORPUS_OPTIONS = (
    "questions",
    "question-key",
    "stop-list",
    "dictionary",
    "vocabulary-size",
)
_REQUEST_OPTIONS = ("tasks", "task-key", "approximate-search", "top-n", "results")


def related(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit a model and append the related questions of every task."""
    run_related_job(
        spark,
        args.questions,
        args.tasks,
        args.results,
        stop_list=args.stop_list,
        dictionary=args.dictionary,
        vocabulary_size=args.vocabulary_size,
        concepts=args.concepts,
        top_n=args.top_n,
        question_key=args.question_key or None,
        task_key=args.task_key or None,
        exact=not args.approximate_search,
    )


def fit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit a model and save it to a new folder."""
    corpus = read_documents(spark, args.questions, key_column=args.question_key or None)
    lexicon = read_lexicon(spark, args.stop_list, args.dictionary)
    solver_config = APPROXIMATE if args.approximate else EXACT
    fit_and_save_model(
        corpus, lexicon, args.model, args.vocabulary_size, args.concepts, solver_config
    )


def serve(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the related questions of every task, using a saved model."""
    tasks = read_tasks(spark, args.tasks, key_column=args.task_key or None)
    model = LsaModel.load(spark, args.model)
    write_related(
        find_related_for_tasks(model, tasks, args.top_n, not args.approximate_search),
        args.results,
    )


def rows(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the related questions of documents identified by matrix row index."""
    model = LsaModel.load(spark, args.model)
    args.results.append(
        find_related_by_row_index(model, args.rows.read(spark), args.top_n)
    )


def vocabulary(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit and save only the vocabulary and its IDF weights."""
    corpus = read_documents(spark, args.questions, key_column=args.question_key or None)
    lexicon = read_lexicon(spark, args.stop_list, args.dictionary)
    fit_and_save_vocabulary(corpus, lexicon, args.vocabulary, args.vocabulary_size)


def features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the TF-IDF matrix as MLlib vectors, along with a CountVectorizerModel."""
    corpus = read_documents(spark, args.questions, key_column=args.question_key or None)
    lexicon = read_lexicon(spark, args.stop_list, args.dictionary)
    export_features(build_matrix(corpus, lexicon, args.vocabulary_size), args.features)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query and append its results to a table."""
    module_name, _, function_name = args.name.partition(".")
    query_fn = getattr(
        importlib.import_module(f"conceptspace.plans.{module_name}"), function_name
    )
    args.results.append(query_fn(spark, args.tables))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="conceptspace", epilog=_TABLE_HELP)
    subparsers = parser.add_subparsers(required=True)
    for job, options in (
        (related, (*_CORPUS_OPTIONS, "concepts", *_REQUEST_OPTIONS)),
        (fit, (*_CORPUS_OPTIONS, "concepts", "approximate", "model")),
        (serve, ("model", *_REQUEST_OPTIONS)),
        (rows, ("model", "rows", "top-n", "results")),
        (vocabulary, (*_CORPUS_OPTIONS, "vocabulary")),
        (features, (*_CORPUS_OPTIONS, "features")),
        (query, ("name", "tables", "results")),
    ):
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, epilog=_TABLE_HELP
        )
        subparser.set_defaults(job=job)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected job in the Spark session configured by the launcher."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("conceptspace").setLevel(logging.INFO)
    args.job(SparkSession.builder.getOrCreate(), args)
