"""Shared fixtures for the Spark session and the forum tables."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from conceptspace.plans.forum import ForumDataset
from tests.support.brute_force import BruteForceForum
from tests.support.made_up_forum import write_synthetic_forum

# The tests run thousands of tiny jobs, so compilation and file creation dominate the runtime.
SMALL_DATA_SPARK_CONF = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def pytest_addoption(parser):
    parser.addoption(
        "--tables", help="a folder of forum tables to use instead of the made-up ones"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=SMALL_DATA_SPARK_CONF)
        .getOrCreate()
    )
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def supplied_tables():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def folder(request, tmp_path_factory):
    tables_dir = request.config.getoption("--tables", default=None)
    return tables_dir or write_synthetic_forum(tmp_path_factory.mktemp("forum"))


@pytest.fixture(scope="session")
def forum(spark, folder):
    return ForumDataset(spark, folder)


@pytest.fixture(scope="session")
def truth(folder):
    return BruteForceForum(folder)


@pytest.fixture
def run(spark, forum, monkeypatch):
    """Return a function that collects a query's rows. Shared stages are fitted once per session."""
    for stage in ("lexicon", "vocabulary", "matrix", "model"):
        monkeypatch.setattr(ForumDataset, stage, getattr(forum, stage))
    return lambda query: query(spark, forum.folder).toArrow().to_pylist()
