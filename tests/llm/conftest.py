"""Fixtures that write synthetic rows to Parquet, so that operators read them like a corpus."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, settings

from tests.llm.corpus import CONFLICTING_COLUMNS, DOCUMENT_SCHEMA

# Disable Hypothesis timing checks: load from Spark makes per-example timings unreliable.
settings.register_profile(
    "untimed",
    deadline=None,
    database=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("untimed")


@pytest.fixture(scope="session")
def folder_of(tmp_path_factory):
    """Return a function that writes tables to a new directory, as three Parquet files each.

    Tables passed as lists of rows use ``DOCUMENT_SCHEMA``.
    """

    def write_tables(**tables) -> str:
        folder = tmp_path_factory.mktemp("corpus")
        for name, rows in tables.items():
            table = (
                rows
                if isinstance(rows, pa.Table)
                else pa.Table.from_pylist(rows, DOCUMENT_SCHEMA)
            )
            (folder / f"{name}.parquet").mkdir()
            for part_idx in range(3):
                partition = table.take(
                    pa.array(range(part_idx, len(table), 3), pa.int64())
                )
                pq.write_table(
                    partition, folder / f"{name}.parquet" / f"{part_idx}.parquet"
                )
        return str(folder)

    return write_tables


@pytest.fixture(scope="session")
def documents_of(spark, folder_of):
    """Return a factory for document DataFrames with ``CONFLICTING_COLUMNS`` and extra columns."""

    def make_documents_df(rows, *extra_columns):
        table = pa.Table.from_pylist(rows, DOCUMENT_SCHEMA)
        for name in (*CONFLICTING_COLUMNS, *extra_columns):
            table = table.append_column(name, pa.repeat("mine", len(table)))
        return spark.read.parquet(f"{folder_of(documents=table)}/documents.parquet")

    return make_documents_df
