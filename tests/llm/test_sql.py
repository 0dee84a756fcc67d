"""Compare queries that have a SQL equivalent against DuckDB on the supplied documents."""

import duckdb
import pytest

from conceptspace.llm import queries, queries_sql
from tests.support.compare import assert_same_rows, collect_rows

SQL_BY_QUERY = {
    queries.substring_dedup: queries_sql.SUBSTRING_DEDUP_SQL,
    queries.line_dedup: queries_sql.BOILERPLATE_REMOVAL_SQL,
    queries.near_dedup: queries_sql.NEAR_DUPLICATE_COMPONENTS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_duckdb(spark, supplied_tables, query):
    data_dir = supplied_tables / "sf0.01"
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/documents.parquet'"
    )
    result_df = query(spark, str(data_dir))
    expected = connection.sql(SQL_BY_QUERY[query])
    assert result_df.columns == expected.columns
    assert_same_rows(collect_rows(result_df), expected.fetchall())
