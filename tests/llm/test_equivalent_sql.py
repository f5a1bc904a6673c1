"""Test corpus queries against their DuckDB SQL equivalents on the sample tables."""

from pathlib import Path

import duckdb
import pytest

from orderlake.llm import equivalent_sql, queries
from orderlake.llm.tables import TABLES
from tests.llm.support import sort_rows

SQL_BY_QUERY = {
    queries.nearest_embeddings: equivalent_sql.TOP_K_INNER_PRODUCTS_SQL,
    queries.archived_pages: equivalent_sql.ARCHIVE_RECORDS_SQL,
    queries.page_verdicts: equivalent_sql.URL_VERDICTS_SQL,
    queries.repeated_passage_cuts: equivalent_sql.PASSAGE_DEDUP_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_equivalent_sql(spark, tables, query):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(str(Path(tables, f"{name}.parquet"))).create_view(
                name
            )
        expected = connection.sql(SQL_BY_QUERY[query]).to_arrow_table()
    actual = query(spark, tables).toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    rows = [
        sort_rows(row.values() for row in table.to_pylist())
        for table in (actual, expected)
    ]
    assert rows[0] == rows[1] and rows[0]
