"""Tests that each corpus query expressible in SQL returns the same rows as its brute-force SQL reference."""

import pytest

from clickmill.llm import queries, queries_sql
from tests.support import assert_same_rows, run_sql

SQL_BY_QUERY = {
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS_SQL,
    queries.repeated_lines: queries_sql.REPEATED_LINES_SQL,
    queries.nearest_vectors: queries_sql.NEAREST_VECTORS_SQL,
    queries.benchmark_leaks: queries_sql.BENCHMARK_LEAKS_SQL,
    queries.compressed_vectors: queries_sql.COMPRESSED_VECTORS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data, query):
    assert_same_rows(query(spark, data), run_sql(SQL_BY_QUERY[query], data))
