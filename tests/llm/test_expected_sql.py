"""Check the text queries expressible in SQL against brute-force reference results from DuckDB."""

import pytest

from martwright.llm import expected_sql, queries
from tests.support import assert_matches_sql

EXPECTED = {
    queries.near_duplicate_groups: expected_sql.NEAR_DUPLICATE_GROUPS,
    queries.repeated_passage_removal: expected_sql.WORDS_AFTER_PASSAGE_DEDUP,
    queries.exact_duplicate_groups: expected_sql.EXACT_DUPLICATE_GROUPS,
    queries.benchmark_contamination: expected_sql.BENCHMARK_CONTAMINATION,
}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, tables, query):
    assert_matches_sql(query(spark, tables), EXPECTED[query], tables)
