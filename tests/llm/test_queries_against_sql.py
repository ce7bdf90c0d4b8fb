import pytest

from tabvote.llm import queries, queries_sql
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    queries.near_duplicates: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, tiny, query):
    assert_matches_sql(query(spark, tiny), tiny, SQL_BY_QUERY[query])
