"""Tests for the spelling variant and collocation queries against equivalent DuckDB SQL."""

import pytest

from tests.compare import assert_matches_sql
from townscope.llm import queries, queries_sql

SQL_BY_QUERY = {
    queries.spelling_variants: queries_sql.SPELLING_VARIANTS,
    queries.collocations: queries_sql.RANKED_COLLOCATIONS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_corpus_query_matches_sql(spark, small_dir, query):
    result_df = query(spark, small_dir)
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, SQL_BY_QUERY[query], small_dir)
