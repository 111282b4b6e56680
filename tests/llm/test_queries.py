"""Check the predefined queries against their reference SQL in DuckDB."""

import duckdb
import pytest

from navflow.llm import queries, sql
from tests.support import assert_same_rows, rows

SQL_BY_QUERY = {
    queries.exact_duplicates: sql.EXACT_DUPLICATES,
    queries.near_duplicates: sql.NEAR_DUPLICATES,
    queries.near_duplicate_vectors: sql.NEAR_DUPLICATE_VECTORS,
    queries.deduplicated_lines: sql.DEDUPLICATED_LINES,
    queries.repeated_substrings: sql.REPEATED_SUBSTRINGS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql(spark, sample_dir, query):
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings"):
            conn.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(SQL_BY_QUERY[query])
        result = query(spark, sample_dir)
        assert result.columns == expected.columns
        assert_same_rows(rows(result), expected.fetchall())
