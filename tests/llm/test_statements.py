"""Compare the exact deduplication queries with their reference SQL on the supplied documents."""

import duckdb
import pytest

from tallyward.llm import queries, statements
from tallyward.sources.tables import get_table_path
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.repeated_passages, statements.REPEATED_PASSAGES_SQL),
        (queries.similar_documents, statements.SIMILAR_DOCUMENTS_SQL),
    ],
    ids=["passages", "documents"],
)
def test_query_matches_reference_sql(spark, supplied_dir, query, sql):
    connection = duckdb.connect()
    connection.read_parquet(get_table_path(supplied_dir, "documents")).create_view(
        "documents"
    )
    expected = connection.sql(sql)
    result_df = query(spark, supplied_dir)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())
