import pytest

from reelmood.llm import queries, queries_sql
from tests.llm.support import run_sql
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize(
    ("query", "table_name", "sql"),
    [
        pytest.param(
            queries.formatted_chats,
            "conversations",
            queries_sql.FORMATTED_CHATS,
            id="chats",
        ),
        pytest.param(
            queries.repeated_passages,
            "documents",
            queries_sql.REPEATED_PASSAGES,
            id="passages",
        ),
        pytest.param(
            queries.nearest_vectors,
            "embeddings",
            queries_sql.NEAREST_VECTORS,
            id="vectors",
        ),
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query, table_name, sql):
    assert_same_rows(query(spark, sample_dir), run_sql(sample_dir, table_name, sql))
