"""Compare the corpus jobs that can be expressed in SQL against their reference queries."""

import duckdb
import pytest

from tallyflow.llm import queries, sql
from tallyflow.sources.datasets import table_path
from tests.support.comparison import assert_same_rows

# Each query copies the stored rows with new IDs and some null values. The test unions the copies with the originals.
TABLES_WITH_DUPLICATES = {
    "embeddings": "SELECT vec_id + 10000, if(vec_id % 9 = 0, NULL, embedding), nullif(label, 3) FROM stored",
    "documents": "SELECT * REPLACE (-doc_id - 1 AS doc_id, if(doc_id % 2 = 0, NULL, upper(text)) AS text) FROM stored",
    "pages": "SELECT page_id + 10000, NULL, if(page_id % 9 = 0, NULL, html) FROM stored",
}


@pytest.mark.parametrize(
    ("table", "job", "statement"),
    [
        (
            "embeddings",
            queries.embedding_near_duplicates,
            sql.EMBEDDING_NEAR_DUPLICATES,
        ),
        ("documents", queries.shared_line_report, sql.SHARED_LINE_REPORT),
        ("pages", queries.archive_pages, sql.ARCHIVE_PAGES),
    ],
    ids=list(TABLES_WITH_DUPLICATES),
)
def test_matches_sql(spark, small_data_dir, tmp_path, table, job, statement):
    path = table_path(str(tmp_path), table)
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(small_data_dir, table)).create_view("stored")
        connection.sql(
            f"FROM stored UNION ALL {TABLES_WITH_DUPLICATES[table]}"
        ).write_parquet(path)
        connection.read_parquet(path).create_view(table)
        assert_same_rows(
            job(spark, str(tmp_path)), connection.sql(statement).to_arrow_table()
        )
