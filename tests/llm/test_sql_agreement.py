"""Check that corpus queries with a SQL equivalent return the same rows as their reference SQL."""

import duckdb
import pyarrow as pa
import pytest

from tallyhouse.llm.queries import archived_pages, near_duplicates, nearest_vectors
from tallyhouse.statements import statement
from tests.support import assert_same_rows, get_sample_dir


@pytest.mark.parametrize("query", [near_duplicates, nearest_vectors, archived_pages])
def test_query_matches_reference_sql(spark, query):
    data_dir = get_sample_dir("sf0.01")
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        assert_same_rows(
            query(spark, data_dir), pa.table(connection.sql(statement(query.__name__)))
        )
