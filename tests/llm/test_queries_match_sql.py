"""Test corpus queries against their SQL equivalents, where one exists."""

import duckdb
import pytest

from fleetpulse.llm import queries
from fleetpulse.sql import load_statement
from tests.comparison import assert_same_rows

QUERIES_BY_NAME = {
    "nearest_embeddings": queries.nearest_embeddings,
    "unigram_scores": queries.language_model_scores,
    "near_duplicate_classes": queries.near_duplicate_classes,
}


@pytest.mark.parametrize("name", QUERIES_BY_NAME)
def test_query_matches_sql_on_sample_corpus(spark, medium_dir, name):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{medium_dir}/{table}.parquet'")
        expected = conn.sql(load_statement(name)).to_arrow_table()
    actual = (
        QUERIES_BY_NAME[name](spark, medium_dir)
        .select(*expected.column_names)
        .toArrow()
    )
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
