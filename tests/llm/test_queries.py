"""Tests that the exact queries match the results of their reference SQL in DuckDB."""

import duckdb
import pytest

from tests.compare import assert_same_rows
from tideline.llm import queries
from tideline.llm.statements import load_query_sql
from tideline.llm.tables import TABLES

EXACT_QUERIES = ["near_duplicate_components", "repeated_passages", "nearest_vectors"]


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_duckdb_on_sample_corpus(spark, data_root, name):
    sf_dir = str(data_root / "sf0.001")
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table.name} AS SELECT * FROM '{table.path(sf_dir)}'"
            )
        expected = connection.sql(load_query_sql(name)).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(getattr(queries, name)(spark, sf_dir).toArrow(), expected)
