"""Test that corpus queries with a SQL specification return the same schema and rows as that SQL."""

import duckdb
import pytest

from ranktide.llm import queries, queries_sql


@pytest.mark.parametrize(
    "name", ["benchmark_overlap", "repeated_passages", "url_verdicts"]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as conn:
        for table in "documents", "benchmark", "pages":
            conn.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        actual = conn.from_arrow(getattr(queries, name)(spark, sample_dir).toArrow())
        expected = conn.sql(getattr(queries_sql, name.upper()))
        assert (actual.columns, actual.types) == (expected.columns, expected.types)
        assert sorted(actual.fetchall()) == sorted(expected.fetchall())
