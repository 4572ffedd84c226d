"""Check that every query with a SQL specification returns the same rows as that SQL."""

import importlib
import importlib.util

import pytest

from ranktide.queries.catalog import all_queries
from tests.support import assert_matches_sql


def get_queries_with_sql_specs():
    for name, query in all_queries().items():
        sql_module = f"{query.__module__}_sql"
        statement = importlib.util.find_spec(sql_module) and getattr(
            importlib.import_module(sql_module), name.upper(), None
        )
        if statement:
            yield pytest.param(query, statement, id=name)


@pytest.mark.parametrize(("query", "statement"), list(get_queries_with_sql_specs()))
def test_query_matches_sql_spec(spark, odd_dir, query, statement):
    assert assert_matches_sql(query(spark, odd_dir), odd_dir, statement) > 0
