"""Check each query that has a SQL equivalent against DuckDB's result for that SQL."""

from importlib import import_module

import pytest

from tests.helpers import assert_same_rows, runs


def generate_query_cases():
    for topic in ("pairs", "deliveries", "terms", "runs", "ensembles", "streams"):
        query_module = import_module(f"twintext.queries.{topic}")
        for name, statement in vars(
            import_module(f"twintext.queries.{topic}_sql")
        ).items():
            if name.isupper() and hasattr(query_module, name.lower()):
                yield pytest.param(
                    statement,
                    id=name.lower(),
                    marks=runs(getattr(query_module, name.lower())),
                )


@pytest.mark.parametrize("statement", list(generate_query_cases()))
def test_query_matches_reference_sql(answer, tables, statement):
    expected = tables.sql(statement)
    assert len(expected) > 0
    assert answer.column_names == expected.column_names
    assert_same_rows(answer, expected)
