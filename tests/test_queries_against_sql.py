"""Every query with a reference SQL statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from tests.support import assert_same_rows, iter_builtin_queries, run_sql, statement_of


@pytest.mark.parametrize("query", list(filter(statement_of, iter_builtin_queries())))
def test_query_matches_reference_sql(result_of, database, query):
    actual = result_of(query)
    expected = run_sql(database, statement_of(query))
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_same_rows(actual, expected, relative=1e-12)
