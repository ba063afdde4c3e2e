"""Each query with a reference SQL statement returns the statement's rows (DuckDB)."""

import pytest

from basketry.plans import queries
from basketry.plans.reference_sql import reference_sql
from tests.sqlcheck import difference

STATEMENTS = reference_sql()


def test_every_statement_names_a_query():
    assert all(hasattr(queries, name) for name in STATEMENTS)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_its_reference_sql(spark, data_dir, name):
    root = str(data_dir / "sf0.001")
    problem = difference(getattr(queries, name)(spark, root), STATEMENTS[name], root)
    assert problem is None, problem
