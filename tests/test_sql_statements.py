"""Every query with a SQL statement beside it matches that statement on the smallest sample and the odd-row copy."""

import pytest

from tests.compare import assert_same, data_dir, query_and_sql, queries_with_sql


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", queries_with_sql())
def test_matches_its_sql_statement(spark, name, folder):
    tables = data_dir(folder)
    query, sql = query_and_sql(name)
    assert_same(query(spark, tables), tables, sql)
