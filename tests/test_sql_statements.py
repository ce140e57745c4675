"""Each query equals its independently written DuckDB statement.

Run on the smallest table set and on the copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same_rows, columns_of_duck, duck
from tests.conftest import data_root
from tests.registry import job_for, sql_statements

STATEMENTS = sql_statements()
SLOW = {"catalogue_report", "load_catalogue", "clean_catalogue"}


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_equals_sql_statement(spark, name, table_set):
    if name in SLOW and table_set != "odd":
        pytest.skip("writing jobs are compared once, on the odd tables")
    folder = os.path.join(data_root(), table_set)
    con = duck(folder)
    sql = STATEMENTS[name]
    df = job_for(name)(spark, folder)
    assert [c.lower() for c in df.columns] == [c.lower() for c in columns_of_duck(con, sql)]
    assert_same_rows(df, con, sql)
