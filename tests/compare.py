"""Compare a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

from galleria.schemas import TABLE_NAMES


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the catalogue tables of ``folder`` as views."""
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, Decimal):
        return ("n", float(value))
    if isinstance(value, float):
        return ("n", None if math.isnan(value) else round(value, 6))
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, int):
        return ("n", float(value))
    return ("v", value)


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def rows_of_duck(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall())


def assert_same_rows(df, con, sql: str) -> None:
    got, want = rows_of_spark(df), rows_of_duck(con, sql)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(want.values())} expected; "
            f"unexpected {extra}; missing {missing}"
        )


def columns_of_duck(con, sql: str) -> list[str]:
    return [d[0] for d in con.execute(sql).description]
