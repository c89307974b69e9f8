"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("responses", "irt_3pl", "irt_ability", "students")


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def rows_from_arrow(table) -> list[tuple]:
    cols = [table.column(i).to_pylist() for i in range(table.num_columns)]
    return [tuple(_norm(c[r]) for c in cols) for r in range(table.num_rows)]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    t = df.toArrow()
    return t.column_names, rows_from_arrow(t)


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    t = duck_connection(data_dir).sql(sql).arrow()
    if hasattr(t, "read_all"):
        t = t.read_all()
    return t.column_names, rows_from_arrow(t)


def _close(a, b, rel) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    return a == b


def _sort_key(row):
    return tuple(
        (0, "") if v is None else (1, "") if isinstance(v, float) else (2, repr(v)) for v in row
    ) + tuple(v if isinstance(v, float) else 0.0 for v in row)


def assert_rows_equal(left, right, rel: float = 1e-9) -> None:
    lcols, lrows = left
    rcols, rrows = right
    assert list(lcols) == list(rcols), (lcols, rcols)
    assert len(lrows) == len(rrows), (len(lrows), len(rrows))
    lrows = sorted(lrows, key=_sort_key)
    rrows = sorted(rrows, key=_sort_key)
    for a, b in zip(lrows, rrows):
        assert all(_close(x, y, rel) for x, y in zip(a, b)), (a, b)


def assert_same_rows(spark_df, data_dir: str, sql: str, rel: float = 1e-9) -> None:
    assert_rows_equal(spark_rows(spark_df), duck_rows(data_dir, sql), rel)
