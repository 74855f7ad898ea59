"""Compare a Spark result with a DuckDB result row by row."""

from __future__ import annotations

import math


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (bool, int, float)):
        return float(v)
    return v


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, str) or isinstance(b, str):
        return a == b
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return list(rel.columns), [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_same(spark_df, con, sql: str, tol: float = 1e-9, key: list[str] | None = None):
    cols, got = spark_rows(spark_df)
    dcols, expected = duck_rows(con, sql)
    assert cols == dcols, (cols, dcols)
    if key:
        idx = [cols.index(k) for k in key]
        got.sort(key=lambda r: _sort_key([r[i] for i in idx]))
        expected.sort(key=lambda r: _sort_key([r[i] for i in idx]))
    else:
        got.sort(key=_sort_key)
        expected.sort(key=_sort_key)
    assert len(got) == len(expected), (len(got), len(expected))
    for x, y in zip(got, expected):
        assert close(x, y, tol), (x, y)
