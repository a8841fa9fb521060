"""Order-insensitive comparison of a Spark result with rows computed another way."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def spark_rows(df: DataFrame, columns=None) -> list[tuple]:
    cols = columns or df.columns
    return [tuple(_norm(v) for v in r) for r in df.select(*cols).collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], *, rel: float = 1e-9, abs_: float = 1e-9,
                     what: str = "") -> None:
    actual = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    expected = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(actual) == len(expected), f"{what}: {len(actual)} rows, expected {len(expected)}"
    bad = [(a, e) for a, e in zip(actual, expected) if not all(_close(x, y, rel, abs_) for x, y in zip(a, e))]
    assert not bad, f"{what}: {len(bad)} rows differ, first: {bad[:3]}"


def assert_matches_sql(df: DataFrame, con, sql: str, *, rel: float = 1e-9, abs_: float = 1e-9, what: str = "") -> None:
    """The Spark result equals the SQL result as a multiset of rows, columns in the Spark result's order."""
    rel_ = con.sql(sql)
    expected = [tuple(r) for r in rel_.select(*[f'"{c}"' for c in df.columns]).fetchall()]
    assert_same_rows(spark_rows(df), expected, rel=rel, abs_=abs_, what=what)
