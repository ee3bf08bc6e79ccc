"""Helpers to compare a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("review_feed", "stored_predictions", "versioned_predictions", "metric_archive")


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int | None = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return (round(v, digits) if digits is not None else v) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return int(v)
    return v


def normalise(rows, cols, digits: int | None = 6) -> list[tuple]:
    out = [tuple(_norm(r[c] if not isinstance(r, tuple) else r[i], digits) for i, c in enumerate(cols)) for r in rows]
    return sorted(out, key=repr)


def _close(x, y) -> bool:
    """Equal, with floats allowed to differ by summation order (relative 1e-9)."""
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y))
    return x == y


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(r) for r in df.collect()]


def diff(spark_df, sql: str, data_dir: str) -> tuple[list, list]:
    """Rows only in Spark, rows only in DuckDB (after normalisation)."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(sql, data_dir)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    a = normalise(s_rows, s_cols, None)
    b = normalise(d_rows, d_cols, None)
    # Rows equal after rounding floats to 6 digits match directly; the rest
    # may still match when a float sits on a rounding boundary and the two
    # engines summed in a different order.
    rounded_b: dict[tuple, list[tuple]] = {}
    for row in b:
        rounded_b.setdefault(_norm(row), []).append(row)
    only_a = []
    for row in a:
        bucket = rounded_b.get(_norm(row))
        if bucket:
            bucket.pop()
        else:
            only_a.append(row)
    only_b = [row for rows in rounded_b.values() for row in rows]
    still_a = []
    for row in only_a:
        match = next((i for i, other in enumerate(only_b) if _close(row, other)), None)
        if match is None:
            still_a.append(row)
        else:
            only_b.pop(match)
    return still_a, only_b
