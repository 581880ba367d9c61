"""Compare a Spark result with a DuckDB query over the same Parquet tables.

Rows are compared as multisets after normalising values: floats rounded to
six places, timestamps as naive UTC, arrays as tuples.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["question_snaps", "answer_snaps", "question_pages", "answer_pages",
          "user_tag_stats", "staff_rules", "term_rules"]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, sorted((tuple(norm(x) for x in row) for row in df.collect()), key=_key)


def assert_matches(df, root: str, sql: str):
    cols, got = spark_rows(df)
    ecols, exp = duckdb_rows(root, sql)
    assert cols == ecols, f"columns {cols} != {ecols}"
    expected = sorted((tuple(norm(x) for x in r) for r in exp), key=_key)
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    for a, b in zip(got, expected):
        assert a == b, f"{a} != {b}"
