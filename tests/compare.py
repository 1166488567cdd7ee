"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck_connection(source_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(source_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, int):
        return ("f", float(v))
    if hasattr(v, "asDict"):
        return ("r", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "__float__") and not isinstance(v, str):
        return ("f", float(v))
    return ("s", v)


def _key(row):
    out = []
    for tag, v in row:
        if tag == "f":
            out.append((tag, round(v, 4) if not math.isnan(v) else "nan"))
        else:
            out.append((tag, repr(v)))
    return tuple(out)


def _close(a, b, rel=1e-6):
    if a[0] != b[0]:
        return False
    if a[0] == "f":
        x, y = a[1], b[1]
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
    if a[0] in ("l", "r", "m"):
        if a[0] == "m":
            return len(a[1]) == len(b[1]) and all(
                ka == kb and _close(va, vb, rel) for (ka, va), (kb, vb) in zip(a[1], b[1])
            )
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel) for x, y in zip(a[1], b[1]))
    return a[1] == b[1]


def rows_of_spark(df):
    return [tuple(_norm(v) if v is not None else ("n", None) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) if v is not None else ("n", None) for v in r) for r in con.execute(sql).fetchall()]


def diff(spark_rows, duck_rows, rel=1e-6):
    """Return a short description of the first difference, or None when the rows agree."""
    if len(spark_rows) != len(duck_rows):
        return f"row count {len(spark_rows)} (spark) vs {len(duck_rows)} (sql)"
    a = sorted(spark_rows, key=_key)
    b = sorted(duck_rows, key=_key)
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q, rel) for p, q in zip(x, y)):
            return f"spark {x} != sql {y}"
    return None
