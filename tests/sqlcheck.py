"""Compare a Spark job with a DuckDB statement over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, float):
        return ("n", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "toArray"):
        return ("l", tuple(_norm(float(x)) for x in v.toArray()))
    return ("s", v)


def _key(row):
    out = []
    for kind, v in row:
        if kind == "n":
            out.append((0, "" if v is None else ("nan" if math.isnan(v) else f"{v:.6e}")))
        else:
            out.append((1, repr(v)))
    return out


def _close(a, b, rel):
    ka, va = a
    kb, vb = b
    if ka != kb:
        return False
    if ka == "n":
        if math.isnan(va) or math.isnan(vb):
            return math.isnan(va) and math.isnan(vb)
        return abs(va - vb) <= rel * max(1.0, abs(va), abs(vb))
    if ka == "l":
        return len(va) == len(vb) and all(_close(x, y, rel) for x, y in zip(va, vb))
    return va == vb


def same_rows(spark_rows, duck_rows, rel: float = 1e-9) -> str | None:
    """None when the row multisets agree, else a short description."""
    a = [tuple(_norm(v) if v is not None else ("z", None) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) if v is not None else ("z", None) for v in r) for r in duck_rows]
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} duckdb {len(b)}"
    sa = sorted(a, key=lambda r: [(x[0], repr(x[1]) if x[0] != "n" else _key([x])) for x in r])
    sb = sorted(b, key=lambda r: [(x[0], repr(x[1]) if x[0] != "n" else _key([x])) for x in r])
    for ra, rb in zip(sa, sb):
        if not all(_close(x, y, rel) for x, y in zip(ra, rb)):
            return f"first difference: spark {ra} duckdb {rb}"
    return None
