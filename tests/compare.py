"""Comparison of Spark results with DuckDB expected-result SQL."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

TABLES = ["loads_raw", "load_export_text", "state_codes"]


def duckdb_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return float(f"{f:.{digits}g}") if f else 0.0
    if isinstance(v, int):
        return float(f"{float(v):.{digits}g}") if v else 0.0
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalize(rows, digits: int = 9) -> list:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def duck_rows(con, sql: str):
    rel = con.execute(sql)
    rows = rel.fetchall()
    # DuckDB MAP values come back as dicts with key/value lists in some versions.
    fixed = []
    for r in rows:
        fixed.append(
            tuple(
                dict(zip(v["key"], v["value"])) if isinstance(v, dict) and set(v) == {"key", "value"} else v for v in r
            )
        )
    return fixed


def _close(x, y, tol: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return abs(x - y) <= tol
    return x == y


def diff(spark_rows, duck, digits: int = 9, limit: int = 5, tolerant: dict[int, float] | None = None) -> str | None:
    """None when both results hold the same rows.  ``tolerant`` maps column
    positions to an absolute tolerance, for values rounded from averages of
    doubles, where an exact tie may round either way."""
    a, b = normalize(spark_rows, digits), normalize(duck, digits)
    if a == b:
        return None
    if tolerant and len(a) == len(b):
        keep = [i for i in range(len(a[0]) if a else 0) if i not in tolerant]
        ka = sorted(a, key=lambda r: tuple(str(r[i]) for i in keep))
        kb = sorted(b, key=lambda r: tuple(str(r[i]) for i in keep))
        if all(
            all(_close(x[i], y[i], tolerant.get(i, 0.0)) for i in range(len(x))) for x, y in zip(ka, kb)
        ):
            return None
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"spark {len(a)} rows, duckdb {len(b)} rows\nonly spark: {only_a}\nonly duckdb: {only_b}"
