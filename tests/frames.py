"""Helpers for comparing a Spark result with rows from another engine."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

EXTRACTS = ("ed_attendances", "inpatient_episodes", "msk_referrals", "observations", "patients", "practices", "orders", "events")


def duck_rows(folder: str, sql: str, tables=EXTRACTS) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return float(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, (int, float)) else f"{float(v):.6g}") for v in row)


def close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def compare(spark_rows: list[tuple], other_rows: list[tuple], rel=1e-9) -> list[str]:
    """Differences between two row multisets after sorting; empty when equal."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in other_rows), key=_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(close(x, y, rel) for x, y in zip(ra, rb)):
            problems.append(f"{ra}\n   != {rb}")
            if len(problems) > 5:
                break
    return problems
