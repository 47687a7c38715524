"""Helpers to compare a Spark result with rows computed another way."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["poll_log", "asset_messages", "exchange_messages", "asset_store", "exchange_store", "refresh_log"]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with the landed tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", v)
    if isinstance(v, int):
        return ("f", float(v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    return ("s", v)


def _key(row):
    out = []
    for kind, v in row:
        if kind == "f" and isinstance(v, float):
            out.append((kind, f"{v:.6g}"))
        else:
            out.append((kind, repr(v)))
    return tuple(out)


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a[0] != b[0]:
        return False
    if a[0] == "f" and isinstance(a[1], float) and isinstance(b[1], float):
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_tol)
    return a == b


def diff_rows(got: list[tuple], want: list[tuple], limit: int = 5) -> list[str]:
    """Differences between two multisets of rows; empty when they agree."""
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    w = sorted((tuple(_norm(v) for v in r) for r in want), key=_key)
    problems = []
    if len(g) != len(w):
        problems.append(f"row counts differ: got {len(g)}, want {len(w)}")
    same = len(g) == len(w) and all(
        len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)) for a, b in zip(g, w))
    if same:
        return problems
    unmatched_w = list(w)
    for row in g:
        for i, cand in enumerate(unmatched_w):
            if len(cand) == len(row) and all(_close(a, b) for a, b in zip(row, cand)):
                unmatched_w.pop(i)
                break
        else:
            if len(problems) < limit:
                problems.append(f"unexpected row: {row}")
    for row in unmatched_w[:limit]:
        problems.append(f"missing row: {row}")
    return problems
