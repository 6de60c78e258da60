"""Helpers to compare a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

SHEET_TABLES = ("web_traffic", "social_weekly", "email_sends", "crm_deals", "ad_spend", "workbook_cells")


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table sets."""
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in SHEET_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    columns = [d[0] for d in rel.description]
    return columns, rel.fetchall()


def _struct(value):
    """A struct value, from Spark (Row) or DuckDB (dict), as a tuple of its fields."""
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    return _norm(value)


def _norm(value):
    if isinstance(value, dict):
        return tuple(sorted((k, _struct(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return _struct(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _rounded(value):
    if isinstance(value, float) and not math.isnan(value):
        return float(f"{value:.6g}")
    if isinstance(value, tuple):
        return tuple(_rounded(v) for v in value)
    return value


def _key(row: tuple) -> tuple:
    return tuple((v is None, "" if v is None else str(type(v)), "" if v is None else _rounded(v)) for v in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def diff(spark_rows, reference_rows, limit: int = 5) -> list[str]:
    """Differences between two row multisets (empty when they agree)."""
    left, right = normalized(spark_rows), normalized(reference_rows)
    problems = []
    if len(left) != len(right):
        problems.append(f"row count {len(left)} != {len(right)}")
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"spark {a} != reference {b}")
            if len(problems) >= limit:
                break
    return problems
