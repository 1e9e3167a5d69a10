"""Running a DuckDB statement over a folder of tables and comparing it with a Spark frame."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timezone
from pathlib import Path

import duckdb


def duckdb_rows(folder: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in Path(folder).glob("*.parquet"):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    names = rel.columns
    picked = [names.index(c) for c in columns]
    return [tuple(row[i] for i in picked) for row in rel.fetchall()]


def norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value.asDict().values())
    return value


def mismatch(spark_rows, oracle_rows, limit: int = 5) -> str | None:
    a = Counter(tuple(norm(v) for v in r) for r in spark_rows)
    b = Counter(tuple(norm(v) for v in r) for r in oracle_rows)
    if a == b:
        return None
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark only {len(list((a - b).elements()))}: {only_a}\noracle only {len(list((b - a).elements()))}: {only_b}"
