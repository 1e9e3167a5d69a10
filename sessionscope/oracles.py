"""DuckDB statements of query results, kept as ``.sql`` files beside the jobs.

Each file states one query's result in DuckDB SQL over the lake's tables registered as
views under their own names. A file that starts with ``-- continues <shared>.sql``
continues the WITH clause of that shared file: ``transcript_events`` states how lines
become events and content blocks, ``transcript_turns`` (itself continuing it) how events
become turns and turn items.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"
# Shared WITH clauses that other files continue; they state no query result themselves.
SHARED = ("transcript_events", "transcript_turns")
CONTINUES = re.compile(r"^-- continues (\w+)\.sql")


def oracle_sql(name: str) -> str:
    """The complete DuckDB statement for query ``name``, with the shared clauses it continues."""
    body = (SQL_DIR / f"{name}.sql").read_text()
    match = CONTINUES.match(body)
    if match:
        return oracle_sql(match.group(1)) + "\n" + body
    return body


def oracle_names() -> list[str]:
    """Names of all queries that have a DuckDB statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in SHARED)
