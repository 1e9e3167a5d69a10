"""Builders for small transcript tables, which tests fill with made-up events."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from sessionscope.streaming.ingest import LINE_SCHEMA

LANDED = datetime(2026, 3, 31, tzinfo=timezone.utc)


def line(event) -> str:
    return event if isinstance(event, str) else json.dumps(event, ensure_ascii=False)


def lines_frame(spark: SparkSession, events: list, org: str = "acme", dev: str = "d" * 16,
                proj: str = "p" * 16, file_name: str = "f.jsonl", start_id: int = 0, landed: datetime = LANDED):
    """A transcript_lines table from event dicts (or raw line texts), one file."""
    rows = [(start_id + i, org, dev, proj, file_name, i + 1, landed, line(e)) for i, e in enumerate(events)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def ts(second: int) -> str:
    return f"2026-03-30T10:00:{second:02d}Z"
