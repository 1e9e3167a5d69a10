"""Files that land between two queries of one session are in the second result."""

from __future__ import annotations

import tempfile

import pytest
from lake_builders import lines_frame, ts

from sessionscope.plans import sessions


def conversation(name: str) -> list[dict]:
    """Two events made up for the test."""
    return [{"type": "user", "sessionId": name, "timestamp": ts(1), "message": {"role": "user", "content": "[1] read the log, then stop"}},
            {"type": "assistant", "sessionId": name, "timestamp": ts(2),
             "message": {"role": "assistant", "content": [{"type": "text", "text": "done"}]}}]


@pytest.mark.parametrize("query, rows", [(sessions.session_event_order, 2)])
def test_later_files_are_seen(spark, query, rows):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for number in (1, 2):
        lines_frame(spark, conversation(f"s{number}"), start_id=10 * number).write.mode("append").parquet(f"{folder}/transcript_lines.parquet")
        assert query(spark, folder).count() == rows * number
