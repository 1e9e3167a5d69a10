"""The one-pass bronze ingest writes every line exactly once: events to the event table,
everything else to the quarantine. The lines are made up for the test."""

from __future__ import annotations

import tempfile

from lake_builders import lines_frame, ts

from sessionscope.sources.transcripts import (bronze_events, event_table, ingest_bronze,
                                              quarantine_table)


def test_one_pass_ingest_splits_events_and_malformed_lines(spark):
    lines = lines_frame(spark, [
        {"type": "user", "sessionId": "a", "timestamp": ts(1), "message": {"content": "go"}},
        "",
        '{"type": "assistant", "sessionId": "a", "timest',
        "[1, 2]",
        {"type": "assistant", "sessionId": 7, "timestamp": ts(2), "message": {"content": []}},
    ])
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/bronze"
    counts = ingest_bronze(lines, target)
    assert (counts["events"], counts["malformed"]) == (2, 3)
    got = sorted(event_table(spark, target).collect())
    assert got == sorted(bronze_events(lines).collect())
    assert sorted(r.line for r in quarantine_table(spark, target).collect()) == \
        sorted(["", '{"type": "assistant", "sessionId": "a", "timest', "[1, 2]"])


def test_quarantine_of_a_clean_lake_is_empty(spark):
    lines = lines_frame(spark, [{"type": "user", "sessionId": "a", "timestamp": ts(1)}])
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/bronze"
    assert ingest_bronze(lines, target)["malformed"] == 0
    assert quarantine_table(spark, target).count() == 0
