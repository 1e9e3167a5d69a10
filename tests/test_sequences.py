"""Splitting long sessions into range chunks gives the same measures, turn numbers and
event order as holding each session in one task."""

from __future__ import annotations

import pytest
from lake_builders import lines_frame, ts
from pyspark.sql import functions as F

from sessionscope.operators import sequences as seq
from sessionscope.operators import sessions as ops
from sessionscope.sources.transcripts import events


def long_session():
    """One made-up session of 80 events: prompts, repeated tool calls that form retry
    loops across any cut, errors, events without a time and a second short session."""
    out = []
    for i in range(80):
        stamp = None if i % 17 == 5 else f"2026-03-30T1{i // 60}:{i % 60:02d}:00Z"
        if i % 9 == 0:
            out.append({"type": "user", "sessionId": "long", "timestamp": stamp, "message": {"content": f"step {i}"}})
        elif i % 9 in (4, 8):
            out.append({"type": "user", "sessionId": "long", "timestamp": stamp, "message": {"content": [
                {"type": "tool_result", "tool_use_id": "t", "is_error": i % 2 == 0, "content": f"boom {i}\nmore"}]}})
        else:
            name = "Bash" if i % 5 else "Read"
            out.append({"type": "assistant", "sessionId": "long", "timestamp": stamp, "message": {
                "content": [{"type": "thinking", "thinking": f"t{i}"},
                            {"type": "tool_use", "id": f"u{i}", "name": name, "input": {"cmd": "ls" if i % 3 else "pwd"}}],
                "usage": {"output_tokens": i}}})
    out.append({"type": "user", "sessionId": "short", "timestamp": ts(1), "message": {"content": "hi"}})
    out.append({"type": "assistant", "sessionId": "short", "timestamp": ts(2),
                "message": {"content": [{"type": "text", "text": "done"}], "stop_reason": "end_turn"}})
    return out


def rows(frame):
    return sorted(tuple(str(v) for v in r) for r in frame.collect())


def test_session_totals_agree_with_the_profile(spark):
    ev = events(lines_frame(spark, long_session()))
    cols = ["session_id", "org", "dev", "proj", "started_at", "peak_input_tokens", "output_tokens",
            "total_tokens", "errors"]
    assert rows(ops.session_totals(ev).select(cols)) == rows(ops.session_profile(ev).select(cols))


def test_ranges_are_cut_from_rows_computed_once(spark):
    """Finding the bounds of the ranges doesn't compute the given rows a second time."""
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = spark.range(1000).select(F.lit("s").alias("session_id"), F.col("id").alias("ord")).mapInArrow(counted, "session_id string, ord long")
    chunked = seq.range_chunks(rows, "session_id", "ord", 4, shared=True)
    assert chunked.count() == 1000 and seen.value == 1000
