"""Incremental ingest and streaming session metrics agree with the batch jobs,
across stops, restarts and files that land late."""

from __future__ import annotations

import tempfile

from lake_builders import lines_frame, ts

from sessionscope.operators import sessions as ops
from sessionscope.sources.transcripts import bronze_events, events
from sessionscope.streaming import ingest


def batches(spark):
    first = [{"type": "user", "sessionId": "a", "timestamp": ts(1), "message": {"content": "go"}},
             {"type": "assistant", "sessionId": "a", "timestamp": ts(2),
              "message": {"content": [{"type": "tool_use", "name": "Bash", "input": {}}], "usage": {"output_tokens": 5}}},
             "not json"]
    late = [{"type": "user", "sessionId": "a", "timestamp": ts(0),
             "message": {"content": [{"type": "tool_result", "is_error": True, "content": "x"}]}},
            {"type": "user", "sessionId": "b", "timestamp": ts(9), "message": {"content": "hi"}}]
    return lines_frame(spark, first, file_name="a.jsonl"), lines_frame(spark, late, file_name="b.jsonl", start_id=100)


def test_ingest_restarts_without_duplicates(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = f"{base}/landing"
    one, two = batches(spark)
    one.write.parquet(landing)
    ingest.run_ingest(spark, landing, f"{base}/events", f"{base}/quarantine", f"{base}/ck")
    ingest.run_ingest(spark, landing, f"{base}/events", f"{base}/quarantine", f"{base}/ck")
    two.write.mode("append").parquet(landing)
    ingest.run_ingest(spark, landing, f"{base}/events", f"{base}/quarantine", f"{base}/ck")
    table = ingest.read_table_of_batches(spark, f"{base}/events", ingest.EVENT_TABLE_SCHEMA)
    expected = bronze_events(one.unionByName(two))
    assert sorted(r.line_id for r in table.collect()) == sorted(r.line_id for r in expected.collect())
    quarantined = ingest.read_table_of_batches(spark, f"{base}/quarantine", ingest.QUARANTINE_SCHEMA)
    assert [r.line for r in quarantined.collect()] == ["not json"]


def test_streaming_metrics_match_batch(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = f"{base}/landing"
    one, two = batches(spark)
    one.write.parquet(landing)
    ingest.run_session_metrics(spark, landing, f"{base}/updates", f"{base}/ck")
    two.write.mode("append").parquet(landing)
    ingest.run_session_metrics(spark, landing, f"{base}/updates", f"{base}/ck")
    got = {r.session_id: r for r in ingest.current_session_metrics(spark, f"{base}/updates").collect()}
    want = {r.session_id: r for r in ops.session_metrics(events(one.unionByName(two))).collect()}
    assert set(got) == set(want)
    for sid, w in want.items():
        g = got[sid]
        assert (g.events, g.tool_calls, g.errors, g.output_tokens, g.started_at, g.ended_at) == \
            (w.events, w.tool_calls, w.errors, w.output_tokens, w.started_at, w.ended_at)


def test_a_micro_batch_takes_files_for_all_cores(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    one, two = batches(spark)
    for _ in range(4):
        one.unionByName(two).coalesce(1).write.mode("append").parquet(f"{base}/landing")
    ingest.run_ingest(spark, f"{base}/landing", f"{base}/events", f"{base}/quarantine", f"{base}/ck")
    ingest.run_session_metrics(spark, f"{base}/landing", f"{base}/updates", f"{base}/ck-metrics")
    assert spark.read.parquet(f"{base}/events").select("batch").distinct().count() == 1
    assert spark.read.parquet(f"{base}/updates").select("updated_in").distinct().count() == 1
    assert {r.session_id: r.events for r in ingest.current_session_metrics(spark, f"{base}/updates").collect()} == {"a": 12, "b": 4}


def test_ingest_does_not_parse_the_content(spark, monkeypatch):
    """The event table has no content, so a micro-batch reads and keeps only the heads of its lines."""
    base, plans, write = tempfile.mkdtemp(prefix="run-", dir="/tmp"), [], ingest._write_batch
    batches(spark)[0].write.parquet(f"{base}/landing")

    def noted(frame, path, batch_id):
        plans.append(frame._jdf.queryExecution().toString())
        write(frame, path, batch_id)

    monkeypatch.setattr(ingest, "_write_batch", noted)
    ingest.run_ingest(spark, f"{base}/landing", f"{base}/events", f"{base}/quarantine", f"{base}/checkpoint")
    assert plans and not any("blocks_raw" in plan for plan in plans)
