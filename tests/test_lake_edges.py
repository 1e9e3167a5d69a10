"""Odd lakes: without lines, with numeric or shared names, with times that lack a zone. All made up for the test."""

from __future__ import annotations

import tempfile
from datetime import datetime

from lake_builders import lines_frame, ts

from sessionscope.plans import issues, reports, sessions
from sessionscope.plans.lake import lake_ingest_bronze
from sessionscope.sources.transcripts import event_table, events, ingest_bronze


def folder_of(**tables) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, frame in tables.items():
        frame.write.parquet(f"{folder}/{name}.parquet")
    return folder


def call(sid: str, second: int, tools: int) -> dict:
    uses = [{"type": "tool_use", "id": f"{sid}{second}{i}", "name": "Read", "input": {"n": i}} for i in range(tools)]
    return {"type": "assistant", "sessionId": sid, "timestamp": ts(second), "message": {"content": uses}}


def test_times_need_a_zone(spark):
    texts = ["2026-02-27T11:00:00", "2026-02-27 11:00", "2026-02-27", "2026-02-27T11:00:00Z", "2026-02-27T12:00:00.5+01:00"]
    frame = events(lines_frame(spark, [{"type": "user", "timestamp": t} for t in texts]))
    assert [r.ts is not None for r in frame.orderBy("line_id").collect()] == [False, False, False, True, True]


def test_days_are_those_of_utc(spark):
    folder = folder_of(transcript_lines=lines_frame(spark, [{"type": "user", "sessionId": "s", "timestamp": "2026-03-01T20:00:00Z"}]))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert str(reports.daily_tenant_activity(spark, folder).first().day) == "2026-03-01"
        assert str(reports.approx_daily_sessions(spark, folder).first().day) == "2026-03-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_numeric_tenant_names_stay_text(spark):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/bronze"
    ingest_bronze(lines_frame(spark, [{"type": "user"}], org="007"), target)
    assert event_table(spark, target).first().org == "007"


def test_a_lake_without_lines_gives_no_rows(spark):
    folder = folder_of(transcript_lines=lines_frame(spark, []))
    assert lake_ingest_bronze(spark, folder).count() == 0
    assert sessions.session_ranking_run(spark, folder).count() == 0
    assert sessions.tenant_top_sessions(spark, folder).count() == 0


def test_tenants_that_share_a_session_id_are_ranked_apart(spark):
    lines = lines_frame(spark, [call("s", 1, 2)], org="a").union(lines_frame(spark, [call("s", 1, 5)], org="b", start_id=10))
    found = sessions.tenant_top_sessions(spark, folder_of(transcript_lines=lines)).orderBy("org").collect()
    assert [(r.org, r.session_id, round(r.score, 1)) for r in found] == [("a", "s", 0.7), ("b", "s", 1.3)]


ANSWERS = "response_id long, kind string, key string, raw_text string, received_at timestamp, attempt int"


def finding(pattern: str) -> str:
    return ('{"findings": [{"pattern_id": "%s", "title": "T", "severity": "low", "frequency_in_sample": 4, "symptom": "s", '
            '"proposed_fix": "f"}]}' % pattern)


def test_repeated_names_leave_frequencies_alone(spark):
    rows = [(1, "findings", "run-1", finding("slow-start"), None, 1)]
    rows += [(2 + i, "cluster_name", f"run-1/c{c}", '{"name": "Slow start"}', None, attempt)
             for i, (c, attempt) in enumerate([(0, 1), (0, 2), (1, 1), (1, 1), (2, 1)])]
    vectors = [(f"s{i:02d}", "m", [float(i % 3 == g) * 9 for g in range(3)]) for i in range(12)]
    folder = folder_of(model_responses=spark.createDataFrame(rows, ANSWERS),
                       summary_vectors=spark.createDataFrame(vectors, "session_id string, model string, embedding array<float>"))
    merged = issues.candidate_merge(spark, folder).collect()
    assert [(r.pattern_id, r.frequency) for r in merged] == [("slow-start", 4 + 12)]


def test_a_run_reads_only_its_own_answers(spark):
    at = [datetime(2026, 3, day) for day in (1, 2)]
    answers = spark.createDataFrame(
        [(1, "findings", "run-1", finding("a"), at[0], 1), (2, "findings", "run-2", finding("b"), at[1], 1),
         (3, "cluster_name", "run-1/c0", "{}", at[0], 1), (4, "cluster_name", "run-2/c0", "{}", at[0], 1),
         (5, "summary", "s", "{}", at[0], 1)], ANSWERS)
    assert issues.newest_run(answers) == "run-2"
    assert [r.response_id for r in issues.answers_of_run(answers, "run-2").orderBy("response_id").collect()] == [2, 4, 5]
    assert issues.newest_run(answers.limit(0)) == ""
