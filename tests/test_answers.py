"""Ingest of model answers and candidate merging. The answers are made up for the test."""

from __future__ import annotations

import json
from datetime import datetime

from sessionscope.operators import answers as ans
from sessionscope.operators import candidates as cand

SCHEMA = "response_id long, kind string, key string, raw_text string, received_at timestamp, attempt int"


def responses(spark, rows):
    now = datetime(2026, 3, 31)
    return spark.createDataFrame([(i, k, key, text, now, a) for i, (k, key, text, a) in enumerate(rows)], SCHEMA)


def finding(pid, **over):
    base = {"pattern_id": pid, "title": f"Title {pid}", "severity": "medium", "frequency_in_sample": 3,
            "symptom": "s", "proposed_fix": "f"}
    base.update(over)
    return base


def test_findings_whole_answer_rule_and_clamps(spark):
    good = {"findings": [finding("a", session_examples=["1", "2", "3", "4"],
                                 evidence_quotes=["q1", None, "q3", "q4", "q5"]), finding("b")]}
    bad = {"findings": [finding("c"), finding("d", severity="High")]}
    frame = responses(spark, [("findings", "run-1", "```json\n" + json.dumps(good) + "\n```", 1),
                              ("findings", "run-2", json.dumps(bad), 1),
                              ("findings", "run-3", "no json at all", 1)])
    found, rejects = ans.parse_findings(frame)
    rows = sorted(found.collect(), key=lambda r: r.position)
    assert [r.pattern_id for r in rows] == ["a", "b"]
    assert rows[0].session_examples == ["1", "2", "3"] and rows[0].evidence_quotes == ["q1", "q3"]
    assert rows[1].mast_taxonomy == "OTHER" and rows[1].session_examples == []
    assert sorted((r.key, r.reason) for r in rejects.collect()) == [("run-2", "invalid_finding"), ("run-3", "no_json")]


def test_summaries_coerce_and_key_wins(spark):
    text = json.dumps({"session_id": "ignored", "summary": "x", "user_intent_category": "Bugfix",
                       "trajectory_quality": "erratic", "tools_chained": "Read", "errors_encountered": ["e1", "e2", "e3", "e4"]})
    frame = responses(spark, [("summary", "sess-1", text, 1), ("summary", "sess-1", "Error: overloaded", 2)])
    summaries, rejects = ans.parse_summaries(frame)
    row = summaries.first()
    assert (row.session_id, row.user_intent_category, row.trajectory_quality) == ("sess-1", "other", "smooth")
    assert row.tools_chained == [] and row.errors_encountered == ["e1", "e2", "e3"]
    assert row.failure_mode_hint == "NONE" and row.actionable_pattern_seed == ""
    assert rejects.count() == 1


def test_cluster_names_defaults_and_failed_runs(spark):
    frame = responses(spark, [("cluster_name", "run-1/c0", json.dumps({"name": "N" * 70}), 1),
                              ("cluster_name", "run-1/c1", "{}", 1),
                              ("cluster_name", "run-2/c0", "oops", 1),
                              ("cluster_name", "run-2/c3", "still oops", 1)])
    rows = {(r.run_key, r.cluster_index): r for r in ans.parse_cluster_names(frame).collect()}
    assert rows[("run-1", 0)].name == "N" * 60
    assert rows[("run-1", 1)].name == "Unnamed cluster"
    assert rows[("run-2", 3)].name == "cluster-3" and rows[("run-2", 3)].description == ""


def test_merge_adds_cluster_frequency_and_floors(spark):
    findings = spark.createDataFrame(
        [("r", 0, "port-taken", "Port stays taken", "high", 3, "s", "f", ["x"], ["q"], "OTHER"),
         ("r", 1, "single", "Seen once", "low", 1, "s", "f", [], [], "OTHER"),
         ("r", 2, "twice", "Seen twice", "low", 2, "s", "f", [], [], "OTHER")],
        "run_key string, position int, pattern_id string, title string, severity string, frequency_in_sample long, "
        "symptom string, proposed_fix string, session_examples array<string>, evidence_quotes array<string>, "
        "mast_taxonomy string")
    clusters = spark.createDataFrame(
        [("r", 0, "port-taken", "Port taken", "d", 5, ["s1", "s2"]), ("r", 1, "small", "Small", "d", 2, ["s3"]),
         ("r", 2, "big", "Big", "d", 3, ["s4", "s5", "s6", "s7"])],
        "run_key string, cluster_index int, slug string, name string, description string, frequency long, "
        "session_ids array<string>")
    rows = cand.apply_floor(cand.merge(findings, clusters)).orderBy("ordinal").collect()
    assert [(r.pattern_id, r.source, r.frequency, r.ordinal) for r in rows] == [
        ("port-taken", "opus_top_k", 8, 0), ("twice", "opus_top_k", 2, 1), ("big", "cluster", 3, 2)]
    assert rows[2].examples == ["s4", "s5", "s6"] and rows[2].severity == "medium"


def test_strategy_gate():
    assert cand.strategy_sources("hybrid", True, True) == {"findings": True, "summaries": True, "clusters": True}
    assert cand.strategy_sources("flatten-A", True, True)["clusters"] is False
    assert cand.strategy_sources("cluster-D", True, False)["clusters"] is False
    assert cand.strategy_sources("map-reduce-B", True, True) == {"findings": False, "summaries": True, "clusters": False}
