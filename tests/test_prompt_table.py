"""The prompt table of several tenants' runs. Sessions, prompts and answers are made up for the test."""

from __future__ import annotations

import tempfile

import numpy as np
from lake_builders import lines_frame, ts
from pyspark.sql import functions as F
from sessionscope.plans.prompt_table import read_prompts, tenant_prompts, write_prompts

SUMMARIES = "session_id string, attempt int, summary string, user_intent_category string, trajectory_quality string"


def session(sid: str, word: str, tools: int) -> list[dict]:
    uses = [{"type": "tool_use", "id": str(i), "name": "Read", "input": {"n": i}} for i in range(tools)]
    return [{"type": "user", "sessionId": sid, "timestamp": ts(1), "message": {"content": f"please {word}"}},
            {"type": "assistant", "sessionId": sid, "timestamp": ts(2), "message": {"content": uses}}]


def prompts_of(spark, tenants: dict[str, int], k: int = 2):
    """Prompts of tenants with the same session ids, each with its own word."""
    lines = None
    for at, (org, count) in enumerate(tenants.items()):
        evs = [event for i in range(count) for event in session(f"s{i:02d}", f"word-of-{org}", count - i)]
        own = lines_frame(spark, evs, org=org, start_id=1000 * at)
        lines = own if lines is None else lines.union(own)
    vectors = spark.createDataFrame([(f"s{i:02d}", [float(i % 2), 0.0]) for i in range(12)], "session_id string, embedding array<float>")
    summaries = spark.createDataFrame([(f"s{i:02d}", 1, f"summary {i}", "docs", "smooth") for i in range(12)], SUMMARIES)
    return tenant_prompts(lines, vectors, summaries, "2026-03-31T00:00:00Z", k=k)


def test_each_tenant_has_its_own_prompts(spark):
    rows = prompts_of(spark, {"007": 3, "Acme": 12}).collect()
    found = {(r.run_id, r.kind, r.key): r for r in rows}
    assert len(found) == len(rows)
    assert found["007", "findings", "007"].session_ids == ["s00", "s01"]
    assert {key for run, kind, key in found if (run, kind) == ("007", "summary")} == {"s02"}
    assert {key for run, kind, key in found if (run, kind) == ("Acme", "summary")} == {f"s{i:02d}" for i in range(2, 12)}
    assert not [1 for run, kind, _ in found if (run, kind) == ("007", "cluster_name")]  # one session is no cluster
    named = [found[k].session_ids for k in found if k[1] == "cluster_name"]
    assert sorted(sum(named, [])) == [f"s{i:02d}" for i in range(2, 12)]
    for (run, kind, _), row in found.items():
        if kind != "cluster_name":
            assert f"word-of-{run}" in row.prompt_text and f"{run}/s" not in row.prompt_text
            assert all(f"word-of-{other}" not in row.prompt_text for other in {"007", "Acme"} - {run})


def test_a_rerun_replaces_its_own_prompts_only(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/prompts"
    both = prompts_of(spark, {"007": 3, "Acme": 12})
    write_prompts(both, path)
    first = sorted(map(str, read_prompts(spark, path).collect()))
    write_prompts(both, path)
    assert sorted(map(str, read_prompts(spark, path).collect())) == first
    write_prompts(both.where("run_id = '007'").withColumn("prompt_text", F.lit("new")), path)
    after = read_prompts(spark, path).collect()
    assert {r.prompt_text for r in after if r.run_id == "007"} == {"new"} and len(after) == len(first)
    assert sorted(str(r) for r in after if r.run_id == "Acme") == [r for r in first if "run_id='Acme'" in r]
