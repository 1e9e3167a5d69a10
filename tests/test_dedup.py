"""Issue sections and deduplication, semantic and lexical."""

from __future__ import annotations

import math

from sessionscope.operators import answers as ans
from sessionscope.operators import issues as iss
from sessionscope.plans import issues


def test_sections(spark):
    frame = spark.createDataFrame(
        # Made-up issue bodies.
        [(1, "Intro\n## Симптом\n\nPort 8080 stays taken,\nso the second start fails.\r\n\n## Fix\nFree the port first. \n\n## Notes"),
         (2, "no headings here"), (3, "## Symptom\nother heading\n## Fix\n\t kill it  ")], "number long, body string")
    rows = {r.number: r for r in iss.sections(frame).collect()}
    assert (rows[1].symptom, rows[1].fix) == ("Port 8080 stays taken,\nso the second start fails.", "Free the port first.")
    assert (rows[2].symptom, rows[2].fix) == ("", "")
    assert (rows[3].symptom, rows[3].fix) == ("", "kill it")


def unit(angle):
    return [math.cos(angle), math.sin(angle)] + [0.0] * 6


def test_named_clusters_carry_three_members(spark, monkeypatch):
    groups = spark.createDataFrame([(0, 5, list("abcde"))], "cluster_id int, frequency long, session_ids array<string>")
    names = spark.createDataFrame([("r1", 0, "Slow build", "Made up for the test"), ("r2", 0, "Late build", "Made up for the test")],
                                  "run_key string, cluster_index int, name string, description string")
    monkeypatch.setattr("sessionscope.plans.answers.cluster_groups", lambda *_: groups)
    monkeypatch.setattr(ans, "parse_cluster_names", lambda *_: names)
    monkeypatch.setattr(ans, "latest_names", lambda frame: frame)
    rows = issues.named_clusters(spark, "", answers=names).collect()
    assert sorted((r.run_key, r.frequency, tuple(r.session_ids)) for r in rows) == [("r1", 5, ("a", "b", "c")), ("r2", 5, ("a", "b", "c"))]
