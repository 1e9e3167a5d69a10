"""Issue bodies, the idempotent outbox and the denylist scan. Issues, bodies and
denylist patterns are made up for the test."""

from __future__ import annotations

import tempfile

from sessionscope.operators import issues as iss
from sessionscope.operators import outbox as ob

CANDIDATE_SCHEMA = ("pattern_id string, title string, severity string, source string, frequency long, "
                    "symptom string, proposed_fix string, examples array<string>, evidence_quotes array<string>, "
                    "mast_taxonomy string")


def candidates(spark, rows):
    return spark.createDataFrame(rows, CANDIDATE_SCHEMA)


def test_body_sections_read_back(spark):
    frame = candidates(spark, [("port-taken", "Port stays taken", "high", "opus_top_k", 7, "Second start fails.", "Free the port\nfirst.",
                                ["blue-1", "blue-2"], ["address already in use", "retrying"], "NET-9"),
                               ("quiet", "Q", "low", "cluster", 3, "sy", "fi", [], None, "")])
    rows = {r.pattern_id: r.body for r in ob.issue_rows(frame).collect()}
    places = [rows["port-taken"].index(part) for part in (
        "## Симптом\nSecond start fails.\n", "high", "opus_top_k, frequency: 7", "NET-9", "\n## Fix\nFree the port\nfirst.\n", "\n## Examples\n",
        "\n> address already in use\n> retrying\n", "`blue-1`", "`blue-2`", "\n/start-task Port stays taken\n", "- Симптом: Second start fails.",
        "- Предлагаемая правка: Free the port\nfirst.", "pattern_id: port-taken")]
    assert places == sorted(places)
    assert "N/A" in rows["quiet"] and "## Examples\n\n/start-task Q" in rows["quiet"]
    parsed = iss.sections(spark.createDataFrame([(1, rows["port-taken"])], "number long, body string")).first()
    assert parsed.fix == "Free the port\nfirst." and parsed.symptom.startswith("Second start fails.")


def test_outbox_append_is_idempotent_and_dry_run_writes_nothing(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/outbox"
    rows = ob.issue_rows(candidates(spark, [("p1", "T1", "low", "opus_top_k", 2, "s", "f", [], [], None),
                                            ("p2", "T2", "low", "opus_top_k", 2, "s", "f", [], [], None)]))
    assert ob.append_to_outbox(rows, path, "run-1", dry_run=True).count() == 2
    assert ob.append_to_outbox(rows, path, "run-1").count() == 2
    assert ob.append_to_outbox(rows, path, "run-2").count() == 0
    assert spark.read.parquet(path).count() == 2


def test_denylist_scan(spark):
    outbox = spark.createDataFrame([(1, "clean line\nhas ACME_SECRET inside\r\nok"), (2, "nothing")],
                                   "outbox_id long, body string")
    denylist = spark.createDataFrame([(1, "# comment"), (2, "  "), (3, "acme_secret"), (4, "ghp_[A-Za-z0-9]{8}")],
                                     "line_no long, pattern string")
    hits = [(r.outbox_id, r.line_no, r.line) for r in ob.denylist_hits(outbox, "outbox_id", "body", denylist).collect()]
    assert hits == [(1, 2, "has ACME_SECRET inside\r")]
    only_comments = spark.createDataFrame([(1, "# nothing")], "line_no long, pattern string")
    assert ob.denylist_hits(outbox, "outbox_id", "body", only_comments).count() == 0
