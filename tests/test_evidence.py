"""Quotes are found where they stand in messages, at any depth, and nowhere else."""

from __future__ import annotations

import json

from lake_builders import lines_frame

from sessionscope.operators.evidence import check_evidence
from sessionscope.sources.transcripts import events

# Made-up events and quotes.
LAKE = [
    {"type": "user", "sessionId": "a", "message": {"content": "the  build\n\tbroke again"}},
    {"type": "assistant", "sessionId": "b", "message": {"content": [
        {"type": "tool_use", "name": "Run", "input": {"deep": [{"command": "make the build broke"}]}}]}},
    {"type": "user", "sessionId": "b", "message": {"content": json.dumps([{"type": "text", "text": "say \"the build broke\""}])}},
    {"type": "user", "message": {"content": "The build broke; the build broke"}},
    {"type": "user", "sessionId": "c", "note": "only outside", "message": {"content": {"only a key": 1}}},
    {"type": "user", "sessionId": "c", "message": "no content"},
    {"type": "user", "sessionId": "c"},
    "the build broke, but this is no event",
]
QUOTES = {" the build\nbroke ": (2, 4), "The build": (0, 1), "build broke again": (1, 1), "only outside": (0, 0),
          "only a key": (0, 0), "say \"the": (1, 1), "": (0, 0), " \n": (0, 0), "THE BUILD": (0, 0)}


def checked(spark, **options):
    names = list(QUOTES)
    rows = [(7, 0, "first", names[:5]), (7, 1, "second", names[5:] + names[:1]), (8, 0, None, []), (9, 0, "third", names[:1] * 2)]
    findings = spark.createDataFrame(rows, "response_id long, position int, pattern_id string, evidence_quotes array<string>")
    found = check_evidence(findings, events(lines_frame(spark, LAKE)), **options).collect()
    quotes = {(r[0], r[1], i): quote for r in rows for i, quote in enumerate(r[3])}
    assert len(found) == len(quotes)
    return {(quotes[r.response_id, r.position, r.quote_no], r.sessions, r.lines, r.found) for r in found}


def test_quotes_are_counted_by_session_and_line(spark):
    assert checked(spark) == {(quote, sessions, lines, lines > 0) for quote, (sessions, lines) in QUOTES.items()}


def test_blocks_of_quotes_change_nothing(spark):
    assert checked(spark, block_characters=12) == checked(spark)


def test_no_findings_and_an_empty_lake(spark):
    schema = "response_id long, position int, pattern_id string, evidence_quotes array<string>"
    one = spark.createDataFrame([(1, 0, "p", ["quote"])], schema)
    assert check_evidence(one.limit(0), events(lines_frame(spark, LAKE))).count() == 0
    assert [r.found for r in check_evidence(one, events(lines_frame(spark, []))).collect()] == [False]
