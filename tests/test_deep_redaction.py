"""Redaction inside JSON lines. Events, addresses and keys are made up for the test; no key is valid anywhere."""

from __future__ import annotations

import hashlib
import json
import tempfile

from lake_builders import lines_frame, ts

from sessionscope.plans.lake import leaked_secret_inventory, redacted_lake_export

MAIL, KEY = "night.shift@depot.example", "AKIA" + "Q7" * 8
EVENTS = [
    {"type": "user", "sessionId": "a", "timestamp": ts(1), "message": {"content": f"ask\n{MAIL}"}},
    {"type": "assistant", "sessionId": "b", "timestamp": ts(5), MAIL: 1.50, "message": {"content": [
        {"type": "tool_use", "input": {"deep": [{"er": f"key={KEY}"}, None, True, 10**30]}}, f"{MAIL} {KEY}"]}},
    {"type": "user", "message": {"content": json.dumps([{"text": f'"{MAIL}"'}, 7])}},
    '{"type": "user", "text": "night.shift\\u0040depot.example", "n": 1.50}',
    {"type": "user", "sessionId": "c", "message": {"content": "nothing here"}},
    f'{{"cut": "{KEY}',
    "[1, 2]",
]


def folder_of(lines) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines.write.parquet(f"{folder}/transcript_lines.parquet")
    return folder


def test_values_change_and_structure_stays(spark):
    folder, target = folder_of(lines_frame(spark, EVENTS, org="007")), tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/export"
    rows = {r.line_id: r for r in redacted_lake_export(spark, folder, target).collect()}
    assert set(rows) == {0, 1, 2, 3, 4} and {r.org for r in rows.values()} == {"007"}
    assert [rows[i].changed for i in range(5)] == [True, True, True, True, False]
    assert json.loads(rows[0].line)["message"]["content"] == "ask\n<EMAIL_ADDRESS>"
    second = json.loads(rows[1].line)
    assert second[MAIL] == 1.5 and second["message"]["content"][1] == "<EMAIL_ADDRESS> <AWS_KEY>"
    assert second["message"]["content"][0]["input"]["deep"] == [{"er": "key=<AWS_KEY>"}, None, True, 10**30]
    assert json.loads(json.loads(rows[2].line)["message"]["content"]) == [{"text": '"<EMAIL_ADDRESS>"'}, 7]
    assert rows[3].line == '{"type": "user", "text": "<EMAIL_ADDRESS>", "n": 1.50}'
    kept = spark.read.parquet(f"{target}/kind=malformed").collect()
    assert {r.line_id: r.line for r in kept} == {5: EVENTS[5], 6: "[1, 2]"}


def test_exporting_the_export_changes_nothing(spark):
    first = redacted_lake_export(spark, folder_of(lines_frame(spark, EVENTS)))
    again = folder_of(first.drop("changed").selectExpr("*", "timestamp '2026-03-31' as file_modified"))
    second = redacted_lake_export(spark, again)
    assert not [r for r in second.collect() if r.changed]
    assert sorted(r.line for r in second.collect()) == sorted(r.line for r in first.collect())


def test_inventory_counts_spread_without_showing_a_secret(spark):
    rows = leaked_secret_inventory(spark, folder_of(lines_frame(spark, EVENTS))).collect()
    found = {r.entity: r for r in rows}
    assert len(rows) == 2 and found["AWS_KEY"].fingerprint == hashlib.sha256(KEY.encode()).hexdigest()
    assert (found["EMAIL_ADDRESS"].lines, found["EMAIL_ADDRESS"].sessions, found["AWS_KEY"].lines) == (4, 2, 2)
    assert (found["EMAIL_ADDRESS"].first_seen.second, found["EMAIL_ADDRESS"].last_seen.second) == (1, 5)
    assert MAIL not in str(rows) and KEY not in str(rows)
