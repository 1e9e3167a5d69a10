"""Token ledger, tool outcomes, prompt matching and pattern recurrence. All sessions and answers are made up for the test."""

from __future__ import annotations

from datetime import datetime

from lake_builders import lines_frame, ts

from sessionscope.operators import answers as ans
from sessionscope.operators import usage
from sessionscope.sources.transcripts import events


def reply(second, uuid=None, model="m1", **used):
    return {"type": "assistant", "sessionId": "s", "timestamp": ts(second), "uuid": uuid,
            "message": {"model": model, "content": [], "usage": used}}


def test_ledger_counts_a_message_once(spark):
    lines = [reply(1, "u1", input_tokens=10, cache_read_input_tokens=30, output_tokens=5),
             reply(1, "u1", input_tokens=10, cache_read_input_tokens=30, output_tokens=5),
             reply(2, None, output_tokens=1), reply(2, None, output_tokens=1), reply(3, "u2", model=7, output_tokens=2)]
    rows = {r.model: r for r in usage.token_ledger(events(lines_frame(spark, lines))).collect()}
    assert (rows["m1"].messages, rows["m1"].input_tokens, rows["m1"].output_tokens, rows["m1"].cached_share) == (3, 10, 7, 0.75)
    assert (rows["?"].messages, rows["?"].cached_share) == (1, None)


def test_tool_calls_meet_their_first_result(spark):
    def use(second, call, name="Grep"):
        return {"type": "assistant", "sessionId": "s", "timestamp": ts(second),
                "message": {"content": [{"type": "tool_use", "id": call, "name": name}]}}

    def result(second, call, failed=False):
        return {"type": "user", "sessionId": "s", "timestamp": ts(second),
                "message": {"content": [{"type": "tool_result", "tool_use_id": call, "is_error": failed}]}}

    lines = [use(1, "a"), use(1, "a"), result(3, "a"), result(9, "a", True), use(4, "b"), result(9, "b", True),
             use(5, "c"), use(6, "d", None), result(7, "unknown")]
    rows = {r.tool: r for r in usage.tool_outcomes(events(lines_frame(spark, lines))).collect()}
    grep = rows["Grep"]
    assert (grep.calls, grep.answered, grep.failed, grep.median_wait_s) == (3, 2, 1, 3.5)
    assert (rows["?"].calls, rows["?"].answered, rows["?"].median_wait_s) == (1, 0, None)


def test_answers_go_to_the_newest_prompt_before_them(spark):
    at = [datetime(2026, 3, 1, hour) for hour in range(9)]
    prompts = spark.createDataFrame(
        [(1, "r1", "summary", "s", "p", at[1]), (2, "r2", "summary", "s", "p", at[4]), (3, "r2", "summary", "t", "p", at[4])],
        "prompt_id long, run_id string, kind string, key string, prompt_text string, written_at timestamp")
    responses = spark.createDataFrame(
        [(1, "summary", "s", '{"summary": "x"}', at[0], 1), (2, "summary", "s", "no object", at[1], 1),
         (3, "summary", "s", "no object", at[5], 1), (4, "summary", "s", '{"summary": "x"}', at[6], 2)],
        "response_id long, kind string, key string, raw_text string, received_at timestamp, attempt int")
    answered, orphans = ans.match_prompts(prompts, responses)
    rows = {r.prompt_id: (r.answers, r.status, r.answered_at) for r in answered.collect()}
    assert rows == {1: (1, "failed", None), 2: (2, "answered", at[6]), 3: (0, "missing", None)}
    assert [r.response_id for r in orphans.collect()] == [1]
