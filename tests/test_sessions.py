"""Per-session measures on small hand-made sessions, odd rows included. The sessions
and their prompts are made up for the test."""

from __future__ import annotations

import json
import random

from lake_builders import lines_frame, ts

from sessionscope.operators import sessions as ops
from sessionscope.sources.transcripts import events


def profile_of(spark, evs, **kw):
    return {r["session_id"]: r for r in ops.session_profile(events(lines_frame(spark, evs, **kw))).collect()}


def user(sid, second, content, **extra):
    return {"type": "user", "sessionId": sid, "timestamp": ts(second), "message": {"role": "user", "content": content}, **extra}


def assistant(sid, second, content, **message):
    return {"type": "assistant", "sessionId": sid, "timestamp": ts(second),
            "message": {"role": "assistant", "content": content, **message}}


def tool(name, payload):
    return {"type": "tool_use", "name": name, "input": payload}


def test_calls_errors_and_tokens_add_up(spark):
    evs = [user("s", 1, "why is the night bus late?"),
           assistant("s", 2, [tool("Query", {"line": 9}), tool("Query", {"line": 12}), tool("Plot", {})],
                     usage={"input_tokens": 40, "cache_read_input_tokens": 2000, "output_tokens": 31}),
           user("s", 3, [{"type": "tool_result", "content": "4 rows"}, {"type": "tool_result", "is_error": True, "content": "no such line: 12"}]),
           assistant("s", 4, [{"type": "text", "text": "Line 9 waits."}], usage={"input_tokens": 300, "output_tokens": 8})]
    p = profile_of(spark, evs)["s"]
    assert (p.tool_calls, p.tool_diversity, p.errors, p.error_classes) == (3, 2, 1, ["no such line: 12"])
    assert (p.peak_input_tokens, p.output_tokens, p.total_tokens) == (2040, 39, 2079)
    assert (p.first_prompt, p.last_text) == ("why is the night bus late?", "Line 9 waits.")


def test_odd_error_payloads(spark):
    evs = [user("s", 1, "go"),
           user("s", 2, [{"type": "tool_result", "is_error": "true", "content": "string flag is not an error"}]),
           user("s", 3, [{"type": "tool_result", "is_error": True, "content": ""}]),
           user("s", 4, [{"type": "tool_result", "is_error": True, "content": "first line\nsecond line"}]),
           user("s", 5, [{"type": "tool_result", "is_error": True,
                          "content": [{"type": "image"}, {"type": "text", "text": "E" * 100}]}]),
           user("s", 6, json.dumps([{"type": "tool_result", "is_error": True, "content": "from json text"}]))]
    p = profile_of(spark, evs)["s"]
    assert p.errors == 4
    assert p.error_classes == ["first line", "E" * 80, "from json text"]


def test_first_prompt_is_the_first_text_of_a_person(spark):
    evs = [assistant("s", 0, [{"type": "text", "text": "Welcome back."}]),
           user("s", 1, "notice from the client", isMeta=True),
           user("s", 2, [{"type": "tool_result", "content": "left over"}]),
           user("s", 3, [{"type": "image"}, {"type": "text", "text": "draw the tram map"}]), user("s", 4, "in colour")]
    assert profile_of(spark, evs)["s"].first_prompt == "draw the tram map"


def test_self_review_sessions_are_flagged(spark):
    prompts = {"own": "please run /review-agent-runs now", "longer": "/review-agent-runsheet", "bare": "how do review-agent-runs work?", "empty": ""}
    p = profile_of(spark, [user(sid, 1, text) for sid, text in prompts.items()])
    assert {sid for sid in p if p[sid].self_ref} == {"own"}


def test_retry_loops(spark):
    same = [assistant("five", i, [tool("Bash", {"command": "ls"})]) for i in range(5)]
    distinct = [assistant("distinct", i, [tool("Bash", {"command": f"ls {i}"})]) for i in range(5)]
    three = [assistant("three", i, [tool("Bash", {"command": "ls"})]) for i in range(3)]
    p = profile_of(spark, same + distinct + three)
    assert (p["five"].retry_loops, p["distinct"].retry_loops, p["three"].retry_loops) == (2, 0, 0)


def test_retry_loops_match_a_brute_force_count(spark):
    rng = random.Random(7)
    names = ["Read", "Edit", "Bash"]
    seq = [(rng.choice(names), rng.randint(0, 1)) for _ in range(40)]
    evs = [assistant("s", i, [tool(n, {"k": k})]) for i, (n, k) in enumerate(seq)]
    expected = sum(1 for i in range(len(seq) - 3)
                   if max(seq[i:i + 4].count(x) for x in seq[i:i + 4]) >= 3)
    assert profile_of(spark, evs)["s"].retry_loops == expected


def test_outcomes(spark):
    completed = [user("c", 1, "go"), assistant("c", 2, [{"type": "text", "text": "done"}], stop_reason="end_turn")]
    err = [user("e", i, [{"type": "tool_result", "is_error": True, "content": "boom"}]) for i in range(3)]
    terminated = [assistant("t", 1, [{"type": "text", "text": "x"}], stop_reason="end_turn"), user("t", 2, "stop")]
    p = profile_of(spark, completed + err + terminated)
    assert (p["c"].outcome, p["e"].outcome, p["t"].outcome) == ("task_completed", "errored_out", "user_terminated")


def test_score_and_ties(spark):
    evs = [user("b", 1, "x"), user("a", 1, "x")]
    ranked = ops.rank_sessions(events(lines_frame(spark, evs))).orderBy("rank").collect()
    assert [r.session_id for r in ranked] == ["a", "b"]
    assert [r.score for r in ranked] == [0.0, 0.0]


def test_odd_lines_and_ids(spark):
    evs = ["", '{"type": "user", "sessionId": "s", "timestamp"', [1, 2],
           {"type": "user", "sessionId": 42, "timestamp": ts(1), "message": {"content": "numeric id"}},
           {"type": "user", "sessionId": "s", "timestamp": "yesterday", "message": {"content": "first by null time"}},
           user("s", 1, "second")]
    p = profile_of(spark, evs)
    assert set(p) == {"s"}
    assert p["s"].events == 2 and p["s"].first_prompt == "first by null time"


def test_tool_ranking_ties_by_first_use(spark):
    evs = [assistant("s", 1, [tool("Read", {}), tool("Edit", {}), tool("Read", {"a": 1})]),
           assistant("s", 2, [tool("Edit", {"b": 1}), {"type": "tool_use", "input": {}}])]
    frame = events(lines_frame(spark, evs))
    assert ops.top_tools(frame).first().top_tools == ["Read", "Edit"]
    hist = ops.tool_histogram(frame).first().tools
    assert [(t.name, t["count"]) for t in hist] == [("Read", 2), ("Edit", 2), ("?", 1)]

