"""Follow-up of unfinished work, failing tool paths and groups by wording. Sessions and texts are made up for the test."""

from __future__ import annotations

from collections import Counter, defaultdict

from lake_builders import lines_frame, ts
from sessionscope.operators import sessions as ops
from sessionscope.operators.followup import work_followup
from sessionscope.operators.usage import failing_paths
from sessionscope.sources.transcripts import events


def session(sid: str, start: int, end: int, done: bool) -> list[dict]:
    last = {"type": "assistant", "sessionId": sid, "timestamp": ts(end), "message": {"content": [], "stop_reason": "end_turn" if done else "max"}}
    return [{"type": "user", "sessionId": sid, "timestamp": ts(start), "message": {"content": "go"}}, last]


def test_the_next_completed_session_of_the_project_counts(spark):
    plan = {"a": (1, 5, False), "b": (5, 8, True), "c": (6, 7, False), "d": (9, 12, False), "e": (10, 11, True), "f": (10, 13, True), "g": (20, 21, False)}
    evs = [event for sid, span in plan.items() for event in session(sid, *span)]
    untimed = [{"type": "user", "sessionId": "n", "timestamp": None, "message": {"content": "go"}}]
    other = lines_frame(spark, session("z", 6, 7, True), dev="e" * 16, start_id=100)
    found = {r.session_id: (r.finished_by, r.tries) for r in work_followup(events(lines_frame(spark, evs + untimed).union(other))).collect()}
    for sid, (_, end, done) in plan.items():
        later = sorted((start, other) for other, (start, _, _) in plan.items() if start > end)
        places = [i for i, (_, other) in enumerate(later) if plan[other][2]]
        expected = (later[places[0]][1], places[0] + 1) if places else (None, len(later))
        assert sid not in found if done else found[sid] == expected, sid
    assert found["n"] == (None, 0) and "z" not in found


def test_paths_of_three_calls(spark):
    tools = {"s": ["Read", "Edit", "Run", "Edit", "Run", "Edit"], "t": ["Read", "Edit", "Run"], "u": ["Read", "Edit"]}
    failing, evs = {("s", 2), ("s", 4)}, []
    for sid, names in tools.items():
        for i, name in enumerate(names):
            evs.append({"type": "assistant", "sessionId": sid, "timestamp": ts(2 * i), "message": {"content": [{"type": "tool_use", "id": f"{i}", "name": name}]}})
            evs.append({"type": "user", "sessionId": sid, "timestamp": ts(2 * i + 1), "message": {"content": [
                {"type": "tool_result", "tool_use_id": f"{i}", "is_error": (sid, i) in failing}]}})
    paths, failed = Counter(), defaultdict(int)
    for sid, names in tools.items():
        for i in range(2, len(names)):
            paths[tuple(names[i - 2:i + 1])] += 1
            failed[tuple(names[i - 2:i + 1])] += (sid, i) in failing
    rows = failing_paths(events(lines_frame(spark, evs + evs[:4]))).collect()
    assert {(r.tool_1, r.tool_2, r.tool_3): (r.paths, r.failed) for r in rows} == {p: (n, failed[p]) for p, n in paths.items()}
    top = next(r for r in rows if (r.tool_1, r.tool_2, r.tool_3) == ("Read", "Edit", "Run"))
    assert (top.sessions, top.fail_share, round(top.lift, 6)) == (2, 0.5, round(0.5 / (2 / 5), 6))


def test_session_texts_are_those_of_the_profile(spark):
    evs = [event for i in range(4) for event in session(f"s{i}", i, i + 3, True)]
    evs += [{"type": "assistant", "sessionId": "s1", "timestamp": ts(i), "message": {"content": [
        {"type": "thinking", "thinking": f"t{i}"}, {"type": "text", "text": f"x{i}"}]}} for i in range(5)]
    frame = events(lines_frame(spark, evs))
    columns = ["session_id", "first_prompt", "last_text", "first_thinking", "last_thinking", "self_ref"]
    assert sorted(ops.session_texts(frame).select(columns).collect()) == sorted(ops.session_profile(frame).select(columns).collect())
