"""Periods of sessions are the same for any batches, and equal a plain walk over the landings."""

from __future__ import annotations

import random
import tempfile
from datetime import datetime, timedelta, timezone
from functools import reduce

import pytest
from lake_builders import lines_frame

from sessionscope.streaming.periods import late_events, run_session_periods, session_periods

START = datetime(2026, 1, 1, tzinfo=timezone.utc)
BOUND = timedelta(days=7)


def made_up_landings() -> list[tuple[datetime, list[tuple[str, datetime | None]]]]:
    """Landing times in order, each with (session, event time): some idle for long, some late, some without time."""
    dice = random.Random(5)
    days = [0, 1, 3, 8, 9, 16, 17, 31, 32, 45]
    return [(START + timedelta(days=day), [
        (session, None if dice.random() < 0.2 else START + timedelta(days=day - dice.choice([0, 1, 6, 7, 8, 12])))
        for session in "abcde" for _ in range(dice.randint(0, 2))]) for day in days]


def walked(landings) -> tuple[dict, int]:
    """Periods as {(session, opened): [events, first time, last time]} and the number of late events."""
    seen, current, periods, late = {}, {}, {}, 0
    for landed, rows in landings:
        for session in sorted({s for s, _ in rows}):
            own = [t for s, t in rows if s == session]
            times, earlier = [t for t in own if t], seen.get(session)
            latest = max(times + ([earlier] if earlier else []), default=None)
            if latest:
                seen[session] = latest
            if latest is None or landed > latest + BOUND:
                late += len(own)
                continue
            if earlier is None or landed > earlier + BOUND:
                current[session] = periods[session, landed] = []
            current[session] += own
    return {key: (len(own), min(filter(None, own)), max(filter(None, own))) for key, own in periods.items()}, late


@pytest.mark.parametrize("cuts", [[], [1, 2, 4, 7]])
def test_any_batches_give_the_periods_of_a_plain_walk(spark, cuts):
    landings = made_up_landings()
    frames = [lines_frame(spark, [{"type": "user", "sessionId": s, **({"timestamp": t.isoformat()} if t else {})} for s, t in rows]
                          + ["not json"], start_id=100 * i, landed=landed) for i, (landed, rows) in enumerate(landings)]
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for start, end in zip([0, *cuts], [*cuts, len(frames)]):
        reduce(lambda a, b: a.union(b), frames[start:end]).write.mode("append").parquet(f"{base}/landing")
        run_session_periods(spark, f"{base}/landing", base, f"{base}/checkpoint")
    run_session_periods(spark, f"{base}/landing", base, f"{base}/checkpoint")  # nothing new
    expected, late = walked(landings)
    utc = lambda moment: moment.astimezone(timezone.utc)
    found = {(r.session_id, utc(r.opened_at)): (r.events, utc(r.started_at), utc(r.ended_at)) for r in session_periods(spark, base).collect()}
    assert found == expected and late > 0 and len(expected) > len({s for s, _ in expected})
    assert late_events(spark, base).count() == late
