"""Gap sessions on hand-made and random event times, against a sorted scan."""

import random
from datetime import datetime, timedelta, timezone

from inkling.reports.notices import sessions_by_gap


def scan(events, gap):
    out = []
    for key in {k for k, _ in events}:
        times = sorted(t for k, t in events if k == key)
        start = prev = times[0]
        n = 0
        for t in times:
            if t - prev > gap:
                out.append((key, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        out.append((key, start, prev, n))
    return sorted(out)


def test_sessions_match_scan(spark):
    base = datetime(2026, 3, 1, tzinfo=timezone.utc)
    gap = timedelta(minutes=30)
    events = [
        ("a", base), ("a", base + gap), ("a", base + 2 * gap + timedelta(microseconds=1)),
        ("a", base + 2 * gap + timedelta(microseconds=1)), ("b", base), ("b", base + timedelta(hours=5)),
    ]
    rng = random.Random(11)
    events += [("hot", base + timedelta(seconds=rng.randrange(0, 86400 * 3))) for _ in range(3000)]
    events += [("c", base + timedelta(minutes=rng.randrange(0, 3000))) for _ in range(200)]
    df = spark.createDataFrame(events, "source string, event_time timestamp")
    got = sorted(
        (r.source, r.session_start.replace(tzinfo=timezone.utc), r.session_end.replace(tzinfo=timezone.utc), r.uploads)
        for r in sessions_by_gap(df, "source", "event_time", 30).collect()
    )
    assert got == scan(events, gap)
    a = [g for g in got if g[0] == "a"]
    assert [x[3] for x in a] == [2, 2]
