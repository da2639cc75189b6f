"""Run replay reports against plain Python over the DuckDB file-to-run assignment."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import duckdb
import pytest

import brute
from inkling.operators.asof import asof_lookup
from inkling.reports import runs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def replay(request, data_root):
    d = f"{data_root}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("inbox_files", "etl_runs"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    assigned = dict(con.sql(runs.ASSIGN_FILES_TO_RUNS_SQL).fetchall())
    files = {r["file_id"]: r for r in brute.pending_files(d)}
    run_rows = brute.load(d, "etl_runs")
    return d, assigned, files, run_rows


def per_run_counts(assigned, files):
    out = defaultdict(Counter)
    for f, run in assigned.items():
        if run is not None:
            out[run].update(brute.tokens(brute.text_of(files[f])))
    return out


def test_run_word_counts(spark, replay):
    d, assigned, files, _ = replay
    exp = {(r, n): c for r, cnt in per_run_counts(assigned, files).items() for n, c in cnt.items()}
    got = {(r.run_id, r.name): r["count"] for r in runs.run_word_counts(spark, d).collect()}
    assert got == exp


def test_run_summary(spark, replay):
    d, assigned, files, run_rows = replay
    per_run = per_run_counts(assigned, files)
    taken = defaultdict(list)
    for f, r in assigned.items():
        if r is not None:
            taken[r].append(files[f])
    exp = {}
    for row in run_rows:
        rid = row["run_id"]
        fs = taken.get(rid, [])
        exp[rid] = (
            len(fs),
            sum(1 for f in fs if brute.is_blank(brute.text_of(f))),
            sum(per_run[rid].values()),
            len(per_run[rid]),
        )
    got = {r.run_id: (r.files, r.blank_files, r.tokens, r.names) for r in runs.run_summary(spark, d).collect()}
    assert got == exp


def test_vocabulary_growth_and_totals(spark, replay):
    d, assigned, files, run_rows = replay
    per_run = per_run_counts(assigned, files)
    order = sorted((r for r in run_rows if per_run.get(r["run_id"])), key=lambda r: (r["started_at"], r["run_id"]))
    seen, exp = set(), {}
    totals, first, last = Counter(), {}, {}
    for r in order:
        names = set(per_run[r["run_id"]])
        new = names - seen
        seen |= names
        exp[r["run_id"]] = (len(names), len(new), len(seen))
        for n, c in per_run[r["run_id"]].items():
            totals[n] += c
            first.setdefault(n, r["run_id"])
            last[n] = r["run_id"]
    got = {r.run_id: (r.names, r.new_names, r.vocabulary) for r in runs.vocabulary_growth_by_run(spark, d).collect()}
    assert got == exp
    got = {r.name: (r.total, r.first_run_id, r.last_run_id) for r in runs.cumulative_counts_upsert(spark, d).collect()}
    assert got == {n: (c, first[n], last[n]) for n, c in totals.items()}


def test_asof_lookup_matches_scan(spark):
    rng = random.Random(3)
    base = datetime(2026, 3, 1, tzinfo=timezone.utc)
    events = [("b%d" % rng.randrange(3), base + timedelta(minutes=rng.randrange(0, 20000)), i) for i in range(60)]
    events += [(events[0][0], events[0][1], 1000)]  # a tie on time with another event
    rows = [(j, "b%d" % rng.randrange(4), base + timedelta(minutes=rng.randrange(-3000, 25000))) for j in range(400)]
    rows += [(900, events[0][0], events[0][1])]
    ev = spark.createDataFrame(events, "g string, t timestamp, id long")
    rw = spark.createDataFrame(rows, "rid long, g string, ts timestamp")
    nxt = {r.rid: r.id for r in asof_lookup(rw, ev, ["g"], "ts", "t", "id", ["id"], "next").collect()}
    prev = {r.rid: r.id for r in asof_lookup(rw, ev, ["g"], "ts", "t", "id", ["id"], "previous").collect()}
    for rid, g, ts in rows:
        later = sorted((t, i) for gg, t, i in events if gg == g and t > ts)
        earlier = sorted(((t, i) for gg, t, i in events if gg == g and t <= ts), reverse=True)
        assert nxt[rid] == (later[0][1] if later else None)
        assert prev[rid] == (earlier[0][1] if earlier else None)


def test_report_diff_between_runs(spark, replay):
    d, assigned, files, run_rows = replay
    per_run = {r: c for r, c in per_run_counts(assigned, files).items() if c}
    by_bucket = defaultdict(list)
    for r in sorted(run_rows, key=lambda r: (r["started_at"], r["run_id"])):
        if r["run_id"] in per_run:
            by_bucket[r["bucket"]].append(r["run_id"])
    exp = {}
    for ids in by_bucket.values():
        for prev, cur in zip(ids, ids[1:]):
            a, b = per_run[cur], per_run[prev]
            changes = [(n, a.get(n, 0), b.get(n, 0)) for n in set(a) | set(b) if a.get(n, 0) != b.get(n, 0)]
            changes.sort(key=lambda t: (-abs(t[1] - t[2]), t[0]))
            for i, (n, c, p) in enumerate(changes[:10]):
                exp[(cur, i + 1)] = (prev, n, c, p, c - p)
    got = {(r.run_id, r.rank): (r.prev_run_id, r.name, r["count"], r.prev_count, r.change) for r in runs.report_diff_between_runs(spark, d).collect()}
    assert got == exp
