"""Failure sets, report lines, lag quantiles and topic clusters against plain-Python versions."""

import math
from collections import Counter, defaultdict
from datetime import timezone

import pytest

import brute
from inkling.reports import failures, notices, outputs, words

DIRS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=DIRS)
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_union_failures(spark, tables):
    exp = Counter()
    for r in brute.pending_files(tables):
        if brute.text_of(r) == "":
            exp[("validate", f"gs://{r['bucket']}/{r['path']}", "Empty Text was passed")] += 1
    for n in brute.load(tables, "object_notices"):
        if n["size_bytes"] is None:
            exp[("record", str(n["notice_id"]), "count is null")] += 1
    assert Counter(tuple(r) for r in failures.union_failures(spark, tables).collect()) == exp


def test_report_lines_and_written_report(spark, tables):
    exp = brute.counts(brute.text_of(r) for r in brute.pending_files(tables))
    lines = Counter(r.line for r in outputs.to_csv_lines(spark, tables).collect())
    assert lines == Counter(f"{c},{n}" for n, c in exp.items())
    back = {r.name: r["count"] for r in outputs.write_csv_report(spark, tables).collect()}
    assert back == dict(exp)


def test_notice_lag_quantiles(spark, tables):
    seen, lags = set(), defaultdict(list)
    for n in brute.load(tables, "object_notices"):
        if n["notice_id"] in seen:
            continue
        seen.add(n["notice_id"])
        day = n["event_time"].astimezone(timezone.utc).date()
        lags[day].append((n["publish_time"] - n["event_time"]).total_seconds())

    def exact(values, p):
        p = min(max(p, 0.0), 1.0)
        return values[max(math.ceil(p * len(values)), 1) - 1]

    got = {r.day: (r.p50, r.p99) for r in notices.notice_lag_quantiles(spark, tables).collect()}
    assert set(got) == set(lags)
    for day, values in lags.items():
        values.sort()
        for q, v in zip((0.5, 0.99), got[day]):
            assert exact(values, q - 0.01) - 1e-6 <= v <= exact(values, q + 0.01) + 1e-6


def test_clusters_separate_topics(spark):
    # Made-up documents over two disjoint vocabularies.
    sea = ["tide", "reef", "kelp", "gull", "wave"]
    hill = ["ridge", "pine", "moss", "goat", "cliff"]
    docs = [(i, [sea[(i + j) % 5] for j in range(8)]) for i in range(20)]
    docs += [(100 + i, [hill[(i + j) % 5] for j in range(8)]) for i in range(20)]
    df = spark.createDataFrame(docs, "file_id long, tokens array<string>")
    rows = words.cluster_token_arrays(df, k=2, features=1 << 10).collect()
    by_cluster = defaultdict(set)
    for r in rows:
        by_cluster[r.cluster].add(r.file_id < 100)
        assert len(r.top_terms) == 5
    assert sorted(len(v) for v in by_cluster.values()) == [1, 1]
    assert len(rows) == 40
