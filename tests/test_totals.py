"""Running totals count every run once; names ending in .gz may hold plain text."""

import gzip

import pytest

from inkling.functions.text import gunzip_or_plain
from inkling.plans.cumulative import compact_totals, merge_run_reports, read_totals
from inkling.reports.landing import extract_file_paths


def report(spark, run_id, day, counts):
    rows = [(run_id, name, count) for name, count in counts.items()]
    return spark.createDataFrame(rows, "run_id long, name string, count long").selectExpr("*", f"timestamp '2026-03-{day:02d}' as started_at")


def test_merging_a_run_again_changes_nothing(spark, tmp_path):
    folder = str(tmp_path / "totals")
    assert read_totals(spark, folder).collect() == []
    merge_run_reports(folder, report(spark, 7, 2, {"cat": 2, "": 1}))
    merge_run_reports(folder, report(spark, 9, 1, {"cat": 3, "dog": 4}))
    expected = {("cat", 5, 9, 7), ("", 1, 7, 7), ("dog", 4, 9, 9)}
    assert {tuple(r) for r in read_totals(spark, folder).collect()} == expected
    merge_run_reports(folder, report(spark, 7, 2, {"cat": 2, "": 1}))
    assert {tuple(r) for r in read_totals(spark, folder).collect()} == expected


def test_corrected_reports_replace_earlier_ones(spark, tmp_path):
    folder = str(tmp_path / "totals")
    march = {day: report(spark, day, day, {"cat": day, f"only {day}": 1}) for day in (1, 2, 3, 10)}
    merge_run_reports(folder, march[1].unionByName(march[2]).unionByName(march[3]).unionByName(march[10]))
    totals = {tuple(r) for r in read_totals(spark, folder).collect()}
    assert totals == {("cat", 16, 1, 10), ("only 1", 1, 1, 1), ("only 2", 1, 2, 2), ("only 3", 1, 3, 3), ("only 10", 1, 10, 10)}
    compact_totals(spark, folder)
    assert {tuple(r) for r in read_totals(spark, folder).collect()} == totals
    # After a compaction, only what was merged since is opened besides the sums.
    merge_run_reports(folder, report(spark, 11, 11, {"cat": 100}))
    assert {name.split("/totals/")[1].split("/")[0] for name in read_totals(spark, folder).inputFiles()} == {"run-11-merge-000001", "sums-000001"}
    assert {tuple(r) for r in read_totals(spark, folder).where("name = 'cat'").collect()} == {("cat", 116, 1, 11)}
    # A smaller count, a name that goes, and a report that becomes empty.
    merge_run_reports(folder, report(spark, 1, 1, {"cat": 0}))
    merge_run_reports(folder, march[10].limit(0), march[10].select("run_id", "started_at").limit(1))
    corrected = {("cat", 105, 1, 11), ("only 2", 1, 2, 2), ("only 3", 1, 3, 3)}
    assert {tuple(r) for r in read_totals(spark, folder).collect()} == corrected
    compact_totals(spark, folder)
    assert {tuple(r) for r in read_totals(spark, folder).collect()} == corrected


def test_plain_bytes_under_a_gzip_name():
    assert gunzip_or_plain(b"plain text") == b"plain text"
    assert gunzip_or_plain(b"") == b""
    assert gunzip_or_plain(None) is None
    assert gunzip_or_plain(gzip.compress(b"a") + gzip.compress(b"b")) == b"ab"
    with pytest.raises(EOFError):  # cut short on purpose
        gunzip_or_plain(gzip.compress(b"some text")[:-9])


def test_archived_rows_are_dropped_before_the_shuffle(spark, small):
    plan = extract_file_paths(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("/processed/")
