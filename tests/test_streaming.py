"""Streaming jobs: a restart from the checkpoint neither repeats nor skips input."""

import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest

import brute
from inkling.reports import notices
from inkling.sources.tables import read_listing
from inkling.streaming import notices as S


@pytest.fixture(scope="module")
def halves(odd):
    """The odd notices split in two files, the second arriving after a first run."""
    table = pq.read_table(f"{odd}/object_notices.parquet")
    folder = tempfile.mkdtemp(prefix="notices-")
    half = table.num_rows // 2
    return folder, table.slice(0, half), table.slice(half)


def run_twice(spark, halves, job, **kw):
    folder, first, second = halves
    src = tempfile.mkdtemp(dir=folder)
    work = tempfile.mkdtemp(dir=folder)
    pq.write_table(first, os.path.join(src, "part-0.parquet"))
    job(spark, src, work_folder=work, files_per_trigger=1, **kw)
    pq.write_table(second, os.path.join(src, "part-1.parquet"))
    return job(spark, src, work_folder=work, files_per_trigger=1, **kw)


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_dedupe_resumes(spark, halves, odd):
    resumed = run_twice(spark, halves, S.deduplicated_notices)
    assert bag(resumed) == bag(notices.dedupe_notices(spark, odd))


def test_current_objects_resume(spark, halves, odd):
    resumed = run_twice(spark, halves, S.current_objects)
    assert bag(resumed) == bag(notices.current_objects_from_notices(spark, odd))


def test_manifest_and_moves_resume(spark, halves, odd):
    assert bag(run_twice(spark, halves, S.new_file_manifest)) == bag(notices.stream_new_file_manifest(spark, odd))
    assert bag(run_twice(spark, halves, S.archive_moves)) == bag(notices.stream_archive_moves(spark, odd))


def test_hourly_arrivals_resume(spark, halves, odd):
    assert bag(run_twice(spark, halves, S.hourly_arrivals)) == bag(notices.hourly_arrivals_watermarked(spark, odd))


def test_stream_word_count_counts_each_file_once(spark, halves, odd):
    listing = read_listing(spark, odd)
    got = {r.name: r["count"] for r in run_twice(spark, halves, S.word_count, listing=listing).collect()}
    notes = brute.load(odd, "object_notices")
    ids = {n["file_id"] for n in notes if n["event_type"] == "OBJECT_FINALIZE" and brute.ingestable(n["path"])}
    rows = [r for r in brute.distinct_by(brute.load(odd, "inbox_files"), "file_id") if r["file_id"] in ids]
    assert got == dict(brute.counts(brute.text_of(r) for r in rows))


def test_continuous_trigger_picks_up_new_files(spark, halves):
    from inkling.sinks.versioned import read_table_or_empty
    from inkling.streaming.runner import start_to_table

    folder, first, second = halves
    src, work = tempfile.mkdtemp(dir=folder), tempfile.mkdtemp(dir=folder)
    pq.write_table(first, os.path.join(src, "part-0.parquet"))

    def per_batch(batch):
        return batch.groupBy("notice_id").count()

    def reduce(rows):
        return rows.groupBy("notice_id").agg({"count": "sum"}).withColumnRenamed("sum(count)", "count")

    query, table = start_to_table(spark, src, S.NOTICE_SCHEMA, "continuous", lambda s: s, per_batch, reduce,
                                  work_folder=work, trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
        pq.write_table(second, os.path.join(src, "part-1.parquet"))
        query.processAllAvailable()
    finally:
        query.stop()
    got = read_table_or_empty(spark, table, "notice_id bigint, count bigint")
    assert got.agg({"count": "sum"}).first()[0] == first.num_rows + second.num_rows
