"""Inputs that once lost or changed rows, with results written by hand."""

import datetime

import pytest
from pyspark.sql import functions as F

from inkling.functions.paths import archive_destination, glob_regex_text
from inkling.functions.times import parse_utc_stamp
from inkling.reports import landing, words
from inkling.sinks import files, versioned

LISTING = "file_id long, bucket string, path string, source string, size_bytes long, modified_at timestamp, content_type string, content binary"


@pytest.fixture
def tables(spark, tmp_path):
    """A folder with one small listing and one run, made up for the test."""
    def make(rows):
        at = datetime.datetime(2026, 3, 2)
        full = [(i, "b", path, None, len(data), at, None, bytearray(data)) for i, (path, data) in enumerate(rows)]
        spark.createDataFrame(full, LISTING).write.parquet(f"{tmp_path}/inbox_files.parquet")
        runs = spark.createDataFrame([(1, "b", datetime.datetime(2026, 3, 1))], "run_id long, bucket string, started_at timestamp")
        runs.write.parquet(f"{tmp_path}/etl_runs.parquet")
        return str(tmp_path)

    return make


def test_archived_names_without_a_valid_stamp_belong_to_no_run(spark, tables):
    names = ["in/processed/old.txt", "in/processed/a-processed-20260302101500.txt", "in/processed/a-processed-20260302101560.txt"]
    assert [r.file_id for r in landing.archived_files_by_run(spark, tables([(n, b"x") for n in names])).collect()] == [1]


def test_files_of_stop_words_have_no_tokens(spark, tables):
    folder = tables([("in/a.txt", b"the of a"), ("in/b.txt", b"dog , dog the"), ("in/c.txt", b" ")])
    assert {tuple(r) for r in words.file_token_stats(spark, folder).collect()} == {(0, 0, 0, 0), (1, 3, 2, 1), (2, 0, 0, 0)}
    assert words.approx_distinct_names(spark, folder).first()[0] == pytest.approx(2, abs=0.1)


def test_names_with_line_separators(spark):
    uri = "gs://b/in/a\u2028b.txt"
    row = spark.range(1).select(archive_destination(F.lit(uri), F.lit("S")), F.lit(uri).rlike(glob_regex_text("gs://b/in/**")), F.lit(uri + "\n").rlike(glob_regex_text(uri))).first()
    assert tuple(row) == ("gs://b/in/processed/a\u2028b-processed-S.txt", True, False)


def test_second_sixty_is_no_time(spark):
    assert spark.range(1).select(parse_utc_stamp(F.lit("20260302101560"))).first()[0] is None


def test_sharded_reports_keep_every_row(spark, tmp_path):
    counts = spark.range(100).select(F.concat(F.lit("n"), "id").alias("name"), F.col("id").alias("count"))
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "10")
    try:
        names = files.write_csv_report(counts, f"{tmp_path}/r-", datetime.datetime(2026, 3, 1), shards=4)
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert len(names) == 4 and files.read_csv_report(spark, f"{tmp_path}/r-*.csv").count() == 100


def test_versions_count_without_default_success_marks(spark, tmp_path):
    settings = spark.sparkContext._jsc.hadoopConfiguration()
    settings.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        versioned.merge_version(spark.range(3), f"{tmp_path}/t", 1, lambda df: df.distinct())
        versioned.merge_version(spark.range(5), f"{tmp_path}/t", 2, lambda df: df.distinct())
    finally:
        settings.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert versioned.read_latest(spark, f"{tmp_path}/t", spark.range(1).schema).count() == 5
