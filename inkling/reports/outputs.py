"""The job's outputs over the listing: report lines, the written report and the error log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkling.functions.paths import glob_regex_text, is_archived, is_ingestable, object_uri
from inkling.operators import failures as FL
from inkling.operators.counts import count_per_element
from inkling.operators.objects import listed_objects, with_text
from inkling.operators.tokens import EMPTY_TEXT_MESSAGE, tokenize
from inkling.reports.landing import PLAN_TIME
from inkling.reports.words import word_count_all_pending
from inkling.session import new_work_folder
from inkling.sinks import files as out
from inkling.sinks.archive_table import pack_archive, read_packed
from inkling.sources.tables import read_listing, read_notices

# Files of the first days of each ten in March and April 2026, in any folder.
BACKFILL_GLOB = "gs://inbox-east-3f/in/*/2026/0[3-4]/?[0-4]/**"


def to_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report lines ``count,name``; names hold only word characters, so nothing needs quoting."""
    words = word_count_all_pending(spark, tables_dir)
    return words.select(F.concat_ws(",", F.col("count").cast("string"), F.col("name")).alias("line"))


def write_csv_report(spark: SparkSession, tables_dir: str, run_time: datetime = PLAN_TIME) -> DataFrame:
    """Write the pending word counts as one report file and return it read back."""
    folder = new_work_folder(spark, "report")
    location = out.write_csv_report(word_count_all_pending(spark, tables_dir), f"{folder}/", run_time)
    return out.read_csv_report(spark, location)


def sharded_report_files(spark: SparkSession, tables_dir: str, run_time: datetime = PLAN_TIME, shards: int = 8) -> DataFrame:
    """Write the pending word counts as ``shards`` report files with a manifest, and return the records it leads to."""
    prefix = f"{new_work_folder(spark, 'sharded-report')}/"
    reports = out.write_csv_report(word_count_all_pending(spark, tables_dir), prefix, run_time, shards)
    return out.read_manifest_reports(spark, out.write_manifest(reports, prefix, run_time))


def backfill_word_count(spark: SparkSession, tables_dir: str, glob: str = BACKFILL_GLOB, run_time: datetime = PLAN_TIME) -> DataFrame:
    """Recount the files of a past period, archived ones included, into a new report; no file is moved."""
    listing = read_listing(spark, tables_dir).select("file_id", "bucket", "path", "content", "_src", "_row")
    chosen = object_uri(F.col("bucket"), F.col("path")).rlike(glob_regex_text(glob))
    texts = with_text(listed_objects(listing.where(chosen))).select("text")
    location = out.write_csv_report(count_per_element(tokenize(texts)), f"{new_work_folder(spark, 'backfill')}/", run_time)
    return out.read_csv_report(spark, location)


def compact_archive(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Pack the archived objects into one table by day and return its rows, contents as digests.

    ``table`` is a folder to keep from call to call: only objects that it does
    not hold yet are added. Without it, a new table is made.
    """
    table = table or f"{new_work_folder(spark, 'packed-archive')}/objects"
    files, folder, _ = out.hadoop_path(spark, table)
    stored = read_packed(spark, table) if files.exists(folder) else None
    listing = read_listing(spark, tables_dir).select("file_id", "bucket", "path", "content", "_src", "_row")
    packed = pack_archive(listed_objects(listing.where(is_archived(F.col("path")))), table, stored)
    return packed.select("file_id", "bucket", "path", "original_path", "archived_day", F.sha2("content", 256).alias("sha256"))


def log_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages for notices without a size and for pending files with zero stored bytes."""
    notices = read_notices(spark, tables_dir).where(F.col("size_bytes").isNull()).select(F.lit(FL.COUNT_IS_NULL).alias("message"))
    listing = read_listing(spark, tables_dir).where(is_ingestable(F.col("path")))
    empty = listing.select("file_id", "content").where(F.length("content") == 0).select("file_id").distinct()
    return notices.unionByName(empty.select(F.lit(EMPTY_TEXT_MESSAGE).alias("message")))


def write_failure_log(spark: SparkSession, tables_dir: str, run_time: datetime = PLAN_TIME) -> DataFrame:
    """Write the failure messages as one error log and return its lines."""
    folder = new_work_folder(spark, "error-log")
    location = out.write_failure_log(log_failures(spark, tables_dir), f"{folder}/", run_time)
    return out.read_failure_log(spark, location)


# DuckDB statement that states the lines of the written error log.
WRITE_FAILURE_LOG_SQL = """
SELECT 'count is null' AS message FROM object_notices WHERE size_bytes IS NULL
UNION ALL
SELECT 'Empty Text was passed' FROM (SELECT DISTINCT file_id FROM inbox_files
  WHERE NOT ends_with(path, '/') AND NOT contains(path, '/processed/') AND octet_length(content) = 0)
"""
