"""Failure reports: record conversion failures and the failure set of a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkling.functions.paths import object_uri
from inkling.operators import failures as FL
from inkling.operators import tokens
from inkling.reports.landing import read_whole_files
from inkling.sources.tables import read_notices


def notice_size_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and value pairs of every notice: the object path and its size (null for deletions)."""
    return read_notices(spark, tables_dir).select("notice_id", F.col("path").alias("key"), F.col("size_bytes").alias("value"))


def to_output_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report records of the notice pairs (path, size): a missing size or path becomes a failure, never a default."""
    return FL.to_output_records(notice_size_pairs(spark, tables_dir))


def run_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation failures of the pending files and record failures of the notice pairs."""
    texts = read_whole_files(spark, tables_dir)
    validated = tokens.validate_documents(texts)
    text_failures = FL.failures_of(validated, "validate", object_uri(F.col("bucket"), F.col("path")))
    pairs = notice_size_pairs(spark, tables_dir)
    records = pairs.select("notice_id", FL.record_error(F.col("key"), F.col("value")).alias("error"))
    record_failures = FL.failures_of(records, "record", F.col("notice_id"))
    return FL.union_failures(text_failures, record_failures)


def union_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All failures of a run over the listing and the notices, duplicates kept."""
    return run_failures(spark, tables_dir)


# DuckDB statement that states what ``to_output_records`` returns.
TO_OUTPUT_RECORDS_SQL = """
SELECT path AS name, size_bytes AS count,
       CASE WHEN size_bytes IS NULL THEN 'count is null' WHEN path IS NULL THEN 'name is null' END AS error
FROM object_notices
"""
