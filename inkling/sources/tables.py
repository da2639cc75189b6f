"""Parquet tables of the landing area.

``inbox_files`` is the bucket listing with each object's stored bytes,
``object_notices`` the change notifications about the objects and
``etl_runs`` the history of word-count runs with their options.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LISTING = "inbox_files"
NOTICES = "object_notices"
RUNS = "etl_runs"

# Columns that locate a row inside the stored table: its data file and row number.
LOCATOR = ("_src", "_row")


def table_path(tables_dir: str, name: str) -> str:
    """The parquet location of a named table in a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A named table of the tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_listing(spark: SparkSession, tables_dir: str, name: str = LISTING) -> DataFrame:
    """The listing, or another table of object versions, with each row's physical locator (data file, row index).

    The locator costs nothing to read and lets repeated listing rows be told
    apart without moving their content.
    """
    df = read_table(spark, tables_dir, name)
    return df.select("*", F.col("_metadata.file_path").alias(LOCATOR[0]), F.col("_metadata.row_index").alias(LOCATOR[1]))


def read_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change notifications, as stored (redeliveries included)."""
    return read_table(spark, tables_dir, NOTICES)


def read_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run history with each run's options and outcome."""
    return read_table(spark, tables_dir, RUNS)
