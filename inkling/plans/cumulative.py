"""Running word totals over the reports of all runs.

The totals table keeps each run's report in a folder of its own. Merging a run
writes the report aside and then puts it in place with one rename, run by run.
A run that is merged again, perhaps with corrected counts, gets a new folder
that stands for it from then on, so merges can be repeated after a failure.

``compact_totals`` adds up what has been merged so far. Readers then need only
the latest sums and the reports merged since; if a run among the sums was
corrected later, they read all reports again until the next compaction.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkling.sinks.files import hadoop_path, remove_folder

SUMS_SCHEMA = "name string, total bigint, first struct<started_at: timestamp, run_id: bigint>, last struct<started_at: timestamp, run_id: bigint>"
REPORT_SCHEMA = "name string, count bigint, started_at timestamp, run_id bigint"


def _found(spark: SparkSession, totals_dir: str, pattern: str) -> list[str]:
    """The folders of the totals table that match a pattern, by name."""
    fs, path, _ = hadoop_path(spark, f"{totals_dir}/{pattern}")
    return sorted(status.getPath().getName() for status in fs.globStatus(path) or [])


def _latest(folders: list[str]) -> dict[str, str]:
    """The newest folder of each run."""
    return {folder.rsplit("-", 2)[0]: folder for folder in sorted(folders)}


def _publish(spark: SparkSession, source: str, target: str) -> None:
    fs, path, jvm = hadoop_path(spark, target)
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(source), path):
        raise RuntimeError(f"could not move a report to {target}")


def merge_run_reports(totals_dir: str, reports: DataFrame, runs: DataFrame | None = None) -> None:
    """Merge the ``(run_id, started_at, name, count)`` reports of one or more runs, in the order of their start.

    A run's report replaces the one merged before. Pass ``runs``
    (``run_id, started_at``) to merge empty reports, too.
    """
    spark, staging = reports.sparkSession, f"{totals_dir}/staging-{uuid.uuid4().hex}"
    # Folders by start and run, so that their names give the order.
    run = F.concat_ws("-", F.lpad(F.unix_micros("started_at").cast("string"), 20, "0"), "run_id").alias("run")
    rows = reports.select("name", F.col("count").cast("long").alias("count"), "started_at", F.col("run_id").cast("long").alias("run_id"), run)
    # Few files for each run; a report with a large share of the rows is split.
    rows.hint("rebalance", "run").write.partitionBy("run").parquet(staging)
    merged = _latest(_found(spark, totals_dir, "run-*-merge-*"))

    def target(run_id: str) -> str:
        number = int(merged.get(f"run-{run_id}", "-0").rsplit("-", 1)[1]) + 1
        return f"{totals_dir}/run-{run_id}-merge-{number:06d}"

    written = {folder.split("-", 1)[1]: folder for folder in _found(spark, staging, "run=*")}
    for run_id, folder in written.items():
        _publish(spark, f"{staging}/{folder}", target(run_id))
    for row in runs.select("run_id").distinct().collect() if runs is not None else ():
        if str(row.run_id) not in written:
            fs, path, _ = hadoop_path(spark, target(str(row.run_id)))
            fs.mkdirs(path)
    remove_folder(spark, staging)


def _read_sums(spark: SparkSession, totals_dir: str, merged: set[str]) -> tuple[DataFrame | None, set[str]]:
    """The latest sums and the reports in them, unless one of these has been replaced."""
    for sums in _found(spark, totals_dir, "sums-*")[-1:]:
        covered = {row.folder for row in spark.read.schema("folder string").parquet(f"{totals_dir}/{sums}/reports").collect()}
        if covered <= merged:
            return spark.read.schema(SUMS_SCHEMA).parquet(f"{totals_dir}/{sums}/totals"), covered
    return None, set()


def _totals(spark: SparkSession, totals_dir: str) -> tuple[DataFrame, set[str]]:
    merged = set(_latest(_found(spark, totals_dir, "run-*-merge-*")).values())
    sums, covered = _read_sums(spark, totals_dir, merged)
    new = [f"{totals_dir}/{folder}" for folder in sorted(merged - covered)]
    run = F.struct("started_at", "run_id")
    rows = spark.read.schema(REPORT_SCHEMA).parquet(*new) if new else spark.createDataFrame([], REPORT_SCHEMA)
    rows = rows.select("name", F.col("count").alias("total"), run.alias("first"), run.alias("last"))
    rows = rows if sums is None else rows.unionByName(sums)
    return rows.groupBy("name").agg(F.sum("total").alias("total"), F.min("first").alias("first"), F.max("last").alias("last")), merged


def read_totals(spark: SparkSession, totals_dir: str) -> DataFrame:
    """The running totals as ``(name, total, first_run_id, last_run_id)``; runs are in order of their start."""
    totals, _ = _totals(spark, totals_dir)
    return totals.select("name", "total", F.col("first.run_id").alias("first_run_id"), F.col("last.run_id").alias("last_run_id"))


def compact_totals(spark: SparkSession, totals_dir: str) -> None:
    """Add up all merged reports, so that later reads need not open them one by one."""
    totals, merged = _totals(spark, totals_dir)
    staging = f"{totals_dir}/staging-{uuid.uuid4().hex}"
    totals.write.parquet(f"{staging}/totals")
    spark.createDataFrame([(folder,) for folder in sorted(merged)], "folder string").write.parquet(f"{staging}/reports")
    numbers = [int(re.sub(r"\D", "", sums)) for sums in _found(spark, totals_dir, "sums-*")]
    _publish(spark, staging, f"{totals_dir}/sums-{max(numbers, default=0) + 1:06d}")


def replay_into_totals(spark: SparkSession, run_reports: DataFrame, run_order: DataFrame, work: str) -> DataFrame:
    """The totals after merging the ``(run_id, name, count)`` reports of all runs in ``run_order`` (``run_id, started_at``)."""
    totals = f"{work}/totals"
    merge_run_reports(totals, run_reports.join(run_order.select("run_id", "started_at"), "run_id"))
    return read_totals(spark, totals)
