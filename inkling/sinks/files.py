"""Single-file outputs: the timestamped CSV report and the plain-text error log.

Spark writes a folder of part files. Each output here goes into a new staging
folder beside the target and is then renamed to its final name, which must not
exist yet. All tasks format the lines of a report; one task then joins their
files byte by byte. A report with no rows is still written (a header-only CSV,
a zero-byte log).
"""

from __future__ import annotations

import shutil
import uuid
from collections.abc import Iterator
from datetime import datetime

import pandas as pd

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkling.functions.times import stamp_text
from inkling.operators.failures import drop_blank_failures
from inkling.sources.files import HADOOP_SCHEMES, open_store, store_location

REPORT_STEM = "word-count-"
ERROR_LOG_STEM = "word-count-error-"
HEADER = b"count,name\n"
COPIED_AT_ONCE = 8 << 20


def report_path(success_prefix: str, run_time: datetime) -> str:
    """Prefixes are joined by plain concatenation: the caller supplies any trailing '/'."""
    return store_location(f"{success_prefix}{REPORT_STEM}{stamp_text(run_time)}.csv", HADOOP_SCHEMES)


def error_log_path(failure_prefix: str, run_time: datetime) -> str:
    """``<prefix>word-count-error-<stamp>``: the error log has no extension."""
    return store_location(f"{failure_prefix}{ERROR_LOG_STEM}{stamp_text(run_time)}", HADOOP_SCHEMES)


def hadoop_path(spark: SparkSession, location: str):
    """The file system of a location, its path there, and the JVM."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def remove_folder(spark: SparkSession, location: str) -> None:
    """Delete a folder that the caller made in this run."""
    fs, path, _ = hadoop_path(spark, location)
    fs.delete(path, True)


def _join_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Write the header and the bytes of all named files, in order, to a new file beside them; gives its name."""
    name = store = None
    for batch in batches:
        for part in batch["part"]:
            if store is None:
                name = f"{part.rpartition('/')[0]}/joined-{uuid.uuid4().hex}"
                files, path = open_store(name)
                store = files.open_output_stream(path, compression=None)
                store.write(HEADER)
            files, path = open_store(part)
            with files.open_input_stream(path, compression=None) as lines:
                shutil.copyfileobj(lines, store, COPIED_AT_ONCE)
    if store is not None:
        store.close()
        yield pd.DataFrame({"joined": [name]})


def _write_joined_report(rows: DataFrame, target: str, write) -> str:
    """One report file whose lines were formatted by all tasks of ``rows``."""
    spark = rows.sparkSession
    fs, dest, jvm = hadoop_path(spark, target)
    if fs.exists(dest):
        raise FileExistsError(f"output already exists: {target}")
    staging = f"{target}.staging-{uuid.uuid4().hex[:12]}"
    write(rows, staging)
    _, folder, _ = hadoop_path(spark, staging)
    parts = sorted(s.getPath().toString() for s in fs.listStatus(folder) if s.getPath().getName().startswith("part-"))
    named = spark.createDataFrame([(part,) for part in parts], "part string")
    joined = named.repartition(1).sortWithinPartitions("part").mapInPandas(_join_files, "joined string").first()["joined"]
    fs.mkdirs(dest.getParent())
    raw = fs.getRawFileSystem() if jvm.org.apache.hadoop.fs.ChecksumFileSystem._java_lang_class.isInstance(fs) else fs
    if not raw.rename(jvm.org.apache.hadoop.fs.Path(joined), dest):
        raise RuntimeError(f"could not move the output to {target}")
    fs.delete(folder, True)
    return target


def _write_one_file(df: DataFrame, target: str, write) -> str:
    spark = df.sparkSession
    fs, dest, jvm = hadoop_path(spark, target)
    if fs.exists(dest):
        raise FileExistsError(f"output already exists: {target}")
    staging = f"{target}.staging-{uuid.uuid4().hex[:12]}"
    write(df.repartition(1), staging)
    sfs, spath, _ = hadoop_path(spark, staging)
    parts = [s.getPath() for s in sfs.listStatus(spath) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    fs.mkdirs(dest.getParent())
    # On checksummed file systems (the local one) rename the bare file: its
    # checksum stays in the staging folder and goes away with it.
    raw = fs.getRawFileSystem() if jvm.org.apache.hadoop.fs.ChecksumFileSystem._java_lang_class.isInstance(fs) else fs
    if not raw.rename(parts[0], dest):
        raise RuntimeError(f"could not move the output to {target}")
    sfs.delete(spath, True)
    return target


def write_csv_report(word_counts: DataFrame, success_prefix: str, run_time: datetime, shards: int = 1) -> str | list[str]:
    """Write ``count,name`` lines under a header to ``<prefix>word-count-<stamp>.csv``.

    With ``shards`` > 1 the report is split by a hash of the name into that
    many files ``<prefix>word-count-<stamp>-<i>-of-<n>.csv``, each with the
    header, written by as many tasks; the list of their names is returned.
    """
    def write(df, folder, header=True):
        # One file for each task, whatever the session allows: a shard is one file.
        df.write.option("header", header).option("emptyValue", "").option("maxRecordsPerFile", 0).csv(folder)

    rows = word_counts.select("count", "name")
    target = report_path(success_prefix, run_time)
    if shards <= 1:
        return _write_joined_report(rows, target, lambda df, folder: write(df, folder, header=False))
    # By a hash of the name: counts come partitioned by name, and Spark would keep those partitions, merged.
    return _write_sharded(rows.repartition(shards, F.xxhash64("name")), target, shards, write)


def _write_sharded(df: DataFrame, target: str, shards: int, write) -> list[str]:
    spark = df.sparkSession
    stem = target.removesuffix(".csv")
    names = [f"{stem}-{i:05d}-of-{shards:05d}.csv" for i in range(shards)]
    for name in names:
        fs, dest, _ = hadoop_path(spark, name)
        if fs.exists(dest):
            raise FileExistsError(f"output already exists: {name}")
    staging = f"{target}.staging-{uuid.uuid4().hex[:12]}"
    write(df, staging)
    sfs, spath, jvm = hadoop_path(spark, staging)
    parts = sorted((s.getPath() for s in sfs.listStatus(spath) if s.getPath().getName().startswith("part-")), key=lambda p: p.getName())
    if len(parts) > shards:
        raise RuntimeError(f"{len(parts)} files for {shards} shards in {staging}")
    fs, dest, _ = hadoop_path(spark, names[0])
    fs.mkdirs(dest.getParent())
    raw = fs.getRawFileSystem() if jvm.org.apache.hadoop.fs.ChecksumFileSystem._java_lang_class.isInstance(fs) else fs
    # Empty partitions write no file; their shards get a header-only file.
    for i, name in enumerate(names):
        out = jvm.org.apache.hadoop.fs.Path(name)
        if i < len(parts):
            if not raw.rename(parts[i], out):
                raise RuntimeError(f"could not move the output to {name}")
        else:
            stream = raw.create(out, False)
            stream.write(bytearray(HEADER))
            stream.close()
    sfs.delete(spath, True)
    return names


def read_csv_report(spark: SparkSession, location: str) -> DataFrame:
    """A report read back as ``(name, count)``; the empty name comes back as ''."""
    df = spark.read.schema("count bigint, name string").option("header", True).csv(location)
    return df.select(F.coalesce(F.col("name"), F.lit("")).alias("name"), "count")


def write_manifest(reports: list[str], success_prefix: str, run_time: datetime) -> str:
    """Name the ``reports``, all complete, and their numbers of records in ``<prefix>word-count-<stamp>-manifest.csv``."""
    spark = SparkSession.active()
    names = spark.createDataFrame([(name.rsplit("/", 1)[-1],) for name in reports], "file string")
    records = read_reports(spark, reports).groupBy("file").agg(F.count("*").alias("records"))
    manifest = names.join(records, "file", "left").na.fill(0).orderBy("file")
    target = report_path(success_prefix, run_time).removesuffix(".csv") + "-manifest.csv"
    return _write_one_file(manifest, target, lambda df, folder: df.write.option("header", True).option("maxRecordsPerFile", 0).csv(folder))


def read_reports(spark: SparkSession, locations: list[str]) -> DataFrame:
    """Several report files read back as ``(name, count, file)``."""
    df = spark.read.schema("count bigint, name string").option("header", True).csv(locations)
    return df.select(F.coalesce("name", F.lit("")).alias("name"), "count", F.col("_metadata.file_name").alias("file"))


def read_manifest_reports(spark: SparkSession, manifest: str) -> DataFrame:
    """The records of all report files that a manifest names, which stand beside it."""
    folder = manifest.rpartition("/")[0]
    names = spark.read.schema("file string, records bigint").option("header", True).csv(manifest).collect()
    return read_reports(spark, [f"{folder}/{row.file}" for row in names])


def write_failure_log(failures: DataFrame, failure_prefix: str, run_time: datetime, message: str = "message") -> str:
    """Write non-blank failure messages, one per line, to ``<prefix>word-count-error-<stamp>``."""
    def write(df, folder):
        df.write.option("maxRecordsPerFile", 0).text(folder)

    return _write_one_file(drop_blank_failures(failures, message).select(message), error_log_path(failure_prefix, run_time), write)


def read_failure_log(spark: SparkSession, location: str) -> DataFrame:
    """An error log read back, one row per line."""
    return spark.read.text(location).select(F.col("value").alias("message"))
