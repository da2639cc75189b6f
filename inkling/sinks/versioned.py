"""A keyed result table kept as a series of complete versions.

Each micro-batch (or each replayed run) writes a new version folder
``v=<number>`` holding the whole table after merging its rows into the
previous version. Writing version *n* always starts from the newest version
below *n*, so replaying a batch after a failure rewrites the same version
with the same content: merges are idempotent without a transactional table
format. Readers take the newest version that carries Spark's ``_SUCCESS`` mark.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, folder: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def folder_exists(spark: SparkSession, folder: str) -> bool:
    """Whether a folder exists, on any file system that Spark reads."""
    fs, path, _ = _fs(spark, folder)
    return fs.exists(path)


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Version numbers whose folder carries Spark's success mark, ascending."""
    fs, path, jvm = _fs(spark, table_dir)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
    return sorted(out)


def version_path(table_dir: str, version: int) -> str:
    """The folder of one version."""
    return f"{table_dir.rstrip('/')}/v={version:012d}"


def read_latest(spark: SparkSession, table_dir: str, schema, below: int | None = None) -> DataFrame | None:
    """The newest committed version (below ``below`` if given), or None."""
    versions = [v for v in committed_versions(spark, table_dir) if below is None or v < below]
    if not versions:
        return None
    return spark.read.schema(schema).parquet(version_path(table_dir, versions[-1]))


def read_table_or_empty(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    """The newest committed version, or an empty frame of ``schema``."""
    latest = read_latest(spark, table_dir, schema)
    return latest if latest is not None else spark.createDataFrame([], schema)


def merge_version(
    updates: DataFrame,
    table_dir: str,
    version: int,
    reduce: Callable[[DataFrame], DataFrame],
) -> None:
    """Write version ``version`` = ``reduce(previous ∪ updates)``.

    ``reduce`` folds rows that share a key into one (for example a sum of
    counts, or the latest state); it must accept its own output as input.
    """
    spark = updates.sparkSession
    previous = read_latest(spark, table_dir, updates.schema, below=version)
    merged = updates if previous is None else previous.unionByName(updates)
    # The success mark tells a whole version from a broken one, so it is written whatever the session says.
    marked = reduce(merged).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    marked.mode("overwrite").parquet(version_path(table_dir, version))
