"""Many small archived objects packed into one table, partitioned by the day they were archived."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkling.functions.times import parse_utc_stamp, utc_date

# Bytes of content in one file of a day, about.
FILE_BYTES = 256 << 20
# Folder, stem, time stamp and extension of a name that a run gave to an archived file.
ARCHIVED_NAME = r"(?s)^(.*/)processed/([^/]*)-processed-([0-9]{14})(\.[^./]*)?\z"


def original_path(path: Column) -> Column:
    """The path that an archived file had before its run moved it; null for other names."""
    return F.when(path.rlike(ARCHIVED_NAME), F.regexp_replace(path, ARCHIVED_NAME, "$1$2$4"))


def archived_day(path: Column) -> Column:
    """The UTC day in the name of an archived file; null for other names and impossible times."""
    return utc_date(parse_utc_stamp(F.when(path.rlike(ARCHIVED_NAME), F.regexp_extract(path, ARCHIVED_NAME, 3))))


def pack_archive(objects: DataFrame, table: str, stored: DataFrame | None = None) -> DataFrame:
    """Append ``objects`` (``file_id, bucket, path, content``, each once) to the parquet ``table`` and return it.

    Pass what the table holds as ``stored`` to add only what is new. A day
    with much content is dealt over several files, a small one goes to one.
    """
    if stored is not None:
        objects = objects.join(stored.select("file_id"), "file_id", "left_anti")
    objects = objects.withColumn("original_path", original_path(F.col("path"))).withColumn("archived_day", archived_day(F.col("path")))
    sizes = objects.groupBy("archived_day").agg(F.ceil(F.sum(F.length("content")) / F.lit(FILE_BYTES)).alias("files"))
    # One row for each day, of which there are few.
    dealt = objects.join(F.broadcast(sizes.withColumnRenamed("archived_day", "day")), F.col("archived_day").eqNullSafe(F.col("day")))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("file_id"), F.greatest("files", F.lit(1))))
    dealt.repartition("archived_day", "part").drop("day", "files", "part").write.mode("append").partitionBy("archived_day").parquet(table)
    return read_packed(objects.sparkSession, table)


def read_packed(spark: SparkSession, table: str) -> DataFrame:
    """The packed table, with typed columns also where it is empty."""
    schema = "file_id bigint, bucket string, path string, content binary, original_path string, archived_day date"
    return spark.read.schema(schema).parquet(table)
