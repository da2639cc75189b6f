"""Reports on what stands between an upload and its count: newer versions, damaged files, failed moves."""

from __future__ import annotations

import gzip
import io
import zlib

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from inkling.functions.paths import is_ingestable
from inkling.functions.text import GZIP_HEADER
from inkling.operators.asof import asof_lookup
from inkling.sources.files import UNSUPPORTED
from inkling.sources.tables import LISTING, read_runs, read_table

NEW_UPLOADS = "new_uploads"
MOVES = "archive_moves"
READ_AT_ONCE = 1 << 20


def pending_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions outside ``processed/`` from the listing and the uploads after it; repeated rows stay."""
    tables = [read_table(spark, tables_dir, name).where(is_ingestable(F.col("path"))) for name in (LISTING, NEW_UPLOADS)]
    return tables[0].unionByName(tables[1])


def is_damaged_gzip(data: bytes | None) -> bool:
    """True for bytes with a gzip header that are cut short or fail their checksum; decompressed piece by piece."""
    if data is None or data[:2] != GZIP_HEADER:
        return False
    try:
        with gzip.open(io.BytesIO(data)) as stream:
            while stream.read(READ_AT_ONCE):
                pass
    except (OSError, EOFError, zlib.error):
        return True
    return False


@F.pandas_udf(BooleanType())
def _damaged(data: pd.Series) -> pd.Series:
    return data.map(is_damaged_gzip).astype(bool)


def _ends_with_any(path: Column, ends: tuple[str, ...]) -> Column:
    found = F.lit(False)
    for end in ends:
        found = found | path.endswith(end)
    return found


def preflight_unreadable_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest versions that a run could not read: packed in an unsupported format, or damaged gzip.

    Contents are tested where they are scanned; only names and verdicts move.
    """
    versions = pending_versions(spark, tables_dir)
    newest = versions.groupBy("bucket", "path").agg(F.max("file_id").alias("file_id"))
    unsupported = newest.where(_ends_with_any(F.col("path"), UNSUPPORTED)).withColumn("reason", F.lit("unsupported"))
    damaged = versions.where(F.col("path").endswith(".gz")).where(_damaged("content")).select("file_id").distinct()
    damaged = newest.where(F.col("path").endswith(".gz")).join(damaged, "file_id", "left_semi").withColumn("reason", F.lit("damaged"))
    columns = ["file_id", "bucket", "path", "reason"]
    return unsupported.select(*columns).unionByName(damaged.select(*columns))


def replaced_before_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each version that a newer one replaced before any run archived it, with the change in size and content.

    Contents are compared by digest, so only digests are shuffled, once, by object.
    """
    versions = pending_versions(spark, tables_dir).select("file_id", "bucket", "path", "size_bytes", F.sha2("content", 256).alias("digest"))
    versions = versions.repartition("bucket", "path").dropDuplicates(["bucket", "path", "file_id"])
    newer = F.lead(F.struct("file_id", "size_bytes", "digest")).over(Window.partitionBy("bucket", "path").orderBy("file_id"))
    return versions.withColumn("newer", newer).where("newer is not null").select(
        "file_id",
        F.col("newer.file_id").alias("replaced_by"),
        (F.col("newer.size_bytes") - F.col("size_bytes")).alias("size_change"),
        (F.col("newer.digest") == F.col("digest")).alias("same_bytes"),
    )


def move_failures_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive moves of each run that found the destination taken or the source missing, or got no answer.

    A move is all attempts with the same names. It belongs to the latest run
    of its bucket that started before its first attempt, and its last answered
    attempt decides. Moves before any run form a row with a null ``run_id``.
    """
    attempts = read_table(spark, tables_dir, MOVES).dropDuplicates(["attempt_id"])
    answered = F.col("source_found").isNotNull() & F.col("dest_found").isNotNull()
    last = F.max(F.when(answered, F.struct("attempted_at", "attempt_id", "source_found", "dest_found")))
    moves = attempts.groupBy("bucket", "source_path", "dest_path").agg(F.min("attempted_at").alias("first_at"), last.alias("last"))
    runs = read_runs(spark, tables_dir).select("run_id", "bucket", "started_at")
    moves = asof_lookup(moves.select("bucket", "first_at", "last"), runs, ["bucket"], "first_at", "started_at", "run_id", ["run_id"], "previous")
    source, dest = F.col("last.source_found"), F.col("last.dest_found")
    counted = moves.groupBy("run_id").agg(
        F.count("*").alias("moves"),
        F.count_if(source & dest).alias("dest_taken"),
        F.count_if(~source & ~dest).alias("source_missing"),
        F.count_if(F.col("last").isNull()).alias("unanswered"),
    )
    return runs.select("run_id").join(counted, "run_id", "full_outer").na.fill(0, ["moves", "dest_taken", "source_missing", "unanswered"])
