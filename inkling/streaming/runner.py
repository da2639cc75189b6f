"""Start a checkpointed file-source stream and fold its micro-batches into a result table."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from inkling.session import new_work_folder
from inkling.sinks.versioned import merge_version

# Large state (one entry per message id) belongs in RocksDB, not the JVM heap.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def file_source_path(path: str) -> str:
    """A path a file stream can watch: a folder or glob as is, a single file as a one-file glob."""
    local = path.removeprefix("file:")
    if "://" not in local and os.path.isfile(local):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def start_to_table(
    spark: SparkSession,
    source: str,
    schema,
    name: str,
    prepare: Callable[[DataFrame], DataFrame],
    per_batch: Callable[[DataFrame], DataFrame],
    reduce: Callable[[DataFrame], DataFrame],
    files_per_trigger: int | None = None,
    work_folder: str | None = None,
    trigger: dict | None = None,
):
    """Start the stream and return ``(query, result table folder)`` without waiting.

    ``prepare`` holds the streaming (stateful) part, ``per_batch`` turns a
    micro-batch into keyed updates and ``reduce`` merges updates into the
    table. ``trigger`` is passed to ``DataStreamWriter.trigger`` (default:
    process what is present, then stop); for a continuous job pass e.g.
    ``{"processingTime": "1 minute"}``. Restarting with the same
    ``work_folder`` resumes from the checkpoint.
    """
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) in (None, ""):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    work = work_folder or new_work_folder(spark, name)
    table = f"{work}/table"
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = prepare(reader.parquet(file_source_path(source)))

    def fold(batch: DataFrame, batch_id: int) -> None:
        merge_version(per_batch(batch), table, batch_id, reduce)

    query = (
        stream.writeStream.foreachBatch(fold)
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .queryName(f"{name}-{os.path.basename(work)}")
        .start()
    )
    return query, table


def run_to_table(
    spark: SparkSession,
    source: str,
    schema,
    name: str,
    prepare: Callable[[DataFrame], DataFrame],
    per_batch: Callable[[DataFrame], DataFrame],
    reduce: Callable[[DataFrame], DataFrame],
    files_per_trigger: int | None = None,
    work_folder: str | None = None,
) -> str:
    """Run the stream until all present input is processed; return the result table folder."""
    query, table = start_to_table(spark, source, schema, name, prepare, per_batch, reduce, files_per_trigger, work_folder)
    query.awaitTermination()
    return table
