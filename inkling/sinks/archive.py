"""Moving ingested files into the ``processed/`` folder beside them, on the executors.

Moves are safe to retry: a move whose source is gone and whose destination
exists is already done, and an existing destination is never overwritten.
On a local or POSIX file system the move is a hard link followed by removing
the source, so it cannot replace a file that appeared in the meantime.

Object stores copy, then delete. A stop in between leaves both; a move that
finds its destination with the same bytes therefore only removes the source.
A journal keeps the intended moves of each run, so that a later run can finish
those of a stopped one under the names that were planned then.
"""

from __future__ import annotations

import errno
import os
import posixpath
import uuid

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkling.functions.paths import archive_destination
from inkling.sinks.files import hadoop_path
from inkling.sources.files import filesystem, split_location

MOVED = "moved"
ALREADY_MOVED = "already_moved"
CONFLICT = "destination_exists"
MISSING = "source_missing"
RESULT_SCHEMA = "uri string, dest string, status string"
COMPARED_AT_ONCE = 8 << 20


def plan_archive(files: DataFrame, stamp: str, uri: str = "uri") -> DataFrame:
    """``(uri, dest)`` for each distinct file location."""
    return files.select(uri).distinct().select(uri, archive_destination(F.col(uri), F.lit(stamp)).alias("dest"))


def _exists(fs, path: str) -> bool:
    return fs.get_file_info(path).type != pafs.FileType.NotFound


def _move_local(src: str, dst: str) -> str:
    os.makedirs(os.path.dirname(dst), exist_ok=True)
    try:
        os.link(src, dst)
    except FileNotFoundError:
        return ALREADY_MOVED if os.path.exists(dst) else MISSING
    except FileExistsError:
        if not os.path.exists(src):
            return ALREADY_MOVED
        if not os.path.samefile(src, dst):
            return CONFLICT
        # An earlier attempt was stopped after its link.
    except OSError as e:
        if e.errno not in (errno.EPERM, errno.EXDEV, errno.ENOTSUP):
            raise
        if os.path.exists(dst):
            return ALREADY_MOVED if not os.path.exists(src) else CONFLICT
        os.rename(src, dst)
        return MOVED
    os.unlink(src)
    return MOVED


def _same_bytes(fs, a: str, b: str) -> bool:
    first, second = fs.get_file_info([a, b])
    if first.size != second.size:
        return False
    with fs.open_input_file(a) as x, fs.open_input_file(b) as y:
        while block := x.read(COMPARED_AT_ONCE):
            if block != y.read(COMPARED_AT_ONCE):
                return False
    return True


def move_one(src_uri: str, dst_uri: str) -> str:
    """Move one file without overwriting; returns the outcome."""
    prefix, src = split_location(src_uri)
    _, dst = split_location(dst_uri)
    if not prefix:
        return _move_local(src, dst)
    fs = filesystem(prefix, src)
    src_there, dst_there = _exists(fs, src), _exists(fs, dst)
    if dst_there:
        if not src_there:
            return ALREADY_MOVED
        if not _same_bytes(fs, src, dst):
            return CONFLICT
        fs.delete_file(src)
        return MOVED
    if not src_there:
        return MISSING
    fs.create_dir(posixpath.dirname(dst), recursive=True)
    fs.move(src, dst)
    return MOVED


def _move_batches(batches):
    for pdf in batches:
        status = [move_one(s, d) for s, d in zip(pdf["uri"], pdf["dest"])]
        yield pd.DataFrame({"uri": pdf["uri"], "dest": pdf["dest"], "status": status})


def apply_moves(plan: DataFrame) -> DataFrame:
    """Perform the moves of a plan; one row per move with its outcome.

    The plan is spread by source so each location is moved by one task.
    """
    n = plan.sparkSession.sparkContext.defaultParallelism
    return plan.repartition(n, "uri").mapInPandas(_move_batches, RESULT_SCHEMA)


def _mark(spark: SparkSession, location: str) -> None:
    fs, path, _ = hadoop_path(spark, location)
    fs.create(path, True).close()


def _perform(spark: SparkSession, entry: str) -> str:
    """Perform the moves that a journal entry intends; returns the folder of their outcomes."""
    moves = f"{entry}/moves-{uuid.uuid4().hex[:12]}"
    apply_moves(spark.read.schema("uri string, dest string").parquet(f"{entry}/intended")).write.parquet(moves)
    _mark(spark, f"{entry}/finished")
    return moves


def move_with_journal(plan: DataFrame, journal: str) -> str:
    """Perform the moves of a plan, noted first in a new entry of the ``journal`` folder.

    Returns the folder that holds the outcomes as a table.
    """
    entry = f"{journal.rstrip('/')}/{uuid.uuid4().hex}"
    plan.write.parquet(f"{entry}/intended")
    _mark(plan.sparkSession, f"{entry}/ready")
    return _perform(plan.sparkSession, entry)


def finish_moves(spark: SparkSession, journal: str) -> list[str]:
    """Finish the moves of runs that were stopped; returns the folders of their outcomes.

    A source that was replaced since it was copied has other bytes than its
    destination and stays where it is, to be ingested as a new file.
    """

    def entries(mark: str) -> set[str]:
        fs, path, _ = hadoop_path(spark, f"{journal.rstrip('/')}/*/{mark}")
        return {found.getPath().getParent().toString() for found in fs.globStatus(path) or []}

    return [_perform(spark, entry) for entry in sorted(entries("ready") - entries("finished"))]
