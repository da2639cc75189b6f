"""The incremental word-count job over a landing folder.

One run: list the files matching the input glob, skip those already archived
under a ``processed/`` folder, read each file as one whole text, count the
tokens, write one CSV report and one error log, and only then move every
ingested file (blank ones included) to ``processed/`` beside it. A second run
therefore sees only files that arrived since.

Unlike a move-as-you-go job, files are archived only after both outputs are
written, so a failed run never archives uncounted input; a rerun after a
failure recounts whatever was not archived. With a journal, a run first
finishes the moves that a stopped one had begun, so files whose counts were
reported are not counted again.

A file that cannot be unpacked fails the run, or is held back if the caller
says so: it is named in the error log and stays where it is.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkling.functions.paths import ARCHIVE_FOLDER, folders_above_matches, is_archived, is_hidden
from inkling.functions.text import decode_utf8, has_text, split_pieces
from inkling.functions.times import stamp_text
from inkling.operators import failures as FL, objects, tokens
from inkling.session import new_work_folder
from inkling.sinks import archive, files as out
from inkling.sources.files import HADOOP_SCHEMES, glob_root, list_files, match_glob, read_bytes, store_location


@dataclass
class RunResult:
    report_path: str | list[str]
    error_log_path: str
    moves_path: str
    files: int
    moved: int
    held_back: int = 0


def select_files(spark: SparkSession, input_glob: str, include_hidden: bool = True) -> DataFrame:
    """``(path)`` of the files a run ingests: matching the glob, not under ``processed/``."""
    inside = folders_above_matches(input_glob)
    # Folders of earlier runs hold nothing to ingest and only ever grow.
    enter = re.compile(f"(?!.*/{ARCHIVE_FOLDER}/)(?:{inside.pattern})", re.DOTALL)
    listed = match_glob(list_files(spark, glob_root(input_glob), enter), input_glob)
    picked = listed.where(~is_archived(F.col("path")))
    if not include_hidden:
        picked = picked.where(~is_hidden(F.col("path")))
    return picked.select("path").distinct()


def tally_files(texts: DataFrame) -> DataFrame:
    """Word counts and failures of ``(path, text, problem)`` rows, made in one pass over the texts.

    A word's row has its ``name`` and ``count``; a failure's has ``stage``,
    ``key`` and ``message`` instead. Blank texts leave nothing: their files are
    archived without a word. A text with a ``problem`` is a failure.
    """
    failed = F.col("problem").isNotNull()
    place = F.regexp_replace("path", "[\\r\\n]", " ")
    failure = [F.when(failed, value).alias(name) for name, value in (("stage", F.lit("read")), ("key", F.col("path")), ("message", F.concat(place, F.lit(": "), "problem")))]
    # A failure goes along as a text with a single, null piece.
    pieces = F.when(failed, F.array(F.lit(None).cast("string"))).when(has_text(F.col("text")), split_pieces(F.col("text")))
    words = tokens.strip_non_word(tokens.remove_stop_words(texts.select(*failure, F.explode(pieces).alias("piece"))), token="name")
    return words.groupBy("stage", "key", "message", "name").agg(F.count("*").alias("count"))


def split_tallies(tallies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``(name, count)`` report and the ``(stage, key, message)`` failures that ``tally_files`` made."""
    records = FL.to_output_records(tallies.where("message is null").select(F.col("name").alias("key"), F.col("count").alias("value")))
    failures = tallies.where("message is not null").select("stage", "key", "message")
    return records.where("error is null").select("name", "count"), FL.union_failures(failures, FL.failures_of(records, "record", F.col("name")))


def run_word_count(
    spark: SparkSession,
    input_glob: str,
    success_prefix: str,
    failure_prefix: str,
    run_time: datetime | None = None,
    include_hidden: bool = True,
    report_shards: int = 1,
    hold_back: bool = False,
    journal: str | None = None,
) -> RunResult:
    """Run the job once; see the module description for its steps and guarantees.

    ``report_shards`` > 1 splits the report into that many files written in
    parallel, for vocabularies too large for one writer. ``hold_back`` lets the
    run go on when files cannot be unpacked. ``journal`` is a folder, shared by
    the runs over these files, that keeps the moves each of them intends.
    """
    if input_glob is None or success_prefix is None or failure_prefix is None:
        raise ValueError("input glob, success prefix and failure prefix are all required")
    run_time = run_time or datetime.now(timezone.utc)
    work = new_work_folder(spark, "word-count-run")
    journal = store_location(journal or f"{work}/journal", HADOOP_SCHEMES)
    archive.finish_moves(spark, journal)

    # Freeze the file selection: later steps must agree on it even as files move.
    select_files(spark, input_glob, include_hidden).write.parquet(f"{work}/selected")
    selected = spark.read.parquet(f"{work}/selected")

    bodies = read_bytes(objects.spread(selected, selected, key="path"), decompress=True, hold_back=hold_back)
    tally_files(bodies.select("path", decode_utf8(F.col("content")).alias("text"), "problem")).write.parquet(f"{work}/tallies")
    report, failures = split_tallies(spark.read.parquet(f"{work}/tallies"))
    report_path = out.write_csv_report(report, success_prefix, run_time, shards=report_shards)
    log_path = out.write_failure_log(failures, failure_prefix, run_time)

    unread = failures.where("stage = 'read'").select(F.col("key").alias("path"))
    counted = selected.join(unread, "path", "left_anti")
    plan = archive.plan_archive(counted.select(F.col("path").alias("uri")), stamp_text(run_time))
    moves_path = archive.move_with_journal(plan, journal)
    moves = spark.read.parquet(moves_path)
    summary = moves.groupBy().agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(F.col("status").isin(archive.MOVED, archive.ALREADY_MOVED), F.lit(1))).alias("moved"),
    ).first()
    bad = moves.where(~F.col("status").isin(archive.MOVED, archive.ALREADY_MOVED)).limit(5).collect()
    if bad:
        raise RuntimeError("some files could not be archived: " + ", ".join(f"{r.uri} ({r.status})" for r in bad))
    return RunResult(report_path, log_path, moves_path, summary["files"], summary["moved"], unread.count() if hold_back else 0)
