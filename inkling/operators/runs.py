"""Replaying the run history: which run ingests each file.

A run takes the files of its bucket that match its input glob and were
written before it started; the first such successful run wins. Run tables are
small (a few runs a day per bucket) while files are many, so all the work on
runs happens on the small side: for every interval between consecutive run
starts of a bucket, and for every glob of that bucket, the next run with that
glob is precomputed. A file then needs one as-of lookup and a scan of a short
array of globs; no file row is shuffled or multiplied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkling.functions.paths import glob_regex, object_uri
from inkling.operators.asof import asof_lookup

SUCCEEDED = "SUCCEEDED"


def successful_runs(runs: DataFrame) -> DataFrame:
    """Runs that finished successfully."""
    return runs.where(F.col("status") == SUCCEEDED)


def next_runs_by_glob(runs: DataFrame) -> DataFrame:
    """Per successful run k of a bucket: for each glob, the first run with it from k on.

    Returns ``bucket, started_at, run_id, globs`` where ``globs`` is an array of
    ``(regex, start, run, remaining)``; ``remaining`` counts that glob's runs from
    that first one on. Every run is paired with every glob of its bucket (a
    few per bucket) and one ordered window per bucket and glob finds the next
    run, so the work grows linearly with the run history.
    """
    ok = successful_runs(runs).select("bucket", "input_glob", "started_at", "run_id")
    globs = ok.select("bucket", "input_glob").distinct()
    anchors = ok.select("bucket", "started_at", "run_id").join(globs, "bucket").select(
        "bucket", "input_glob", "started_at", "run_id", F.lit(0).alias("_candidate")
    )
    candidates = ok.select("bucket", "input_glob", "started_at", "run_id", F.lit(1).alias("_candidate"))
    # Anchors sort before a candidate with the same start and id, so the frame
    # from an anchor on includes the run itself.
    w = Window.partitionBy("bucket", "input_glob").orderBy("started_at", "run_id", "_candidate").rowsBetween(0, Window.unboundedFollowing)
    cand = F.when(F.col("_candidate") == 1, F.struct(F.col("started_at").alias("start"), F.col("run_id").alias("run")))
    scanned = anchors.unionByName(candidates).select(
        "*", F.first(cand, ignorenulls=True).over(w).alias("_next"), F.sum("_candidate").over(w).alias("_remaining")
    )
    found = scanned.where((F.col("_candidate") == 0) & F.col("_next").isNotNull())
    return found.groupBy("bucket", "started_at", "run_id").agg(
        F.collect_list(
            F.struct(
                glob_regex(F.col("input_glob")).alias("regex"),
                F.col("_next.start").alias("start"),
                F.col("_next.run").alias("run"),
                F.col("_remaining").cast("long").alias("remaining"),
            )
        ).alias("globs")
    )


def assign_to_runs(files: DataFrame, runs: DataFrame, time_col: str = "modified_at") -> DataFrame:
    """Add ``run_id`` (the run that takes the file, or null) and ``missed_runs``.

    ``files`` needs ``bucket``, ``path`` and ``time_col``. ``missed_runs`` is
    the number of successful runs whose glob matches the file and that started
    after it was written.
    """
    table = next_runs_by_glob(runs)
    with_next = asof_lookup(
        files,
        table.withColumnRenamed("run_id", "_next_run"),
        by=["bucket"],
        row_time=time_col,
        event_time="started_at",
        event_id="_next_run",
        payload=["globs"],
        direction="next",
    )
    uri = object_uri(F.col("bucket"), F.col("path"))
    matched = F.filter(F.col("globs"), lambda g: F.regexp_like(uri, g["regex"]))
    first = F.array_min(F.transform(matched, lambda g: F.struct(g["start"].alias("start"), g["run"].alias("run"))))
    return with_next.select(
        *files.columns,
        first["run"].alias("run_id"),
        F.coalesce(F.aggregate(matched, F.lit(0).cast("long"), lambda acc, g: acc + g["remaining"]), F.lit(0).cast("long")).alias(
            "missed_runs"
        ),
    )


def validate_options(runs: DataFrame) -> DataFrame:
    """The first missing (null) required option of each run, and whether it could start."""
    missing = F.coalesce(
        *[F.when(F.col(c).isNull(), F.lit(c)) for c in ("input_glob", "success_prefix", "failure_prefix")]
    )
    return runs.select("run_id", missing.isNull().alias("valid"), missing.alias("missing_option"))
