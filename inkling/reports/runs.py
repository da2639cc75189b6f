"""Reports that replay the run history of the word-count job over the listing."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkling.functions.text import has_text, split_pieces
from inkling.functions.times import instant_literal, utc_instant, utc_stamp, whole_minutes_between
from inkling.operators import counts, runs as R, tokens
from inkling.operators.asof import asof_lookup
from inkling.operators.objects import broadcast_if_small
from inkling.reports.landing import _pending_keys
from inkling.reports.words import pending_texts
from inkling.sources.tables import read_runs

# Time against which backlog ages are measured.
BACKLOG_TIME = utc_instant(2026, 5, 1)


def validate_run_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each run had its three required options, and the first one missing."""
    return R.validate_options(read_runs(spark, tables_dir))


def run_output_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report and error log names each run writes, from its prefixes and start time."""
    runs = read_runs(spark, tables_dir)
    ts = utc_stamp(F.col("started_at"))
    return runs.select(
        "run_id",
        ts.alias("ts"),
        F.concat(F.col("success_prefix"), F.lit("word-count-"), ts, F.lit(".csv")).alias("report_path"),
        F.concat(F.col("failure_prefix"), F.lit("word-count-error-"), ts).alias("error_log_path"),
    )


def recover_failed_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each failed or cancelled run, the first later successful run of its bucket."""
    runs = read_runs(spark, tables_dir)
    failed = runs.where(F.col("status").isin("FAILED", "CANCELLED")).select("run_id", "bucket", "started_at")
    ok = R.successful_runs(runs).select("bucket", F.col("started_at").alias("_ok_start"), F.col("run_id").alias("recovered_by"))
    found = asof_lookup(failed, ok, ["bucket"], "started_at", "_ok_start", "recovered_by", ["recovered_by", "_ok_start"], "next")
    return found.select("run_id", "recovered_by", whole_minutes_between(F.col("started_at"), F.col("_ok_start")).alias("gap_minutes"))


def assign_files_to_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first successful run that takes each pending file, or null."""
    files = _pending_keys(spark, tables_dir, ("file_id", "bucket", "path", "modified_at"))
    return R.assign_to_runs(files, read_runs(spark, tables_dir)).select("file_id", "run_id")


def stale_pending_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending files that at least one successful run should already have taken."""
    files = _pending_keys(spark, tables_dir, ("file_id", "bucket", "path", "modified_at"))
    assigned = R.assign_to_runs(files, read_runs(spark, tables_dir))
    return assigned.where(F.col("missed_runs") > 0).select("file_id", "missed_runs", F.col("run_id").alias("first_missed_run"))


def next_run_backlog(spark: SparkSession, tables_dir: str, now: datetime = BACKLOG_TIME) -> DataFrame:
    """Pending files written since their bucket's last successful run started, with their age in minutes."""
    files = _pending_keys(spark, tables_dir, ("file_id", "bucket", "path", "modified_at"))
    last = R.successful_runs(read_runs(spark, tables_dir)).groupBy("bucket").agg(F.max("started_at").alias("_last"))
    joined = files.join(broadcast_if_small(last), "bucket", "left")
    backlog = joined.where(F.col("_last").isNull() | (F.col("modified_at") >= F.col("_last")))
    return backlog.select(
        "file_id", "bucket", "path", "modified_at", whole_minutes_between(F.col("modified_at"), instant_literal(now)).alias("backlog_minutes")
    )


def _assigned_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    texts = pending_texts(spark, tables_dir, ("file_id", "bucket", "path", "modified_at"))
    return R.assign_to_runs(texts, read_runs(spark, tables_dir)).where(F.col("run_id").isNotNull())


def run_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report each replayed run would write: token counts over the files it takes."""
    toks = tokens.tokenize(_assigned_texts(spark, tables_dir).select("run_id", "text"))
    return counts.count_per_element(toks, by=("run_id",))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: files taken, blank ones among them, tokens and distinct names; zeros for idle runs.

    One pass: every taken file adds a marker row (null token, carrying its
    blank flag) next to its tokens, so a single aggregation by run and token
    yields both the file and the token figures.
    """
    runs = read_runs(spark, tables_dir).select("run_id")
    texts = _assigned_texts(spark, tables_dir).select("run_id", "text")
    pieces = F.coalesce(F.when(has_text(F.col("text")), split_pieces(F.col("text"))), F.array().cast("array<string>"))
    # The blank flag is computed before the explode, so the text itself is not
    # carried along on every token row.
    flagged = texts.select("run_id", (~has_text(F.col("text"))).cast("long").alias("_blank"), pieces.alias("_pieces"))
    with_marker = flagged.select("run_id", "_blank", F.explode(F.concat(F.array(F.lit(None).cast("string")), F.col("_pieces"))).alias("piece"))
    toks = tokens.strip_non_word(tokens.remove_stop_words(with_marker))
    per_token = toks.groupBy("run_id", "token").agg(F.count(F.lit(1)).alias("n"), F.sum("_blank").alias("b"))
    per_run = per_token.groupBy("run_id").agg(
        F.sum(F.when(F.col("token").isNull(), F.col("n"))).alias("files"),
        F.sum(F.when(F.col("token").isNull(), F.col("b"))).alias("blank_files"),
        F.sum(F.when(F.col("token").isNotNull(), F.col("n"))).alias("tokens"),
        F.count("token").alias("names"),
    )
    out = runs.join(per_run, "run_id", "left")
    return out.select("run_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("files", "blank_files", "tokens", "names")])


def vocabulary_growth_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run in start order: its distinct tokens, those never seen before, and the vocabulary so far."""
    runs = read_runs(spark, tables_dir).select("run_id", "started_at")
    per_run = run_word_counts(spark, tables_dir).select("run_id", "name").join(broadcast_if_small(runs), "run_id")
    names = per_run.groupBy("run_id").agg(F.count(F.lit(1)).alias("names"))
    first = per_run.groupBy("name").agg(F.min(F.struct("started_at", "run_id")).alias("_first"))
    new = first.groupBy(F.col("_first.run_id").alias("run_id")).agg(F.count(F.lit(1)).alias("new_names"))
    growth = names.join(new, "run_id", "left").join(runs, "run_id").withColumn("new_names", F.coalesce("new_names", F.lit(0)).cast("long"))
    # One row per run: the running total over all runs is a small single-partition window.
    w = Window.orderBy("started_at", "run_id").rowsBetween(Window.unboundedPreceding, 0)
    return growth.select("run_id", "names", "new_names", F.sum("new_names").over(w).cast("long").alias("vocabulary"))


def cumulative_counts_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the runs in start order, upserting each run's report into a running totals table."""
    from inkling.plans.cumulative import replay_into_totals
    from inkling.session import new_work_folder

    order = read_runs(spark, tables_dir).select("run_id", "started_at")
    return replay_into_totals(spark, run_word_counts(spark, tables_dir), order, new_work_folder(spark, "run-totals"))


# DuckDB statements that state what the reports above return, over the tables
# registered as views under their own names. Tests compare the reports with them.

_GLOB_REGEX_SQL = "'^' || replace(replace(regexp_escape(input_glob), '\\*\\*', '.*'), '\\*', '[^/]*') || '$'"

_CANDIDATES_SQL = f"""
WITH f AS (SELECT DISTINCT file_id, bucket, path, modified_at FROM inbox_files
           WHERE NOT ends_with(path, '/') AND NOT contains(path, '/processed/')),
c AS (SELECT f.file_id, r.run_id, r.started_at FROM f JOIN etl_runs r
      ON r.bucket = f.bucket AND r.status = 'SUCCEEDED' AND r.started_at > f.modified_at
      AND regexp_matches('gs://' || f.bucket || '/' || f.path, {_GLOB_REGEX_SQL}))
"""

VALIDATE_RUN_OPTIONS_SQL = """
SELECT run_id,
       input_glob IS NOT NULL AND success_prefix IS NOT NULL AND failure_prefix IS NOT NULL AS valid,
       CASE WHEN input_glob IS NULL THEN 'input_glob' WHEN success_prefix IS NULL THEN 'success_prefix'
            WHEN failure_prefix IS NULL THEN 'failure_prefix' END AS missing_option
FROM etl_runs
"""

RUN_OUTPUT_NAMES_SQL = """
SELECT run_id, ts, success_prefix || 'word-count-' || ts || '.csv' AS report_path,
       failure_prefix || 'word-count-error-' || ts AS error_log_path
FROM (SELECT *, strftime(started_at AT TIME ZONE 'UTC', '%Y%m%d%H%M%S') AS ts FROM etl_runs)
"""

RECOVER_FAILED_RUNS_SQL = """
SELECT f.run_id, r.run_id AS recovered_by,
       CAST(floor(epoch_us(r.started_at) / 60e6 - epoch_us(f.started_at) / 60e6) AS BIGINT) AS gap_minutes
FROM etl_runs f
LEFT JOIN LATERAL (SELECT run_id, started_at FROM etl_runs s
                   WHERE s.bucket = f.bucket AND s.status = 'SUCCEEDED' AND s.started_at > f.started_at
                   ORDER BY s.started_at, s.run_id LIMIT 1) r ON TRUE
WHERE f.status IN ('FAILED', 'CANCELLED')
"""

NEXT_RUN_BACKLOG_SQL = """
WITH f AS (SELECT DISTINCT file_id, bucket, path, modified_at FROM inbox_files
           WHERE NOT ends_with(path, '/') AND NOT contains(path, '/processed/')),
l AS (SELECT bucket, max(started_at) AS last FROM etl_runs WHERE status = 'SUCCEEDED' GROUP BY bucket)
SELECT f.file_id, f.bucket, f.path, f.modified_at,
       CAST(floor((epoch_us(TIMESTAMPTZ '2026-05-01 00:00:00+00') - epoch_us(f.modified_at)) / 60e6) AS BIGINT) AS backlog_minutes
FROM f LEFT JOIN l USING (bucket) WHERE l.last IS NULL OR f.modified_at >= l.last
"""

ASSIGN_FILES_TO_RUNS_SQL = f"""
{_CANDIDATES_SQL}
SELECT f.file_id, (SELECT run_id FROM c WHERE c.file_id = f.file_id ORDER BY started_at, run_id LIMIT 1) AS run_id
FROM f
"""

STALE_PENDING_FILES_SQL = f"""
{_CANDIDATES_SQL}
SELECT file_id, count(*) AS missed_runs, arg_min(run_id, (started_at, run_id)) AS first_missed_run
FROM c GROUP BY file_id
"""


def report_diff_between_runs(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per replayed run: the ``k`` names whose count changed most since the bucket's previous report.

    Runs are those that took tokens; each is compared with the previous such
    run of its bucket (by start, then run id). A name missing from one side
    counts as 0 there. Ranked by absolute change, then name.
    """
    from inkling.operators.objects import materialize

    reports = materialize(run_word_counts(spark, tables_dir))
    runs = read_runs(spark, tables_dir).select("run_id", "bucket", "started_at")
    with_reports = runs.join(reports.select("run_id").distinct(), "run_id", "left_semi")
    order = Window.partitionBy("bucket").orderBy("started_at", "run_id")
    follows = with_reports.select("run_id", F.lag("run_id").over(order).alias("prev_run_id")).where(F.col("prev_run_id").isNotNull())
    follows = broadcast_if_small(follows)
    current = reports.join(follows, "run_id")
    previous = reports.select(F.col("run_id").alias("prev_run_id"), "name", F.col("count").alias("prev_count")).join(follows, "prev_run_id")
    both = current.join(previous, ["run_id", "prev_run_id", "name"], "full_outer")
    change = F.coalesce("count", F.lit(0)) - F.coalesce("prev_count", F.lit(0))
    diffs = both.select(
        "run_id",
        "prev_run_id",
        "name",
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        F.coalesce("prev_count", F.lit(0)).cast("long").alias("prev_count"),
        change.cast("long").alias("change"),
    ).where(F.col("change") != 0)
    w = Window.partitionBy("run_id").orderBy(F.abs("change").desc(), F.col("name").asc())
    ranked = diffs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("run_id", "prev_run_id", F.col("rank").cast("int").alias("rank"), "name", "count", "prev_count", "change")
