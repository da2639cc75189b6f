"""Reports on the change notifications, batch and streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkling.functions.paths import is_folder
from inkling.functions.times import MICROS_PER_HOUR, seconds_between, utc_date
from inkling.sources.tables import NOTICES, read_listing, read_notices, table_path
from inkling.streaming import notices as S

SESSION_GAP_MINUTES = 30


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notices with redeliveries removed: one row per message id."""
    return read_notices(spark, tables_dir).dropDuplicates(["notice_id"])


def late_notices_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bucket and event day: messages, those sent over an hour late, and those sent before the change."""
    m = messages(spark, tables_dir)
    delay = F.unix_micros(F.col("publish_time")) - F.unix_micros(F.col("event_time"))
    return m.groupBy("bucket", utc_date(F.col("event_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(delay > F.lit(MICROS_PER_HOUR), F.lit(1))).alias("late"),
        F.count(F.when(delay < 0, F.lit(1))).alias("early"),
    )


def notice_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily median and 99th percentile of notice delay, from per-day KLL sketches."""
    m = messages(spark, tables_dir).select(utc_date(F.col("event_time")).alias("day"), seconds_between(F.col("event_time"), F.col("publish_time")).alias("lag"))
    sk = m.groupBy("day").agg(F.kll_sketch_agg_double("lag", 2000).alias("s"))
    return sk.select(
        "day",
        F.kll_sketch_get_quantile_double("s", F.lit(0.5)).alias("p50"),
        F.kll_sketch_get_quantile_double("s", F.lit(0.99)).alias("p99"),
    )


def reconcile_notices_with_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed files never announced, and announced files gone from the listing without a deletion notice."""
    m = messages(spark, tables_dir).select("file_id", "event_type")
    finalized = m.where(F.col("event_type") == S.FINALIZE).select("file_id").distinct()
    deleted = m.where(F.col("event_type") == S.DELETE).select("file_id").distinct()
    listed_all = read_listing(spark, tables_dir).select("file_id", "path")
    listed = listed_all.where(~is_folder(F.col("path"))).select("file_id").distinct()
    never_announced = listed.join(finalized, "file_id", "left_anti").withColumn("issue", F.lit("not_announced"))
    vanished = (
        finalized.join(listed_all.select("file_id").distinct(), "file_id", "left_anti")
        .join(deleted, "file_id", "left_anti")
        .withColumn("issue", F.lit("not_listed"))
    )
    return never_announced.unionByName(vanished)


def sessions_by_gap(events: DataFrame, key: str, time: str, gap_minutes: int) -> DataFrame:
    """Sessions of events per ``key``: a new one starts after more than ``gap_minutes`` of quiet.

    Events are first summarized per key and ``gap_minutes``-wide time bucket
    (count, first and last time) with a map-side combine. Two events in one
    bucket are less than a gap apart, so a bucket never splits; only the step
    from one non-empty bucket to the next can start a session. The ordered
    window then runs over bucket summaries, whose number per key is bounded by
    the time span, not by how many events a busy key has.
    """
    width = gap_minutes * 60 * 1_000_000
    micros = F.unix_micros(F.col(time))
    buckets = events.groupBy(key, F.floor(micros / F.lit(width)).alias("_bucket")).agg(
        F.min(time).alias("_first"), F.max(time).alias("_last"), F.count(F.lit(1)).alias("_n")
    )
    w = Window.partitionBy(key).orderBy("_bucket")
    quiet = F.unix_micros(F.col("_first")) - F.unix_micros(F.lag("_last").over(w))
    flagged = buckets.withColumn("_new", F.when(quiet.isNull() | (quiet > F.lit(width)), F.lit(1)).otherwise(F.lit(0)))
    numbered = flagged.withColumn("_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(key, "_session").agg(
        F.min("_first").alias("session_start"), F.max("_last").alias("session_end"), F.sum("_n").alias("uploads")
    ).drop("_session")


def upload_sessions_per_source(spark: SparkSession, tables_dir: str, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Bursts of new-object events per source, split where more than the gap passed."""
    m = messages(spark, tables_dir).where((F.col("event_type") == S.FINALIZE) & F.col("source").isNotNull()).select("source", "event_time")
    return sessions_by_gap(m, "source", "event_time", gap_minutes).select("source", "session_start", "session_end", F.col("uploads").cast("long"))


def _source(tables_dir: str) -> str:
    return table_path(tables_dir, NOTICES)


def dedupe_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per notice message, read as a stream, with its delivery count and highest attempt."""
    return S.deduplicated_notices(spark, _source(tables_dir))


def current_objects_from_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live generation or deletion of every object name, kept up to date from the stream."""
    return S.current_objects(spark, _source(tables_dir))


def stream_new_file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files to ingest as announced by creation notices, each once, from the stream."""
    return S.new_file_manifest(spark, _source(tables_dir))


def stream_archive_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive move planned for each newly announced file, each once, from the stream."""
    return S.archive_moves(spark, _source(tables_dir))


def hourly_arrivals_watermarked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New files per bucket and hour from the stream, with notices published after the hour closed counted as late."""
    return S.hourly_arrivals(spark, _source(tables_dir))


def stream_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word count run continuously: each announced file's tokens counted once."""
    return S.word_count(spark, _source(tables_dir), read_listing(spark, tables_dir))


# DuckDB statements that state what the reports above return, over the tables
# registered as views under their own names. Tests compare the reports with them.

_MESSAGES_SQL = "(SELECT * EXCLUDE (delivery_attempt) FROM object_notices QUALIFY row_number() OVER (PARTITION BY notice_id ORDER BY delivery_attempt) = 1)"

_NEW_FILES_SQL = f"""(SELECT * FROM {_MESSAGES_SQL}
  WHERE event_type = 'OBJECT_FINALIZE' AND NOT ends_with(path, '/') AND NOT contains(path, '/processed/'))"""

LATE_NOTICES_PER_DAY_SQL = f"""
SELECT bucket, (event_time AT TIME ZONE 'UTC')::DATE AS day, count(*) AS messages,
       count(*) FILTER (WHERE epoch_us(publish_time) - epoch_us(event_time) > 3600000000) AS late,
       count(*) FILTER (WHERE publish_time < event_time) AS early
FROM {_MESSAGES_SQL} GROUP BY ALL
"""

RECONCILE_NOTICES_WITH_LISTING_SQL = f"""
SELECT DISTINCT file_id, 'not_announced' AS issue FROM inbox_files
WHERE NOT ends_with(path, '/')
  AND file_id NOT IN (SELECT file_id FROM {_MESSAGES_SQL} WHERE event_type = 'OBJECT_FINALIZE')
UNION ALL
SELECT DISTINCT file_id, 'not_listed' FROM {_MESSAGES_SQL}
WHERE event_type = 'OBJECT_FINALIZE'
  AND file_id NOT IN (SELECT file_id FROM inbox_files)
  AND file_id NOT IN (SELECT file_id FROM {_MESSAGES_SQL} WHERE event_type = 'OBJECT_DELETE')
"""

UPLOAD_SESSIONS_PER_SOURCE_SQL = f"""
WITH m AS (SELECT source, event_time FROM {_MESSAGES_SQL} WHERE event_type = 'OBJECT_FINALIZE' AND source IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                      OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 1800000000 THEN 1 ELSE 0 END AS new
      FROM m WINDOW w AS (PARTITION BY source ORDER BY event_time)),
s AS (SELECT *, sum(new) OVER (PARTITION BY source ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS session FROM g)
SELECT source, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS uploads
FROM s GROUP BY source, session
"""

DEDUPE_NOTICES_SQL = """
SELECT notice_id, any_value(bucket) AS bucket, any_value(path) AS path, any_value(file_id) AS file_id,
       any_value(event_type) AS event_type, any_value(event_time) AS event_time,
       any_value(publish_time) AS publish_time, count(*) AS deliveries, max(delivery_attempt) AS max_attempt
FROM object_notices GROUP BY notice_id
"""

CURRENT_OBJECTS_FROM_NOTICES_SQL = f"""
SELECT bucket, path, file_id, event_time, event_type = 'OBJECT_FINALIZE' AS live
FROM {_MESSAGES_SQL} WHERE event_type IN ('OBJECT_FINALIZE', 'OBJECT_DELETE')
QUALIFY row_number() OVER (PARTITION BY bucket, path
                           ORDER BY event_time DESC, file_id DESC, event_type = 'OBJECT_DELETE' DESC) = 1
"""

STREAM_NEW_FILE_MANIFEST_SQL = f"""
SELECT file_id, arg_min(bucket, notice_id) AS bucket, arg_min(path, notice_id) AS path,
       min(publish_time) AS first_publish_time
FROM {_NEW_FILES_SQL} GROUP BY file_id
"""

STREAM_ARCHIVE_MOVES_SQL = f"""
WITH m AS (SELECT file_id, 'gs://' || bucket || '/' || path AS uri,
                  strftime(publish_time AT TIME ZONE 'UTC', '%Y%m%d%H%M%S') AS ts
           FROM {_NEW_FILES_SQL} QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY notice_id) = 1)
SELECT file_id, uri,
       CASE WHEN contains(regexp_extract(uri, '([^/]*)$', 1), '.')
            THEN regexp_extract(uri, '^(.*/)', 1) || 'processed/' || regexp_extract(regexp_extract(uri, '([^/]*)$', 1), '^(.*)\\.[^.]*$', 1)
                 || '-processed-' || ts || regexp_extract(regexp_extract(uri, '([^/]*)$', 1), '(\\.[^.]*)$', 1)
            ELSE regexp_extract(uri, '^(.*/)', 1) || 'processed/' || regexp_extract(uri, '([^/]*)$', 1) || '-processed-' || ts
       END AS dest
FROM m
"""

HOURLY_ARRIVALS_WATERMARKED_SQL = f"""
WITH m AS (SELECT bucket, file_id, to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS window_start, publish_time
           FROM {_MESSAGES_SQL} WHERE event_type = 'OBJECT_FINALIZE')
SELECT bucket, window_start,
       count(DISTINCT file_id) FILTER (WHERE publish_time < window_start + INTERVAL 3 HOUR) AS files,
       count(*) FILTER (WHERE publish_time >= window_start + INTERVAL 3 HOUR) AS late
FROM m GROUP BY ALL
"""
