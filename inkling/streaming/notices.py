"""Streaming jobs over change notifications.

Notifications arrive at least once and out of order. Each job reads them as a
file stream, keeps only the state it needs in the checkpoint, and folds every
micro-batch into a keyed result table (see ``inkling.sinks.versioned``), so a
restart from the checkpoint neither repeats nor skips input. Where a result
only takes minima or maxima, redelivered messages are harmless and no
de-duplication state is kept at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkling.functions.paths import archive_destination, is_ingestable, object_uri
from inkling.functions.times import MICROS_PER_HOUR, utc_hour_start, utc_stamp
from inkling.operators import counts, objects, tokens
from inkling.sinks.versioned import read_table_or_empty
from inkling.sources.tables import LOCATOR
from inkling.streaming.runner import run_to_table

NOTICE_SCHEMA = (
    "notice_id bigint, bucket string, path string, file_id bigint, source string, event_type string, "
    "size_bytes bigint, event_time timestamp, publish_time timestamp, delivery_attempt int"
)
FINALIZE = "OBJECT_FINALIZE"
# Largest number of file ids of one micro-batch sent to every task as a broadcast.
BROADCAST_IDS = 1_000_000
DELETE = "OBJECT_DELETE"


def _new_file_messages(stream: DataFrame) -> DataFrame:
    return stream.where((F.col("event_type") == FINALIZE) & is_ingestable(F.col("path")))


def deduplicated_notices(spark: SparkSession, source: str, **kw) -> DataFrame:
    """One row per message id: its attributes, deliveries and highest attempt number."""
    attrs = ["bucket", "path", "file_id", "event_type", "event_time", "publish_time"]

    def per_batch(batch):
        return batch.groupBy("notice_id").agg(
            F.min(F.struct(*attrs)).alias("a"), F.count(F.lit(1)).alias("deliveries"), F.max("delivery_attempt").alias("max_attempt")
        )

    def reduce(rows):
        return rows.groupBy("notice_id").agg(F.min("a").alias("a"), F.sum("deliveries").alias("deliveries"), F.max("max_attempt").alias("max_attempt"))

    table = run_to_table(spark, source, NOTICE_SCHEMA, "dedupe-notices", lambda s: s, per_batch, reduce, **kw)
    schema = "notice_id bigint, a struct<bucket:string,path:string,file_id:bigint,event_type:string,event_time:timestamp,publish_time:timestamp>, deliveries bigint, max_attempt int"
    out = read_table_or_empty(spark, table, schema)
    return out.select("notice_id", *[F.col("a." + c).alias(c) for c in attrs], F.col("deliveries").cast("long"), F.col("max_attempt").cast("int"))


def current_objects(spark: SparkSession, source: str, **kw) -> DataFrame:
    """Live generation (or deletion) of every object name: the latest create or delete wins.

    Ties on event time go to the larger generation, then to the deletion.
    """
    def prepare(stream):
        return stream.where(F.col("event_type").isin(FINALIZE, DELETE))

    def per_batch(batch):
        state = F.struct("event_time", "file_id", (F.col("event_type") == DELETE).cast("int").alias("deleted"))
        return batch.groupBy("bucket", "path").agg(F.max(state).alias("s"))

    def reduce(rows):
        return rows.groupBy("bucket", "path").agg(F.max("s").alias("s"))

    table = run_to_table(spark, source, NOTICE_SCHEMA, "current-objects", prepare, per_batch, reduce, **kw)
    out = read_table_or_empty(spark, table, "bucket string, path string, s struct<event_time:timestamp,file_id:bigint,deleted:int>")
    return out.select("bucket", "path", F.col("s.file_id").alias("file_id"), F.col("s.event_time").alias("event_time"), (F.col("s.deleted") == 0).alias("live"))


def new_file_manifest(spark: SparkSession, source: str, **kw) -> DataFrame:
    """Files to ingest, announced by creation notices instead of a listing."""
    def per_batch(batch):
        return batch.groupBy("file_id").agg(F.min(F.struct("notice_id", "bucket", "path")).alias("m"), F.min("publish_time").alias("first_publish_time"))

    def reduce(rows):
        return rows.groupBy("file_id").agg(F.min("m").alias("m"), F.min("first_publish_time").alias("first_publish_time"))

    table = run_to_table(spark, source, NOTICE_SCHEMA, "new-file-manifest", _new_file_messages, per_batch, reduce, **kw)
    out = read_table_or_empty(spark, table, "file_id bigint, m struct<notice_id:bigint,bucket:string,path:string>, first_publish_time timestamp")
    return out.select("file_id", F.col("m.bucket").alias("bucket"), F.col("m.path").alias("path"), "first_publish_time")


def archive_moves(spark: SparkSession, source: str, **kw) -> DataFrame:
    """The planned archive move of each new file, stamped with its first notice's publish time."""
    def per_batch(batch):
        return batch.groupBy("file_id").agg(F.min(F.struct("notice_id", "bucket", "path", "publish_time")).alias("m"))

    def reduce(rows):
        return rows.groupBy("file_id").agg(F.min("m").alias("m"))

    table = run_to_table(spark, source, NOTICE_SCHEMA, "archive-moves", _new_file_messages, per_batch, reduce, **kw)
    out = read_table_or_empty(spark, table, "file_id bigint, m struct<notice_id:bigint,bucket:string,path:string,publish_time:timestamp>")
    uri = object_uri(F.col("m.bucket"), F.col("m.path"))
    return out.select("file_id", uri.alias("uri"), archive_destination(uri, utc_stamp(F.col("m.publish_time"))).alias("dest"))


def hourly_arrivals(spark: SparkSession, source: str, close_after_hours: int = 2, **kw) -> DataFrame:
    """New files per bucket and event-time hour; a notice published after the hour closed is late.

    An hour closes ``close_after_hours`` after it ends. Message ids are
    de-duplicated in streaming state, so redeliveries are counted once.
    """
    def prepare(stream):
        return stream.where(F.col("event_type") == FINALIZE).dropDuplicates(["notice_id"])

    def per_batch(batch):
        start = utc_hour_start(F.col("event_time"))
        late = F.unix_micros(F.col("publish_time")) >= F.unix_micros(start) + F.lit((1 + close_after_hours) * MICROS_PER_HOUR)
        rows = batch.select("bucket", start.alias("window_start"), "file_id", late.alias("late"))
        return rows.groupBy("bucket", "window_start", "file_id").agg(
            F.max((~F.col("late")).cast("int")).alias("on_time"), F.sum(F.col("late").cast("long")).alias("late")
        )

    def reduce(rows):
        return rows.groupBy("bucket", "window_start", "file_id").agg(F.max("on_time").alias("on_time"), F.sum("late").alias("late"))

    table = run_to_table(spark, source, NOTICE_SCHEMA, "hourly-arrivals", prepare, per_batch, reduce, **kw)
    out = read_table_or_empty(spark, table, "bucket string, window_start timestamp, file_id bigint, on_time int, late bigint")
    return out.groupBy("bucket", "window_start").agg(
        F.count(F.when(F.col("on_time") == 1, F.lit(1))).alias("files"), F.coalesce(F.sum("late"), F.lit(0)).cast("long").alias("late")
    )


def word_count(spark: SparkSession, source: str, listing: DataFrame, **kw) -> DataFrame:
    """Token counts of each newly announced file, counted once, with bodies looked up in ``listing``.

    ``listing`` is the stored object table with locator columns (``read_listing``).
    The stream keeps the ids of files already counted in its state, so a
    redelivered notice adds nothing; each micro-batch fetches only its own
    files' bodies through a broadcast semi-join on the id.
    """
    def prepare(stream):
        return _new_file_messages(stream).select("file_id").dropDuplicates(["file_id"])

    def per_batch(batch):
        # The batch's ids are written once (each use of the batch would rerun
        # its stateful plan) and broadcast only when a size check shows they are few.
        ids = objects.materialize(batch.select("file_id").distinct())
        if ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS:
            ids = F.broadcast(ids)
        bodies = listing.select("file_id", "path", "content", *LOCATOR).join(ids, "file_id", "left_semi")
        texts = objects.with_text(objects.distinct_objects(bodies)).select("text")
        return counts.count_per_element(tokens.tokenize(texts))

    def reduce(rows):
        return rows.groupBy("name").agg(F.sum("count").alias("count"))

    table = run_to_table(spark, source, NOTICE_SCHEMA, "stream-word-count", prepare, per_batch, reduce, **kw)
    return read_table_or_empty(spark, table, "name string, count bigint").select("name", F.col("count").cast("long"))
