"""Reports on the landing listing itself: locations, archive plans, odd objects."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkling.functions import paths as P
from inkling.functions.text import stored_bytes
from inkling.functions.times import parse_utc_stamp, stamp_text, utc_date, utc_instant
from inkling.operators import objects, tokens
from inkling.operators.asof import asof_lookup
from inkling.sources.tables import read_listing, read_runs

# White space trimmed from uploader names: ASCII controls and separators plus
# the Unicode space characters, as Python's str.strip() sees them.
_SPACE = "[\\t\\n\\x{0B}\\f\\r\\x{1C}-\\x{1F} \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"

# Run time of the archive plans in these reports.
PLAN_TIME = utc_instant(2026, 5, 1)


def _keys(spark: SparkSession, tables_dir: str, cols=("file_id", "bucket", "path"), only: Column | None = None) -> DataFrame:
    """Distinct object versions without their content: a cheap keyed de-duplication.

    Repeated rows are equal, so rows outside ``only`` are dropped before they are shuffled.
    """
    listing = read_listing(spark, tables_dir)
    listing = listing if only is None else listing.where(only)
    return listing.select(*cols).dropDuplicates(["file_id"])


def _pending_keys(spark, tables_dir, cols=("file_id", "bucket", "path")) -> DataFrame:
    return _keys(spark, tables_dir, cols, P.is_ingestable(F.col("path")))


def match_files(spark: SparkSession, tables_dir: str, glob: str = "gs://inbox-east-3f/in/*") -> DataFrame:
    """Distinct object locations matching an input glob, before any other filter."""
    listing = read_listing(spark, tables_dir).select("bucket", "path")
    uri = P.object_uri(F.col("bucket"), F.col("path"))
    return listing.where(~P.is_folder(F.col("path")) & uri.rlike(P.glob_regex_text(glob))).select(uri.alias("uri")).distinct()


def exclude_processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object versions not yet archived: no '/processed/' folder in their path (folder placeholders stay)."""
    return _keys(spark, tables_dir, only=~P.is_archived(F.col("path")))


def extract_file_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The location of every pending file, blank ones included, as stored (no percent decoding)."""
    return _pending_keys(spark, tables_dir).select("file_id", P.object_uri(F.col("bucket"), F.col("path")).alias("uri"))


def distinct_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pending file location once, so that it is moved exactly once."""
    return _pending_keys(spark, tables_dir).select(P.object_uri(F.col("bucket"), F.col("path")).alias("uri")).distinct()


def plan_archive(spark: SparkSession, tables_dir: str, run_time: datetime = PLAN_TIME) -> DataFrame:
    """Where each pending file would be archived by a run at ``run_time``."""
    uris = distinct_paths(spark, tables_dir)
    return uris.select("uri", P.archive_destination(F.col("uri"), F.lit(stamp_text(run_time))).alias("dest"))


def archive_collisions(spark: SparkSession, tables_dir: str, run_time: datetime = PLAN_TIME) -> DataFrame:
    """Planned destinations shared by two sources ('shared') or naming an existing object ('exists')."""
    plan = plan_archive(spark, tables_dir, run_time)
    shared = plan.groupBy("dest").agg(F.count(F.lit(1)).alias("_n"))
    existing = read_listing(spark, tables_dir).select(P.object_uri(F.col("bucket"), F.col("path")).alias("dest")).distinct().withColumn("_exists", F.lit(True))
    flagged = plan.join(shared, "dest").join(existing, "dest", "left")
    reason = F.when(F.col("_n") > 1, F.lit("shared")).when(F.col("_exists"), F.lit("exists"))
    return flagged.select("uri", "dest", reason.alias("reason")).where(F.col("reason").isNotNull())


def special_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed objects a reader must treat specially: folder placeholders and hidden names."""
    keys = _keys(spark, tables_dir, ("file_id", "path"))
    kind = F.when(P.is_folder(F.col("path")), F.lit("folder")).when(P.is_hidden(F.col("path")), F.lit("hidden"))
    return keys.select("file_id", "path", kind.alias("kind")).where(F.col("kind").isNotNull())


def late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files filed under a date folder earlier than the UTC day they were written."""
    keys = _pending_keys(spark, tables_dir, ("file_id", "bucket", "path", "modified_at"))
    parts = F.regexp_extract(F.col("path"), "^in/[^/]+/([0-9]{4})/([0-9]{2})/([0-9]{2})/", 0)
    folder_day = F.try_make_timestamp(
        F.regexp_extract(parts, "^in/[^/]+/([0-9]{4})/", 1).try_cast("int"),
        F.regexp_extract(parts, "^in/[^/]+/[0-9]{4}/([0-9]{2})/", 1).try_cast("int"),
        F.regexp_extract(parts, "/([0-9]{2})/$", 1).try_cast("int"),
        F.lit(0),
        F.lit(0),
        F.lit(0),
        F.lit("UTC"),
    )
    dated = keys.where(parts != "").select(
        "file_id", utc_date(folder_day).alias("folder_day"), utc_date(F.col("modified_at")).alias("modified_day")
    )
    late = dated.where(F.col("folder_day") < F.col("modified_day"))
    return late.select("file_id", "folder_day", "modified_day", F.datediff("modified_day", "folder_day").cast("int").alias("days_late"))


def landing_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending and archived file counts and bytes per bucket and top folder under 'in/'."""
    keys = _keys(spark, tables_dir, ("file_id", "bucket", "path", "size_bytes")).where(~P.is_folder(F.col("path")))
    folder = F.when(~F.col("path").startswith("in/"), F.lit(None).cast("string")).otherwise(
        F.regexp_extract(F.col("path"), "^in/([^/]*)/", 1)
    )
    archived = P.is_archived(F.col("path"))
    return keys.groupBy("bucket", folder.alias("folder")).agg(
        F.count(F.when(~archived, F.lit(1))).alias("pending_files"),
        F.count(F.when(archived, F.lit(1))).alias("archived_files"),
        F.coalesce(F.sum(F.when(~archived, F.col("size_bytes"))), F.lit(0)).cast("long").alias("pending_bytes"),
        F.coalesce(F.sum(F.when(archived, F.col("size_bytes"))), F.lit(0)).cast("long").alias("archived_bytes"),
    )


def source_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploader names equal after trimming white space and lower-casing."""
    keys = _keys(spark, tables_dir, ("file_id", "source")).where(F.col("source").isNotNull())
    normalized = F.lower(F.regexp_replace(F.col("source"), f"^{_SPACE}+|{_SPACE}+$", ""))
    per_spelling = keys.groupBy(normalized.alias("normalized"), "source").agg(F.count(F.lit(1)).alias("_files"))
    grouped = per_spelling.groupBy("normalized").agg(
        F.array_sort(F.collect_list("source")).alias("spellings"), F.sum("_files").cast("long").alias("files")
    )
    return grouped.where(F.size("spellings") >= 2)


def duplicate_content_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose stored bytes equal another file's (same SHA-256 digest and length)."""
    listing = read_listing(spark, tables_dir).where(P.is_ingestable(F.col("path")))
    digests = listing.select("file_id", F.concat(F.sha2("content", 256), F.lit(":"), F.length("content").cast("string")).alias("digest")).dropDuplicates(["file_id"])
    groups = digests.groupBy("digest").agg(F.min("file_id").alias("group_id"), F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    return digests.join(groups, "digest").select("file_id", "group_id", "copies")


def read_whole_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pending file as one decoded text (gunzipped, malformed bytes replaced, nothing trimmed)."""
    listing = read_listing(spark, tables_dir)
    files = objects.ingestable_files(listing.select("file_id", "bucket", "path", "content", "_src", "_row"))
    return objects.with_text(objects.spread(files, listing)).select("file_id", "bucket", "path", "text")


def _texts(spark, tables_dir) -> DataFrame:
    return read_whole_files(spark, tables_dir).select("file_id", "text")


def drop_blank_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending files whose text has a character above U+0020, with the text unchanged."""
    return tokens.drop_blank_documents(_texts(spark, tables_dir))


def validate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pending file with the validation failure of an empty text, or null."""
    return tokens.validate_documents(_texts(spark, tables_dir)).select("file_id", "error")


def split_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw pieces of each non-blank text, split at the plain space, with their positions."""
    out = tokens.split_tokens(_texts(spark, tables_dir))
    return out.select("file_id", F.col("position").cast("int"), "piece")


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw pieces that are not stop words (tested before punctuation is removed)."""
    return tokens.remove_stop_words(split_tokens(spark, tables_dir))


def strip_non_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of the kept pieces: every character outside [A-Za-z0-9_] deleted."""
    return tokens.strip_non_word(remove_stop_words(spark, tables_dir))


def invalid_utf8_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose (gunzipped) bytes are not well-formed UTF-8."""
    listing = read_listing(spark, tables_dir)
    files = objects.ingestable_files(listing.select("file_id", "bucket", "path", "content", "_src", "_row"))
    data = stored_bytes(F.col("content"), F.col("path"))
    return files.where(~F.is_valid_utf8(data.cast("string"))).select("file_id", "bucket", "path")


def archived_files_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run that moved each archived object, from the time stamp in its archived name."""
    keys = _keys(spark, tables_dir, ("file_id", "bucket", "path")).where(
        ~P.is_folder(F.col("path")) & P.is_archived(F.col("path"))
    )
    stamps = F.regexp_extract_all(P.last_segment(F.col("path")), F.lit("-processed-([0-9]{14})"), 1)
    valid = F.filter(F.transform(stamps, lambda s: parse_utc_stamp(s)), lambda t: t.isNotNull())
    moved = keys.select("file_id", "bucket", F.try_element_at(valid, F.lit(-1)).alias("moved_at")).where(F.col("moved_at").isNotNull())
    runs = read_runs(spark, tables_dir).select("bucket", "started_at", "run_id")
    found = asof_lookup(moved, runs, ["bucket"], "moved_at", "started_at", "run_id", ["run_id"], "previous")
    return found.select("file_id", "moved_at", "run_id")


# DuckDB statements that state what the reports above return, over the tables
# registered as views under their own names. Tests compare the reports with them.

_PENDING_KEYS_SQL = """
SELECT DISTINCT file_id, bucket, path, 'gs://' || bucket || '/' || path AS uri
FROM inbox_files WHERE NOT ends_with(path, '/') AND NOT contains(path, '/processed/')
"""

_DEST_SQL = """
CASE WHEN contains(regexp_extract(uri, '([^/]*)$', 1), '.')
     THEN regexp_extract(uri, '^(.*/)', 1) || 'processed/' || regexp_extract(regexp_extract(uri, '([^/]*)$', 1), '^(.*)\\.[^.]*$', 1)
          || '-processed-20260501000000' || regexp_extract(regexp_extract(uri, '([^/]*)$', 1), '(\\.[^.]*)$', 1)
     ELSE regexp_extract(uri, '^(.*/)', 1) || 'processed/' || regexp_extract(uri, '([^/]*)$', 1) || '-processed-20260501000000'
END
"""

MATCH_FILES_SQL = """
SELECT DISTINCT 'gs://' || bucket || '/' || path AS uri FROM inbox_files
WHERE NOT ends_with(path, '/')
  AND regexp_full_match('gs://' || bucket || '/' || path, 'gs://inbox-east-3f/in/[^/]*')
"""

EXCLUDE_PROCESSED_SQL = "SELECT DISTINCT file_id, bucket, path FROM inbox_files WHERE NOT contains(path, '/processed/')"

EXTRACT_FILE_PATHS_SQL = f"SELECT file_id, uri FROM ({_PENDING_KEYS_SQL})"

DISTINCT_PATHS_SQL = f"SELECT DISTINCT uri FROM ({_PENDING_KEYS_SQL})"

PLAN_ARCHIVE_SQL = f"SELECT uri, {_DEST_SQL} AS dest FROM (SELECT DISTINCT uri FROM ({_PENDING_KEYS_SQL}))"

ARCHIVE_COLLISIONS_SQL = f"""
WITH plan AS ({PLAN_ARCHIVE_SQL}),
shared AS (SELECT dest, count(*) AS n FROM plan GROUP BY dest),
existing AS (SELECT DISTINCT 'gs://' || bucket || '/' || path AS dest FROM inbox_files)
SELECT p.uri, p.dest, CASE WHEN s.n > 1 THEN 'shared' ELSE 'exists' END AS reason
FROM plan p JOIN shared s USING (dest)
WHERE s.n > 1 OR p.dest IN (SELECT dest FROM existing)
"""

SPECIAL_OBJECTS_SQL = """
SELECT file_id, path, kind FROM (
  SELECT DISTINCT file_id, path,
         CASE WHEN ends_with(path, '/') THEN 'folder'
              WHEN regexp_matches(regexp_extract(path, '([^/]*)$', 1), '^[_.]') THEN 'hidden' END AS kind
  FROM inbox_files) WHERE kind IS NOT NULL
"""

LATE_FILES_SQL = f"""
WITH f AS (
  SELECT file_id, (modified_at AT TIME ZONE 'UTC')::DATE AS modified_day,
         try_cast(regexp_extract(path, '^in/[^/]+/([0-9]{{4}})/([0-9]{{2}})/([0-9]{{2}})/', 1) || '-' ||
                  regexp_extract(path, '^in/[^/]+/([0-9]{{4}})/([0-9]{{2}})/([0-9]{{2}})/', 2) || '-' ||
                  regexp_extract(path, '^in/[^/]+/([0-9]{{4}})/([0-9]{{2}})/([0-9]{{2}})/', 3) AS DATE) AS folder_day
  FROM (SELECT DISTINCT file_id, path, modified_at FROM inbox_files
        WHERE NOT ends_with(path, '/') AND NOT contains(path, '/processed/'))
  WHERE regexp_matches(path, '^in/[^/]+/[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}/'))
SELECT file_id, folder_day, modified_day, CAST(modified_day - folder_day AS INTEGER) AS days_late
FROM f WHERE folder_day IS NOT NULL AND folder_day < modified_day
"""

LANDING_INVENTORY_SQL = """
SELECT bucket,
       CASE WHEN starts_with(path, 'in/') THEN coalesce(regexp_extract(path, '^in/([^/]*)/', 1), '') END AS folder,
       count(*) FILTER (WHERE NOT contains(path, '/processed/')) AS pending_files,
       count(*) FILTER (WHERE contains(path, '/processed/')) AS archived_files,
       coalesce(sum(size_bytes) FILTER (WHERE NOT contains(path, '/processed/')), 0) AS pending_bytes,
       coalesce(sum(size_bytes) FILTER (WHERE contains(path, '/processed/')), 0) AS archived_bytes
FROM (SELECT DISTINCT file_id, bucket, path, size_bytes FROM inbox_files WHERE NOT ends_with(path, '/'))
GROUP BY ALL
"""

SOURCE_VARIANTS_SQL = """
WITH s AS (SELECT DISTINCT file_id, source FROM inbox_files WHERE source IS NOT NULL),
n AS (SELECT lower(regexp_replace(source, '^{sp}+|{sp}+$', '', 'g')) AS normalized, source, file_id FROM s)
SELECT normalized, list_sort(list_distinct(list(source))) AS spellings, count(DISTINCT file_id) AS files
FROM n GROUP BY normalized HAVING count(DISTINCT source) >= 2
""".replace("{sp}", _SPACE)

DUPLICATE_CONTENT_GROUPS_SQL = """
WITH f AS (SELECT DISTINCT file_id, content FROM inbox_files
           WHERE NOT ends_with(path, '/') AND NOT contains(path, '/processed/')),
g AS (SELECT content, min(file_id) AS group_id, count(*) AS copies FROM f GROUP BY content HAVING count(*) > 1)
SELECT f.file_id, g.group_id, g.copies FROM f JOIN g USING (content)
"""

ARCHIVED_FILES_BY_RUN_SQL = """
WITH o AS (
  SELECT file_id, bucket,
         list_filter(list_transform(regexp_extract_all(regexp_extract(path, '([^/]*)$', 1), '-processed-([0-9]{14})', 1),
                                    lambda s: try_strptime(s || '+00', '%Y%m%d%H%M%S%z')), lambda t: t IS NOT NULL) AS stamps
  FROM (SELECT DISTINCT file_id, bucket, path FROM inbox_files
        WHERE contains(path, '/processed/') AND NOT ends_with(path, '/'))),
m AS (SELECT file_id, bucket, stamps[-1] AS moved_at FROM o WHERE len(stamps) > 0)
SELECT m.file_id, m.moved_at,
       (SELECT r.run_id FROM etl_runs r WHERE r.bucket = m.bucket AND r.started_at <= m.moved_at
        ORDER BY r.started_at DESC, r.run_id DESC LIMIT 1) AS run_id
FROM m
"""
