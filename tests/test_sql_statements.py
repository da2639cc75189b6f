"""Reports compared with the DuckDB statements kept beside them, as bags of rows."""

import datetime as dt
import math
from collections import Counter

import duckdb
import pytest

from inkling.reports import failures, landing, notices, outputs, runs, words

PAIRS = {
    "match_files": (landing.match_files, landing.MATCH_FILES_SQL),
    "exclude_processed": (landing.exclude_processed, landing.EXCLUDE_PROCESSED_SQL),
    "extract_file_paths": (landing.extract_file_paths, landing.EXTRACT_FILE_PATHS_SQL),
    "distinct_paths": (landing.distinct_paths, landing.DISTINCT_PATHS_SQL),
    "plan_archive": (landing.plan_archive, landing.PLAN_ARCHIVE_SQL),
    "archive_collisions": (landing.archive_collisions, landing.ARCHIVE_COLLISIONS_SQL),
    "special_objects": (landing.special_objects, landing.SPECIAL_OBJECTS_SQL),
    "late_files": (landing.late_files, landing.LATE_FILES_SQL),
    "landing_inventory": (landing.landing_inventory, landing.LANDING_INVENTORY_SQL),
    "source_variants": (landing.source_variants, landing.SOURCE_VARIANTS_SQL),
    "duplicate_content_groups": (landing.duplicate_content_groups, landing.DUPLICATE_CONTENT_GROUPS_SQL),
    "archived_files_by_run": (landing.archived_files_by_run, landing.ARCHIVED_FILES_BY_RUN_SQL),
    "validate_run_options": (runs.validate_run_options, runs.VALIDATE_RUN_OPTIONS_SQL),
    "run_output_names": (runs.run_output_names, runs.RUN_OUTPUT_NAMES_SQL),
    "recover_failed_runs": (runs.recover_failed_runs, runs.RECOVER_FAILED_RUNS_SQL),
    "next_run_backlog": (runs.next_run_backlog, runs.NEXT_RUN_BACKLOG_SQL),
    "assign_files_to_runs": (runs.assign_files_to_runs, runs.ASSIGN_FILES_TO_RUNS_SQL),
    "stale_pending_files": (runs.stale_pending_files, runs.STALE_PENDING_FILES_SQL),
    "to_output_records": (failures.to_output_records, failures.TO_OUTPUT_RECORDS_SQL),
    "write_failure_log": (outputs.write_failure_log, outputs.WRITE_FAILURE_LOG_SQL),
    "late_notices_per_day": (notices.late_notices_per_day, notices.LATE_NOTICES_PER_DAY_SQL),
    "reconcile_notices_with_listing": (notices.reconcile_notices_with_listing, notices.RECONCILE_NOTICES_WITH_LISTING_SQL),
    "upload_sessions_per_source": (notices.upload_sessions_per_source, notices.UPLOAD_SESSIONS_PER_SOURCE_SQL),
    "dedupe_notices": (notices.dedupe_notices, notices.DEDUPE_NOTICES_SQL),
    "current_objects_from_notices": (notices.current_objects_from_notices, notices.CURRENT_OBJECTS_FROM_NOTICES_SQL),
    "stream_new_file_manifest": (notices.stream_new_file_manifest, notices.STREAM_NEW_FILE_MANIFEST_SQL),
    "stream_archive_moves": (notices.stream_archive_moves, notices.STREAM_ARCHIVE_MOVES_SQL),
    "hourly_arrivals_watermarked": (notices.hourly_arrivals_watermarked, notices.HOURLY_ARRIVALS_WATERMARKED_SQL),
    "word_count_documents": (words.word_count_documents, words.WORD_COUNT_DOCUMENTS_SQL),
}


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("inbox_files", "object_notices", "etl_runs", "documents"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_report_matches_statement(spark, data_root, tables, name):
    d = f"{data_root}/{tables}"
    fn, sql = PAIRS[name]
    df = fn(spark, d)
    got = Counter(tuple(norm(v) for v in r) for r in df.collect())
    con = duck(d)
    rel = con.sql(sql)
    assert [c.lower() for c in rel.columns] == [c.lower() for c in df.columns]
    exp = Counter(tuple(norm(v) for v in r) for r in rel.fetchall())
    assert got == exp
