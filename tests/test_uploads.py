"""Versions, damaged files, archive moves, packed archives and recounts, checked row by row in plain Python."""

import gzip
import hashlib
import re
import zlib
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from brute import counts, distinct_by, ingestable, load, pending_files, text_of, tokens
from pyspark.sql import functions as F

from inkling.functions.paths import glob_regex_text
from inkling.reports import outputs, uploads, words
from inkling.sinks.archive_table import pack_archive


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def objects_by_name(tables):
    found = defaultdict(list)
    for row in distinct_by(load(tables, "inbox_files") + load(tables, "new_uploads"), "file_id"):
        if ingestable(row["path"]):
            found[row["bucket"], row["path"]].append(row)
    return [sorted(rows, key=lambda r: r["file_id"]) for rows in found.values()]


def test_unreadable_files(spark, tables):
    def reason(row):
        if row["path"].endswith((".snappy", ".lzo", ".lzo_deflate")):
            return "unsupported"
        if row["path"].endswith(".gz") and row["content"][:2] == b"\x1f\x8b":
            try:
                gzip.decompress(row["content"])
            except (OSError, EOFError, zlib.error):
                return "damaged"

    newest = [rows[-1] for rows in objects_by_name(tables)]
    expected = {(r["file_id"], r["bucket"], r["path"], reason(r)) for r in newest if reason(r)}
    got = uploads.preflight_unreadable_files(spark, tables).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_replaced_versions(spark, tables):
    expected = [
        (a["file_id"], b["file_id"], b["size_bytes"] - a["size_bytes"], a["content"] == b["content"])
        for rows in objects_by_name(tables)
        for a, b in zip(rows, rows[1:])
    ]
    assert sorted(tuple(r) for r in uploads.replaced_before_count(spark, tables).collect()) == sorted(expected)


def test_move_failures(spark, tables):
    runs, moves, expected = load(tables, "etl_runs"), defaultdict(list), {}
    for row in distinct_by(load(tables, "archive_moves"), "attempt_id"):
        moves[row["bucket"], row["source_path"], row["dest_path"]].append(row)
    expected = {r["run_id"]: [0, 0, 0, 0] for r in runs}
    for (bucket, *_), attempts in moves.items():
        first = min(a["attempted_at"] for a in attempts)
        before = [(r["started_at"], r["run_id"]) for r in runs if r["bucket"] == bucket and r["started_at"] <= first]
        row = expected.setdefault(max(before)[1] if before else None, [0, 0, 0, 0])
        row[0] += 1
        answered = [a for a in attempts if None not in (a["source_found"], a["dest_found"])]
        if not answered:
            row[3] += 1
            continue
        last = max(answered, key=lambda a: (a["attempted_at"], a["attempt_id"]))
        if last["source_found"] == last["dest_found"]:
            row[1 if last["dest_found"] else 2] += 1
    got = uploads.move_failures_per_run(spark, tables).collect()
    assert {r.run_id: list(r[1:]) for r in got} == expected and len(got) == len(expected)


def test_word_pairs(spark, tables):
    expected = Counter()
    for row in pending_files(tables):
        kept = [t for t in tokens(text_of(row)) if t]
        expected.update(zip(kept, kept[1:]))
    firsts, seconds = Counter(), Counter()
    for (a, b), n in expected.items():
        firsts[a] += n
        seconds[b] += n
    got = {(r["first"], r["second"]): (r["count"], r["lift"]) for r in words.word_pairs(spark, tables).collect()}
    total = sum(expected.values())
    assert got == {(a, b): (n, pytest.approx(n * total / (firsts[a] * seconds[b]))) for (a, b), n in expected.items()}


def test_sharded_report(spark, tables):
    rows = outputs.sharded_report_files(spark, tables).collect()
    assert Counter({r["name"]: r["count"] for r in rows}) == counts(text_of(r) for r in pending_files(tables))
    files = Counter(r["file"] for r in rows)
    assert set(files) <= {f"word-count-20260501000000-{i:05d}-of-00008.csv" for i in range(8)}
    assert len(rows) < 1000 or max(files.values()) <= len(rows) / 4


def test_backfill_counts_archived_files_too(spark, tables):
    chosen = re.compile(r"gs://inbox-east-3f/in/[^/]*/2026/0[3-4]/[^/][0-4]/.*", re.DOTALL)
    files = [r for r in distinct_by(load(tables, "inbox_files"), "file_id") if chosen.fullmatch(f"gs://{r['bucket']}/{r['path']}") and not r["path"].endswith("/")]
    assert {r["name"]: r["count"] for r in outputs.backfill_word_count(spark, tables).collect()} == counts(map(text_of, files))


def test_packed_archive(spark, tables, tmp_path):
    expected = {}
    for r in distinct_by(load(tables, "inbox_files"), "file_id"):
        if "/processed/" in r["path"] and not r["path"].endswith("/"):
            name = re.fullmatch(r"(.*/)processed/([^/]*)-processed-(\d{14})(\.[^./]*)?", r["path"], re.DOTALL | re.ASCII)
            day = None
            if name:
                try:
                    day = datetime.strptime(name[3], "%Y%m%d%H%M%S").date()
                except ValueError:
                    pass
            original = name and name[1] + name[2] + (name[4] or "")
            expected[r["file_id"]] = (r["bucket"], r["path"], original, day, hashlib.sha256(r["content"]).hexdigest())
    for _ in range(2):  # the second call finds every object in the table
        got = outputs.compact_archive(spark, tables, f"{tmp_path}/archive").collect()
        assert len(got) == len(expected) and {r[0]: tuple(r[1:]) for r in got} == expected


def test_packing_again_adds_only_new_objects(spark, tmp_path):
    # Names and contents are made up for the test.
    rows = [(i, "b", f"in/processed/a{i}.v2-processed-2026040{i}060000.txt", bytearray(b"x")) for i in (1, 2, 3)]
    objects = spark.createDataFrame(rows, "file_id long, bucket string, path string, content binary")
    table = f"{tmp_path}/packed"
    stored = pack_archive(objects.where("file_id < 3"), table)
    packed = pack_archive(objects, table, stored).select("file_id", "original_path").collect()
    assert sorted(map(tuple, packed)) == [(i, f"in/a{i}.v2.txt") for i in (1, 2, 3)]


@pytest.mark.parametrize("glob, name, fits", [("a?c", "abc", True), ("a?c", "a/c", False), ("[a-c]x", "bx", True), ("[a-c]x", "dx", False), ("[.^]x", "^x", True), ("a[b", "a[b", True), ("a.c", "abc", False), ("é**", "é\n/x", True)])
def test_globs(spark, glob, name, fits):
    assert spark.range(1).select(F.lit(name).rlike(glob_regex_text(glob))).first()[0] is fits
