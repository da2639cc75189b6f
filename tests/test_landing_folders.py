"""Listing landing folders in rounds, locations of stores, and files that cannot be unpacked."""

import bz2
import gzip
import os
from datetime import datetime, timezone

import pyarrow as pa
import pytest
import zstandard

from inkling.functions.paths import folders_above_matches
from inkling.plans.word_count_job import run_word_count, select_files
from inkling.sinks import files as out
from inkling.sources import files

T1 = datetime(2025, 1, 2, 3, 4, 5, tzinfo=timezone.utc)


def write(path, data):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


@pytest.mark.parametrize(
    "glob, inside, outside",
    [
        ("/l/in/*", ["/l/", "/l/in/"], ["/l/in/sub/", "/l/inn/", "/l/in/processed/"]),
        ("/l/in/**", ["/l/in/", "/l/in/a/b/"], ["/l/out/"]),
        ("/l/d?y/[0-9]/*.txt", ["/l/day/", "/l/day/7/"], ["/l/day/x/", "/l/day/7/8/"]),
        ("gs://b/x/feed-**.txt", ["gs://b/", "gs://b/x/", "gs://b/x/feed-1/2/"], ["gs://b/x/other/", "gs://c/"]),
    ],
)
def test_folders_above_matches(glob, inside, outside):
    pattern = folders_above_matches(glob)
    assert all(pattern.fullmatch(folder) for folder in inside)
    assert not any(pattern.fullmatch(folder) for folder in outside)


def test_listing_takes_several_rounds(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "LISTED_AT_ONCE", 2)
    names = {f"{tmp_path}/in/{a}/{b}/{c}.txt" for a in "xyz" for b in ("_1", ".2") for c in "abc"}
    for name in names:
        write(name, b"text")
    found = files.list_files(spark, str(tmp_path)).collect()
    assert {row.path for row in found} == names and len(found) == len(names)
    assert {row.size_bytes for row in found} == {4}
    assert files.list_files(spark, f"{tmp_path}/none").collect() == []


def test_archived_folders_are_not_listed(spark, tmp_path, monkeypatch):
    for name in ("in/a.txt", "in/processed/old.txt", "in/deep/b.txt", "in/deep/processed/older.txt"):
        write(f"{tmp_path}/{name}", b"text")
    opened = []
    whole = files.list_files
    monkeypatch.setattr("inkling.plans.word_count_job.list_files", lambda spark, root, enter: opened.append(enter) or whole(spark, root, enter))
    assert {row.path for row in select_files(spark, f"{tmp_path}/in/**").collect()} == {f"{tmp_path}/in/a.txt", f"{tmp_path}/in/deep/b.txt"}
    assert opened[0].fullmatch(f"{tmp_path}/in/deep/") and not opened[0].fullmatch(f"{tmp_path}/in/deep/processed/")


def test_store_locations():
    """The same store is known by other schemes to the library that moves files and to the one that writes reports."""
    assert files.store_location("s3a://bucket/in/a b.txt", files.ARROW_SCHEMES) == "s3://bucket/in/a b.txt"
    assert files.store_location("gs://bucket/in/x", files.ARROW_SCHEMES) == "gs://bucket/in/x"
    assert files.store_location("/local/s3a:x", files.ARROW_SCHEMES) == "/local/s3a:x"
    assert out.report_path("s3://reports/daily/", T1) == "s3a://reports/daily/word-count-20250102030405.csv"
    assert out.error_log_path("/errors/", T1) == "/errors/word-count-error-20250102030405"


def test_damaged_files_are_held_back(spark, tmp_path):
    packed = gzip.compress(b"never counted " * 50)
    # Made up for the test: files that are cut short, fail their checksum or have an unknown format.
    bad = {
        "cut.gz": packed[:-12],
        "sum.gz": packed[:-8] + b"\0\0\0\0" + packed[-4:],
        "cut.bz2": bz2.compress(b"never")[:-4],
        "cut.zst": zstandard.ZstdCompressor().compress(b"never " * 100)[:-3],
        "no.zip": b"PK never",
        "x.snappy": b"never",
        "x.lzo": b"never",
    }
    good = {"a.txt": b"one two", "plain.gz": b"three", "two.zst": zstandard.ZstdCompressor().compress(b"four ") + zstandard.ZstdCompressor().compress(b"five"), "blank.txt": b" \n"}
    for name, data in (bad | good).items():
        write(f"{tmp_path}/in/{name}", data)
    with pytest.raises(Exception, match="in/"):
        run_word_count(spark, f"{tmp_path}/in/*", f"{tmp_path}/strict/", f"{tmp_path}/strict/", T1)
    assert set(os.listdir(f"{tmp_path}/in")) == {*bad, *good}
    result = run_word_count(spark, f"{tmp_path}/in/*", f"{tmp_path}/out/", f"{tmp_path}/err/", T1, hold_back=True)
    assert {row.name for row in out.read_csv_report(spark, result.report_path).collect()} == {"one", "two", "three", "four", "five"}
    assert (result.files, result.moved, result.held_back) == (4, 4, 7)
    assert set(os.listdir(f"{tmp_path}/in")) == {*bad, "processed"}
    with open(result.error_log_path, encoding="utf-8") as log:
        assert {line.split(": ")[0] for line in log} == {f"{tmp_path}/in/{name}" for name in bad}


def test_files_are_passed_on_in_small_batches(tmp_path):
    for i in range(8):
        (tmp_path / f"{i}.txt").write_bytes(bytes([i]) * (3 << 20))
    names = pa.RecordBatch.from_pydict({"path": [f"{tmp_path}/{i}.txt" for i in range(8)]})
    sizes = [batch.nbytes for batch in files._read_bytes(iter([names]), decompress=False, hold_back=False)]
    assert sum(sizes) >= 24 << 20 and max(sizes) < 12 << 20
