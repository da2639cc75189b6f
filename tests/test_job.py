"""The landing-folder job end to end: outputs, archive moves, reruns and failures."""

import gzip
import os
import shutil
import tempfile
from datetime import datetime, timezone

import pyarrow.fs as pafs
import pytest

from inkling.plans.word_count_job import run_word_count
from inkling.sinks import archive, files as out
from inkling.sources.files import list_files, match_glob

T1 = datetime(2025, 1, 2, 3, 4, 5, tzinfo=timezone.utc)
T2 = datetime(2025, 1, 3, 3, 4, 5, tzinfo=timezone.utc)


def write(path, data):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data if isinstance(data, bytes) else data.encode("utf-8"))


@pytest.fixture()
def landing():
    root = tempfile.mkdtemp(prefix="landing-")
    write(f"{root}/in/a.txt", "The cat sat in the hat")
    write(f"{root}/in/b.v2.txt", "cat, Cat  the.\n")
    write(f"{root}/in/c.txt.gz", gzip.compress(b"hat trick"))
    write(f"{root}/in/blank.txt", " \t\n")
    write(f"{root}/in/empty.txt", b"")
    write(f"{root}/in/processed/old.txt", "stale")
    write(f"{root}/in/sub/n.txt", "nested")
    return root


def report(spark, path):
    return {r.name: r["count"] for r in out.read_csv_report(spark, path).collect()}


def lines(path):
    with open(path, encoding="utf-8") as f:
        return f.read().splitlines()


def test_first_run_second_run_and_new_arrival(spark, landing):
    r1 = run_word_count(spark, f"{landing}/in/*", f"{landing}/out/", f"{landing}/err/", T1)
    assert r1.report_path == f"{landing}/out/word-count-20250102030405.csv"
    assert report(spark, r1.report_path) == {"cat": 2, "hat": 2, "Cat": 1, "sat": 1, "the": 1, "trick": 1, "": 1}
    assert lines(r1.report_path)[0] == "count,name"
    assert os.path.getsize(r1.error_log_path) == 0
    assert r1.files == 5 and r1.moved == 5
    moved = sorted(os.listdir(f"{landing}/in/processed"))
    assert "a-processed-20250102030405.txt" in moved and "c.txt-processed-20250102030405.gz" in moved
    assert "empty-processed-20250102030405.txt" in moved and "old.txt" in moved
    assert os.path.exists(f"{landing}/in/sub/n.txt")

    r2 = run_word_count(spark, f"{landing}/in/*", f"{landing}/out/", f"{landing}/err/", T2)
    assert lines(r2.report_path) == ["count,name"] and r2.files == 0

    write(f"{landing}/in/d.txt", "cat")
    r3 = run_word_count(spark, f"{landing}/in/*", f"{landing}/out/", f"{landing}/err/", datetime(2025, 1, 4, tzinfo=timezone.utc))
    assert report(spark, r3.report_path) == {"cat": 1}


def test_deep_glob_and_hidden_names(spark, landing):
    write(f"{landing}/in/_u.txt", "under")
    write(f"{landing}/in/.h", "dot")
    r = run_word_count(spark, f"{landing}/in/**", f"{landing}/out/x-", f"{landing}/err/x-", T1)
    got = report(spark, r.report_path)
    assert got["nested"] == 1 and got["under"] == 1 and got["dot"] == 1 and "stale" not in got
    assert r.report_path.endswith("/out/x-word-count-20250102030405.csv")
    assert os.path.exists(f"{landing}/in/processed/-processed-20250102030405.h")


def test_glob_without_match(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    r = run_word_count(spark, f"{root}/nothing/*", f"{root}/out/", f"{root}/err/", T1)
    assert lines(r.report_path) == ["count,name"]
    assert os.path.getsize(r.error_log_path) == 0


def test_report_failure_moves_nothing(spark, landing):
    os.makedirs(f"{landing}/out", exist_ok=True)
    write(f"{landing}/out/word-count-20250102030405.csv", "taken")
    with pytest.raises(FileExistsError):
        run_word_count(spark, f"{landing}/in/*", f"{landing}/out/", f"{landing}/err/", T1)
    assert os.path.exists(f"{landing}/in/a.txt")
    assert sorted(os.listdir(f"{landing}/in/processed")) == ["old.txt"]


def test_moves_are_safe_to_repeat(spark, landing):
    files = spark.createDataFrame([(f"{landing}/in/a.txt",), (f"{landing}/in/a.txt",), (f"{landing}/in/blank.txt",)], "uri string")
    plan = archive.plan_archive(files, "20250102030405")
    first = sorted((r.uri, r.status) for r in archive.apply_moves(plan).collect())
    assert [s for _, s in first] == ["moved", "moved"]
    again = {r.status for r in archive.apply_moves(plan).collect()}
    assert again == {"already_moved"}
    # A destination that exists while its source is still there is never replaced.
    write(f"{landing}/in/b.v2.txt.copy", "x")
    clash = spark.createDataFrame([(f"{landing}/in/b.v2.txt", f"{landing}/in/b.v2.txt.copy")], "uri string, dest string")
    assert archive.apply_moves(clash).first().status == "destination_exists"
    assert open(f"{landing}/in/b.v2.txt.copy").read() == "x"


def test_single_file_outputs(spark):
    root = tempfile.mkdtemp(prefix="outputs-")
    counts = spark.createDataFrame([("cat", 2), ("", 3)], "name string, count bigint")
    path = out.write_csv_report(counts, f"{root}/out/", T1)
    assert path == f"{root}/out/word-count-20250102030405.csv"
    assert lines(path)[0] == "count,name" and sorted(lines(path)[1:]) == ["2,cat", "3,"]
    empty = out.write_csv_report(counts.limit(0), f"{root}/out/x-", T1)
    assert lines(empty) == ["count,name"]
    msgs = spark.createDataFrame([("m",), ("m",), (" \t",), (None,)], "message string")
    log = out.write_failure_log(msgs, f"{root}/err/", T1)
    assert log == f"{root}/err/word-count-error-20250102030405" and lines(log) == ["m", "m"]
    none = out.write_failure_log(msgs.limit(0), f"{root}/err/y-", T1)
    assert os.path.getsize(none) == 0
    assert sorted(os.listdir(f"{root}/out")) == ["word-count-20250102030405.csv", "x-word-count-20250102030405.csv"]


def test_listing_sees_hidden_and_nested_files(spark, landing):
    write(f"{landing}/in/_x.txt", "a")
    listed = {r.path for r in list_files(spark, landing).collect()}
    assert f"{landing}/in/_x.txt" in listed and f"{landing}/in/sub/n.txt" in listed
    one_level = {r.path for r in match_glob(list_files(spark, landing), f"{landing}/in/*").collect()}
    assert f"{landing}/in/sub/n.txt" not in one_level and f"{landing}/in/processed/old.txt" not in one_level


def test_compressed_files_by_extension(spark):
    import bz2
    import io
    import zipfile
    import zlib

    import zstandard

    root = tempfile.mkdtemp(prefix="landing-")
    write(f"{root}/in/a.bz2", bz2.compress(b"alpha beta"))
    write(f"{root}/in/b.deflate", zlib.compress(b"gamma"))
    write(f"{root}/in/c.zst", zstandard.ZstdCompressor().compress(b"delta"))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("one.txt", "zeta ")
        z.writestr("two.txt", "eta")
    write(f"{root}/in/d.zip", buf.getvalue())
    # Made-up malformed UTF-8 for the test: the stray byte becomes U+FFFD and is stripped.
    write(f"{root}/in/e.txt", b"ab\xffcd e")
    r = run_word_count(spark, f"{root}/in/*", f"{root}/out/", f"{root}/err/", T1)
    assert report(spark, r.report_path) == {"alpha": 1, "beta": 1, "gamma": 1, "delta": 1, "zeta": 1, "eta": 1, "abcd": 1, "e": 1}


def test_awkward_names_are_kept_literally(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    names = ["sp ace+1%.txt", "lit%C3%A9.txt", "café.txt", "README", "a.tar.gz"]
    for i, n in enumerate(names):
        data = gzip.compress(f"w{i}".encode()) if n.endswith(".gz") else f"w{i}"
        write(f"{root}/in dir/{n}", data)
    r = run_word_count(spark, f"{root}/in dir/*", f"{root}/out/", f"{root}/err/", T1)
    assert report(spark, r.report_path) == {f"w{i}": 1 for i in range(len(names))}
    moved = sorted(os.listdir(f"{root}/in dir/processed"))
    assert moved == sorted(
        [
            "sp ace+1%-processed-20250102030405.txt",
            "lit%C3%A9-processed-20250102030405.txt",
            "café-processed-20250102030405.txt",
            "README-processed-20250102030405",
            "a.tar-processed-20250102030405.gz",
        ]
    )


def test_sharded_report(spark):
    root = tempfile.mkdtemp(prefix="outputs-")
    counts = spark.createDataFrame([(f"w{i}", i + 1) for i in range(50)] + [("", 7)], "name string, count bigint")
    paths = out.write_csv_report(counts, f"{root}/out/", T1, shards=4)
    assert paths == [f"{root}/out/word-count-20250102030405-{i:05d}-of-00004.csv" for i in range(4)]
    rows = []
    for p in paths:
        got = lines(p)
        assert got[0] == "count,name"
        rows += got[1:]
    assert sorted(rows) == sorted([f"{i + 1},w{i}" for i in range(50)] + ["7,"])
    assert sorted(os.listdir(f"{root}/out")) == sorted(os.path.basename(p) for p in paths)
    few = out.write_csv_report(counts.limit(1), f"{root}/few/", T1, shards=3)
    assert all(lines(p)[0] == "count,name" for p in few) and sum(len(lines(p)) - 1 for p in few) == 1
    assert sorted(os.listdir(f"{root}/few")) == sorted(os.path.basename(p) for p in few)


class CopyingStore:
    """A stand-in for an object store: it moves by copying, then deleting, and is stopped in between as often as told."""

    def __init__(self, stops):
        self.files, self.stops = pafs.LocalFileSystem(), stops

    def __getattr__(self, name):
        return getattr(self.files, name)

    def move(self, src, dst):
        self.files.copy_file(src, dst)
        if self.stops:
            self.stops -= 1
            raise ConnectionError("stopped between copy and delete")
        self.files.delete_file(src)


def test_a_move_stopped_between_copy_and_delete_is_finished(tmp_path, monkeypatch):
    store = CopyingStore(stops=1)
    monkeypatch.setattr(archive, "filesystem", lambda prefix, path: store)
    src, dst = f"{tmp_path}/a.gz", f"{tmp_path}/processed/a.gz"
    write(src, gzip.compress(b"made up"))
    with pytest.raises(ConnectionError):
        archive.move_one(f"s3://{src}", f"s3://{dst}")
    assert os.path.exists(src) and os.path.exists(dst)
    assert [archive.move_one(f"s3://{src}", f"s3://{dst}") for _ in range(2)] == [archive.MOVED, archive.ALREADY_MOVED]
    assert not os.path.exists(src) and gzip.open(dst).read() == b"made up"
    # Another file of the same size under the old name is not taken for the copy.
    write(src, open(dst, "rb").read()[::-1])
    assert archive.move_one(f"s3://{src}", f"s3://{dst}") == archive.CONFLICT and os.path.exists(src)


def test_a_local_move_stopped_after_its_link_is_finished(tmp_path):
    src, dst = f"{tmp_path}/a.txt", f"{tmp_path}/b.txt"
    write(src, "x")
    os.link(src, dst)
    assert archive.move_one(src, dst) == archive.MOVED and not os.path.exists(src)
    write(src, "x")
    assert archive.move_one(src, dst) == archive.CONFLICT and os.path.exists(src)


def test_next_run_finishes_the_moves_of_a_stopped_one(spark, landing, monkeypatch):
    job = lambda time: run_word_count(spark, f"{landing}/in/*", f"{landing}/out/", f"{landing}/err/", time, journal=f"{landing}/journal")
    with monkeypatch.context() as stopped:
        def stop(plan):
            raise ConnectionError("stopped before the first move")

        stopped.setattr(archive, "apply_moves", stop)
        with pytest.raises(ConnectionError):
            job(T1)
    # One file had moved, one had only been copied, and one was replaced by a new upload since.
    os.makedirs(f"{landing}/in/processed", exist_ok=True)
    os.rename(f"{landing}/in/a.txt", f"{landing}/in/processed/a-processed-20250102030405.txt")
    os.link(f"{landing}/in/b.v2.txt", f"{landing}/in/processed/b.v2-processed-20250102030405.txt")
    shutil.copy(f"{landing}/in/blank.txt", f"{landing}/in/processed/blank-processed-20250102030405.txt")
    write(f"{landing}/in/blank.txt", "new words")
    write(f"{landing}/in/later.txt", "later")
    second = job(T2)
    assert report(spark, second.report_path) == {"new": 1, "words": 1, "later": 1} and second.moved == 2
    names = sorted(os.listdir(f"{landing}/in/processed"))
    assert [n for n in names if n.startswith(("a-", "b.v2-", "c.txt-", "empty-"))] == [
        "a-processed-20250102030405.txt", "b.v2-processed-20250102030405.txt", "c.txt-processed-20250102030405.gz", "empty-processed-20250102030405.txt"]
    assert len(names) == 8 and archive.finish_moves(spark, f"{landing}/journal") == []


def test_report_lines_of_many_tasks_make_one_file(spark, tmp_path):
    rows = [(f"n{i}", i) for i in range(500)] + [("", 7)]
    counts = spark.createDataFrame(rows, "name string, count long").repartition(9)
    path = out.write_csv_report(counts, f"{tmp_path}/a b/", T1)
    assert sorted(lines(path)) == sorted(["count,name", *(f"{n},{name}" for name, n in rows)]) and lines(path)[0] == "count,name"
    assert os.listdir(f"{tmp_path}/a b") == ["word-count-20250102030405.csv"]
    with pytest.raises(FileExistsError):
        out.write_csv_report(counts, f"{tmp_path}/a b/", T1)
