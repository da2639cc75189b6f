"""Listing and reading files of a landing folder on the executors.

Spark's own file index skips names starting with ``_`` or ``.``, which the
job must ingest, and its globs do not know ``**``. So folders are listed here,
in rounds: every task lists some folders and hands on those it did not get to.
The listing is a table from the start; the driver only sees whether another
round is needed. The executors then read the bytes of the matched files.
"""

from __future__ import annotations

import bz2
import io
import posixpath
import re
import zipfile
import zlib
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkling.functions.paths import glob_regex_text
from inkling.functions.text import gunzip_or_plain
from inkling.session import new_work_folder

LISTING_SCHEMA = "path string, size_bytes bigint, modified_at timestamp"
CONTENT_SCHEMA = "path string, content binary, problem string"
# A task hands on the folders that it has not listed when it has seen so many names.
LISTED_AT_ONCE = 20_000

# Names of the same stores for pyarrow, which lists, reads and moves files, and for Hadoop, which writes reports.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
HADOOP_SCHEMES = {"s3": "s3a", "s3n": "s3a"}


def store_location(location: str, schemes: dict[str, str]) -> str:
    """``location`` under the scheme that a library knows its store by."""
    scheme, mark, rest = location.partition("://")
    return schemes.get(scheme, scheme) + mark + rest


def split_location(location: str) -> tuple[str, str]:
    """``(scheme prefix, file-system path)``: ``file:/a/b`` and ``/a/b`` give ``('', '/a/b')``."""
    if location.startswith("file://"):
        return "", location[len("file://"):]
    if location.startswith("file:"):
        return "", location[len("file:"):]
    if "://" in location:
        scheme, rest = location.split("://", 1)
        return scheme + "://", rest
    return "", location


def filesystem(prefix: str, path: str):
    """The pyarrow file system for a scheme prefix ('' is the local one)."""
    if not prefix:
        return pafs.LocalFileSystem()
    fs, _ = pafs.FileSystem.from_uri(store_location(prefix + path, ARROW_SCHEMES))
    return fs


def open_store(location: str):
    """The pyarrow file system of a location and its path there."""
    prefix, path = split_location(location)
    return pafs.FileSystem.from_uri(store_location(location, ARROW_SCHEMES)) if prefix else (pafs.LocalFileSystem(), path)


def glob_root(glob: str) -> str:
    """The deepest folder of a glob that holds no wildcard."""
    head = re.split(r"[*?\[]", glob, maxsplit=1)[0]
    return head if head.endswith("/") else posixpath.dirname(head) + "/"


def _list_some(batches: Iterator[pa.RecordBatch], prefix: str, enter: re.Pattern | None) -> Iterator[pa.RecordBatch]:
    def batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * 4
        kinds = {"path": pa.string(), "size_bytes": pa.int64(), "modified_at": pa.timestamp("us", "UTC"), "is_folder": pa.bool_()}
        return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(columns, kinds.values())], names=list(kinds))

    fs = None
    for folders in batches:
        waiting, seen = deque(folders.column(0).to_pylist()), 0
        while waiting and seen < LISTED_AT_ONCE:
            folder = waiting.popleft()
            fs = fs or filesystem(prefix, folder)
            rows = []
            for info in fs.get_file_info(pafs.FileSelector(folder, recursive=False, allow_not_found=True)):
                if info.type == pafs.FileType.File:
                    rows.append((prefix + info.path, info.size, info.mtime, False))
                elif enter is None or enter.fullmatch(prefix + info.path.rstrip("/") + "/"):
                    waiting.append(info.path)
                seen += 1
            yield batch(rows)
        yield batch([(folder, None, None, True) for folder in waiting])


def list_files(spark: SparkSession, root: str, enter: re.Pattern | None = None) -> DataFrame:
    """Every file below ``root`` (hidden names included), listed by the executors.

    With ``enter``, only sub-folders whose location (ending in ``/``) matches
    the pattern as a whole are listed. A missing ``root`` has no files.
    """
    prefix, base = split_location(root)
    work, schema = new_work_folder(spark, "listing"), LISTING_SCHEMA + ", is_folder boolean"
    folders, number = spark.createDataFrame([(base,)], "path string"), 0
    while True:
        there = f"{work}/round-{number}"
        spread = folders.repartition(spark.sparkContext.defaultParallelism if number else 1)
        spread.mapInArrow(lambda batches: _list_some(batches, prefix, enter), schema).write.parquet(there)
        folders, number = spark.read.schema(schema).parquet(there).where("is_folder").select("path"), number + 1
        if folders.isEmpty():
            break
    listed = spark.read.schema(schema).parquet(*(f"{work}/round-{n}" for n in range(number)))
    return listed.where("not is_folder").drop("is_folder")


def match_glob(files: DataFrame, glob: str, path: str = "path") -> DataFrame:
    """Files whose location matches ``glob`` (``**`` any characters, ``*`` any but ``/``)."""
    return files.where(F.col(path).rlike(glob_regex_text(glob)))


def _unzip(data: bytes) -> bytes:
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        return b"".join(z.read(name) for name in z.namelist() if not name.endswith("/"))


def _unzstd(data: bytes) -> bytes:
    import zstandard

    parts = []
    while data:
        frame = zstandard.ZstdDecompressor().decompressobj()
        parts.append(frame.decompress(data))
        if not frame.eof:
            raise EOFError("the file ends within a frame")
        data = frame.unused_data
    return b"".join(parts)


# Decompression chosen by file extension, like a reader in automatic mode.
DECOMPRESSORS = {
    ".gz": gunzip_or_plain,
    ".bz2": bz2.decompress,
    ".deflate": zlib.decompress,
    ".zst": _unzstd,
    ".zstd": _unzstd,
    ".zip": _unzip,
}


# Packed formats that cannot be read, by the end of the name.
UNSUPPORTED = (".snappy", ".lzo", ".lzo_deflate")


def decompress_by_name(name: str, data: bytes) -> bytes:
    """The file's bytes after the decompression its extension names (as stored otherwise)."""
    if name.endswith(UNSUPPORTED):
        raise ValueError("packed in an unsupported format")
    for ext, fn in DECOMPRESSORS.items():
        if name.endswith(ext):
            return fn(data)
    return data


# Files leave a task in batches of about this size. A task holds a batch several times over while it is passed on.
BATCH_BYTES = 8 << 20


def _read_bytes(batches: Iterator[pa.RecordBatch], decompress: bool, hold_back: bool) -> Iterator[pa.RecordBatch]:
    def batch(rows: list[tuple]) -> pa.RecordBatch:
        paths, contents, problems = zip(*rows)
        return pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(contents, pa.binary()), pa.array(problems, pa.string())], names=["path", "content", "problem"])

    stores = {}
    for locations in batches:
        rows, size = [], 0
        for location in locations.column(0).to_pylist():
            prefix, path = split_location(location)
            # Object stores can only be opened by a path that names a bucket.
            store = prefix, path.split("/")[0] if prefix else ""
            fs = stores[store] = stores.get(store) or filesystem(prefix, path)
            with fs.open_input_stream(path, compression=None) as f:
                data, problem = f.read(), None
            if decompress:
                try:
                    data = decompress_by_name(location, data)
                except Exception as error:
                    # Each format has errors of its own; whatever they are, the file was read but cannot be unpacked.
                    if not hold_back:
                        raise ValueError(f"{location}: {error}") from error
                    data, problem = None, str(error) or type(error).__name__
            rows.append((location, data, problem))
            size += len(data or b"")
            if size >= BATCH_BYTES:
                ready, rows, size = batch(rows), [], 0
                yield ready
        if rows:
            yield batch(rows)


def read_bytes(files: DataFrame, path: str = "path", decompress: bool = False, hold_back: bool = False) -> DataFrame:
    """``(path, content, problem)``: each file's bytes, read by the executors; files may lie in several stores.

    With ``decompress``, files named ``.gz``, ``.bz2``, ``.deflate``, ``.zst``,
    ``.zstd`` or ``.zip`` (entries joined in order) come back decompressed. A
    damaged archive, or one in an unsupported format, fails the read. With
    ``hold_back``, it has no content instead, and ``problem`` says why.
    """
    return files.select(path).mapInArrow(lambda batches: _read_bytes(batches, decompress, hold_back), CONTENT_SCHEMA)
