"""Helpers that several corpus operators share: word splitting and stored intermediates."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkling.session import checkpoint_root

# Words are runs of characters other than these: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_BREAKS = r"[\x20\x09-\x0D]+"

# Bytes of rows that Spark hands to Python at once in steps over whole texts; by default it is 10,000 rows of any length.
BATCH_BYTES = 4 << 20

_stored: list[str] = []


def words(text: Column) -> Column:
    """The words of a text, unchanged, in order; an empty array for a null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAKS), "")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A named parquet table of the tables folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Steps that use an intermediate several times then compute it once, and a
    lost executor costs a reread, not a recomputation.
    """
    folder = f"{checkpoint_root(df.sparkSession)}/{purpose}-{uuid.uuid4().hex}"
    _stored.append(folder)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def in_small_batches(step: Callable) -> Callable:
    """Run ``step``, whose first argument is a DataFrame, with batches of at most ``BATCH_BYTES`` for Python.

    This holds for what the step itself computes or stores, not for the rows it
    returns unevaluated. The session's own setting is put back afterwards.
    """

    @wraps(step)
    def run(df: DataFrame, *args, **kwargs):
        conf, name = df.sparkSession.conf, "spark.sql.execution.arrow.maxBytesPerBatch"
        before = conf.get(name, None)
        conf.set(name, str(BATCH_BYTES))
        try:
            return step(df, *args, **kwargs)
        finally:
            conf.unset(name) if before is None else conf.set(name, before)

    return run


def remove_stored(spark: SparkSession) -> None:
    """Delete the intermediates that ``store`` wrote in this process.

    Call it when the results that read them have been written elsewhere.
    """
    jvm = spark.sparkContext._jvm
    while _stored:
        path = jvm.org.apache.hadoop.fs.Path(_stored.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def word_hashes(text: Column) -> Column:
    """A 64-bit hash of every word of a text, in order."""
    return F.transform(words(text), lambda word: F.xxhash64(word))


def sliced(batches: Iterator[pa.RecordBatch], name: str, most: int = 500_000) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in pieces whose array column ``name`` holds at most ``most`` values; a longer row comes alone."""
    for batch in batches:
        ends, first = batch.column(name).offsets.to_numpy(), 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + most, side="right")) - 1)
            # A copy of its own, whose offsets begin at 0.
            yield pa.RecordBatch.from_arrays([pa.concat_arrays([column.slice(first, last - first)]) if last - first < batch.num_rows else column for column in batch.columns], names=batch.schema.names)
            first = last


def list_column(batch: pa.RecordBatch, name: str) -> tuple[np.ndarray, np.ndarray]:
    """The values of an array column of 64-bit integers, end to end, and where each row's values begin."""
    column = batch.column(name)
    offsets = column.offsets.to_numpy()
    return column.values.to_numpy()[: offsets[-1]].view(np.uint64), offsets


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive values; empty if there are fewer."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    # Runs of doubling lengths are hashed from two halves each.
    total, size = hashes.copy(), 1
    while size * 2 <= length:
        total = mixed(total[:-size] * np.uint64(3) + total[size:] * np.uint64(0x9E3779B97F4A7C15))
        size *= 2
    if size < length:
        rest = length - size
        total = mixed(total[:count] * np.uint64(5) + total[rest : rest + count] * np.uint64(0xD1B54A32D192ED03))
    return total[:count]


def shared_keys(rows: DataFrame, key: str, value: str, *others: str, once: bool = False) -> DataFrame:
    """The ``rows`` whose ``key`` has several values, with ``first``, the smallest of them.

    ``key`` and ``value`` are 64-bit integers without nulls. Each partition is
    read once in order. Rows of a key wait in memory while only one value of it
    is known; with ``once``, equal keys and values are passed on as one row, so
    that a key with very many rows takes no more memory.
    """
    columns = [key, value, *others]
    rows = rows.select(*columns)
    schema = rows.schema.add("first", "long")

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows of the latest key for as long as only one value of it is known.
        waiting: list[pa.RecordBatch] = []
        last_key = first = latest = None
        several = False

        def out(batch: pa.RecordBatch, firsts: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([*batch.columns, pa.array(firsts, pa.int64())], names=[*columns, "first"])

        for batch in batches:
            if not batch.num_rows:
                continue
            keys, values = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            if once:
                new = np.r_[(keys[0], values[0]) != latest, (keys[1:] != keys[:-1]) | (values[1:] != values[:-1])]
                latest = keys[-1], values[-1]
                if not new.any():
                    continue
                batch, keys, values = batch.filter(pa.array(new)), keys[new], values[new]
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            sizes = np.diff(np.r_[starts, len(keys)])
            firsts, lasts = values[starts].copy(), values[starts + sizes - 1]
            goes_on = keys[0] == last_key
            if goes_on:
                firsts[0] = first
            many = firsts != lasts
            if goes_on:
                many[0] |= several
            if waiting and (many[0] or len(starts) > 1 or not goes_on):
                if goes_on and many[0]:
                    yield from (out(w, np.full(w.num_rows, first)) for w in waiting)
                waiting = []
            last_key, first, several = keys[-1], firsts[-1], bool(many[-1])
            if not several:
                waiting.append(batch.slice(int(starts[-1])))
            keep = np.repeat(many, sizes)
            if keep.any():
                yield out(batch.filter(pa.array(keep)), np.repeat(firsts, sizes)[keep])

    return rows.repartition(key).sortWithinPartitions(key, value).mapInArrow(mark, schema)
