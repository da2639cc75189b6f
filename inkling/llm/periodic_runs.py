"""Find stretches of text that repeat themselves with a fixed period, and cut the repetitions.

Each text's word ids are compressed by recursive pairing: the most frequent
pair of neighbours becomes a new symbol, until no pair occurs twice. A run that
lies within a symbol crosses the boundary between the two halves of exactly one
symbol in its derivation, so runs are computed once for each symbol, at its
first occurrence, and moved to all others. What is left of the text, in which
no pair repeats, is halved again and again, and each boundary treated alike.
Runs that a symbol's ends cut short are found whole further up and dropped.

A pair that is more frequent than the pairs it overlaps stays so until its
turn comes. All such pairs are therefore replaced at once, for many texts together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkling.llm.common import mixed

MIN_WORDS = 12
# Texts are handled together up to this many bytes; a longer one comes alone.
SLICE_BYTES = 2 << 20
# Lengths of the hashed windows by which equal stretches are measured.
WINDOWS = (4096, 512, 64, 8)
RUNS_SCHEMA = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _compress(symbols: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Pair the ``symbols`` of texts of the given ``lengths`` recursively; no symbol stands in two texts.

    Yields ``symbol, start, middle, end`` of every occurrence of the symbols made in a
    round, and at last ``None, start, text`` of the symbols that are left.
    """
    text = np.repeat(np.arange(len(lengths)), lengths)
    start = np.arange(len(symbols))
    end = start + 1
    used = int(symbols.max(initial=0)) + 1
    left = []
    while len(symbols):
        pair = np.where(text[1:] == text[:-1], symbols[:-1] * used + symbols[1:], -1)
        # In a row of equal symbols every other pair counts.
        fresh = np.r_[True, pair[1:] != pair[:-1]][: len(pair)]
        streak = np.arange(len(pair))
        streak -= np.maximum.accumulate(np.where(fresh, streak, 0))
        at = np.flatnonzero((pair >= 0) & (streak % 2 == 0))
        kinds, kind, counts = np.unique(pair[at], return_inverse=True, return_counts=True)
        again = counts[kind] > 1
        at, kind = at[again], kind[again]
        busy = np.zeros(len(lengths), dtype=bool)
        busy[text[at]] = True
        if not busy.all():
            done = ~busy[text]
            left.append((start[done], text[done]))
        if not len(at):
            break
        # Ties go by a scrambled number, as neighbours in order would wait for each other.
        bits = max(1, int(len(kinds)).bit_length())
        weight = np.zeros(len(pair) + 2, dtype=np.int64)
        weight[at + 1] = (counts[kind] << bits) + ((kind * 0x9E3779B1 >> 3) * 2 + 1 & (1 << bits) - 1)
        weight[at + 1] = (weight[at + 1] << bits) + kind
        beaten = np.zeros(len(kinds), dtype=bool)
        beaten[kind[(weight[at] > weight[at + 1]) | (weight[at + 2] > weight[at + 1])]] = True
        taken = ~beaten[kind]
        at, kind = at[taken], kind[taken]
        yield used + kind, start[at], start[at + 1], end[at + 1]
        symbols[at], end[at] = used + kind, end[at + 1]
        used += len(kinds)
        stays = busy[text]
        stays[at + 1] = False
        symbols, text, start, end = symbols[stays], text[stays], start[stays], end[stays]
        if used > 1 << 30:
            symbols, used = np.unique(symbols, return_inverse=True)[1], len(symbols)
    start, text = (np.concatenate(part) for part in zip(*left)) if left else (start, text)
    order = np.argsort(start)
    yield None, start[order], text[order]


class _Matches:
    """Measures how far two stretches of the words agree."""

    def __init__(self, ids: np.ndarray, longest: int):
        self.hashes = {1: ids}
        total, size = ids.astype(np.uint64), 1
        while size < min(longest, WINDOWS[0]) and size < len(total):
            total = mixed(total[:-size] * np.uint64(3) + total[size:] * np.uint64(0x9E3779B97F4A7C15))
            size *= 2
            if size in WINDOWS:
                self.hashes[size] = total

    def along(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, forward: bool) -> np.ndarray:
        """How many words from ``a`` and ``b`` on agree, at most ``most``; backward, those before them count."""
        found = np.zeros(len(a), dtype=np.int64)
        for size, hashes in sorted(self.hashes.items(), reverse=True):
            rows = np.flatnonzero(most - found >= size)
            while len(rows):
                moved = found[rows] if forward else -found[rows] - size
                rows = rows[hashes[a[rows] + moved] == hashes[b[rows] + moved]]
                found[rows] += size
                rows = rows[most[rows] - found[rows] >= size]
        return found


def _crossing(ids: np.ndarray, matches: _Matches, low: np.ndarray, middle: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
    """``node, start, end, period`` of the runs within ``low`` to ``high`` that cross ``middle``.

    A run has a whole period on one side of the boundary. If it is the left
    side, the word after the boundary stands one period before it, too;
    otherwise the word before the boundary stands one period after it.
    """
    sizes = high - low
    node = np.repeat(np.arange(len(low)), sizes)
    place = np.arange(len(node)) - np.repeat(np.cumsum(sizes) - sizes - low, sizes)
    border = middle[node]
    partner = border - (place >= border)
    same = (ids[place] == ids[partner]) & (place != partner)
    node, place, partner = node[same], place[same], partner[same]
    a, b = np.minimum(place, partner), np.maximum(place, partner)
    low, high = low[node], high[node]
    # Equal stretches of a run have six words or more.
    after, before = np.minimum(b + 1, len(ids) - 1), np.maximum(a - 1, 0)
    likely = ((2 * (b - a) <= high - low)) & ((ids[after] == ids[np.minimum(a + 1, len(ids) - 1)]) | (ids[before] == ids[b - 1]))
    node, a, b, low, high = node[likely], a[likely], b[likely], low[likely], high[likely]
    start = a - matches.along(a, b, a - low, forward=False)
    end = b + matches.along(a, b, high - b, forward=True)
    long = end - start >= np.maximum(MIN_WORDS, 2 * (b - a))
    return node[long], start[long], end[long], (b - a)[long]


def _halves(start: np.ndarray, text: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """The symbols left of each text, cut in two again and again: ``low, middle, high`` of all pieces of a level."""
    count = np.bincount(text, minlength=len(ends))
    first = np.cumsum(count) - count
    start = np.append(start, 0)
    size = 1
    while size < count.max(initial=0):
        pieces = np.maximum(0, (count - size + 2 * size - 1) // (2 * size))
        of = np.repeat(np.arange(len(ends)), pieces)
        at = 2 * size * (np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        whole = at + 2 * size < count[of]
        yield start[first[of] + at], start[first[of] + at + size], np.where(whole, start[first[of] + np.where(whole, at + 2 * size, 0)], ends[of])
        size *= 2


def find_runs(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """``text, start, end, period`` of all runs in texts of the given ``lengths``, whose word ids stand end to end.

    A run is a stretch of at least ``MIN_WORDS`` words and two periods that
    neither neighbouring word continues. Places count from the first text's first word.
    """
    ends = np.cumsum(lengths)
    text = np.repeat(np.arange(len(lengths)), lengths)
    ids = np.unique(text * (int(ids.max(initial=0)) + 1) + ids, return_inverse=True)[1]
    matches = _Matches(ids, int(lengths.max(initial=0)))
    found = [np.empty((3, 0), dtype=np.int64)]
    for symbol, start, *more in _compress(ids.copy(), lengths):
        if symbol is None:
            for low, middle, high in _halves(start, more[0], ends):
                enough = high - low >= MIN_WORDS
                found.append(np.stack(_crossing(ids, matches, low[enough], middle[enough], high[enough])[1:]))
            continue
        middle, end = more
        enough = end - start >= MIN_WORDS
        symbol, start, middle, end = symbol[enough], start[enough], middle[enough], end[enough]
        _, first, of, counts = np.unique(symbol, return_index=True, return_inverse=True, return_counts=True)
        node, low, high, period = _crossing(ids, matches, start[first], middle[first], end[first])
        # Every occurrence of a symbol has the runs of the first one.
        places = start[np.argsort(of, kind="stable")]
        copies = counts[node]
        nth = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        moved = places[np.repeat((np.cumsum(counts) - counts)[node], copies) + nth] - np.repeat(start[first][node], copies)
        found.append(np.stack([np.repeat(low, copies) + moved, np.repeat(high, copies) + moved, np.repeat(period, copies)]))
    start, end, period = np.hstack(found)
    text = text[start]
    # What continues beyond its ends is part of a longer run.
    first, last = (ends - lengths)[text], ends[text]
    goes_on = (start > first) & (ids[np.maximum(start - 1, 0)] == ids[start - 1 + period])
    goes_on |= (end < last) & (ids[np.minimum(end, len(ids) - 1)] == ids[end - period])
    text, start, end, period = (x[~goes_on] for x in (text, start, end, period))
    # Multiples of a period fit the same stretch; the smallest one counts.
    order = np.lexsort((period, end, start))
    text, start, end, period = (x[order] for x in (text, start, end, period))
    new = np.r_[True, (start[1:] != start[:-1]) | (end[1:] != end[:-1])][: len(start)]
    return text[new], start[new], end[new], period[new]


def _scan(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and its words without what repeats."""
    words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    offsets, flat = words.offsets.to_numpy(), words.flatten()
    filled = pc.greater(pc.binary_length(flat), 0)
    offsets = np.r_[0, np.cumsum(filled.to_numpy(zero_copy_only=False))][offsets - offsets[0]]
    flat = flat.filter(filled)
    lengths = np.diff(offsets)
    ids = flat.dictionary_encode().indices.to_numpy().astype(np.int64)
    text, start, end, period = find_runs(ids, lengths)
    runs = pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in (start - offsets[text], end - start, period)], names=["start", "length", "period"])
    runs = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(np.bincount(text, minlength=len(lengths)))].astype(np.int32)), runs)
    covered = np.bincount(start + period, minlength=len(ids) + 1) - np.bincount(end, minlength=len(ids) + 1)
    kept = np.cumsum(covered[: len(ids)]) == 0
    offsets = np.r_[0, np.cumsum(kept)][offsets].astype(np.int32)
    return runs, pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), flat.filter(pa.array(kept))), " ")


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Where to cut a batch of texts, as ``first, count``."""
    total = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(total):
        before = total[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(total, before + SLICE_BYTES, side="right")))
        yield first, last - first
        first = last


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed`` for every row of ``docs`` (64-bit ``doc_id``, ``text``).

    ``runs`` lists the ``start, length, period`` of each run, in words, by start
    and then period; words are what white space of ASCII separates.
    ``collapsed`` has the words that no run repeats, joined by one space: of
    each run its first period stays. Null, empty and blank texts have no runs
    and an empty ``collapsed``. Each row is handled for itself.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, count in _slices(batch.column(1)):
                part = batch.slice(first, count)
                yield pa.RecordBatch.from_arrays([part.column(0), *_scan(part.column(1))], names=["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(scan, RUNS_SCHEMA)


def summarized_runs(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, its longest run (then the first, then that of the smallest period), and digests.

    Without runs, ``start``, ``length``, ``period`` and ``exponent_milli`` are null.
    """
    found = periodic_runs(docs)
    longest = F.array_max(F.transform("runs", lambda run: F.struct(run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period"))))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    found = found.withColumn("longest", longest)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("longest.length * 1000 div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
