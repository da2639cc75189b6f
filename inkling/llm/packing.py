"""Pack tokenized documents into fixed-length training sequences.

Every sequence follows a pattern: a few document lengths that fill it. The
lengths of all documents are first counted into a histogram (one entry for
each length up to the capacity, so its size never depends on the corpus).
Non-negative least squares then finds how often to repeat each pattern so that
the repeats add up to the histogram; the rounded counts are packed as they
are, and what remains goes through a best-fit pass over the histogram.
Documents get their places by rank within their length, which is a join, not a
search, so packing a large corpus moves its token ids once.
"""

from __future__ import annotations

import os
import re
import sys
from array import array
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkling.llm.common import in_small_batches, read_table, store

CAPACITY = 4096
END_ID = 1
# Words that a task remembers the token ids of; memory stays bounded, results do not depend on it.
REMEMBERED_WORDS = 250_000
# Documents whose token ids leave a task together.
ROWS_PER_BATCH = 256


# A word of Latin letters, then ASCII punctuation other than the apostrophe: two groups of tokens that never merge.
SIMPLE_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-^`{-~]*)")
LATIN_LETTERS = "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"


class WordIds(dict):
    """Token ids of words, as little-endian unsigned 32-bit bytes, computed on first use.

    The vocabulary never joins characters across a space, nor letters with
    punctuation, so the ids of a text are those of its words in order, and a
    lower-cased word has the same ids wherever it stands. Rarely used words
    are forgotten when ``REMEMBERED_WORDS`` newer ones have come.
    """

    def __init__(self, tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.older: dict[str, bytes] = {}
        # How the model spells letters beyond ASCII.
        self.spelling = str.maketrans({c: tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in LATIN_LETTERS})

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            simple = SIMPLE_WORD.fullmatch(word)
            if simple and (simple[2] or not word.islower()):
                ids = self[simple[1].lower()] + (self[simple[2]] if simple[2] else b"")
            else:
                if simple:
                    found = [token.id for token in self.tokenizer.model.tokenize(word.translate(self.spelling))]
                else:
                    found = self.tokenizer.encode(word, add_special_tokens=False).ids
                ids = array("I", found).tobytes() if sys.byteorder == "little" else np.asarray(found, dtype="<u4").tobytes()
        if len(word) <= 64:
            if len(self) >= REMEMBERED_WORDS:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def of_text(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


def _word_ids(definition: str) -> WordIds:
    """An empty table for one task; kept any longer, it would take memory from what the worker runs next."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return WordIds(Tokenizer.from_str(definition))


def tokenized_pieces(
    docs: DataFrame, tokenizer_json: str, capacity: int = CAPACITY, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Token ids of every document, cut into pieces of at most ``capacity`` ids.

    ``tokenizer_json`` is the path of a tokenizer file whose vocabulary drops
    white space. Each document ends with ``end_id``; a null or empty text is
    that id alone. Only documents longer than ``capacity`` are cut. Returns
    ``doc_id, piece, start, length, ids``: the piece's number from 0, the ids of
    its document before it, its size, and its ids as little-endian unsigned
    32-bit integers. Repeated rows are tokenized as separate documents.
    """
    with open(tokenizer_json, encoding="utf-8") as file:
        definition = file.read()
    width = 4 * capacity
    end = int(end_id).to_bytes(4, "little")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _word_ids(definition)
        for batch in batches:
            for first in range(0, len(batch), ROWS_PER_BATCH):
                part = batch.iloc[first : first + ROWS_PER_BATCH]
                rows = []
                for doc, text in zip(part["doc_id"], part["text"]):
                    ids = known.of_text(text) + end
                    rows += [(doc, at // width, at // 4, len(piece := ids[at : at + width]) // 4, piece) for at in range(0, len(ids), width)]
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInPandas(
        cut, f"doc_id {id_type}, piece int, start long, length long, ids binary"
    )


def _patterns(counts: np.ndarray, per_length: int = 24) -> list[tuple[int, ...]]:
    """Full or nearly full combinations of two to four lengths that occur."""
    capacity = len(counts) - 1
    present = np.flatnonzero(counts).tolist()
    common = np.argsort(-counts, kind="stable")[:per_length].tolist()
    found = set()

    def close(lengths: tuple[int, ...], left: int) -> None:
        at = bisect_right(present, left)
        if at:
            found.add(tuple(sorted((*lengths, present[at - 1]), reverse=True)))

    for longest in present:
        close((longest,), capacity - longest)
        for second in common:
            left = capacity - longest - second
            if counts[second] and left > 0:
                close((longest, second), left)
                if left > second:
                    close((longest, second, second), left - second)
    return sorted(found, reverse=True)


def repeat_counts(patterns: list[tuple[int, ...]], counts: np.ndarray, steps: int = 400) -> np.ndarray:
    """How often to repeat each pattern so that their lengths best add up to ``counts``.

    Non-negative least squares by accelerated projected gradients over the
    sparse pattern matrix.
    """
    column = np.repeat(np.arange(len(patterns)), [len(p) for p in patterns])
    row = np.concatenate([np.asarray(p) for p in patterns])
    size = len(counts)
    total = lambda x: np.bincount(row, weights=x[column], minlength=size)
    back = lambda r: np.bincount(column, weights=r[row], minlength=len(patterns))
    # No eigenvalue exceeds the largest row sum of the pattern matrix times its transpose.
    step = 1.0 / max(back(total(np.ones(len(patterns)))).max(), 1.0)
    x = y = np.zeros(len(patterns))
    momentum = 1.0
    for _ in range(steps):
        nxt = np.maximum(0.0, y - step * back(total(y) - counts))
        following = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        y = nxt + (momentum - 1) / following * (nxt - x)
        x, momentum = nxt, following
    return x


def plan_sequences(counts: np.ndarray) -> np.ndarray:
    """Places for ``counts[n]`` pieces of each length n in as few sequences as found.

    Returns rows ``(length, first_rank, per_sequence, first_sequence, offset)``
    sorted by length and rank: the pieces of that length from ``first_rank`` on
    stand ``per_sequence`` to a sequence, one after another from ``offset``.
    There are at most a few rows for each length, whatever the counts are.
    """
    capacity = len(counts) - 1
    left = counts.astype(np.int64).copy()
    used = np.zeros_like(left)
    plan: list[tuple[int, int, int, int, int]] = []
    sequences = 0

    def repeat(pattern: dict[int, int], times: int) -> None:
        nonlocal sequences
        offset = 0
        for length, many in pattern.items():
            plan.append((length, int(used[length]), many, sequences, offset))
            used[length] += many * times
            left[length] -= many * times
            offset += many * length
        sequences += times

    patterns = _patterns(left)
    if patterns:
        wanted = np.floor(repeat_counts(patterns, left.astype(float)) + 1e-6).astype(np.int64)
        # Fullest patterns first: where rounding leaves too few pieces, the others give way.
        for at in sorted(np.flatnonzero(wanted), key=lambda i: (-sum(patterns[i]), -patterns[i][0])):
            many = {n: patterns[at].count(n) for n in patterns[at]}
            times = min(int(wanted[at]), *(int(left[n]) // k for n, k in many.items()))
            if times and sum(patterns[at]) >= capacity:
                repeat(many, times)
    # What remains: the longest piece, then always the longest that still fits.
    present = np.flatnonzero(left).tolist()
    while present:
        room, pattern, upto = capacity, {}, len(present)
        while upto := bisect_right(present, room, 0, upto):
            length = present[upto - 1]
            pattern[length] = min(room // length, int(left[length]))
            room -= pattern[length] * length
            upto -= 1
        repeat(pattern, min(int(left[n]) // k for n, k in pattern.items()))
        present = [n for n in present if left[n]] if any(left[n] == 0 for n in pattern) else present
    return np.array(sorted(plan), dtype=np.int64).reshape(-1, 5)


@in_small_batches
def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (``doc_id, piece, length`` and any other columns).

    Every piece gets a place; sequences are filled without gaps from 0. Only a
    histogram of ``capacity`` lengths reaches the driver. Ranks within a length
    are counted in groups of bounded size first, so a length that most pieces
    share is no single task. An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    groups = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = store(pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).cast("int")), "pieces")
    sizes = pieces.groupBy("length", "_group").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in sizes.groupBy("length").agg(F.sum("_n")).collect():
        counts[length] = n
    plan = plan_sequences(counts)
    keys = plan[:, 0] * (1 << 48) + plan[:, 1]
    rank = F.row_number().over(Window.partitionBy("length", "_group").orderBy("doc_id", "piece")) - 1
    ranked = pieces.withColumn("_rank", rank).join(starts, ["length", "_group"]).withColumn("_rank", F.col("_rank") + F.col("_first"))
    names = [c for c in pieces.columns if c != "_group"]

    # Only lengths and ranks go through Python; the token ids stay where they are.
    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, nth = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        row = plan[np.searchsorted(keys, length * (1 << 48) + nth, side="right") - 1]
        nth = nth - row[:, 1]
        return pd.DataFrame({"sequence_id": row[:, 3] + nth // row[:, 2], "offset": row[:, 4] + nth % row[:, 2] * length})

    return ranked.withColumn("_place", place("length", "_rank")).select(*names, "_place.sequence_id", "_place.offset")


def pack_documents(docs: DataFrame, tokenizer_json: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of ``docs`` with their token ids and their places in training sequences."""
    return place_pieces(tokenized_pieces(docs, tokenizer_json or default_tokenizer(), capacity), capacity)


def default_tokenizer() -> str:
    """The word-level BPE vocabulary in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document stands in the packed training sequences, with a checksum of its token ids."""
    packed = pack_documents(read_table(spark, tables_dir, "documents"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
