"""Remove passages of 50 words that an earlier document already has.

Short phrases are picked from every document so that any two equal passages
share one (the smallest hash among the phrases of a window is the same in
both). Phrases that occur in several documents are recurring. Every group of
documents then gets an Aho-Corasick automaton of its recurring phrases, which
locates all their occurrences in one reading; only windows around those are
compared with the rest of the corpus. Each step handles a document's words
once, and only phrases and windows that recur travel between tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkling.llm.common import WORD_BREAKS, list_column, read_table, sequence_hashes, shared_keys, store, word_hashes

WINDOW = 50
PHRASE = 8
# Documents that share an automaton hold about this many words.
AUTOMATON_WORDS = 400_000
_BREAKS = re.compile(WORD_BREAKS)
_ID = pa.int64()


def picked_phrases(phrases: np.ndarray, window: int) -> np.ndarray:
    """Places of the phrases that have the smallest hash of some ``window`` consecutive ones (the first of equals)."""
    if len(phrases) < window:
        return np.empty(0, dtype=np.int64)
    # Smallest place by hash over runs of doubling lengths.
    at, size = np.arange(len(phrases)), 1

    def smaller(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(phrases[b] < phrases[a], b, a)

    while size * 2 <= window:
        at = smaller(at[:-size], at[size:])
        size *= 2
    count = len(phrases) - window + 1
    return np.unique(smaller(at[:count], at[window - size : window - size + count]))


def _spelled(hashes: np.ndarray) -> str:
    """One character for each word, so that an automaton steps from word to word."""
    return (hashes % np.uint64(55_000) + np.uint64(1)).astype("<u4").tobytes().decode("utf-32-le")


def _phrases_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, offsets = list_column(batch, "words")
        docs, found = batch.column("doc_id").to_numpy(), []
        for start, end in zip(offsets[:-1], offsets[1:]):
            phrases = sequence_hashes(hashes[start:end], PHRASE)
            found.append(np.unique(phrases[picked_phrases(phrases, WINDOW - PHRASE + 1)]))
        counts = [len(f) for f in found]
        if sum(counts):
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(np.repeat(docs, counts), _ID)], names=["phrase", "doc_id"])


def _windows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows around recurring phrases. Of equal windows here, the later documents' are marked as repeats at once."""
    import ahocorasick

    for batch in batches:
        hashes, offsets = list_column(batch, "words")
        recurring, phrase_offsets = list_column(batch, "phrases")
        docs = batch.column("doc_id").to_numpy()
        row = 0
        while row < len(docs):
            upto = max(row + 1, int(np.searchsorted(offsets, offsets[row] + AUTOMATON_WORDS, side="right")) - 1)
            automaton = ahocorasick.Automaton()
            spelled = []
            for i in range(row, upto):
                own = hashes[offsets[i] : offsets[i + 1]]
                phrases = sequence_hashes(own, PHRASE)
                spelled.append(_spelled(own))
                places = picked_phrases(phrases, WINDOW - PHRASE + 1)
                for at in places[np.isin(phrases[places], recurring[phrase_offsets[i] : phrase_offsets[i + 1]])]:
                    automaton.add_word(spelled[-1][at : at + PHRASE], True)
            automaton.make_automaton()
            windows, owners, starts = [], [], []
            for i, text in zip(range(row, upto), spelled):
                count = len(text) - WINDOW + 1
                if count < 1 or not len(automaton):
                    continue
                ends = np.fromiter((end for end, _ in automaton.iter(text)), dtype=np.int64)
                # A window holds a phrase if it starts at most WINDOW - PHRASE words before it.
                edges = np.zeros(len(text) + 2, dtype=np.int64)
                np.add.at(edges, np.maximum(ends + 1 - WINDOW, 0), 1)
                np.add.at(edges, ends - PHRASE + 2, -1)
                inside = np.flatnonzero(np.cumsum(edges)[:count])
                windows.append(sequence_hashes(hashes[offsets[i] : offsets[i + 1]], WINDOW)[inside])
                owners.append(np.full(len(inside), docs[i]))
                starts.append(inside)
            row = upto
            if sum(map(len, windows)):
                window, owner, start = np.concatenate(windows).view(np.int64), np.concatenate(owners), np.concatenate(starts)
                order = np.lexsort((owner, window))
                window, owner, start = window[order], owner[order], start[order]
                begins = np.flatnonzero(np.r_[True, window[1:] != window[:-1]])
                first = np.repeat(owner[begins], np.diff(np.r_[begins, len(window)]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(window), pa.array(owner, _ID), pa.array(start.astype(np.int32)), pa.array(owner != first)], names=["window", "doc_id", "start", "repeats"]
                )


def _without(text: str | None, starts: np.ndarray | None, all_repeats: bool) -> tuple[int, int, str]:
    found = [w for w in _BREAKS.split(text or "") if w]
    if all_repeats and len(found) >= WINDOW:
        return len(found), len(found), ""
    if starts is None or not len(starts):
        return len(found), 0, " ".join(found)
    edges = np.zeros(len(found) + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, np.asarray(starts) + WINDOW, -1)
    keep = np.cumsum(edges)[:-1] == 0
    kept = [w for w, k in zip(found, keep.tolist()) if k]
    return len(found), len(found) - len(kept), " ".join(kept)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, text`` of every row, without words that repeat an earlier document.

    ``docs`` has a 64-bit ``doc_id`` and ``text``. A word goes if some window of
    ``WINDOW`` consecutive words that covers it also stands in a document with a
    smaller ``doc_id``. Windows are compared as the texts came in. The words that
    stay are joined by single spaces. A null text has no words, and texts of
    under ``WINDOW`` words stay whole. Rows that repeat a ``doc_id`` count as
    one document.
    """
    docs = docs.select("doc_id", "text")
    # A whole text that an earlier document has needs no search: all of it repeats.
    same = docs.select("doc_id", F.xxhash64("text").alias("k"), F.hash("text").alias("k2"), F.length("text").alias("n")).where("n >= 2 * 50 - 1")
    firsts = same.groupBy("k", "k2", "n").agg(F.min("doc_id").alias("original"), F.max("doc_id").alias("latest")).where("original < latest")
    copies = store(same.join(firsts, ["k", "k2", "n"]).where("doc_id > original").select("doc_id").distinct(), "copied-texts")

    texts = docs.withColumn("words", word_hashes(F.col("text"))).select("doc_id", "words")
    phrases = texts.mapInArrow(_phrases_of, "phrase long, doc_id long")
    recurring = shared_keys(phrases, "phrase", "doc_id").select("doc_id", "phrase")
    recurring = store(recurring.groupBy("doc_id").agg(F.collect_set("phrase").alias("phrases")).join(copies, "doc_id", "left_anti"), "recurring-phrases")

    searched = docs.join(recurring, "doc_id").withColumn("words", word_hashes(F.col("text"))).select("doc_id", "words", "phrases")
    windows = store(searched.mapInArrow(_windows_of, "window long, doc_id long, start int, repeats boolean"), "recurring-windows")
    later = shared_keys(windows.where("not repeats"), "window", "doc_id", "start").where("doc_id > first")
    starts = later.select("doc_id", "start").unionByName(windows.where("repeats").select("doc_id", "start"))
    starts = starts.groupBy("doc_id").agg(F.collect_set("start").alias("starts"))
    cuts = store(starts.withColumn("copy", F.lit(False)).unionByName(copies.withColumn("copy", F.lit(True)), allowMissingColumns=True), "passages-to-cut")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(doc, *_without(text, starts, copy is True)) for doc, text, starts, copy in batch.itertuples(index=False)]
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "text"])

    return docs.join(cuts, "doc_id", "left").select("doc_id", "text", "starts", "copy").mapInPandas(
        cut, "doc_id long, n_words long, n_removed long, text string"
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of every document before and after the removal, with a checksum of what stays."""
    kept = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
