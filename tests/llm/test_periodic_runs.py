import hashlib
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from inkling.llm.periodic_runs import find_runs, periodic_runs, summarized_runs

# All texts here are made up for the tests.


def plain_runs(words):
    """Every run, found by trying all periods."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(12, 2 * period):
                found.setdefault((start, end), period)
            start = max(start + 1, end - period)
    return sorted((start, end - start, period) for (start, end), period in found.items())


def collapsed(words, runs):
    gone = {at for start, length, period in runs for at in range(start + period, start + length)}
    return " ".join(word for at, word in enumerate(words) if at not in gone)


few_words = st.lists(st.integers(0, 2), max_size=60)
loops = st.tuples(few_words, st.lists(st.integers(0, 3), min_size=1, max_size=9), st.integers(1, 12), few_words).map(lambda x: x[0] + x[1] * x[2] + x[3])


@settings(max_examples=300, deadline=None)
@given(st.lists(few_words | loops, min_size=1, max_size=6))
def test_runs_match_all_periods(texts):
    lengths = np.array([len(text) for text in texts])
    found = [[] for _ in texts]
    for text, start, end, period in zip(*find_runs(np.array(sum(texts, []), dtype=np.int64), lengths)):
        found[text].append((start - lengths[:text].sum(), end - start, period))
    assert found == [plain_runs(text) for text in texts]


def test_long_texts():
    rng = random.Random(1)
    part = [rng.randrange(5000) for _ in range(70_000)]
    for words, expected in ((part * 3, [(0, 210_000, 70_000)]), ([7] * 300_000, [(0, 300_000, 1)])):
        found = find_runs(np.array(words), np.array([len(words)]))
        assert list(zip(found[1], found[2], found[3])) == expected


def test_documents(spark):
    loop = "one two three four five six "
    texts = [None, "", " \n\t", "a " * 11, "a " * 12, "  " * 12, "x\x0by " + loop * 3 + "one two end", loop * 2, "é\n" * 20 + loop * 4]
    rows = [(i, text, "kept out") for i, text in enumerate(texts)] + [(4, "a " * 12, "again"), (None, loop * 5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = periodic_runs(docs).collect()
    expected = []
    for doc_id, text, _ in rows:
        words = [w for w in (text or "").translate(dict.fromkeys(map(ord, "\t\n\x0b\x0c\r"), " ")).split(" ") if w]
        runs = plain_runs(words)
        expected.append((doc_id, runs, collapsed(words, runs)))
    assert sorted(map(str, expected)) == sorted(str((row.doc_id, [tuple(run) for run in row.runs], row.collapsed)) for row in found)

    report = {row.doc_id: row for row in summarized_runs(docs).collect()}
    assert report[0][1:6] == (0, None, None, None, None) and report[0].runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert report[6][1:6] == (1, 2, 20, 6, 3333) and report[6].runs_sha256 == hashlib.sha256(b"2,20,6\n").hexdigest()
    assert report[8][1:6] == (2, 20, 24, 6, 4000) and report[8].collapsed_sha256 == hashlib.sha256(("é " + loop.strip()).encode()).hexdigest()


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert summarized_runs(empty).collect() == []
