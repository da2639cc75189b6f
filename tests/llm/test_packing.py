import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpus_pipeline import pack_sequences
from inkling.llm.packing import default_tokenizer, pack_documents, packed_documents, plan_sequences, repeat_counts


def check_places(rows, capacity):
    """Every sequence is filled from 0 without gaps or overlaps."""
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert all(end <= capacity for end in ends.values())
    return len(ends)


def test_whole_documents_round_trip(spark):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    texts = [None, "", " ", "a", "a", "It's a Test!!", "É\u0301t\u00e9\tß \u0130I\u03a3 x\x1cy\u00a0z", "don 't <b>&amp;</b> a_b", "w" * 9000, "one two. " * 900, "<|endoftext|>"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(3, "a", 0)], "doc_id long, text string, length int")
    rows = pack_documents(docs, capacity=64).collect()
    check_places(rows, 64)
    for i, text in enumerate(texts):
        if i == 3:
            continue
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.start for r in pieces] == list(range(0, 64 * len(pieces), 64))
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in pieces), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    assert sum(r.doc_id == 3 for r in rows) == 2
    assert pack_documents(docs.limit(0)).count() == 0


def test_packing_a_corpus(spark, odd):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    rows = packed_documents(spark, odd).collect()
    assert check_places(rows, 4096) <= -(-sum(r.length for r in rows) // 4096) * 1.01 + 1
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows[::17]:
        ids = np.array(tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids + [1], "<u4")[r.start : r.start + r.length]
        assert (len(ids), zlib.crc32(ids.tobytes())) == (r.length, r.ids_crc32)


def test_the_last_stage_keeps_the_token_ids(spark, odd):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    docs = spark.createDataFrame([(1, "one two"), (2, None)], "doc_id long, text string")
    got = {r.doc_id: np.frombuffer(bytes(r.ids), "<u4").tolist() for r in pack_sequences(spark, docs, odd).collect()}
    assert got == {1: tokenizer.encode("one two", add_special_tokens=False).ids + [1], 2: [1]}


@pytest.mark.parametrize("seed", range(6))
def test_plans_hold_every_piece_once(seed):
    rng = np.random.default_rng(seed)
    counts = np.bincount(rng.integers(1, 101, 5000) if seed % 2 else np.minimum(rng.geometric(0.02, 3000), 100), minlength=101)
    counts[100 if seed == 2 else 7] += 10_000
    room = {}
    for length, first, per, sequence, offset in plan_sequences(counts).tolist():
        room.setdefault(length, []).append((first, per, sequence, offset))
    used = np.zeros(100_000, dtype=int)
    for length, spans in room.items():
        spans.sort()
        ends = [s[0] for s in spans[1:]] + [int(counts[length])]
        assert spans[0][0] == 0
        for (first, per, sequence, offset), end in zip(spans, ends):
            nth = np.arange(end - first)
            np.add.at(used, sequence + nth // per, length)
            assert (offset + (nth % per + 1) * length <= 100).all()
    total = int((counts * np.arange(101)).sum())
    assert used.max() <= 100 and used.sum() == total
    assert (used > 0).sum() <= total / 100 * 1.02 + 1


def test_repeat_counts_recover_a_mixture():
    patterns = [(60, 40), (50, 50), (70, 20, 10)]
    counts = np.zeros(101)
    for pattern, times in zip(patterns, (30, 12, 7)):
        np.add.at(counts, list(pattern), times)
    assert np.allclose(repeat_counts(patterns, counts), (30, 12, 7), atol=0.01)


def test_the_tokenizer_folder_is_named_by_the_environment():
    assert default_tokenizer().startswith(os.environ["TOKENIZER_DIR"])


def test_token_ids_are_placed_without_python(spark):
    docs = spark.createDataFrame([(i, "some words " * i) for i in range(40)], "doc_id long, text string")
    packed = pack_documents(docs, capacity=64)
    plan = packed._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" not in plan and "MapInPandas" not in plan
    check_places(packed.collect(), 64)
