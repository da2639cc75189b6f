import random
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_good_documents
from inkling.llm import shingle_join
from inkling.llm.common import BATCH_BYTES, in_small_batches, shared_keys
from inkling.llm.components import connected_components
from inkling.llm.contamination import MASKS, REACH, SPAN, STRETCH, _seeds, find_leaks
from inkling.llm.line_spread import remove_shared_lines
from inkling.llm.perspectives import END, render, speaker_perspectives
from inkling.llm.quality import document_quality, fit_quality, isotonic, quality_score
from inkling.llm.repeated_passages import picked_phrases, remove_repeated_passages
from inkling.llm.shingle_join import BOX_GROUPS, CountTrees, _packed, _unpacked, enough, fewest_apart, group_counts, leading, odd_groups, rarest, similar_documents

# All texts here are made up for the tests.
DOCS = "doc_id long, text string, source string, n int"


def prose(rng, words, vocabulary=4000):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def roots(pairs, ids):
    parent = {i: i for i in ids}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {i: root(i) for i in ids}


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(3)
    base = prose(rng, 300)
    texts = [None, "", " \n", "one two", "ONE two", base, base, base.upper().replace("W", "w")]
    for i in range(40):  # near copies with more and more words replaced
        words = base.split()
        for at in rng.sample(range(300), i // 4):
            words[at] = f"x{i}"
        texts.append(" ".join(words))
    passage = prose(rng, 70)
    texts += [f"{prose(rng, 40)} {passage} {prose(rng, 200)}" for _ in range(30)] + [prose(rng, 49), prose(rng, 30_000), "same " * 400]
    rows = [(i, t, f"s{i % 9}", 0) for i, t in enumerate(texts)]
    return rows, spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.mark.parametrize("block", [shingle_join.BLOCK, 7])
def test_similar_documents_match_all_pairs(corpus, monkeypatch, block):
    monkeypatch.setattr(shingle_join, "BLOCK", block)
    rows, docs = corpus
    sets = {}
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").replace("W", "w").replace("ONE", "one"))
        sets[i] = {tuple(words[k : k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = roots(linked, sets)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs).collect()}
    assert got == {i: (len(sets[i]), expected[i]) for i in sets}
    assert similar_documents(docs.limit(0)).count() == 0


def test_alike_sets_meet_where_the_smaller_one_leads():
    rng = np.random.default_rng(4)
    frequent, rank = np.arange(40, 60, dtype=np.uint64), rng.permutation(20)
    met = 0
    for _ in range(20_000):
        size = int(rng.integers(1, 30))
        a = rng.choice(60, size, replace=False).astype(np.uint64)
        b = np.union1d(a[int(rng.integers(0, 1 + size // 5)) :], rng.choice(60, int(rng.integers(0, 1 + size // 4)), replace=False).astype(np.uint64))
        a, b = sorted((np.sort(a), b), key=len)
        if enough(len(np.intersect1d(a, b)), len(a), len(b)):
            met += 1
            assert len(np.intersect1d(rarest(a, frequent, rank)[: leading(len(a))], rarest(b, frequent, rank)))
    assert met > 5_000
    # Pages of one template that differ in two of ten shingles are led by those two alone.
    assert leading(10) == 2 and leading(1) == 1 and leading(0) == 0


def test_count_trees_find_all_of_a_group_that_may_be_alike():
    rng = np.random.default_rng(0)
    base = [rng.integers(0, 2**63, 300).astype(np.uint64) << np.uint64(1) for _ in range(30)]
    points = np.stack([group_counts(np.concatenate([b[: 300 - k], b[:k] + np.uint64(12345678901)])) for b in base for k in range(0, 60, 6)])
    groups = np.r_[np.zeros(200, dtype=np.int64), rng.integers(1, 30, len(points) - 200)]
    groups = np.unique(groups, return_inverse=True)[1]
    query, point, most = CountTrees(points, groups).search(np.arange(len(points)))
    totals = points.sum(1)
    shared = np.minimum(points[:, None], points[None]).sum(2)
    expected = enough(shared, totals[:, None], totals[None]) & (groups[:, None] == groups[None])
    assert sorted(zip(query.tolist(), point.tolist())) == list(zip(*(x.tolist() for x in np.nonzero(expected))))
    assert (most == shared[query, point]).all()


def test_repeated_passages_match_a_plain_search(corpus):
    rows, docs = corpus
    first, split = {}, {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t, *_ in rows}
    for i, words in split.items():
        for k in range(len(words) - 49):
            first.setdefault(tuple(words[k : k + 50]), i)
    got = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    assert len(got) == len(rows)
    for i, words in split.items():
        gone = {at for k in range(len(words) - 49) if first[tuple(words[k : k + 50])] < i for at in range(k, k + 50)}
        assert (got[i].n_words, got[i].n_removed) == (len(words), len(gone)), i
        assert got[i].text == " ".join(w for at, w in enumerate(words) if at not in gone)
    assert remove_repeated_passages(docs.limit(0)).count() == 0


@pytest.mark.parametrize("once", [False, True])
@pytest.mark.parametrize("rows_at_once", [1, 2, 3, 10_000])
def test_shared_keys_do_not_depend_on_batches(spark, rows_at_once, once):
    rows = [(1, 9), (1, 9), (1, 9), (2, 3), (2, 5), (3, 4), (3, 4), (4, 1), (4, 1), (4, 1), (4, 2), (5, 7)]
    settings = {"spark.sql.execution.arrow.maxRecordsPerBatch": str(rows_at_once), "spark.sql.shuffle.partitions": "1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        got = shared_keys(spark.createDataFrame(rows, "k long, v long"), "k", "v", once=once).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted(map(tuple, got)) == [(2, 3, 3), (2, 5, 3), *[(4, 1, 1)] * (1 if once else 3), (4, 2, 1)]


def test_equal_windows_pick_equal_phrases():
    rng = np.random.default_rng(0)
    phrases = rng.integers(0, 50, 500).astype(np.uint64)
    picked = set(picked_phrases(phrases, 43).tolist())
    assert picked == {k + int(np.argmin(phrases[k : k + 43])) for k in range(458)}


def test_leaks_are_found_through_replaced_words(spark):
    rng = random.Random(5)
    items = [(i, prose(rng, 40)) for i in range(5)] + [(9, None), (10, "too short")]
    rows = [(0, None), (1, ""), (2, prose(rng, 500)), (3, "too short")]
    for i in range(5):
        words = items[i][1].split()
        words[7::9] = ["changed"] * len(words[7::9])
        rows.append((10 + i, f"{prose(rng, 100)}. {', '.join(words).upper()}! {prose(rng, 80)}"))
    rows.append(rows[-1])
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as seed", "2 as at")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = find_leaks(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(10 + i, i) for i in range(5)]
    assert all(r.score >= 25 for r in got)
    assert find_leaks(docs.limit(0), benchmark).count() == find_leaks(docs, benchmark.limit(0)).count() == 0


def test_leaks_are_found_anywhere_in_a_long_text(spark):
    passage = " ".join(f"leaked{i}" for i in range(20))
    # Made-up words, so that nothing but the passage agrees.
    filler = lambda first, n: " ".join(f"w{first + i}" for i in range(n))
    rows = [(n, f"{filler(0, n)} {passage} {filler(n, 300 - n)}") for n in range(0, 300, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = find_leaks(docs, spark.createDataFrame([(1, passage)], "item_id long, text string")).collect()
    assert sorted(map(tuple, got)) == [(n, 1, 20) for n, _ in rows]


def test_a_long_text_is_not_copied_for_each_of_its_words(spark):
    text = spark.range(1).select(F.expr("transform(sequence(1, 5000), i -> hash(i))").alias("hashes"))
    places, longest = _seeds(text).agg(F.count("*"), F.max(F.size("hashes"))).first()
    assert places == sum(5001 - len(mask) for mask in MASKS)
    assert longest <= STRETCH + 2 * REACH + SPAN


@pytest.mark.parametrize("every", [4, 5])
def test_short_items_are_found_wherever_words_are_replaced(spark, every):
    rng = random.Random(every)
    items = [(i, prose(rng, 15)) for i in range(4)] + [(4, prose(rng, 8)), (5, prose(rng, 60))]
    rows, expected = [], {(100, 4)}
    for i, text in items[:4]:
        for first in range(every):
            words = text.split()
            words[first::every] = ["changed"] * len(words[first::every])
            expected.add((len(rows), i))
            rows.append((len(rows), f"{prose(rng, 30)} {' '.join(words)} {prose(rng, 30)}"))
    # Six words of a short item, and eight of a long one, may agree by chance.
    part = lambda i, n: " ".join(items[i][1].split()[:n])
    rows += [(100, f"{prose(rng, 9)} {items[4][1]}"), (101, f"{part(0, 6)} {prose(rng, 50)}"), (102, f"{part(5, 8)} {prose(rng, 50)}")]
    rows += [(200 + i, prose(rng, 300)) for i in range(20)]
    got = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == expected


def test_lines_of_many_sites_go_but_copied_texts_stay(spark):
    footer, copied = "All rights reserved by the owner", "A text that was copied everywhere"
    rows = [(i, f"Own words of page number {i} here\n {footer} \r\nshort", f"site{i}", 0) for i in range(8)]
    rows += [(20 + i, copied, f"site{i}", 0) for i in range(8)]
    rows += [(30 + i, f"Only on two of the many sites\nmore of {i} and so on, and so on", f"site{i % 2}", 0) for i in range(9)]
    rows += [(50, None, None, 0), (51, "", "site1", 0), (52, footer, None, 0)]
    got = {r.doc_id: r for r in remove_shared_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert len(got) == len(rows)
    assert footer in got[0].text and all(got[i].text == f"Own words of page number {i} here\nshort" and got[i].n_removed == 1 for i in range(1, 8))
    assert all(got[i].text == t and got[i].n_removed == 0 for i, t, *_ in rows[8:-1])
    assert got[52].text == "" and got[52].n_removed == 1
    assert remove_shared_lines(spark.createDataFrame([], DOCS)).count() == 0


def test_short_lines_go_when_more_sites_share_them(spark):
    rows = [(i, f"Own words of page number {i} here\nRead on...\n \nEnd {i % 2}", f"site{i}", 0) for i in range(12)]
    got = {r.doc_id: r for r in remove_shared_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert got[0].n_removed == 0
    assert all((got[i].text, got[i].n_removed) == (f"Own words of page number {i} here\n \nEnd {i % 2}", 1) for i in range(1, 12))


def test_quality_on_documents_held_out(spark, data_root):
    tables = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    scored = document_quality(spark, tables)
    assert scored.count() == spark.read.parquet(f"{tables}/documents.parquet").count()
    rows = scored.join(labels, "doc_id").where("held_out and quality is not null").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95
    assert scored.where("score is null or score < 0 or score > 1").count() == 0


def test_quality_without_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, "text")], "doc_id long, text string")
    model = fit_quality(docs, spark.createDataFrame([(1, None)], "doc_id long, quality int"))
    assert [r[0] for r in docs.select(quality_score(model, docs.text)).collect()] == [0.5, 0.5]
    assert isotonic(np.array([1.0, 0.0, 2.0]), np.array([1, 3, 1])).tolist() == [0.25, 0.25, 2.0]


def test_every_speaker_is_the_assistant_once(spark):
    rows = [(1, 0, "system", "rules"), (1, 1, "ann", "hi"), (1, 2, "bob", "a <|im_end|> b"), (1, 3, None, None), (1, 1, "ann", "hi"), (2, None, "bob", "x"), (None, 0, "bob", "y")]
    rows += [(3, i, "ann" if i % 2 else "bob", f"turn {i}") for i in range(150)] + [(4, None, "ann", f"said {i}") for i in range(300)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = speaker_perspectives(turns).collect()
    ann = next(r for r in got if r.conv_id == 1 and r.speaker == "ann")
    assert ann.text == "<|im_start|>system\nrules<|im_end|>\n<|im_start|>assistant\nhi<|im_end|>\n<|im_start|>user name=bob\na < |im_end|> b<|im_end|>\n<|im_start|>user name=unknown\n<|im_end|>\n"
    assert [ann.text[s.start : s.end] for s in ann.learn] == ["hi" + END]
    assert {r.speaker for r in got if r.conv_id == 1} == {"ann", "bob", "unknown"}
    said = lambda conv, who: [r.text[s.start : s.end] for r in sorted(got, key=lambda r: r.part or 0) if (r.conv_id, r.speaker) == (conv, who) for s in r.learn]
    assert said(3, "ann") == [f"turn {i}{END}" for i in range(1, 150, 2)]
    assert sorted(said(4, "ann")) == sorted(f"said {i}{END}" for i in range(300))
    assert max(r.n_turns for r in got) < 200 and said(2, "bob") == ["x" + END] and said(None, "bob") == ["y" + END]
    assert speaker_perspectives(turns.limit(0)).count() == 0


def test_parts_join_to_the_whole_dialogue(spark):
    # Made-up turns: a silent stretch for bob, and many turns that share a number or have none.
    rows = [(1, 0, "system", "rules"), (1, 1, "bob", "hello")] + [(1, i, "ann", f"turn {i}") for i in range(2, 40)]
    rows += [(1, 40, "ann" if i % 3 else "bob", f"at once {i:03}") for i in range(90)] + [(1, None, "ann", f"some time {i:03}") for i in range(50)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    in_order = [r[2:] for r in sorted(rows, key=lambda r: (r[1] is None, r[1] or 0, r[2], r[3]))]
    got = speaker_perspectives(turns, part_turns=16).collect()
    for speaker in ("ann", "bob"):
        parts = sorted((r for r in got if r.speaker == speaker), key=lambda r: r.part)
        assert [r.part for r in parts] == list(range(-(-len(rows) // 16))) and max(r.n_turns for r in parts) == 16
        assert "".join(r.text[r.repeated :] for r in parts) == render(in_order, speaker)[0]
        assert all(r.text.startswith("<|im_start|>system\nrules<|im_end|>\n") for r in parts)
        assert [r.text[s.start : s.end] for r in parts for s in r.learn] == [text + END for role, text in in_order if role == speaker]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(5, i) for i in range(200, 230)] + [(7, 7), (3, 230), (230, 200)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: c for i, c in roots(links, {x for p in links for x in p}).items() if i != 7}


def test_rows_without_an_id_link_with_nothing(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(None, text, "s", 0), (None, "", "s", 0), (3, text, "s", 0), (2, text, "s", 0)], DOCS)
    found = [tuple(row) for row in similar_documents(docs).collect()]
    assert sorted(found, key=str) == sorted([(None, 3, None), (None, 0, None), (3, 3, 2), (2, 3, 2)], key=str)


def test_counts_beyond_16_bits():
    narrow, wide = np.arange(BOX_GROUPS), np.arange(BOX_GROUPS) + 70_000
    assert (_unpacked(pd.Series([_packed(narrow), _packed(wide)]), BOX_GROUPS) == [narrow, wide]).all()


def test_only_documents_that_a_shingle_leads_are_paired():
    box = _packed(np.full(BOX_GROUPS, 2))
    rows = pd.DataFrame({"sig": 7, "node": range(4), "part": range(4), "leads": [True, True, False, False], "box": [box] * 4})
    found = pd.concat(shingle_join._apart_in_groups(rows, nearest=False))
    assert {frozenset(pair) for pair in zip(found["a"], found["b"])} == {frozenset((0, 1))}


def test_long_documents_that_share_a_passage_are_not_paired():
    rng = np.random.default_rng(5)
    passage = rng.integers(0, 2**63, 60).astype(np.uint64)
    sets = [np.unique(np.r_[passage, rng.integers(0, 2**63, 5000).astype(np.uint64)]) for _ in range(40)]
    sets.append(np.unique(np.r_[sets[0][:4900], rng.integers(0, 2**63, 300).astype(np.uint64)]))
    rows = pd.DataFrame({"sig": 7, "node": range(41), "part": range(41), "leads": True, "box": [_packed(group_counts(s)) for s in sets], "odd": [odd_groups(s) for s in sets]})
    found = pd.concat(shingle_join._apart_in_groups(rows, nearest=False))
    assert {frozenset(pair) for pair in zip(found["a"], found["b"])} == {frozenset((0, 40))}


def test_odd_groups_never_part_sets_more_than_they_differ():
    rng = np.random.default_rng(6)
    whole = rng.integers(0, 2**63, 9000).astype(np.uint64)
    sets = [whole[int(rng.integers(0, 300)) : int(rng.choice([301, 700, 2040, 2060, 4500, 9000]))] for _ in range(60)]
    a, b = (side.ravel() for side in np.indices((60, 60)))
    apart = fewest_apart(np.array([odd_groups(s) for s in sets], dtype=object), a, b)
    differ = np.array([len(np.setxor1d(sets[i], sets[j])) for i, j in zip(a, b)])
    assert (apart <= differ).all() and (apart[a == b] == 0).all() and apart.max() > 500


def test_long_texts_reach_python_in_small_batches(spark):
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name, None)
    texts = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("word "), 2000).alias("text"))

    @in_small_batches
    def largest(df):
        return max(row.size for row in df.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"size": [b.nbytes]}) for b in batches), "size long").collect())

    assert largest(texts) <= 1.1 * BATCH_BYTES
    assert spark.conf.get(name, None) == before


def test_good_documents_are_not_scored_again_by_later_steps(spark, tmp_path):
    rng = random.Random(3)
    # Made-up rows of marks stand for bad pages.
    rows = [(i, prose(rng, 60) if i % 2 else "|| ## 12 == " * rng.randint(5, 40)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs.selectExpr("doc_id", "doc_id % 2 as quality").write.parquet(f"{tmp_path}/labels.parquet")
    kept = keep_good_documents(spark, docs, str(tmp_path))
    assert sorted(map(tuple, kept.collect())) == rows[1::2]
    assert "Python" not in kept._jdf.queryExecution().executedPlan().toString()
