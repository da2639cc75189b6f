"""Text reports against plain-Python versions over the small tables and the odd copy."""

import math
from collections import Counter, defaultdict
from datetime import timezone

import pytest

import brute
from inkling.reports import landing, words

DIRS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=DIRS)
def case(request, data_root):
    d = f"{data_root}/{request.param}"
    files = brute.pending_files(d)
    per_file = {r["file_id"]: Counter(brute.tokens(brute.text_of(r))) for r in files}
    return d, files, per_file


def as_dict(df, key, value):
    return {tuple(r[k] for k in key) if len(key) > 1 else r[key[0]]: r[value] for r in df.collect()}


def utc(ts):
    return ts.replace(tzinfo=timezone.utc) if ts.tzinfo is None else ts.astimezone(timezone.utc)


def test_pending_counts(spark, case):
    d, files, per_file = case
    exp = sum(per_file.values(), Counter())
    assert as_dict(words.word_count_all_pending(spark, d), ["name"], "count") == dict(exp)


def test_count_over_all_objects(spark, case):
    d = case[0]
    rows = [r for r in brute.distinct_by(brute.load(d, "inbox_files"), "file_id") if not r["path"].endswith("/")]
    exp = brute.counts(brute.text_of(r) for r in rows)
    assert as_dict(words.count_per_element(spark, d), ["name"], "count") == dict(exp)


def test_per_file_and_stats(spark, case):
    d, files, per_file = case
    exp = {(f, n): c for f, cnt in per_file.items() for n, c in cnt.items()}
    assert as_dict(words.word_count_per_file(spark, d), ["file_id", "name"], "count") == exp
    stats = {r.file_id: (r.tokens, r.names, r.empty_tokens) for r in words.file_token_stats(spark, d).collect()}
    assert stats == {f: (sum(c.values()), len(c), c.get("", 0)) for f, c in per_file.items()}


def test_per_source_and_day(spark, case):
    d, files, per_file = case
    by_source, by_day = Counter(), Counter()
    for r in files:
        for n, c in per_file[r["file_id"]].items():
            by_source[(r["source"], n)] += c
            by_day[(utc(r["modified_at"]).date(), n)] += c
    assert as_dict(words.word_count_per_source(spark, d), ["source", "name"], "count") == dict(by_source)
    assert as_dict(words.word_count_per_day(spark, d), ["day", "name"], "count") == dict(by_day)


def test_document_frequency_and_index(spark, case):
    d, files, per_file = case
    df = Counter(n for c in per_file.values() for n in c)
    assert as_dict(words.document_frequency(spark, d), ["name"], "files") == dict(df)
    index = defaultdict(list)
    for f in sorted(per_file):
        for n in per_file[f]:
            if n:
                index[n].append(f)
    assert {r.name: list(r.file_ids) for r in words.inverted_index(spark, d).collect()} == dict(index)


def test_rankings(spark, case):
    d, files, per_file = case
    total = sum(per_file.values(), Counter())
    ranked = sorted(total.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-32-be")))[:100]
    got = [(r.rank, r.name, r["count"]) for r in words.top_words(spark, d).orderBy("rank").collect()]
    assert got == [(i + 1, n, c) for i, (n, c) in enumerate(ranked)]
    by_source = defaultdict(Counter)
    for r in files:
        by_source[r["source"]].update({n: c for n, c in per_file[r["file_id"]].items() if n})
    exp = {}
    for s, cnt in by_source.items():
        for i, (n, c) in enumerate(sorted(cnt.items(), key=lambda kv: (-kv[1], kv[0]))[:10]):
            exp[(s, i + 1)] = (n, c)
    got = {(r.source, r.rank): (r.name, r["count"]) for r in words.top_words_per_source(spark, d).collect()}
    assert got == exp


def test_tfidf(spark, case):
    d, files, per_file = case
    nonempty = {f: Counter({n: c for n, c in cnt.items() if n}) for f, cnt in per_file.items()}
    nonempty = {f: c for f, c in nonempty.items() if c}
    n_files = len(nonempty)
    df = Counter(n for c in nonempty.values() for n in c)
    exp = {}
    for f, cnt in nonempty.items():
        tot = sum(cnt.values())
        scored = sorted(((c / tot * math.log(n_files / df[n]), n) for n, c in cnt.items()), key=lambda x: (-x[0], x[1]))
        for i, (s, n) in enumerate(scored[:5]):
            exp[(f, i + 1)] = (n, s)
    got = {(r.file_id, r.rank): (r.name, r.score) for r in words.tfidf_keywords(spark, d).collect()}
    assert got.keys() == exp.keys()
    for k in exp:
        assert got[k][0] == exp[k][0] or math.isclose(got[k][1], exp[k][1], rel_tol=1e-9)
        assert math.isclose(got[k][1], exp[k][1], rel_tol=1e-9, abs_tol=1e-12)


def test_vocabulary_and_candidates(spark, case):
    d, files, per_file = case
    first = {}
    for r in files:
        for n in per_file[r["file_id"]]:
            key = (utc(r["modified_at"]), r["file_id"])
            if n not in first or key < first[n]:
                first[n] = key
    got = {r.name: (utc(r.first_seen), r.first_file_id, r.first_day) for r in words.vocabulary_first_seen(spark, d).collect()}
    assert got == {n: (t, f, t.date()) for n, (t, f) in first.items()}
    with_tokens = [c for c in per_file.values() if c]
    dfc = Counter(n for c in with_tokens for n in c if n)
    exp = {n: (k, k / len(with_tokens)) for n, k in dfc.items() if k >= len(with_tokens) / 2}
    got = {r.name: (r.files, r.share) for r in words.stop_word_candidates(spark, d).collect()}
    assert got == exp


def test_case_variants(spark, case):
    d, files, per_file = case
    total = sum(per_file.values(), Counter())
    groups = defaultdict(list)
    for n in total:
        groups[n.lower()].append(n)
    exp = {k: (sorted(v), sum(total[x] for x in v)) for k, v in groups.items() if len(v) >= 2}
    got = {r.folded: (list(r.spellings), r.total) for r in words.case_variant_groups(spark, d).collect()}
    assert got == exp


def test_piece_audits(spark, case):
    d, files, _ = case
    drops, fused, lossy = Counter(), {}, {}
    for r in files:
        ps = brute.pieces(brute.text_of(r))
        kept = [p for p in ps if p.lower() not in brute.STOP]
        drops.update(p.lower() for p in ps if p.lower() in brute.STOP)
        nf = sum(1 for p in kept if any(ch in p for ch in "\n\r\t"))
        if nf:
            fused[r["file_id"]] = nf
        na = [p for p in kept if any(ord(ch) > 0x7F for ch in p)]
        if na:
            lossy[r["file_id"]] = (len(na), sum(1 for p in na if not brute.NON_WORD.sub("", p)))
    got = {r.stop_word: r.dropped for r in words.stop_word_drops(spark, d).collect()}
    assert got == {w: drops.get(w, 0) for w in brute.STOP}
    assert as_dict(words.fused_line_pieces(spark, d), ["file_id"], "fused") == fused
    assert {r.file_id: (r.pieces, r.emptied) for r in words.non_ascii_loss(spark, d).collect()} == lossy


def test_unique_content(spark, case):
    d, files, _ = case
    seen = {}
    for r in sorted(files, key=lambda r: r["file_id"]):
        seen.setdefault(r["content"], r)
    exp = brute.counts(brute.text_of(r) for r in seen.values())
    assert as_dict(words.word_count_unique_content(spark, d), ["name"], "count") == dict(exp)


def test_text_stages(spark, case):
    d, files, _ = case
    texts = {r["file_id"]: brute.text_of(r) for r in files}
    got = {r.file_id: r.text for r in landing.read_whole_files(spark, d).collect()}
    assert got == texts
    assert {r.file_id for r in landing.drop_blank_documents(spark, d).collect()} == {f for f, t in texts.items() if not brute.is_blank(t)}
    errors = {r.file_id: r.error for r in landing.validate_documents(spark, d).collect()}
    assert errors == {f: ("Empty Text was passed" if t == "" else None) for f, t in texts.items()}
    pieces = {(f, i): p for f, t in texts.items() for i, p in enumerate(brute.pieces(t))}
    assert {(r.file_id, r.position): r.piece for r in landing.split_tokens(spark, d).collect()} == pieces
    kept = {k: p for k, p in pieces.items() if p.lower() not in brute.STOP}
    assert {(r.file_id, r.position): r.piece for r in landing.remove_stop_words(spark, d).collect()} == kept
    stripped = {k: brute.NON_WORD.sub("", p) for k, p in kept.items()}
    assert {(r.file_id, r.position): r.token for r in landing.strip_non_word(spark, d).collect()} == stripped


def test_invalid_utf8(spark, case):
    d, files, _ = case
    import gzip

    bad = set()
    for r in files:
        data = r["content"]
        if r["path"].endswith(".gz"):
            data = gzip.decompress(data)
        try:
            data.decode("utf-8")
        except UnicodeDecodeError:
            bad.add(r["file_id"])
    assert {r.file_id for r in landing.invalid_utf8_files(spark, d).collect()} == bad


def test_approximations(spark, case):
    d, files, per_file = case
    total = sum(per_file.values(), Counter())
    est = words.approx_distinct_names(spark, d).first().estimate
    assert abs(est - len(total)) <= 0.05 * len(total)
    t = sum(total.values())
    got = as_dict(words.approx_top_names(spark, d), ["name"], "est_count")
    for n, c in total.items():
        if c >= 0.01 * t:
            assert n in got
        if c < 0.009 * t:
            assert n not in got
    for n, e in got.items():
        assert abs(e - total[n]) <= 0.001 * t
    values = sorted(sum(c.values()) for c in per_file.values())

    def exact(p):
        p = min(max(p, 0.0), 1.0)
        k = max(math.ceil(p * len(values)), 1)
        return values[k - 1]

    for r in words.approx_tokens_per_file_quantiles(spark, d).collect():
        assert exact(r.q - 0.01) <= r.tokens <= exact(r.q + 0.01)
