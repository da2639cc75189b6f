"""Token rules on hand-written texts, including the odd cases of the rules."""

import pytest

import brute
from inkling.operators import tokens

CASES = [
    ("The cat sat in the hat", ["cat", "sat", "hat"]),
    ("A an THE of Then because by in at", []),
    ("one\ntwo\tthree four", ["onetwothree", "four"]),
    ("x\u00a0y", ["xy"]),
    ("the, end (of) it.", ["the", "end", "of", "it"]),
    ("end the\n", ["end", "the"]),
    ("\ufeffThe x", ["The", "x"]),
    ("Cat cat CAT", ["Cat", "cat", "CAT"]),
    ("x  y", ["x", "", "y"]),
    (" x", ["", "x"]),
    ("well -- done", ["well", "", "done"]),
    ("don't re-run foo_bar 3.14", ["dont", "rerun", "foo_bar", "314"]),
    ("café naïve 日本語", ["caf", "nave", ""]),
    ("İn", ["n"]),
    ("x  ", ["x"]),
    ("x \n", ["x", ""]),
    ("\u00a0", [""]),
    (" \t\n", []),
    ("   ", []),
    ("", []),
    (None, []),
]


@pytest.fixture(scope="module")
def tokenized(spark):
    rows = [(i, t) for i, (t, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "id int, text string")
    out = tokens.tokenize(df, with_position=True).collect()
    got = {}
    for r in sorted(out, key=lambda r: (r.id, r.position)):
        got.setdefault(r.id, []).append(r.token)
    return got


@pytest.mark.parametrize("i", range(len(CASES)))
def test_token_cases(tokenized, i):
    text, expected = CASES[i]
    assert tokenized.get(i, []) == expected
    assert brute.tokens(text) == expected


def test_validation_and_blank_rules(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, " "), (4, "ok"), (5, "\u00a0"), (6, "\ufeff")], "id int, text string")
    errors = {r.id: r.error for r in tokens.validate_documents(df).collect()}
    assert errors == {1: "Empty Text was passed", 2: "Empty Text was passed", 3: None, 4: None, 5: None, 6: None}
    kept = sorted(r.id for r in tokens.drop_blank_documents(df).collect())
    assert kept == [4, 5, 6]


def test_stop_word_counts_cover_every_word(spark):
    df = spark.createDataFrame([("The the, THE a An x",)], "text string")
    got = {r.stop_word: r.dropped for r in tokens.stop_piece_counts(df).collect()}
    assert got["the"] == 2 and got["a"] == 1 and got["an"] == 1 and got["by"] == 0
    assert len(got) == 9


def test_positions_keep_empty_pieces(spark):
    df = spark.createDataFrame([(1, " a  b")], "id int, text string")
    rows = tokens.split_tokens(df).orderBy("position").collect()
    assert [(r.position, r.piece) for r in rows] == [(0, ""), (1, "a"), (2, ""), (3, "b")]
