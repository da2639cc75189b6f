"""Properties of the tokenizer on generated texts: equal to the plain rules, independent of partitioning."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import brute
from inkling.operators import counts, tokens

# Pieces chosen to hit the rules' edges: separators that do not split, stop
# words in several cases, punctuation, non-ASCII letters and a replacement character.
PIECES = [" ", "  ", "\n", "\r\n", "\t", "\u00a0", "\ufeff", "\x00", "-", "--", ",", ".", "'",
          "the", "The", "THE", "a", "An", "in", "at", "by", "of", "then", "because",
          "cat", "Cat", "x", "3.14", "foo_bar", "café", "日本", "\ufffd", "İn", "ǅ"]

texts = st.lists(st.lists(st.sampled_from(PIECES), max_size=12).map("".join), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts)
def test_tokens_follow_the_rules(spark, batch):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "id int, text string")
    rows = tokens.tokenize(df, with_position=True).collect()
    got = {}
    for r in sorted(rows, key=lambda r: (r.id, r.position)):
        got.setdefault(r.id, []).append(r.token)
    for i, t in enumerate(batch):
        assert got.get(i, []) == brute.tokens(t)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts, st.integers(min_value=1, max_value=7))
def test_counts_do_not_depend_on_partitioning(spark, batch, parts):
    df = spark.createDataFrame([(t,) for t in batch], "text string")
    one = {r.name: r["count"] for r in counts.count_per_element(tokens.tokenize(df.coalesce(1))).collect()}
    many = {r.name: r["count"] for r in counts.count_per_element(tokens.tokenize(df.repartition(parts))).collect()}
    exp = Counter(tok for t in batch for tok in brute.tokens(t))
    assert one == many == dict(exp)
    assert sum(one.values()) == sum(len(brute.tokens(t)) for t in batch)
