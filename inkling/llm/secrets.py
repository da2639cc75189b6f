"""Find passwords, keys and tokens left in texts.

Three patterns find what looks like a secret by its form. Texts also state
credentials in freer words ("pwd is ..."), where the value may as well be a
placeholder. There the value is judged by how many guesses it would take: the
cheapest way to cut it into common words, dates, repeats, keyboard walks and
single characters. Only a value that is hard to guess is reported.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from math import log10

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkling.llm.common import read_table

ASSIGNED = re.compile(
    r"""(?:[Pp][Aa][Ss][Ss](?:[Ww][Oo][Rr][Dd]|[Ww][Dd])|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"""
    r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_RUN = re.compile(r"[0-9a-f]{24,}")
# Other ways to introduce a credential; the value ends at white space or a quote.
IN_CONTEXT = re.compile(
    r"""\b(?:pwd|pass|passphrase|passcode|password|passwd|credentials?|private[ _-]?key|access[ _-]?key|api[ _-]?key|secret|token|bearer)"""
    r"""["']?(?:\x20*(?:[:=]|=>)\x20*|\x20+(?:is|was)\x20+)["'`]?([^\s"'`,;<>]{6,})""",
    re.IGNORECASE | re.ASCII,
)
KINDS = ("assign", "access", "hex", "guess")
# Values that take fewer guesses than ten to this power pass as placeholders.
HARD_TO_GUESS = 10.0

# Words that guessing starts with, the most common first.
COMMON_WORDS = """password qwerty abc letmein admin welcome monkey dragon master login iloveyou princess sunshine football
baseball shadow superman batman trustno hello freedom whatever secret test user guest root changeme default example
sample temp temporary demo public private access pass token key server system computer internet service data database
backup office company summer winter spring autumn monday friday january february march april june july august september
october november december love money happy flower cookie orange banana apple cherry coffee pepper ginger silver golden
diamond purple yellow green black white blue red tiger lion eagle falcon hunter ranger soccer hockey tennis michael
jennifer jordan thomas robert daniel andrew joshua charlie george william jessica ashley amanda nicole the and for you
your this that with none null undefined placeholder insert here value string redacted hidden""".split()
KEYBOARD_ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz", "0123456789")

_RANK = {word: rank for rank, word in reversed(list(enumerate(COMMON_WORDS, 1)))}
_LONGEST = max(map(len, COMMON_WORDS))
_STEPS = {pair for row in KEYBOARD_ROWS for a, b in zip(row, row[1:]) for pair in (a + b, b + a)}
_DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")


def log10_guesses(value: str) -> float:
    """The power of ten of the guesses that the cheapest cut of ``value`` takes.

    The cost of a cut is the product over its spans: a common word costs its
    rank (twice that with capitals), a date the days or years it could mean, a
    repeat or a keyboard walk of three or more characters, taken from where it
    begins, its length times its possible beginnings, and any other character
    a factor of ten. An empty value costs nothing.
    """
    lower = value.lower()
    if len(lower) != len(value):  # a few letters grow in lower case
        lower = value
    best = [0.0] * (len(value) + 1)
    same = walk = 0
    dates: dict[int, list[tuple[int, float]]] = {}
    for end in range(1, len(value) + 1):
        at = end - 1
        if value[at].isdigit():
            for stop in range(at + 4, min(at + 10, len(value)) + 1):
                if _DATE.fullmatch(value, at, stop):
                    dates.setdefault(stop, []).append((at, log10(200 if stop - at == 4 else 73_000)))
        if at and value[at] != value[at - 1]:
            same = at
        if at and lower[at - 1 : end] not in _STEPS:
            walk = at
        cost = best[at] + 1.0
        if end - same >= 3:
            cost = min(cost, best[same] + log10(95 * (end - same)))
        if end - walk >= 3:
            cost = min(cost, best[walk] + log10(100 * (end - walk)))
        for start in range(max(0, end - _LONGEST), end - 2):
            if rank := _RANK.get(lower[start:end]):
                cost = min(cost, best[start] + log10(rank if value[start:end].islower() else 2 * rank))
        for start, guesses in dates.pop(end, ()):
            cost = min(cost, best[start] + guesses)
        best[end] = cost
    return best[-1]


def find_secrets(text: str | None, hard: float = HARD_TO_GUESS) -> list[tuple[str, int, int, float]]:
    """``(kind, start, end, log10_guesses)`` of every secret in ``text``, by start, then kind."""
    if not text:
        return []
    found = [("assign", *m.span(), log10_guesses(m[1])) for m in ASSIGNED.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span(), log10_guesses(m[0])) for m in ACCESS_KEY.finditer(text)]
    found += [("hex", *m.span(), log10_guesses(m[0])) for m in HEX_RUN.finditer(text)]
    known = sorted((start, end) for _, start, end, _ in found)
    starts, reached = [start for start, _ in known], list(accumulate((end for _, end in known), max))
    for m in IN_CONTEXT.finditer(text):
        start, end = m.span(1)
        # Of the known spans that begin before this value ends, the one that reaches furthest decides.
        before = bisect_left(starts, end)
        if not (before and reached[before - 1] > start) and (cost := log10_guesses(m[1])) >= hard:
            found.append(("guess", start, end, cost))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def scan_secrets(docs: DataFrame, hard: float = HARD_TO_GUESS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: its id and ``secrets``, an array of ``kind, start, end, log10_guesses``.

    Positions count characters, the end is exclusive. A null or empty text has
    no secrets. Texts are scanned whole, where they lie, without a shuffle.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ("kind", "start", "end", "log10_guesses")
        for batch in batches:
            batch["secrets"] = [[dict(zip(names, s)) for s in find_secrets(text, hard)] for text in batch.pop("text")]
            yield batch

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        scan, f"id {id_type}, secrets array<struct<kind: string, start: long, end: long, log10_guesses: double>>"
    ).withColumnRenamed("id", id_col)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document.

    ``base_sha256`` is a checksum of the places found by form alone.
    """
    found = scan_secrets(read_table(spark, tables_dir, "documents"))
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(places(F.filter("secrets", lambda s: s["kind"] != "guess")).cast("binary"), 256).alias("base_sha256"),
        places(F.col("secrets")).alias("spans"),
        count("guess").alias("n_guess"),
    )
