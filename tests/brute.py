"""Plain-Python versions of the word count, used to check the Spark operators.

They read the tables with pyarrow and follow the rules literally, one object
at a time, so they are only fit for the small test tables.
"""

from __future__ import annotations

import gzip
import re
from collections import Counter

import pyarrow.parquet as pq

STOP = {"a", "an", "the", "of", "then", "because", "by", "in", "at"}
NON_WORD = re.compile(r"[^A-Za-z0-9_]")


def load(tables_dir, name, columns=None):
    return pq.read_table(f"{tables_dir}/{name}.parquet", columns=columns).to_pylist()


def distinct_by(rows, key):
    seen = {}
    for r in rows:
        seen.setdefault(r[key], r)
    return list(seen.values())


def ingestable(path):
    return not path.endswith("/") and "/processed/" not in path


def text_of(row):
    data = row["content"]
    if row["path"].endswith(".gz") and data.startswith(b"\x1f\x8b"):
        data = gzip.decompress(data)
    return data.decode("utf-8", "replace")


def is_blank(text):
    return all(ord(c) <= 0x20 for c in text)


def java_split_space(text):
    parts = text.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def pieces(text):
    if text is None or is_blank(text):
        return []
    return java_split_space(text)


def tokens(text):
    return [NON_WORD.sub("", p) for p in pieces(text) if p.lower() not in STOP]


def pending_files(tables_dir):
    rows = load(tables_dir, "inbox_files")
    return [r for r in distinct_by(rows, "file_id") if ingestable(r["path"])]


def counts(texts):
    c = Counter()
    for t in texts:
        c.update(tokens(t))
    return c
