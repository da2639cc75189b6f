import hashlib

import pytest

from inkling.llm import manifest
from inkling.llm.manifest import dataset_manifest, fold_proof, verified_documents
from pyspark.sql import functions as F

# All texts here are made up for the tests.
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received_text string, leaf int"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The root over ``nodes`` and, for each of them, the digests before and after its own on the way up."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 3, len(nodes))) for k in range(0, len(nodes), 3)]
        for run in runs:
            for at in run:
                for i in below[at]:
                    paths[i].append(([nodes[k] for k in run if k < at], [nodes[k] for k in run if k > at]))
        nodes, below = [sha(*(nodes[k] for k in run)) for run in runs], [sum((below[k] for k in run), []) for run in runs]
    return nodes[0], paths


def expected(rows):
    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        own = sorted(sources[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r[:5])))
        trees[name] = own, *tree([leaf(*row[:5]) for row in own])
    root, tops = tree([trees[name][1] for name in names])
    out = []
    for name, top in zip(names, tops):
        own, subroot, paths = trees[name]
        for row, path in zip(own, paths):
            folded = leaf(*row[:4], row[5])
            for before, after in path + top:
                folded = sha(*before, folded, *after)
            proof = sha(*(digest for before, after in path + top for digest in before + after))
            out.append((row[0], leaf(*row[:5]), subroot, root, proof, folded, folded == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_matches_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 3**levels)
    rows = [(i * 7 % 211, "hot", "en", i, f"text {i}\n", f"text {i}" if i % 3 else f"text {i}\n", 0) for i in range(100)]
    rows += [(1000 + i, f"s{i % 11}é", None, None, None if i % 2 else "", None if i % 4 else "", 0) for i in range(45)]
    rows += [(2000, "alone", "x", 1, "y", "y", 0), (None, None, None, None, None, None, 0), (None, None, "a", 2, "b", "b", 0), (5, None, "a", 2, "b", "c", 0), (5, None, "a", 2, "b", "c", 0)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(6)
    found = sorted((tuple(row) for row in verified_documents(docs).collect()), key=str)
    assert found == expected(rows)


def test_proofs_hold_and_small_tables(spark):
    docs = spark.createDataFrame([(i, "s", "en", 1, str(i), "", 0) for i in range(8)], SCHEMA)
    rows = dataset_manifest(docs, keep=("lang",))
    assert rows.columns == ["doc_id", "lang", "leaf", "subroot", "root", "proof"]
    assert rows.where(fold_proof(F.col("leaf"), F.col("proof")) == F.col("root")).count() == 8
    assert dataset_manifest(docs.limit(0)).collect() == []
    only = dataset_manifest(docs.where("doc_id = 3")).first()
    assert only.leaf == only.subroot == only.root and only.proof == []
