"""Prove which documents a dataset holds, with a Merkle tree over each source and over all sources.

Every document is a leaf. In each source, the digests of up to three
neighbours are hashed into one, until a single digest stands for the source;
the sources are joined in the same way. A document's proof lists the digests
that stood beside it on the way up: whoever has the document, its proof and
the root can tell whether a single byte was changed.

The tree is built in blocks of ``FAN ** BLOCK_LEVELS`` neighbours. Within a
block, the digits of a document's rank are grouped away one after another,
and each group nests the structs of its members; unfolding such a struct
gives all proofs of the block. The tops of the blocks are the leaves of the
next round, so no task ever holds more than a block, whatever a source's size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkling.llm.common import store

FAN = 3
BLOCK_LEVELS = 6
BLOCK = FAN**BLOCK_LEVELS
DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
NO_PROOF = "cast(array() as array<struct<place: int, others: array<string>>>)"


def document_digest(values: list[Column]) -> Column:
    """SHA-256 over all ``values``, each with its length in bytes, so that no two rows share an encoding; null is ``-``."""

    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, values)), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""

    def up(digest: Column, step: Column) -> Column:
        before, after = F.slice(step["others"], F.lit(1), step["place"]), F.slice(step["others"], step["place"] + 1, F.lit(FAN))
        return F.sha2(F.array_join(F.concat(before, F.array(digest), after), ""), 256)

    return F.aggregate(proof, leaf, up)


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``rank``, counted from 0 in each ``group`` (null is one, too), and ``size``, the group's number of rows.

    The rows are sorted by ranges over all tasks, so a group may hold any share of them.
    """
    at = F.monotonically_increasing_id()
    sorted_rows = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order).withColumn("_at", at)
    sorted_rows = store(sorted_rows.withColumn("_part", F.shiftright("_at", 33)), "sorted-rows")
    heads = sorted_rows.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_in")).agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    # A group has at most one head in each partition.
    heads = heads.selectExpr(
        "*", "sum(_rows) over (partition by _group order by _in) - _rows as _before", "sum(_rows) over (partition by _group) as size"
    )
    joined = sorted_rows.join(heads, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_in")))
    return joined.withColumn("rank", F.col("_before") + F.col("_at") - F.col("_first")).select(*rows.columns, "rank", "size")


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row per ``tree, block`` of ``tree, rank, size, digest, item`` rows, with all its nodes nested in ``top``."""
    digits = [F.expr(f"cast(rank div {FAN**level} % {FAN} as int)").alias(f"digit{level}") for level in range(BLOCK_LEVELS)]
    rows = nodes.select("tree", "size", F.expr(f"rank div {BLOCK}").alias("block"), *digits, F.struct("digest", "item").alias("top"))
    for level in range(BLOCK_LEVELS):
        left = [f"digit{above}" for above in range(level + 1, BLOCK_LEVELS)]
        rows = rows.groupBy("tree", "size", "block", *left).agg(F.array_sort(F.collect_list(F.struct(f"digit{level}", "top"))).alias("kids"))
        joined = F.sha2(F.array_join(F.transform("kids", lambda kid: kid["top"]["digest"]), ""), 256)
        # A tree that is down to one node is complete.
        digest = F.when(F.col("size") > FAN**level, joined).otherwise(F.col("kids")[0]["top"]["digest"])
        rows = rows.select("tree", "size", "block", *left, F.struct(digest.alias("digest"), "kids").alias("top"))
    return rows


def _members(node: Column, level: int, above: Column) -> Column:
    """The ``item, digest, proof`` of each leaf below a nested node; ``above`` is the node's own proof."""
    if level == 0:
        return F.array(F.struct(node["item"].alias("item"), node["digest"].alias("digest"), above.alias("proof")))
    kids = node["kids"]

    def below(kid: Column, place: Column) -> Column:
        others = F.transform(F.filter(kids, lambda _, other: other != place), lambda other: other["top"]["digest"])
        step = F.array(F.struct(place.cast("int").alias("place"), others.alias("others")))
        taken = F.when(F.col("size") > FAN ** (level - 1), step).otherwise(F.expr(NO_PROOF))
        return _members(kid["top"], level - 1, F.concat(taken, above))

    return F.flatten(F.transform(kids, below))


def _proofs(nodes: DataFrame, largest: int, crown: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``item, digest, subroot, root, proof`` of each of the ``nodes``, whose largest tree has ``largest`` of them.

    ``crown`` gets ``tree, digest`` of the finished trees and returns ``tree, subroot, root, proof``.
    """
    blocks = store(_blocks(nodes), "manifest-blocks")
    tops = blocks.select("tree", F.col("block").alias("rank"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("top.digest").alias("digest"))
    same = F.col("tree").eqNullSafe(F.col("_tree"))
    if largest > BLOCK:
        item = F.struct("tree", "rank").alias("item")
        above = _proofs(tops.select("*", item), -(-largest // BLOCK), crown).select(F.col("item.tree").alias("_tree"), F.col("item.rank").alias("_rank"), "subroot", "root", "proof")
        same = same & (F.col("block") == F.col("_rank"))
    else:
        above = crown(tops.select("tree", "digest")).withColumnRenamed("tree", "_tree")
    whole = blocks.join(above, same)
    return whole.select("subroot", "root", F.inline(_members(F.col("top"), BLOCK_LEVELS, F.col("proof"))))


def _finished(trees: DataFrame) -> DataFrame:
    return trees.select("tree", F.col("digest").alias("subroot"), F.col("digest").alias("root"), F.expr(NO_PROOF).alias("proof"))


def _over_sources(subroots: DataFrame) -> DataFrame:
    """Join the trees of all sources, in the order of their names, into one."""
    ranked = numbered(subroots.select(F.lit(0).alias("all"), "tree", "digest"), "all", ["tree"])
    nodes = ranked.select(F.col("all").alias("tree"), "rank", "size", "digest", F.struct("tree").alias("item"))
    proofs = _proofs(nodes, _largest(nodes), _finished)
    return proofs.select(F.col("item.tree").alias("tree"), F.col("digest").alias("subroot"), "root", "proof")


def _largest(nodes: DataFrame) -> int:
    return nodes.agg(F.max("size")).first()[0] or 0


def dataset_manifest(docs: DataFrame, keep: tuple[str, ...] = (), columns: tuple[str, ...] = DOCUMENT_COLUMNS) -> DataFrame:
    """``doc_id, leaf, subroot, root, proof`` and the columns ``keep`` for every row of ``docs``.

    ``leaf`` is the digest of the row's ``columns``, ``subroot`` that of its
    source, ``root`` that of the dataset, all as lower-case hex. ``proof``
    has a step for each level: the digests beside the row's own, and how many
    of them come before it. Leaves are in order of ``doc_id``, a null one
    first, and rows that repeat an id in order of their digests. Documents
    without a source make up a source of their own. An empty table gives no rows.
    """
    leaves = docs.select("doc_id", F.col("source").alias("tree"), document_digest([F.col(c) for c in columns]).alias("digest"), F.struct("doc_id", *(c for c in keep if c != "doc_id")).alias("item"))
    nodes = numbered(store(leaves, "leaves"), "tree", ["doc_id", "digest"]).drop("doc_id")
    proofs = _proofs(nodes, _largest(nodes), _over_sources)
    return proofs.select("item.*", F.col("digest").alias("leaf"), "subroot", "root", "proof")


def verified_documents(docs: DataFrame, received: str = "received_text") -> DataFrame:
    """Check a delivered copy of each document, whose text is in the column ``received``, against the manifest of ``docs``.

    Returns ``doc_id, leaf, subroot, root, proof_sha256`` (a digest of all
    digests in the proof), ``folded_root`` (what follows from the delivered
    copy and the proof) and ``verified``, whether that is the dataset's root.
    """
    copy = document_digest([F.col(received if c == "text" else c) for c in DOCUMENT_COLUMNS])
    manifest = dataset_manifest(docs.select(*DOCUMENT_COLUMNS, copy.alias("received_leaf")), keep=("received_leaf",))
    siblings = F.array_join(F.flatten(F.transform("proof", lambda step: step["others"])), "")
    checked = manifest.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), fold_proof(F.col("received_leaf"), F.col("proof")).alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
