"""Group documents whose sets of five-word shingles are at least 80% alike.

Two such sets must share one of their rarest shingles, which the smaller set has
among its very rarest, so only documents that do are ever compared. Shingles are also hashed into a few groups; the counts
per group make each document a point, and the smaller counts of two points add
up to the most that the documents can share. An R-tree over the points finds
those that can share enough. Each document also has a bit for each of many more
groups, which says whether it has an odd number of shingles there. Where two
documents' bits differ, one has a shingle that the other lacks, so many such
bits part them. Only what is left is compared shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType

from inkling.llm.common import in_small_batches, list_column, mixed, read_table, sequence_hashes, shared_keys, sliced, store, word_hashes
from inkling.llm.components import connected_components
from inkling.operators.objects import broadcast_if_small

SHINGLE = 5
# Documents link when 100 * shared >= SIMILAR * all.
SIMILAR = 80
# Groups of shingles whose counts the trees keep.
BOX_GROUPS = 32
# The fewest groups that have a bit each; larger sets have more, of two shingles or fewer.
ODD_GROUPS = 512
# Shingles known to be frequent come last in the order of rarity. Any such list
# gives the same result; a longer one compares fewer documents.
FREQUENT = 1 << 17
FREQUENT_IN_BATCH = 8
PAIRS_AT_ONCE = 1 << 18
# Documents of a group that one tree holds; larger groups are dealt into blocks, and every two blocks get a tree.
BLOCK = 50_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def enough(shared: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether sets of ``a`` and ``b`` elements with ``shared`` in common are alike."""
    return 100 * shared >= SIMILAR * (a + b - shared)


def shingle_set(hashes: np.ndarray) -> np.ndarray:
    """Distinct shingles in order. A shorter text is one shingle, an empty one has none."""
    if 0 < len(hashes) < SHINGLE:
        return mixed(sequence_hashes(hashes, len(hashes)) + np.uint64(len(hashes)))
    return np.unique(sequence_hashes(hashes, SHINGLE))


def _sets(batch: pa.RecordBatch) -> list[np.ndarray]:
    hashes, offsets = list_column(batch, "words")
    return [shingle_set(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]


def _node(shingles: np.ndarray) -> int:
    """One number for equal sets."""
    with np.errstate(over="ignore"):
        return int(mixed(np.array([mixed(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))], dtype=np.uint64)).view(np.int64)[0])


def group_counts(shingles: np.ndarray, groups: int = BOX_GROUPS) -> np.ndarray:
    """How many shingles fall into each of ``groups`` (a power of two) equal ranges of hashes."""
    shift = np.uint64(65 - groups.bit_length())
    return np.bincount((shingles >> shift).astype(np.int64), minlength=groups)


def _packed(counts: np.ndarray) -> bytes:
    """Counts in 16 bits each, or in 32 if one of them needs it."""
    return counts.astype("<u2" if counts.max() < 1 << 16 else "<u4").tobytes()


def _unpacked(points: pd.Series, groups: int) -> np.ndarray:
    """A row of counts for each point that ``_packed`` made."""
    if (points.map(len) == 2 * groups).all():
        return np.frombuffer(b"".join(points), dtype="<u2").reshape(-1, groups)
    return np.stack([np.frombuffer(point, dtype=f"<u{len(point) // groups}").astype(np.uint32) for point in points])


def odd_groups(shingles: np.ndarray) -> bytes:
    """A bit for each group of shingles with equal last digits: whether their number is odd."""
    groups = max(ODD_GROUPS, 1 << (len(shingles) // 2).bit_length())
    counts = np.bincount((shingles & np.uint64(groups - 1)).astype(np.int64), minlength=groups)
    return np.packbits(counts.astype("u1") & 1).tobytes()


def fewest_apart(odd: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each pair of places (``a``, ``b``) in ``odd``, a number of shingles that only one of the two sets has, or fewer."""
    widths = np.fromiter(map(len, odd), dtype=np.int64, count=len(odd))
    least, apart = np.minimum(widths[a], widths[b]), np.zeros(len(a), dtype=np.int64)
    for width in np.unique(least):
        pairs = np.flatnonzero(least == width)
        used, places = np.unique(np.r_[a[pairs], b[pairs]], return_inverse=True)
        # The bits of a larger set are folded to the groups of the smaller one.
        bits = np.stack([np.bitwise_xor.reduce(np.frombuffer(odd[i], dtype="<u8").reshape(-1, width // 8)) for i in used])
        x, y = places[: len(pairs)], places[len(pairs) :]
        for i in range(0, len(pairs), 4096):
            apart[pairs[i : i + 4096]] = np.bitwise_count(bits[x[i : i + 4096]] ^ bits[y[i : i + 4096]]).sum(1, dtype=np.int64)
    return apart


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document, and one that is marked ``frequent`` for each shingle that many documents of a batch have."""
    for batch in sliced(batches, "words"):
        sets = _sets(batch)
        common, counts = np.unique(np.concatenate([*sets, np.empty(0, dtype=np.uint64)]), return_counts=True)
        common, counts = common[counts >= FREQUENT_IN_BATCH], counts[counts >= FREQUENT_IN_BATCH]
        docs = pa.concat_arrays([batch.column("doc_id"), pa.nulls(len(common), pa.int64())])
        sizes = np.r_[np.array([len(s) for s in sets], dtype=np.int64), counts]
        nodes = np.r_[np.array([_node(s) for s in sets], dtype=np.int64), common.view(np.int64)]
        boxes = pa.array([_packed(group_counts(s)) for s in sets] + [None] * len(common), pa.binary())
        odd = pa.array([odd_groups(s) for s in sets] + [None] * len(common), pa.binary())
        frequent = pa.array(np.arange(len(nodes)) >= len(sets))
        yield pa.RecordBatch.from_arrays([docs, pa.array(sizes), pa.array(nodes), boxes, odd, frequent], names=["doc_id", "n", "node", "box", "odd", "frequent"])


def rarest(shingles: np.ndarray, frequent: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """The shingles of which any alike set has at least one among its own rarest."""
    if not len(shingles):
        return shingles
    at = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1) if len(frequent) else None
    order = np.zeros(len(shingles), dtype=np.int64) if at is None else np.where(frequent[at] == shingles, rank[at], 0)
    size = len(shingles) - -(-SIMILAR * len(shingles) // 100) + 1
    return shingles[np.lexsort((shingles, order))[:size]]


def leading(size: int) -> int:
    """How many of the rarest shingles of a set of ``size`` are enough to meet every alike set that is no smaller.

    Sets of n and m >= n elements are alike only if they share 2n * SIMILAR / (100 + SIMILAR) or more.
    The rarest shingle that they share is then among these of the smaller set, and among the ``rarest`` of the other.
    """
    return size - -(-2 * SIMILAR * size // (100 + SIMILAR)) + 1 if size else 0


class CountTrees:
    """An R-tree over the count vectors of each group: a box keeps its largest counts and the range of its totals.

    ``groups`` numbers the group of each point from 0. The trees of all groups
    are built and searched together, as most groups are small.
    """

    def __init__(self, points: np.ndarray, groups: np.ndarray, fan_out: int = 16):
        self.points, self.groups, self.totals = points, groups, points.sum(1, dtype=np.int64)
        # Neighbours in a tree have like totals, then like counts.
        self.order = np.lexsort((points.argmax(1), self.totals, groups))
        tops, low, high, group = points[self.order], self.totals[self.order], self.totals[self.order], groups[self.order]
        children = np.zeros(len(tops) + 1, dtype=np.int64)
        self.levels = [(tops, low, high, children)]
        while len(group) > len(np.unique(group)):
            place = np.arange(len(group)) - np.searchsorted(group, group)
            starts = np.flatnonzero(place % fan_out == 0)
            children = np.r_[starts, len(group)]
            tops, low, high = np.maximum.reduceat(tops, starts), np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            group = group[starts]
            self.levels.append((tops, low, high, children))

    def search(self, asking: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs (asking point, point of its group) that the counts allow to be alike, and the most each can share."""
        query, box = asking, self.groups[asking]
        for depth in range(len(self.levels) - 1, -1, -1):
            tops, low, high, children = self.levels[depth]
            total = self.totals[query]
            fits = (100 * high[box] >= SIMILAR * total) & (100 * total >= SIMILAR * low[box])
            query, box = query[fits], box[fits]
            blocks = (slice(i, i + 4096) for i in range(0, len(query), 4096))
            most = [np.minimum(self.points[query[some]], tops[box[some]]).sum(1, dtype=np.int64) for some in blocks]
            most = np.concatenate([*most, np.empty(0, dtype=np.int64)])
            fits = enough(most, self.totals[query], low[box])
            query, box, most = query[fits], box[fits], most[fits]
            if depth:
                first, size = children[box], children[box + 1] - children[box]
                query = np.repeat(query, size)
                box = np.arange(len(query)) + np.repeat(first - np.cumsum(size) + size, size)
        return query, self.order[box], most


def _apart_in_groups(rows: pd.DataFrame, nearest: bool) -> Iterator[pd.DataFrame]:
    """Pairs of different components that share ``sig`` and may be alike: node ``a``, node ``b`` of component ``part``, and the most they share.

    With ``nearest``, only the likeliest ``b`` for a document and component.
    """
    points = _unpacked(rows["box"], BOX_GROUPS)
    nodes, parts, groups = rows["node"].to_numpy(), rows["part"].to_numpy(), pd.factorize(rows["sig"])[0]
    leads = rows["leads"].to_numpy(bool)
    # Documents of a group's largest component need not look for others: those look for them.
    sizes = pd.DataFrame({"group": groups, "part": parts}).value_counts(sort=False).rename("n").reset_index()
    largest = sizes.sort_values(["group", "n"]).drop_duplicates("group", keep="last")["part"].to_numpy()
    asking = np.flatnonzero(parts != largest[groups])
    trees = CountTrees(points, groups)
    # The more documents a group has, the fewer are searched at once.
    step = np.cumsum(np.bincount(groups)[groups[asking]]) // PAIRS_AT_ONCE
    for some in np.split(asking, np.flatnonzero(np.diff(step)) + 1):
        query, point, most = trees.search(some)
        # The rarest shingle that two alike sets share leads the smaller one, or both if they are of one size.
        n, m = trees.totals[query], trees.totals[point]
        apart = (parts[query] != parts[point]) & (leads[query] | (n > m)) & (leads[point] | (m > n))
        query, point, most = query[apart], point[apart], most[apart]
        if "odd" in rows:
            total = trees.totals[query] + trees.totals[point]
            most = np.minimum(most, (total - fewest_apart(rows["odd"].to_numpy(), query, point)) // 2)
            fits = enough(most, total, 0)
            query, point, most = query[fits], point[fits], most[fits]
        pairs = pd.DataFrame({"query": query, "a": nodes[query], "b": nodes[point], "part": parts[point], "share": most / (trees.totals[query] + trees.totals[point])})
        if nearest:
            pairs = pairs.sort_values("share", ascending=False, kind="stable").drop_duplicates(["query", "part"])
        yield pairs.drop(columns="query").drop_duplicates(["a", "b"])


def _search_groups(nearest: bool):
    """A step over rows in order of ``sig`` that searches each group of documents with that shingle."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Rows of the latest group, which may go on in the next batch.
        waiting: list[pd.DataFrame] = []
        for batch in batches:
            if not len(batch):
                continue
            goes_on = batch["sig"] == batch["sig"].iloc[-1]
            if not (waiting and goes_on.all() and waiting[0]["sig"].iloc[0] == batch["sig"].iloc[0]):
                ready = pd.concat([*waiting, batch[~goes_on]], ignore_index=True)
                waiting = []
                if len(ready):
                    yield from _apart_in_groups(ready, nearest)
            waiting.append(batch[goes_on])
        if waiting:
            yield from _apart_in_groups(pd.concat(waiting, ignore_index=True), nearest)

    return search


def _in_blocks(rows: DataFrame) -> DataFrame:
    """The ``rows`` with groups of over ``BLOCK`` documents split, so that any two documents of a group still meet in one.

    Such a group is dealt into blocks by document, and every two blocks form a
    group of their own, named by a new ``sig``.
    """
    large = rows.groupBy("sig").agg(F.ceil(F.count("*") / F.lit(BLOCK)).alias("blocks")).where("blocks > 1")
    dealt = rows.join(broadcast_if_small(store(large, "large-groups")), "sig", "left")
    own, other = F.pmod(F.xxhash64("node"), F.col("blocks")), F.col("other")
    meets = F.when(F.col("blocks").isNull(), F.array(F.lit(None).cast("long"))).otherwise(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    # With several blocks, a block also meets itself wherever it meets another.
    meets = F.when(F.col("blocks") > 1, F.filter(meets, lambda block: block != own)).otherwise(meets)
    dealt = dealt.select("*", F.explode(meets).alias("other"))
    sig = F.when(other.isNull(), F.col("sig")).otherwise(F.xxhash64("sig", F.least(own, other), F.greatest(own, other)))
    return dealt.select(sig.alias("sig"), "part", "node", "leads")


@F.pandas_udf(BooleanType())
def _alike(a: pd.Series, b: pd.Series) -> pd.Series:
    def test(x: bytes, y: bytes) -> bool:
        x, y = np.frombuffer(x, dtype=np.uint64), np.frombuffer(y, dtype=np.uint64)
        both = np.concatenate([x, y])
        both.sort()
        return bool(enough(np.count_nonzero(both[1:] == both[:-1]), len(x), len(y)))

    return pd.Series([test(x, y) for x, y in zip(a, b)], dtype=bool)


@F.pandas_udf(DoubleType())
def _likeness(n: pd.Series, m: pd.Series, x: pd.Series, y: pd.Series) -> pd.Series:
    """The largest part that sets of ``n`` and ``m`` shingles with the bits ``x`` and ``y`` can share; 0 if that is not enough."""
    total = (n + m).to_numpy()
    places = np.arange(len(total))
    most = (total - fewest_apart(np.r_[x.to_numpy(), y.to_numpy()], places, places + len(total))) // 2
    most = np.minimum(most, np.minimum(n, m).to_numpy())
    return pd.Series(np.where(enough(most, total, 0), most / np.maximum(total, 1), 0.0))


def lower_ascii(text: Column) -> Column:
    return F.translate(text, UPPER, LOWER)


@in_small_batches
def similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (64-bit ``doc_id``, ``text``).

    Documents link when their sets of ``SHINGLE``-word shingles are at least
    ``SIMILAR`` percent alike; A-Z are lower-cased first. A text of fewer words
    is one shingle. Null and blank texts have none and link with nothing.
    ``component_id`` is the smallest ``doc_id`` that links lead to; rows without
    a ``doc_id`` have none. Equal sets are treated as one document until the end.
    """
    texts = docs.select("doc_id", word_hashes(lower_ascii(F.col("text"))).alias("words"))
    described = store(texts.mapInArrow(_describe, "doc_id long, n long, node long, box binary, odd binary, frequent boolean"), "shingle-sets")
    common = described.where("frequent").groupBy("node").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "node").limit(FREQUENT).toPandas()
    frequent = common["node"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(frequent)
    frequent, rank = frequent[order], common["n"].to_numpy(np.int64)[order]
    described = described.where("not frequent")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "words"):
            signed = {_node(s): (rarest(s, frequent, rank), leading(len(s))) for s in _sets(batch)}
            sizes = [len(s) for s, _ in signed.values()]
            sigs = np.concatenate([*(s for s, _ in signed.values()), np.empty(0, dtype=np.uint64)]).view(np.int64)
            leads = np.concatenate([*(np.arange(len(s)) < first for s, first in signed.values()), np.empty(0, dtype=bool)])
            yield pa.RecordBatch.from_arrays([pa.array(sigs), pa.array(np.repeat(np.array(list(signed), dtype=np.int64), sizes)), pa.array(leads)], names=["sig", "node", "leads"])

    shared = store(shared_keys(texts.mapInArrow(sign, "sig long, node long, leads boolean"), "sig", "node", "leads", once=True), "shared-shingles")
    # A shingle that leads no document, like those of a template that all pages fill in differently, brings no alike ones together.
    # A passage has several rare shingles, which the same documents share: the rarest is enough, as it leads every document that one of them leads.
    members = shared.groupBy("sig").agg(F.count("*").alias("n"), F.bit_xor("node").alias("x"), F.bit_xor(F.xxhash64("node")).alias("y"), F.max("leads").alias("leads")).where("leads")
    known = docs.sparkSession.createDataFrame(common, "node long, n long").select(F.col("node").alias("sig"), F.col("n").alias("rank"))
    # Hashes are in order as unsigned numbers.
    order = F.struct(F.coalesce("rank", F.lit(0)), F.col("sig").bitwiseXOR(F.lit(-(1 << 63))))
    members = members.join(F.broadcast(known), "sig", "left").groupBy("n", "x", "y").agg(F.min_by("sig", order).alias("sig"))
    shared = store(shared.join(members, "sig", "left_semi"), "shared-shingles")
    nodes = described.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first(F.struct("n", "odd")).alias("bits"), F.first("box").alias("box"))
    nodes = store(nodes.join(shared.select("node").distinct(), "node"), "shingle-points")

    of = lambda table, side, column: table.select(F.col("node").alias(side), F.col(column).alias(f"{column}_{side}"))

    def likely(pairs: DataFrame) -> DataFrame:
        """The ``pairs`` whose bits allow them to be alike, with the largest part they can share."""
        pairs = pairs.join(of(nodes, "a", "bits"), "a").join(of(nodes, "b", "bits"), "b")
        return pairs.withColumn("share", _likeness("bits_a.n", "bits_b.n", "bits_a.odd", "bits_b.odd")).drop("bits_a", "bits_b").where("share > 0")

    def alike(pairs: DataFrame) -> DataFrame:
        """Those of the pairs (a, b) that are alike, compared shingle by shingle."""
        pairs = store(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "likely-pairs")
        needed = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes.select("node", "doc_id"), "node")

        def collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in sliced(batches, "words"):
                sets = _sets(batch)
                # Rows that repeat a doc_id may hold other texts: only the node's own counts.
                own = pa.array([_node(s) == node for s, node in zip(sets, batch.column("node").to_pylist())], pa.bool_())
                found = pa.RecordBatch.from_arrays([batch.column("node"), pa.array([s.tobytes() for s in sets], pa.binary())], names=["node", "shingles"])
                yield found.filter(own)

        sets = docs.select("doc_id", "text").join(broadcast_if_small(store(needed, "needed-sets")), "doc_id")
        sets = sets.select("node", word_hashes(lower_ascii(F.col("text"))).alias("words")).mapInArrow(collect_sets, "node long, shingles binary")
        sets = store(sets, "needed-shingles")
        return pairs.join(of(sets, "a", "shingles"), "a").join(of(sets, "b", "shingles"), "b").where(_alike("shingles_a", "shingles_b")).select("a", "b").distinct()

    # First every document is compared with the likeliest of the first documents that have its shingles; that joins most of a group.
    stars = likely(shared.where("node != first").select(F.col("node").alias("a"), F.col("first").alias("b")).distinct())
    links = store(alike(stars.groupBy("a").agg(F.max_by("b", "share").alias("b"))), "links-to-first")
    # Then the tree searches what is still apart within a group: first the likeliest
    # partner in each other component, which joins most of the rest, and in the end all that are possible.
    for nearest in (True, False):
        parts = connected_components(links).withColumnRenamed("id", "node").withColumnRenamed("component", "part")
        apart = shared.select("sig", "node", "leads").join(parts, "node", "left").withColumn("part", F.coalesce("part", "node"))
        apart = _in_blocks(store(shared_keys(apart, "sig", "part", "node", "leads").drop("first"), "apart")).join(nodes.select("node", "box", "bits.odd"), "node")
        found = apart.repartition("sig").sortWithinPartitions("sig").mapInPandas(_search_groups(nearest), "a long, b long, part long, share double")
        if nearest:
            found = found.groupBy("a", "part").agg(F.max_by("b", "share").alias("b"))
        links = store(links.unionByName(alike(found)), "links")
    # Documents stand for their sets from here on: the smallest doc_id names a component.
    parts = connected_components(links).withColumnRenamed("id", "node").withColumnRenamed("component", "part")
    members = described.select("doc_id", "n", "node").join(parts, "node", "left").withColumn("part", F.coalesce("part", "node"))
    names = members.where("n > 0").groupBy("part").agg(F.min("doc_id").alias("component_id"))
    named = members.join(names, "part", "left")
    return named.select("doc_id", F.col("n").alias("n_shingles"), F.when((F.col("n") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar_documents(read_table(spark, tables_dir, "documents"))
