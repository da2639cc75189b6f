"""Find the vectors with the largest inner products by cross-polytope hashing.

Pseudo-random rotations, made of sign flips and fast Hadamard transforms, turn
each vector; its cell is the signed axis that it then lies nearest to. Vectors
near each other often share a cell in one of several such tables. A query looks
into the cells of the axes nearest to itself, and ranks what it meets there by
exact inner products. How many cells it needs is read off a sample of queries,
whose true neighbours are known from a full scan.

Inner products favour long vectors, which directions do not show. Vectors are
therefore dealt into bands of similar length, scaled by the longest one of the
band, and given one more coordinate that makes up the missing length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from inkling.llm.common import read_table, store
from inkling.operators.objects import broadcast_if_small

NEAREST = 20
TABLES = 8
# Queries whose true neighbours decide how many cells are searched, and the share of these that must be met.
SAMPLED = 128
MIN_RECALL = 0.95
# Vectors in a cell, on average, before two rotations make up a table's cells.
CELL_VECTORS = 256
# A fuller cell is searched in parts of about this many vectors, and for about this many queries at a time.
PART_VECTORS = 16384
BLOCK_QUERIES = 2048
FOUND_SCHEMA = "query_id long, vec_id long, score double"


def rotated(points: np.ndarray, width: int, seed: int) -> np.ndarray:
    """The ``points``, filled up with zeros to ``width``, a power of two, after a pseudo-random rotation."""
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (3, width))
    points = np.pad(points, ((0, 0), (0, width - points.shape[1])))
    for sign in signs:
        points, half = points * sign, 1
        while half < width:
            pairs = points.reshape(len(points), -1, 2, half)
            points = np.concatenate([pairs[:, :, :1] + pairs[:, :, 1:], pairs[:, :, :1] - pairs[:, :, 1:]], axis=2).reshape(len(points), width)
            half *= 2
        points = points / math.sqrt(width)
    return points


class Tables:
    """The cells of all tables for vectors of one length."""

    def __init__(self, dim: int, count: int):
        self.width = 1 << dim.bit_length()
        self.rotations = 2 if count > CELL_VECTORS * (2 * self.width) ** 2 else 1
        self.cells = (2 * self.width) ** self.rotations

    def _nearness(self, points: np.ndarray, table: int) -> list[np.ndarray]:
        """For each rotation of a table, how near the points come to every signed axis."""
        turned = (rotated(points, self.width, table * 2 + r) for r in range(self.rotations))
        return [np.hstack([x, -x]) for x in turned]

    def cell(self, points: np.ndarray) -> np.ndarray:
        """The cell of each point in each table."""
        out = np.zeros((len(points), TABLES), dtype=np.int64)
        for table in range(TABLES):
            for near in self._nearness(points, table):
                out[:, table] = out[:, table] * near.shape[1] + near.argmax(1)
        return out

    def scores(self, points: np.ndarray, table: int) -> np.ndarray:
        """How promising every cell of a table is for each point."""
        total, *more = self._nearness(points, table)
        for near in more:
            total = (total[:, :, None] + near[:, None, :]).reshape(len(points), -1)
        return total


def _matrix(column: pa.Array, first: int, last: int) -> np.ndarray:
    """Rows of a binary column that holds doubles, as many in each of them."""
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int32)[column.offset :]
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[first] : offsets[last]]
    return data.view("<f8").reshape(last - first, -1)


def _packed(points: np.ndarray) -> list[bytes]:
    data, size = np.ascontiguousarray(points, dtype="<f8").tobytes(), 8 * points.shape[1]
    return [data[at : at + size] for at in range(0, len(data), size)]


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, dim, band, norm, vector`` of the vectors that take part: not null, zero or empty, all components finite."""

    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths = batch["v"].map(len)
            for dim, rows in batch.groupby(lengths):
                points = np.stack(rows["v"]).astype(np.float64)
                largest = np.abs(points).max(1)
                norm = largest * np.linalg.norm(points / largest[:, None], axis=1)
                yield pd.DataFrame({"vec_id": rows["vec_id"], "dim": dim, "band": np.floor(np.log2(norm) + 0.5), "norm": norm, "vector": _packed(points)})

    fine = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    rows = vectors.select("vec_id", F.transform("embedding", lambda x: x.cast(DoubleType())).alias("v")).where(F.col("vec_id").isNotNull() & F.coalesce(fine, F.lit(False)))
    return rows.mapInPandas(convert, "vec_id long, dim int, band int, norm double, vector binary")


def _top(found: pd.DataFrame, nearest: int) -> pd.DataFrame:
    found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).drop_duplicates(["query_id", "vec_id"])
    return found[found.groupby("query_id").cumcount() < nearest]


def _nearest_of(queries: np.ndarray, names: np.ndarray, points: np.ndarray, ids: np.ndarray, nearest: int) -> pd.DataFrame:
    """For each query, the ``nearest`` of the ``points``, which are in order of ``ids``; a query does not meet its own id."""
    # More copies of one vector than can be returned would only tie.
    of = np.unique(np.ascontiguousarray(points).view(f"V{points.shape[1] * 8}").ravel(), return_inverse=True)[1]
    few = pd.Series(of).groupby(of).cumcount().to_numpy() <= nearest
    points, ids = points[few], ids[few]
    near = queries @ points.T
    near[names[:, None] == ids] = -np.inf
    least = np.partition(near, -nearest, axis=1)[:, -nearest] if len(ids) > nearest else np.full(len(names), -np.inf)
    # Sums of whole matrices depend on their shape in the last digits, so what could be among the nearest is summed alone.
    slack = 1e-12 * np.linalg.norm(queries, axis=1) * np.linalg.norm(points, axis=1).max(initial=0)
    query, point = np.nonzero((near >= (least - slack)[:, None]) & (near > -np.inf))
    return _top(pd.DataFrame({"query_id": names[query], "vec_id": ids[point], "score": (queries[query] * points[point]).sum(1)}), nearest)


def _search_cells(batches: Iterator[pa.RecordBatch], nearest: int) -> Iterator[pd.DataFrame]:
    """Rank the vectors of each cell for the queries that look into it; a cell's queries come first."""
    cell, names, asking, found, size = None, [], [], [], 0
    for batch in batches:
        keys = np.stack([batch.column(name).to_numpy() for name in ("cell", "part", "block", "kind")], axis=1)
        ids = batch.column("vec_id").to_numpy()
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(1)][: len(keys)])
        for first, last in zip(starts, np.r_[starts[1:], len(keys)]):
            *key, kind = keys[first]
            if key != cell:
                cell, names, asking = key, [], []
            rows = _matrix(batch.column("vector"), first, last)
            if kind == 0:
                names.append(ids[first:last])
                asking.append(rows)
            elif names:
                found.append(_nearest_of(np.vstack(asking), np.concatenate(names), rows, ids[first:last], nearest))
                size += len(found[-1])
        if size > 500_000:
            found = [_top(pd.concat(found), nearest)]
            if (size := len(found[0])) > 250_000:
                yield found.pop()
                size = 0
    if found:
        yield _top(pd.concat(found), nearest)


def _full_scan(vectors: DataFrame, sample: pd.DataFrame, nearest: int) -> pd.DataFrame:
    """The true neighbours of a small ``sample`` of queries, with their vectors, from a scan of all ``vectors``."""
    groups = [(int(dim), rows["vec_id"].to_numpy(), np.stack([np.frombuffer(v) for v in rows["vector"]])) for dim, rows in sample.groupby("dim")]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = pd.DataFrame()
        for batch in batches:
            for dim, names, queries in groups:
                rows = batch[batch["dim"] == dim].sort_values("vec_id")
                if len(rows):
                    found = _nearest_of(queries, names, np.stack([np.frombuffer(v) for v in rows["vector"]]), rows["vec_id"].to_numpy(), nearest)
                    found = found.merge(rows.drop_duplicates("vec_id").drop(columns="norm"), on="vec_id")
                    best = _top(pd.concat([best, found]), nearest)
        if len(best):
            yield best

    found = vectors.mapInPandas(scan, "query_id long, vec_id long, score double, dim int, band int, vector binary")
    return _ranked(found, nearest).toPandas()


def _ranked(found: DataFrame, nearest: int) -> DataFrame:
    """The ``nearest`` rows of each query, with their ``rank`` from 1; ties go to the smaller ``vec_id``."""
    others = [F.first(c).alias(c) for c in found.columns if c not in ("query_id", "vec_id", "score")]
    once = found.repartition("query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"), *others)
    ranked = once.selectExpr("*", "row_number() over (partition by query_id order by score desc, vec_id) as rank")
    return ranked.where(F.col("rank") <= nearest)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``vectors`` with the largest inner products with each of the ``queries``.

    Both have a 64-bit ``vec_id`` and an ``embedding``. A query does not find
    vectors of its own id; repeated ids are found once. Ties go to the
    smaller ``vec_id``. Vectors that are null, zero, empty or not finite, or
    have no id, take no part, and only vectors of equal length are compared.
    About ``MIN_RECALL`` of the true neighbours are found; a query gets fewer
    than ``nearest`` rows only where there are no more vectors.
    """
    vectors = store(usable_vectors(vectors), "vectors")
    # One row for each length and power of two of the norms.
    bands = vectors.groupBy("dim", "band").agg(F.max("norm").alias("longest"), F.count("*").alias("count")).orderBy("dim", "band").toPandas()
    counts = bands.groupby("dim")["count"].sum()
    tables = {int(dim): Tables(int(dim), int(count)) for dim, count in counts.items()}
    place = {(int(b.dim), int(b.band)): (number, float(b.longest)) for number, b in enumerate(bands.itertuples())}
    room = TABLES * max((t.cells for t in tables.values()), default=1)

    def cells_of(points: np.ndarray, dim: int, band: int) -> np.ndarray:
        longest = place[dim, band][1]
        scaled = points / longest
        missing = np.sqrt(np.maximum(0, 1 - np.square(scaled).sum(1)))
        return tables[dim].cell(np.hstack([scaled, missing[:, None]]))

    def number_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (dim, band), rows in batch.groupby(["dim", "band"]):
                cells = cells_of(np.stack([np.frombuffer(v) for v in rows["vector"]]), dim, band)
                cells += place[dim, band][0] * room + np.arange(TABLES) * tables[dim].cells
                yield pd.DataFrame({"vec_id": rows["vec_id"], "vector": rows["vector"], "cells": list(cells)})

    index = store(vectors.mapInPandas(number_cells, "vec_id long, vector binary, cells array<long>"), "vector-cells")
    asking = usable_vectors(queries).groupBy("vec_id").agg(F.min(F.struct("vector", "dim")).alias("q")).select("vec_id", "q.vector", "q.dim")
    asking = store(asking.where(F.col("dim").isin(list(tables))), "vector-queries")
    sample = asking.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLED).toPandas()
    if not len(sample):
        return _ranked(vectors.sparkSession.createDataFrame([], FOUND_SCHEMA), nearest).select("query_id", "rank", "vec_id", "score")

    # How many cells of each table the queries of the sample need.
    needed = [1]
    points = {row.vec_id: np.frombuffer(row.vector) for row in sample.itertuples()}
    for (query, dim), rows in _full_scan(vectors, sample, nearest).groupby(["query_id", "dim"]):
        cells = np.vstack([cells_of(np.frombuffer(row.vector)[None], dim, row.band) for row in rows.itertuples()])
        ranks = np.empty(cells.shape)
        for table in range(TABLES):
            scores = tables[dim].scores(points[query][None], table)[0]
            ranks[:, table] = len(scores) - np.searchsorted(np.sort(scores), scores[cells[:, table]], side="left")
        needed += ranks.min(1).tolist()
    probes = math.ceil(np.quantile(needed, MIN_RECALL, method="higher"))

    def look_up(batches: Iterator[pd.DataFrame], probes: int | None) -> Iterator[pd.DataFrame]:
        """The cells that each query looks into: the ``probes`` best of each table, or else all cells of the first one."""
        for batch in batches:
            for dim, rows in batch.groupby("dim"):
                tab = tables[dim]
                starts = np.array([number * room for (d, _), (number, _) in place.items() if d == dim])
                step = max(1, (1 << 21) // tab.cells)
                for first in range(0, len(rows), step):
                    some = rows.iloc[first : first + step]
                    queries = np.stack([np.frombuffer(v) for v in some["vector"]])
                    if probes is None:
                        best = np.broadcast_to(np.arange(tab.cells), (len(some), tab.cells))
                    else:
                        count = min(probes, tab.cells)
                        best = np.hstack([np.argpartition(-tab.scores(queries, t), count - 1, axis=1)[:, :count] + t * tab.cells for t in range(TABLES)])
                    cells = (best[:, None, :] + starts[None, :, None]).reshape(len(some), -1)
                    yield pd.DataFrame({"vec_id": some["vec_id"], "vector": some["vector"], "cells": list(cells)})

    def search(asking: DataFrame, probes: int | None) -> DataFrame:
        looking = store(asking.mapInPandas(lambda batches: look_up(batches, probes), "vec_id long, vector binary, cells array<long>"), "query-cells")
        members = index.select("vec_id", "vector", F.explode("cells").alias("cell"))
        looking = looking.select("vec_id", "vector", F.explode("cells").alias("cell"))
        full = members.groupBy("cell").count().where(F.col("count") > PART_VECTORS).select("cell", F.ceil(F.col("count") / PART_VECTORS).cast("int").alias("parts"))
        busy = looking.groupBy("cell").count().where(F.col("count") > BLOCK_QUERIES).select("cell", F.ceil(F.col("count") / BLOCK_QUERIES).cast("int").alias("blocks"))
        crowded = broadcast_if_small(store(full.join(busy, "cell", "full"), "crowded-cells"))

        def dealt(rows: DataFrame, kind: int, own: str, other: str, own_count: str, other_count: str) -> DataFrame:
            rows = rows.join(crowded, "cell", "left").withColumn(own, F.pmod(F.xxhash64("vec_id"), F.coalesce(own_count, F.lit(1))).cast("int"))
            rows = rows.withColumn(other, F.explode(F.sequence(F.lit(0), F.coalesce(other_count, F.lit(1)) - 1)))
            return rows.select("cell", "part", "block", F.lit(kind).alias("kind"), "vec_id", "vector")

        rows = dealt(looking, 0, "block", "part", "blocks", "parts").unionByName(dealt(members, 1, "part", "block", "parts", "blocks"))
        rows = rows.repartition("cell", "part", "block").sortWithinPartitions("cell", "part", "block", "kind", "vec_id")

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for found in _search_cells(batches, nearest):
                yield pa.RecordBatch.from_pandas(found[["query_id", "vec_id", "score"]], preserve_index=False)

        return rows.mapInArrow(run, FOUND_SCHEMA)

    found = store(_ranked(search(asking, probes), nearest), "nearest-found")
    # Queries that met too few vectors are compared with all of them.
    there = vectors.groupBy("dim").agg(F.count_distinct("vec_id").alias("there"))
    met = found.groupBy(F.col("query_id").alias("vec_id")).agg(F.count("*").alias("met"))
    short = asking.join(F.broadcast(there), "dim").join(met, "vec_id", "left").where(F.coalesce("met", F.lit(0)) < F.least(F.lit(nearest), F.col("there") - 1))
    short = store(short.select(*asking.columns), "short-queries")
    if not short.isEmpty():
        found = _ranked(found.drop("rank").unionByName(search(short, None)), nearest)
    return found.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest embeddings of every twentieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
