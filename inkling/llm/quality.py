"""Score documents for quality from statistics of their text.

Random Fourier features turn a Gaussian kernel over the statistics into a
linear model. Its normal equations are sums over the labelled documents, so
each task adds up its own rows and only the sums meet. An isotonic fit on
documents that the weights were not fitted on turns the raw output into the
share of good documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkling.llm.common import in_small_batches, read_table, store

FEATURES = 256
RIDGE = 1e-3
SEED = 7
# Tasks that add up normal equations; each sends FEATURES ** 2 numbers to the driver.
SUMMING_TASKS = 24
SCORE_BINS = 1024
# Rows whose kernel features are held at once; a row takes several kilobytes.
ROWS_AT_ONCE = 1024
GOOD = 0.7

_CLASSES = np.zeros((256, 8), dtype=np.float64)
for _at, _chars in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b".,;:'\"-()?", b"|<>{}[]\\/_=+~^`", b"!*#$%&@", b" \t\r", b"\n")):
    _CLASSES[list(_chars), _at] = 1.0


def text_statistics(text: str | None) -> np.ndarray:
    """Length, mix of characters, repetition and word shape of a text; zeros for a null or empty one."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
    if not len(raw):
        return np.zeros(14)
    words, lines = text.split(), text.split("\n")
    # Counting widens every byte to eight, so a long text is counted in parts.
    mix = sum(np.bincount(raw[at : at + 65_536], minlength=256) for at in range(0, len(raw), 65_536)) @ _CLASSES / len(raw)
    count = max(len(words), 1)
    shape = (np.log1p(len(raw)) / 4, np.log1p(len(lines)) / 4, len(raw) / count / 8, len(set(words)) / count, len(set(lines)) / len(lines))
    upper = mix[0] / max(mix[0] + mix[1], 1e-9)
    return np.minimum(np.array((*np.sqrt(mix), *shape, upper)), 4.0)


@dataclass
class QualityModel:
    """Kernel features, their weights, and the calibration from raw output to a share."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    share: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(SEED)
        points = (statistics - self.mean) / self.scale
        width = np.sqrt(points.shape[1])
        angles = points @ (rng.standard_normal((points.shape[1], FEATURES - 1)) / width) + rng.uniform(0, 2 * np.pi, FEATURES - 1)
        return np.hstack([np.sqrt(2 / FEATURES) * np.cos(angles), np.ones((len(points), 1))])

    def output(self, statistics: np.ndarray) -> np.ndarray:
        return np.concatenate([self.features(statistics[at : at + ROWS_AT_ONCE]) @ self.weights for at in range(0, len(statistics), ROWS_AT_ONCE)])

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.output(statistics), self.raw, self.share), 0.0, 1.0)


def isotonic(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence closest to ``values`` under weights ``sizes`` (pool adjacent violators)."""
    pools: list[list[float]] = []
    for value, size in zip(values, sizes):
        pools.append([float(value), float(size), 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            value, size, n = pools.pop()
            last = pools[-1]
            last[0] = (last[0] * last[1] + value * size) / (last[1] + size)
            last[1] += size
            last[2] += n
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


@in_small_batches
def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality") -> QualityModel:
    """Learn from the ``docs`` that ``labels`` (``doc_id`` and a 0/1 column) marks.

    Two thirds of the marked documents fit the weights, the others the
    calibration. Null labels are ignored, and of repeated labels of a document
    the largest counts. Without labels every document scores 0.5.
    """

    def statistics(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "x": [text_statistics(t) for t in batch["text"]]})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    marks = labels.dropna(subset=["doc_id", label_col]).groupBy("doc_id").agg(F.max(label_col).cast("double").alias("y"))
    rows = docs.select("doc_id", "text").mapInPandas(statistics, f"doc_id {id_type}, x array<double>").join(marks, "doc_id")
    calibrates = F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.lit(3)) == 0
    rows = store(rows.select("x", "y", calibrates.alias("calibrates")).repartition(SUMMING_TASKS), "labelled-statistics")
    columns = [F.col("x")[i] for i in range(len(text_statistics(None)))]
    moments = rows.agg(F.count("*"), *(F.avg(c) for c in columns), *(F.stddev_pop(c) for c in columns)).first()
    if not moments[0]:
        return QualityModel(np.zeros(len(columns)), np.ones(len(columns)), np.zeros(FEATURES), np.zeros(1), np.full(1, 0.5))
    mean, scale = np.array(moments[1:], dtype=float).reshape(2, -1)
    model = QualityModel(mean, np.maximum(scale, 0.02), np.zeros(FEATURES), np.zeros(1), np.full(1, 0.5))

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        left, right = np.zeros((FEATURES, FEATURES)), np.zeros(FEATURES)
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.iloc[at : at + ROWS_AT_ONCE]
                z = model.features(np.stack(part["x"]))
                left += z.T @ z
                right += z.T @ part["y"].to_numpy()
        yield pd.DataFrame({"left": [left.tobytes()], "right": [right.tobytes()]})

    sums = rows.where("not calibrates").select("x", "y").mapInPandas(add_up, "left binary, right binary").collect()
    left = sum((np.frombuffer(s["left"]) for s in sums), np.zeros(FEATURES**2)).reshape(FEATURES, FEATURES)
    right = sum((np.frombuffer(s["right"]) for s in sums), np.zeros(FEATURES))
    model.weights = np.linalg.solve(left + RIDGE * max(np.trace(left) / FEATURES, 1.0) * np.eye(FEATURES), right)

    @F.pandas_udf("double")
    def raw_output(x: pd.Series) -> pd.Series:
        return pd.Series(model.output(np.stack(x)) if len(x) else [], dtype=float)

    binned = rows.where("calibrates").select(F.round(raw_output("x") * SCORE_BINS / 2).alias("bin"), "y")
    binned = binned.select(F.greatest(F.lit(-SCORE_BINS), F.least(F.lit(SCORE_BINS), "bin")).alias("bin"), "y")
    bins = binned.groupBy("bin").agg(F.avg("y"), F.count("*")).orderBy("bin").collect()
    if bins:
        at, good, size = np.array(bins, dtype=float).T
        model.raw, model.share = at * 2 / SCORE_BINS, isotonic(good, size)
    return model


def quality_score(model: QualityModel, text: Column) -> Column:
    """The chance that a text is good, from 0 to 1; null and empty texts are scored like any other."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack([text_statistics(t) for t in texts])) if len(texts) else [], dtype=float)

    return score(text)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones outside a held-out quarter."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = lambda: F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    model = fit_quality(docs, read_table(spark, tables_dir, "labels").where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
