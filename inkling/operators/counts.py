"""Token counts and the reports built on them.

All counts are exact hash aggregations with a map-side partial step, so a
very frequent token (the empty one above all) is combined inside each task
before the exchange instead of landing whole on one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_per_element(tokens: DataFrame, token: str = "token", by: tuple[str, ...] = (), name: str = "name", count: str = "count") -> DataFrame:
    """``(by..., name, count)``: occurrences of each distinct token, per group."""
    return tokens.groupBy(*by, F.col(token).alias(name)).agg(F.count(F.lit(1)).alias(count))


def document_frequency(file_counts: DataFrame, file_id: str = "file_id", name: str = "name", out: str = "files") -> DataFrame:
    """Number of files containing each token, from per-file counts (one row per file and token)."""
    return file_counts.groupBy(name).agg(F.count(F.lit(1)).alias(out))


def rank_by_count(counts: DataFrame, k: int, by: tuple[str, ...] = (), count: str = "count", name: str = "name", rank: str = "rank") -> DataFrame:
    """The first ``k`` tokens of each group by count descending, ties by name (code points).

    Without groups, Spark plans this as a top-k: each task keeps its best
    ``k`` rows and only those are merged.
    """
    order = [F.col(count).desc(), F.col(name).asc()]
    if not by:
        top = counts.orderBy(*order).limit(k)
        return top.select(F.row_number().over(Window.orderBy(*order)).alias(rank), *counts.columns)
    w = Window.partitionBy(*by).orderBy(*order)
    return counts.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def folded_ascii(token: Column) -> Column:
    """ASCII lower case (tokens only hold ASCII word characters)."""
    return F.translate(token, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
