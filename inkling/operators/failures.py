"""Failure routing: records with a missing part, the failure union and the log filter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkling.functions.text import has_broad_text

COUNT_IS_NULL = "count is null"
NAME_IS_NULL = "name is null"


def record_error(key, value):
    """The failure message of a key and value pair, or null when both are present."""
    return F.when(value.isNull(), F.lit(COUNT_IS_NULL)).when(key.isNull(), F.lit(NAME_IS_NULL))


def to_output_records(pairs: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """``(name, count, error)``: a null value or key is routed to failure, never defaulted."""
    error = record_error(F.col(key), F.col(value))
    return pairs.select(F.col(key).alias("name"), F.col(value).cast("long").alias("count"), error.alias("error"))


def failures_of(df: DataFrame, stage: str, key, error: str = "error") -> DataFrame:
    """Failure rows ``(stage, key, message)`` of the rows whose ``error`` is set."""
    return df.where(F.col(error).isNotNull()).select(F.lit(stage).alias("stage"), key.cast("string").alias("key"), F.col(error).alias("message"))


def union_failures(*failures: DataFrame) -> DataFrame:
    """Bag union of failure sets (duplicates kept)."""
    out = failures[0]
    for f in failures[1:]:
        out = out.unionByName(f)
    return out


def drop_blank_failures(failures: DataFrame, message: str = "message") -> DataFrame:
    """Drop null, empty and broad-white-space-only messages."""
    return failures.where(has_broad_text(F.col(message)))
