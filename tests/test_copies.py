"""Repeated rows of stored tables: which stay, and what moves to remove the others."""

import random
import re

import pytest
from pyspark.sql import functions as F

from inkling.operators import copies
from inkling.operators.copies import keep_first_stored
from inkling.sources.tables import read_listing


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    """Rows in files whose folder has a name that is encoded in locations."""
    rng = random.Random(4)
    rows = [(i, f"text {i}") for i in range(400)]
    rows += [rng.choice(rows) for _ in range(300)] + [rows[7]] * 500 + [(None, "a"), (None, "a")]
    rng.shuffle(rows)
    folder = str(tmp_path_factory.mktemp("landing é %41+b"))
    spark.createDataFrame(rows, "file_id long, content string").repartition(9).write.parquet(f"{folder}/inbox_files.parquet")
    return folder


@pytest.mark.parametrize("set_rows, broadcast_bytes, limit", [(4096, 8 << 20, "10m"), (16, 1000, "10m"), (16, 1000, "-1"), (4096, 1, "100b")])
def test_first_stored_rows_stay(spark, table, monkeypatch, set_rows, broadcast_bytes, limit):
    monkeypatch.setattr(copies, "SET_ROWS", set_rows)
    monkeypatch.setattr(copies, "BROADCAST_BYTES", broadcast_bytes)
    rows = read_listing(spark, table)
    first = {}
    for row in sorted(rows.collect(), key=lambda row: (row._src, row._row)):
        first.setdefault(row.file_id if row.file_id is not None else (row._src, row._row), row)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    try:
        kept = keep_first_stored(rows, ["file_id"])
        found = kept.collect()
        plan = kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert sorted(found, key=str) == sorted(first.values(), key=str)
    moved = [line for line in plan.splitlines() if "Exchange" in line and "Broadcast" not in line]
    assert not any("content" in line for line in moved) and "SortMergeJoin" not in plan


def test_files_of_other_groups_are_not_opened(spark, table):
    rows = read_listing(spark, table)
    splits = []
    for group in range(3):
        part = rows.where(F.pmod(F.xxhash64("_src"), F.lit(3)) == group)
        part.write.format("noop").mode("overwrite").save()
        files = {row[0] for row in part.select("_src").distinct().collect()}
        part = part.select("content")
        part.collect()
        scan = part._jdf.queryExecution().executedPlan().collectLeaves().head()
        splits.append((scan.metrics().apply("numFiles").value(), len(files)))
    assert all(opened == own for opened, own in splits) and sum(own for _, own in splits) == 9
