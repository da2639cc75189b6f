"""Removing repeated rows of a stored table without moving their content.

A listing can return the same object version twice. ``dropDuplicates`` would
shuffle every object's content to find that out. Here only keys and row
locators are shuffled. The surplus rows are kept as sets of row numbers, one
for each stretch of a data file, and dropped right after the scan. When the
sets are too many for one broadcast, the data files are dealt into groups, and
each group is scanned with its own sets. The content stays where it was read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkling.sources.tables import LOCATOR

# Rows of a data file that share a set, and bytes of sets that are broadcast at once.
SET_ROWS = 4096
BROADCAST_BYTES = 8 << 20

SRC, ROW = LOCATOR


def surplus_sets(rows: DataFrame, key: list[str], latest: str | None = None) -> DataFrame:
    """``file, stretch, numbers``: which rows to drop so that one stays for each ``key`` (see ``keep_first_stored``).

    Rows whose key holds a null are nobody's copies.
    """
    ids = rows.select(*key, SRC, ROW, *([latest] if latest else []))
    place = F.struct(*([-F.col(latest)] if latest else []), SRC, ROW)
    copied = ids.groupBy(*key).agg(F.min(place).alias("_first"), F.count("*").alias("_copies")).where("_copies > 1")
    surplus = ids.join(copied, key).where(place != F.col("_first"))
    return surplus.groupBy(F.col(SRC).alias("file"), F.expr(f"{ROW} div {SET_ROWS}").alias("stretch")).agg(F.collect_set(ROW).alias("numbers"))


def _without(rows: DataFrame, sets: DataFrame) -> DataFrame:
    listed = (F.col(SRC) == F.col("file")) & (F.expr(f"{ROW} div {SET_ROWS}") == F.col("stretch")) & F.expr(f"array_contains(numbers, {ROW})")
    return rows.join(F.broadcast(sets), listed, "left_anti")


def _file_groups(sets: DataFrame) -> tuple[DataFrame, int]:
    """The ``sets`` with the ``group`` of their data file, and the number of groups, each small enough to broadcast."""
    size = F.sum(F.length("file") + 8 * F.size("numbers"))
    total, files = sets.agg(size, F.count_distinct("file")).first()
    groups = min(files, -(-total // BROADCAST_BYTES))
    while True:
        dealt = sets.withColumn("group", F.pmod(F.xxhash64("file"), F.lit(groups)))
        largest = dealt.groupBy("group").agg(size.alias("bytes")).agg(F.max("bytes")).first()[0]
        # The sets of a single file cannot be dealt any further.
        if largest <= BROADCAST_BYTES or groups >= files:
            return dealt, groups
        groups = min(files, 2 * groups)


def keep_first_stored(rows: DataFrame, key: list[str], latest: str | None = None) -> DataFrame:
    """One of the ``rows`` for each ``key``: the first one stored, of those with the largest ``latest`` if that column is named.

    ``rows`` come from a scan with row locators (see ``read_listing``), which
    stay. Which row stays does not depend on the session's settings.
    """
    sets = surplus_sets(rows, key, latest)
    few = BROADCAST_BYTES // (8 * SET_ROWS)
    found = sets.take(few + 1)
    if not found:
        return rows
    if len(found) <= few:
        return _without(rows, rows.sparkSession.createDataFrame(found, sets.schema))
    from inkling.operators.objects import materialize

    sets, groups = _file_groups(materialize(sets))
    # Spark leaves out the files of other groups before it reads anything.
    parts = [_without(rows.where(F.pmod(F.xxhash64(SRC), F.lit(groups)) == group), sets.where(F.col("group") == group)) for group in range(groups)]
    return reduce(DataFrame.unionByName, parts)
