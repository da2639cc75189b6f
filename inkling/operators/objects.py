"""Objects of the listing: one row per object version, and the ones a run ingests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkling.functions.paths import is_folder, is_ingestable
from inkling.functions.text import decoded_text
from inkling.operators.copies import keep_first_stored
from inkling.sources.tables import LOCATOR

# Tables above this many rows are joined without a broadcast hint.
BROADCAST_ROWS = 200_000

# Stored bytes whose tokens one task sorts or counts at a time.
TASK_BYTES = 8 << 20


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` hinted for broadcast when a count shows at most ``max_rows`` rows.

    For tables whose size is bounded by time or configuration (runs, buckets,
    run intervals) rather than by data volume; the check keeps a table that
    grew unexpectedly from being shipped to every task.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def distinct_objects(listing: DataFrame, key: str = "file_id") -> DataFrame:
    """One row per ``key``; rows equal in ``key`` are copies of each other.

    ``listing`` must carry the locator columns of ``read_listing``; they are
    dropped from the result.
    """
    out_cols = [c for c in listing.columns if c not in LOCATOR]
    return keep_first_stored(listing, [key]).select(*out_cols)


def newest_versions(listing: DataFrame) -> DataFrame:
    """The newest version of each object name, as a bucket holds it; ``listing`` as for ``distinct_objects``."""
    return keep_first_stored(listing, ["bucket", "path"], latest="file_id").drop(*LOCATOR)


def spread(df: DataFrame, scan: DataFrame, key: str = "file_id", tasks: int | None = None) -> DataFrame:
    """Hash-spread ``df`` over the cluster when its source ``scan`` gives too few tasks.

    Large tables arrive in many scan splits and are left alone; a table stored
    as a handful of row groups would otherwise be tokenized by a few tasks.
    ``scan`` is the plain file scan behind ``df``, whose split count is known
    without running anything. The spread is by ``key`` (unique per object), so
    it cannot skew. ``tasks`` is how many are enough; by default, one for each core.
    """
    want = tasks or df.sparkSession.sparkContext.defaultParallelism
    if scan.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want, key)


def tasks_for(listing: DataFrame) -> int:
    """How many tasks should share the tokens of the listed objects, so that each gets about ``TASK_BYTES`` of text."""
    stored = listing.where(is_ingestable(F.col("path"))).agg(F.sum("size_bytes")).first()[0] or 0
    return max(listing.sparkSession.sparkContext.defaultParallelism, -(-stored // TASK_BYTES))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Used where one intermediate feeds several branches of a report: plans that
    contain Python steps are not shared between branches, so each branch would
    otherwise decode and tokenize everything again. The checkpoint keeps the
    partitioning, and cuts the lineage so a lost executor does not trigger a
    recomputation from the scan.
    """
    from inkling.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def with_text(df: DataFrame, content: str = "content", path: str = "path", out: str = "text", keep_content: bool = False) -> DataFrame:
    """Add the decoded whole text of each object (gunzipped, malformed bytes replaced)."""
    df = df.withColumn(out, decoded_text(F.col(content), F.col(path)))
    return df if keep_content else df.drop(content)


def listed_objects(listing: DataFrame) -> DataFrame:
    """Distinct object versions that have a body (folder placeholders removed)."""
    return distinct_objects(listing.where(~is_folder(F.col("path"))))


def ingestable_files(listing: DataFrame) -> DataFrame:
    """Distinct object versions outside ``processed/`` that are not folders."""
    return distinct_objects(listing.where(is_ingestable(F.col("path"))))
