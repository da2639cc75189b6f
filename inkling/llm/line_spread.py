"""Remove boilerplate lines that many sites share.

For each line, mergeable distinct-count sketches estimate on how many sites,
and in how many different texts, it stands. Lines near the threshold are
counted exactly. A line that copies of one text share is not boilerplate, and
the first document that has a boilerplate line keeps it, so no content is
lost from the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkling.llm.common import read_table, store

MIN_SITES = 5
# Shorter lines also recur by chance: they need twice as many sites and texts.
SURE_CHARS = 20
# Sketches of 2 ** 9 registers err by about 5%; estimates within a quarter of the threshold are counted exactly.
SKETCH_BITS = 9
NEAR = 0.25


def _trimmed(line: Column) -> Column:
    return F.trim(line, F.lit(" \t\r"))


def line_key(line: Column) -> Column:
    """What makes two lines equal: their text without outer white space. Null for blank lines."""
    text = _trimmed(line)
    return F.when(text != "", F.xxhash64(text))


def sites_needed(line: Column, min_sites: int) -> Column:
    """On how many sites, and in how many texts, a line must stand to be boilerplate."""
    return F.when(F.length(_trimmed(line)) < SURE_CHARS, 2 * min_sites).otherwise(min_sites)


def shared_lines(docs: DataFrame, min_sites: int = MIN_SITES, site_col: str = "source") -> DataFrame:
    """``line, first_doc``: keys of lines on at least ``min_sites`` sites and in as many different texts.

    Lines of under ``SURE_CHARS`` characters need twice as many of both. Null
    sites are not counted.
    """
    keys = F.transform(F.split("text", "\n"), lambda line: F.struct(line_key(line).alias("line"), sites_needed(line, min_sites).alias("needed")))
    lines = docs.select("doc_id", F.col(site_col).cast("string").alias("site"), F.xxhash64("text").alias("version"), F.inline(F.array_distinct(keys))).where("line is not null")
    spread = lines.groupBy("line", "needed").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"),
        F.hll_sketch_estimate(F.hll_sketch_agg("version", F.lit(SKETCH_BITS))).alias("versions"),
        F.min("doc_id").alias("first_doc"),
    )
    fewest = F.least("sites", "versions")
    spread = store(spread.where(fewest >= F.col("needed") * (1 - NEAR)).withColumn("fewest", fewest), "line-spread")
    clear = F.col("fewest") > F.col("needed") * (1 + NEAR)
    seen = lines.drop("needed").join(spread.where(~clear).select("line", "needed", "first_doc"), "line")
    of_line = ["line", "needed", "first_doc"]
    enough = [seen.select(*of_line, c).distinct().groupBy(*of_line).agg(F.count(c).alias(c)) for c in ("site", "version")]
    exact = enough[0].join(enough[1], of_line).where((F.col("site") >= F.col("needed")) & (F.col("version") >= F.col("needed")))
    return spread.where(clear).select("line", "first_doc").unionByName(exact.select("line", "first_doc"))


def remove_shared_lines(docs: DataFrame, min_sites: int = MIN_SITES, site_col: str = "source") -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text``, and ``n_removed``, the number of lines cut.

    Needs ``doc_id``, ``text`` and the site column; other columns stay. Null
    and empty texts stay as they are. Rows that repeat a ``doc_id`` lose the
    same lines. A text whose lines are all boilerplate ends up empty.
    """
    common = store(shared_lines(docs, min_sites, site_col), "shared-lines")
    keys = F.explode(F.array_distinct(F.transform(F.split("text", "\n"), line_key)))
    found = docs.select("doc_id", keys.alias("line")).join(common, "line").where(F.col("doc_id") != F.col("first_doc"))
    found = store(found.groupBy("doc_id").agg(F.collect_set("line").alias("_cut")), "lines-to-cut")
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda line: ~F.coalesce(F.array_contains("_cut", line_key(line)), F.lit(False)))
    # One plan at every size: what is cut grows with the corpus and soon is too much to broadcast.
    joined = docs.join(found.withColumnRenamed("doc_id", "_doc").hint("merge"), F.col("doc_id") == F.col("_doc"), "left").withColumn("_kept", F.when(F.col("_cut").isNotNull(), kept))
    columns = [F.coalesce(F.array_join("_kept", "\n"), "text").alias(c) if c == "text" else F.col(c) for c in docs.columns]
    removed = F.when(F.col("_kept").isNull(), 0).otherwise(F.size(lines) - F.size("_kept"))
    return joined.select(*columns, removed.cast("long").alias("n_removed"))


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the boilerplate lines that sites share."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return remove_shared_lines(docs).select("doc_id", "n_removed", "text")
