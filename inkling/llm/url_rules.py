"""Allow and block web addresses by host and path rules.

A rule such as ``example.org/en/`` covers the pages of its host and of all
subdomains whose path starts with the rule's path; the longest rule wins.
With the host's labels reversed (``org.example.`` and the path), each rule is
a prefix, and a prefix is an interval of sorted keys. Two such intervals are
either nested or apart, so one sweep over rules and addresses in key order,
with a stack of the rules that are open, judges every address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkling.llm.common import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
DEFAULT_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))
# Order of events at one key: an interval's end, its start, then the addresses there.
END, START, ADDRESS = 0, 1, 2


def url_host(url: Column) -> Column:
    """The text between ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL_PARTS, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """The text after the host up to ``?`` or ``#``; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def _key(reversed_labels: Column, path: Column) -> Column:
    # The zero byte keeps a host's own pages apart from those of its subdomains.
    return F.encode(F.concat(F.array_join(reversed_labels, "."), F.lit(".\0"), path), "UTF-8")


def rule_events(rules: DataFrame) -> DataFrame:
    """Where each rule's interval opens and closes, with the rule on top of the stack from there on.

    ``rules`` has ``verdict`` and ``rule`` (host, then path). When an interval
    closes, the longest rule around it is on top again. Equal rules count
    once; if they disagree, ``block`` wins. Rules with a null part are ignored.
    """
    host = F.translate(F.substring_index("rule", "/", 1), UPPER, LOWER)
    path = F.expr("substring(rule, length(substring_index(rule, '/', 1)) + 1)")
    labels = F.reverse(F.split(host, "[.]"))
    keyed = (
        rules.dropna(subset=["rule", "verdict"])
        .select(_key(labels, path).alias("key"), F.size(labels).alias("levels"), "rule", "verdict")
        .groupBy("key")
        .agg(F.struct(F.length(F.min("rule")).alias("size"), F.max("levels").alias("levels"), F.min("rule").alias("rule"), F.max("verdict").alias("verdict")).alias("top"))
    )
    prefixes = keyed.select("key", F.explode(F.expr("sequence(1, length(key))")).alias("n")).select("key", "n", F.expr("substring(key, 1, n)").alias("prefix"))
    around = prefixes.where("n < length(key)").join(keyed.select(F.col("key").alias("prefix"), F.col("top").alias("outer")), "prefix")
    around = around.groupBy("key").agg(F.max_by("outer", "n").alias("outer"))
    nothing = F.struct(F.lit(0).alias("size"), F.lit(0).alias("levels"), F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"))
    ends = keyed.select("key").join(around, "key", "left").select(
        F.expr("concat(key, X'FF')").alias("key"), F.lit(END).alias("kind"), F.coalesce("outer", nothing).alias("top")
    )
    return keyed.select("key", F.lit(START).alias("kind"), "top").unionByName(ends)


def default_rules(spark: SparkSession) -> DataFrame:
    """``DEFAULT_RULES`` as a table."""
    rules = [F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule")) for verdict, rule in DEFAULT_RULES]
    return spark.range(1).select(F.inline(F.array(*rules)))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """The verdict on every row of ``pages``: ``id_col, host, path, rule, verdict``.

    ``rule`` is the longest that fits, null where none does; the verdict is
    then ``default``. A null address, or one without ``://``, has an empty host
    and path. Repeated rows are judged one by one.

    The pages are dealt evenly over the sweeps, whatever their hosts are, and
    the rules, of which there are far fewer, are sent to every sweep.
    """
    spark = pages.sparkSession
    sweeps = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    events = rule_events(rules)
    levels = events.agg(F.max("top.levels")).first()[0] or 1
    urls = pages.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path")
    )
    labels = F.reverse(F.split("host", "[.]"))
    # One key for the host and one for each parent domain that a rule could name.
    addresses = urls.select("*", labels.alias("labels"), F.explode(F.sequence(F.lit(1), F.least(F.lit(levels), F.size(labels)))).alias("level"))
    first = F.col("level") == 1
    addresses = addresses.select(
        F.pmod(F.xxhash64("row"), F.lit(sweeps)).cast("int").alias("sweep"),
        _key(F.slice("labels", F.lit(1), F.col("level")), F.col("path")).alias("key"),
        F.lit(ADDRESS).alias("kind"),
        F.when(first, F.struct("id", "host", "path")).alias("page"),
        "row",
    )
    everywhere = events.withColumn("sweep", F.explode(F.sequence(F.lit(0), F.lit(sweeps - 1))))
    order = Window.partitionBy("sweep").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = addresses.unionByName(everywhere, allowMissingColumns=True).withColumn("top", F.last("top", ignorenulls=True).over(order))
    fits = F.when(F.col("top.rule").isNotNull(), F.col("top"))
    judged = swept.where(F.col("kind") == ADDRESS).groupBy("sweep", "row").agg(F.max("page").alias("page"), F.max(fits).alias("top"))
    return judged.select(
        F.col("page.id").alias(id_col), "page.host", "page.path", F.col("top.rule").alias("rule"), F.coalesce("top.verdict", F.lit(default)).alias("verdict")
    )


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict of the default rules on every crawled page."""
    return judge_urls(read_table(spark, tables_dir, "pages"), default_rules(spark))
