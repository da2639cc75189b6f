"""Path expressions, glob translation and failure routing on hand-written rows."""

import pytest
from pyspark.sql import functions as F

from inkling.functions.paths import archive_destination, glob_regex, glob_regex_text, is_archived
from inkling.operators import failures as FL

TS = "20250102030405"
ARCHIVE_CASES = [
    ("/in/a.txt", f"/in/processed/a-processed-{TS}.txt"),
    ("/in/sub/b.txt", f"/in/sub/processed/b-processed-{TS}.txt"),
    ("/in/a.tar.gz", f"/in/processed/a.tar-processed-{TS}.gz"),
    ("/in/.env", f"/in/processed/-processed-{TS}.env"),
    ("/in/a.", f"/in/processed/a-processed-{TS}."),
    ("/in.d/README", f"/in.d/processed/README-processed-{TS}"),
    ("/in/Processed/c.txt", f"/in/Processed/processed/c-processed-{TS}.txt"),
    ("/in/unprocessed/d.txt", f"/in/unprocessed/processed/d-processed-{TS}.txt"),
]


def test_archive_destinations(spark):
    df = spark.createDataFrame([(p,) for p, _ in ARCHIVE_CASES], "uri string")
    got = dict(df.select("uri", archive_destination(F.col("uri"), F.lit(TS)).alias("d")).collect())
    assert got == dict(ARCHIVE_CASES)


def test_processed_marker(spark):
    paths = ["/in/processed/e.txt", "/processed/in/f.txt", "in/Processed/x", "in/unprocessed/x", "processed/x", "in/processed-old/x"]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    got = dict(df.select("path", is_archived(F.col("path")).alias("a")).collect())
    assert got == {paths[0]: True, paths[1]: True, paths[2]: False, paths[3]: False, paths[4]: False, paths[5]: False}


GLOBS = ["gs://b/in/*", "gs://b/in/**", "gs://a.b/in/*.txt", "gs://b/in/*/x", "gs://b/(x)+/**", "gs://b/\\E/*"]
PATHS = ["gs://b/in/a.txt", "gs://b/in/s/a.txt", "gs://a.b/in/a.txt", "gs://aXb/in/a.txt", "gs://b/in/s/x", "gs://b/(x)+/q/r", "gs://b/\\E/z", "gs://b/in/"]


@pytest.mark.parametrize("glob", GLOBS)
def test_glob_translations_agree(spark, glob):
    df = spark.createDataFrame([(glob, p) for p in PATHS], "g string, p string")
    got = {r.p: r.m for r in df.select("p", F.regexp_like(F.col("p"), glob_regex(F.col("g"))).alias("m")).collect()}
    literal = {r.p: r.m for r in df.select("p", F.col("p").rlike(glob_regex_text(glob)).alias("m")).collect()}
    assert got == literal


def test_glob_semantics(spark):
    df = spark.createDataFrame([(p,) for p in PATHS], "p string")
    one = {r.p for r in df.where(F.col("p").rlike(glob_regex_text("gs://b/in/*"))).collect()}
    deep = {r.p for r in df.where(F.col("p").rlike(glob_regex_text("gs://b/in/**"))).collect()}
    assert one == {"gs://b/in/a.txt", "gs://b/in/"}
    assert deep == {"gs://b/in/a.txt", "gs://b/in/s/a.txt", "gs://b/in/s/x", "gs://b/in/"}


def test_record_routing_and_union(spark):
    pairs = spark.createDataFrame([("cat", 2), ("", 3), ("cat", None), (None, 1)], "key string, value bigint")
    recs = FL.to_output_records(pairs).collect()
    assert [(r.name, r["count"], r.error) for r in recs] == [("cat", 2, None), ("", 3, None), ("cat", None, "count is null"), (None, 1, "name is null")]
    texts = spark.createDataFrame([(1, None), (2, "")], "id int, error string").withColumn("error", F.lit("Empty Text was passed"))
    union = FL.union_failures(FL.failures_of(texts, "validate", F.col("id")), FL.failures_of(FL.to_output_records(pairs), "record", F.col("name")))
    assert sorted(r.message for r in union.collect()) == ["Empty Text was passed", "Empty Text was passed", "count is null", "name is null"]


def test_blank_failure_messages(spark):
    msgs = [None, "", " \t", "\u2003", "\u001c", "m", "\u00a0", "\u0001", "\ufeff", "\u2007", "\u3000"]
    df = spark.createDataFrame([(m,) for m in msgs], "message string")
    kept = sorted(r.message for r in FL.drop_blank_failures(df).collect())
    assert kept == sorted(["m", "\u00a0", "\u0001", "\ufeff", "\u2007"])
