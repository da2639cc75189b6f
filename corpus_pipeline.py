"""Prepare a text corpus for training, from raw documents to packed sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns what it keeps, with
the columns of ``documents``; the last one returns the token ids of each
document and where they stand in the training sequences. ``run`` writes every
stage's result to the shared checkpoint folder, so a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkling.llm.common import in_small_batches, read_table, store
from inkling.llm.contamination import find_leaks
from inkling.llm.line_spread import remove_shared_lines
from inkling.llm.packing import pack_documents
from inkling.llm.quality import GOOD, fit_quality, quality_score
from inkling.llm.shingle_join import similar_documents


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that look like those labelled as bad."""
    model = fit_quality(docs, read_table(spark, tables_dir, "labels"))
    # Stored here, as the limit on what Python gets at once would not hold for rows computed later.
    return in_small_batches(store)(docs.where(quality_score(model, F.col("text")) >= GOOD), "good-documents")


def cut_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut lines that many sites share; documents of nothing else go."""
    cut = remove_shared_lines(docs)
    cut = cut.where("n_removed = 0 or trim(text) != ''").withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long"))
    return cut.select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies, and every row without an id."""
    first = similar_documents(docs).where("doc_id <=> component_id").select(F.col("doc_id").alias("first"))
    return docs.join(first, F.col("doc_id").eqNullSafe(F.col("first")), "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat passages of benchmark items."""
    leaks = store(find_leaks(docs, read_table(spark, tables_dir, "benchmark")).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Turn every document into token ids and give each piece its place in a training sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", cut_boilerplate),
    ("n-gram jaccard join", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a tables folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
