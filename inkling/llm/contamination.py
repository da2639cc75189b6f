"""Find training documents that repeat passages of benchmark items.

Seeds are short stretches of words in which fixed masks ignore some positions.
Benchmark and training text are hashed under each mask, so a passage is still
met where words of it were replaced. Around each meeting point both texts are
laid side by side and the words that agree are counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkling.llm.common import read_table, store

# A one is a position that counts. Of three masks at least one fits 87% of 15-word
# passages with every fifth word replaced, and 99% of those of 30 words.
MASKS = ("1110111", "11100010011", "1011111")
# Words on each side of a seed that are compared.
REACH = 32
SPAN = max(map(len, MASKS))
# Places of a text that are looked up together. Each comes with a copy of the words around
# them all, so that a long text is not copied once for every word.
STRETCH = 128
# A leak agrees in this many words more than it differs in: about half the words of
# a short item, between these bounds. Of 15 words with every fourth replaced, 7 remain.
SHORT_SCORE, MIN_SCORE = 7, 10
# Seeds sent to every task at once, 8 bytes each; more are looked up in several passes.
SEEDS_PER_PASS = 1_000_000


def _word_hashes(text: Column) -> Column:
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    # 32 bits: a match needs many words in a row, and the words around every meeting point are shuffled.
    return F.transform(words, lambda w: F.hash(w))


def _stretches(df: DataFrame, *columns: str) -> DataFrame:
    """``hashes`` in stretches of ``STRETCH`` places, with all words compared around them; the places begin at ``first``."""
    starts = F.sequence(F.lit(0), F.greatest(F.size("hashes") - 1, F.lit(0)), F.lit(STRETCH))

    def stretch(start: Column) -> Column:
        first = F.least(start, F.lit(REACH))
        return F.struct(F.slice("hashes", start - first + 1, first + STRETCH + SPAN + REACH).alias("hashes"), first.alias("first"))

    return df.select(*columns, F.inline_outer(F.transform(starts, stretch)))


def _seeds(df: DataFrame, *columns: str) -> DataFrame:
    """A row for each place and mask: ``columns``, the ``hashes`` around it, the place ``at`` in them and the ``seed``."""
    end = F.least(F.size("hashes"), F.col("first") + STRETCH)
    at = F.when(end > F.col("first"), F.sequence("first", end - 1))
    places = _stretches(df, *columns).select(*columns, "hashes", F.explode_outer(at).alias("at")).where("at is not null")
    seeds = []
    for number, mask in enumerate(MASKS):
        # Beyond the last word get() is null; a seed needs all its words.
        last = F.get("hashes", F.col("at") + len(mask) - 1)
        seed = F.xxhash64(F.lit(number), *(F.get("hashes", F.col("at") + i) for i, bit in enumerate(mask) if bit == "1"))
        seeds.append(F.when(last.isNotNull(), seed))
    return places.select(*columns, "hashes", "at", F.explode(F.array(*seeds)).alias("seed")).where("seed is not null")


def _around() -> Column:
    """The words from ``REACH`` before a seed to ``REACH`` after it, null beyond the text."""
    return F.transform(F.sequence(F.col("at") - REACH, F.col("at") + SPAN + REACH), lambda i: F.when(i >= 0, F.get("hashes", F.greatest(i, F.lit(0)))))


def _agreement(ours: Column, theirs: Column) -> Column:
    """The best sum over a stretch of two aligned texts: one for a word that agrees, minus one for one that differs."""
    step = F.zip_with(ours, theirs, lambda a, b: F.when(a.isNull() | b.isNull(), -2 * (REACH + SPAN)).when(a == b, 1).otherwise(-1))
    start = F.struct(F.lit(0).alias("run"), F.lit(0).alias("best"))

    def extend(state: Column, x: Column) -> Column:
        run = F.greatest(state["run"] + x, F.lit(0))
        return F.struct(run.alias("run"), F.greatest(state["best"], run).alias("best"))

    return F.aggregate(step, start, extend, lambda s: s["best"])


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_score: int = MIN_SCORE) -> DataFrame:
    """``doc_id, item_id, score`` for every document and benchmark item that share a passage.

    ``docs`` has ``doc_id, text`` and ``benchmark`` has ``item_id, text``.
    Words are compared in lower case without punctuation. ``score`` is the
    largest number of words by which a stretch agrees more than it differs. It
    is at least ``min_score``, or 7 of 15 words of a shorter item but never less than
    ``SHORT_SCORE``, so items of under 7 words are never found. Null and empty
    texts share nothing. Documents are read in place: only the places that
    meet a benchmark seed are shuffled.
    """
    items = benchmark.select("item_id", _word_hashes(F.col("text")).alias("hashes"))
    needed = F.least(F.lit(min_score), F.greatest(F.lit(SHORT_SCORE), F.ceil(F.size("hashes") * 7 / 15))).cast("int")
    items = store(_seeds(items.withColumn("needed", needed), "item_id", "needed").select("item_id", "needed", "seed", _around().alias("item_words")).distinct(), "benchmark-seeds")
    wanted = store(items.select("seed").distinct(), "benchmark-seed-keys")
    passes = -(-wanted.count() // SEEDS_PER_PASS) or 1
    places = _seeds(docs.select("doc_id", _word_hashes(F.col("text")).alias("hashes")), "doc_id")
    met = None
    for number in range(passes):
        block = F.broadcast(wanted.where(F.pmod("seed", F.lit(passes)) == number))
        found = places.join(block, "seed", "left_semi").select("doc_id", "seed", _around().alias("doc_words"))
        met = found if met is None else met.unionByName(found)
    scored = met.join(items, "seed").select("doc_id", "item_id", "needed", _agreement(F.col("doc_words"), F.col("item_words")).alias("score"))
    return scored.where("score >= needed").groupBy("doc_id", "item_id").agg(F.max("score").alias("score"))


def leaked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that repeats a passage of a benchmark item, with the item."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
