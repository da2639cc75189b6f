"""Word-count reports over the landing listing.

Every report here starts from the same files: distinct object versions of
``inbox_files`` that are neither folder placeholders nor archived under
``processed/``, decoded as whole texts and tokenized exactly like the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkling.functions import text as tx
from inkling.functions.paths import is_ingestable
from inkling.functions.times import utc_date
from inkling.operators import counts, objects, tokens
from inkling.operators.copies import keep_first_stored
from inkling.sources.tables import read_listing

# Columns of the listing that the text reports may carry along.
_META = ("file_id", "bucket", "path", "source", "modified_at", "size_bytes")


def pending_texts(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ("file_id",), gathered: bool = False) -> DataFrame:
    """``(keep..., text)`` for every ingestable file, blank ones included.

    With ``gathered``, for reports whose tasks hold all their distinct tokens
    in memory, the texts are dealt to as many tasks as their size calls for.
    """
    listing = read_listing(spark, tables_dir)
    cols = sorted(set(keep) | {"file_id", "path", "content"})
    files = objects.ingestable_files(listing.select(*cols, "_src", "_row"))
    files = objects.spread(files, listing, tasks=objects.tasks_for(listing) if gathered else None)
    return objects.with_text(files).select(*keep, "text")


def pending_tokens(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Token rows of every pending file, with the listing columns named in ``keep``."""
    return tokens.tokenize(pending_texts(spark, tables_dir, keep, gathered=True))


def word_count_all_pending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each token over every file still outside ``processed/``."""
    return counts.count_per_element(pending_tokens(spark, tables_dir))


def count_per_element(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each token over every object with a body, archived ones included."""
    listing = read_listing(spark, tables_dir)
    files = objects.spread(objects.listed_objects(listing.select("file_id", "path", "content", "_src", "_row")), listing)
    texts = objects.with_text(files).select("text")
    return counts.count_per_element(tokens.tokenize(texts))


def word_count_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each token within each file."""
    return tokens.count_within_texts(pending_texts(spark, tables_dir)).select("file_id", "name", "count")


def file_token_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: tokens, distinct tokens and empty tokens, counted inside each row without a shuffle.

    Files without tokens, blank or of stop words only, give zeros.
    """
    toks = tokens.token_array(F.col("text"))
    files = pending_texts(spark, tables_dir, ("file_id",)).select("file_id", F.coalesce(toks, F.array().cast("array<string>")).alias("t"))
    return files.select(
        "file_id",
        F.size("t").cast("long").alias("tokens"),
        F.size(F.array_distinct("t")).cast("long").alias("names"),
        F.size(F.filter("t", lambda t: t == "")).cast("long").alias("empty_tokens"),
    )


def word_count_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each token per uploader as stored (null is one group)."""
    return counts.count_per_element(pending_tokens(spark, tables_dir, ("source",)), by=("source",))


def word_count_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each token per UTC day the files were written."""
    dated = pending_texts(spark, tables_dir, ("modified_at",), gathered=True).select(utc_date(F.col("modified_at")).alias("day"), "text")
    return counts.count_per_element(tokens.tokenize(dated), by=("day",))


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each token, the number of files containing it."""
    return counts.document_frequency(tokens.count_within_texts(pending_texts(spark, tables_dir, gathered=True)))


def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens, ranked by count then name."""
    ranked = counts.rank_by_count(word_count_all_pending(spark, tables_dir), k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "name", "count")


def top_words_per_source(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-empty tokens of each uploader."""
    per_source = word_count_per_source(spark, tables_dir).where(F.col("name") != "")
    ranked = counts.rank_by_count(per_source, k, by=("source",))
    return ranked.select("source", F.col("rank").cast("int").alias("rank"), "name", "count")


def tfidf_keywords(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Per file, the ``k`` tokens with the highest tf * ln(N / df); the empty token is ignored."""
    per_file = objects.materialize(tokens.count_within_texts(pending_texts(spark, tables_dir, gathered=True)).where(F.col("name") != ""))
    df = counts.document_frequency(per_file)
    n_files = per_file.select(F.count_distinct("file_id")).scalar()
    # The vocabulary is never sent whole to every task, and the per-file rows pass by without being sorted.
    scored = per_file.join(df.hint("shuffle_hash"), "name").select(
        "file_id",
        "name",
        ((F.col("count") / F.col("words")) * F.log(n_files / F.col("files"))).alias("score"),
    )
    w = Window.partitionBy("file_id").orderBy(F.col("score").desc(), F.col("name").asc())
    scored = scored.repartition(objects.tasks_for(read_listing(spark, tables_dir)), "file_id")
    ranked = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("file_id", F.col("rank").cast("int").alias("rank"), "name", F.col("score").cast("double").alias("score"))


def inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each non-empty token, the ascending list of files that contain it.

    File ids are gathered as sets, which each task already de-duplicates before
    the single exchange by token.
    """
    toks = pending_tokens(spark, tables_dir, ("file_id",)).where(F.col("token") != "")
    return toks.groupBy(F.col("token").alias("name")).agg(F.array_sort(F.collect_set("file_id")).alias("file_ids"))


def vocabulary_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each token first appeared: earliest write time, its file and day."""
    toks = pending_tokens(spark, tables_dir, ("file_id", "modified_at"))
    first = toks.groupBy(F.col("token").alias("name")).agg(F.min(F.struct("modified_at", "file_id")).alias("first"))
    return first.select(
        "name",
        F.col("first.modified_at").alias("first_seen"),
        F.col("first.file_id").alias("first_file_id"),
        utc_date(F.col("first.modified_at")).alias("first_day"),
    )


def stop_word_candidates(spark: SparkSession, tables_dir: str, min_share: float = 0.5) -> DataFrame:
    """Non-empty tokens found in at least ``min_share`` of the files that have tokens."""
    per_file = objects.materialize(tokens.count_within_texts(pending_texts(spark, tables_dir, gathered=True)).select("file_id", "name"))
    n_files = per_file.select(F.count_distinct("file_id")).scalar()
    df = counts.document_frequency(per_file.where(F.col("name") != ""))
    return df.where(F.col("files") >= n_files * F.lit(min_share)).select(
        "name", "files", (F.col("files") / n_files).cast("double").alias("share")
    )


def case_variant_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens equal up to ASCII letter case, with their spellings and combined total."""
    totals = word_count_all_pending(spark, tables_dir)
    grouped = totals.groupBy(counts.folded_ascii(F.col("name")).alias("folded")).agg(
        F.array_sort(F.collect_list("name")).alias("spellings"),
        F.sum("count").alias("total"),
    )
    return grouped.where(F.size("spellings") >= 2)


def stop_word_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many pieces each stop word removed from the pending files."""
    return tokens.stop_piece_counts(pending_texts(spark, tables_dir))


def _kept_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    texts = pending_texts(spark, tables_dir, ("file_id",))
    return tokens.remove_stop_words(tokens.split_pieces_only(texts))


def fused_line_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, kept pieces holding a line break or tab (their words fuse)."""
    fused = _kept_pieces(spark, tables_dir).where(F.col("piece").rlike("[\\n\\r\\t]"))
    return fused.groupBy("file_id").agg(F.count(F.lit(1)).alias("fused"))


def non_ascii_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, kept pieces with non-ASCII characters, and how many of them strip to nothing."""
    lossy = _kept_pieces(spark, tables_dir).where(F.col("piece").rlike("[^\\x00-\\x7F]"))
    return lossy.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("pieces"),
        F.count(F.when(~F.col("piece").rlike("[A-Za-z0-9_]"), F.lit(1))).alias("emptied"),
    )


def approx_distinct_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary size from a mergeable HyperLogLog sketch (about 0.4% standard error)."""
    toks = pending_tokens(spark, tables_dir)
    # Sketches pass over empty strings, so the empty token is added.
    empty = F.coalesce(F.max((F.col("token") == "").cast("int")), F.lit(0))
    return toks.agg((F.hll_sketch_estimate(F.hll_sketch_agg("token", 16)) + empty).cast("double").alias("estimate"))


def approx_tokens_per_file_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of tokens per file, from a KLL sketch."""
    stats = file_token_stats(spark, tables_dir)
    sketch = stats.agg(F.kll_sketch_agg_bigint("tokens", 2000).alias("s"))
    qs = [0.5, 0.9, 0.99]
    return sketch.select(
        F.explode(
            F.arrays_zip(
                F.array(*[F.lit(q) for q in qs]).alias("q"),
                F.kll_sketch_get_quantile_bigint("s", F.array(*[F.lit(q) for q in qs])).alias("tokens"),
            )
        ).alias("z")
    ).select(F.col("z.q").cast("double").alias("q"), F.col("z.tokens").cast("long").alias("tokens"))


def word_count_unique_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts where byte-identical files (same SHA-256 and length) are one document."""
    listing = read_listing(spark, tables_dir)
    digest = F.concat(F.sha2("content", 256), F.lit(":"), F.length("content").cast("string"))
    files = listing.where(is_ingestable(F.col("path"))).select("file_id", "path", "content", "_src", "_row", digest.alias("digest"))
    unique = keep_first_stored(files, ["digest"]).select("file_id", "path", "content")
    texts = objects.with_text(objects.spread(unique, listing)).select("text")
    return counts.count_per_element(tokens.tokenize(texts))


def approx_top_names(spark: SparkSession, tables_dir: str, share: float = 0.01, max_items: int = 16384) -> DataFrame:
    """Tokens above ``share`` of all tokens, from a mergeable frequent-items sketch.

    The sketch tracks at most ``max_items`` items per task, so memory stays
    bounded however large the vocabulary. Its count error is about
    3.5 / ``max_items`` of the total, far below the margin between ``share`` and
    the 0.9 x ``share`` floor, so reporting estimates at or above 0.95 x
    ``share`` keeps every true heavy hitter and no light token.
    """
    toks = pending_tokens(spark, tables_dir)
    k = int(1 / share) * 10
    sk = toks.agg(F.count(F.lit(1)).alias("total"), F.expr(f"approx_top_k(token, {k}, {max_items})").alias("top"))
    items = sk.select("total", F.explode("top").alias("t"))
    return items.where(F.col("t.count") >= F.col("total") * F.lit(share * 0.95)).select(
        F.col("t.item").alias("name"), F.col("t.count").cast("long").alias("est_count")
    )


def file_token_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(file_id, tokens)``: each pending file's non-empty tokens as an array, built in place.

    Tokenizing inside the row (split, filter, strip) needs no grouping of
    token rows back into files.
    """
    texts = pending_texts(spark, tables_dir, ("file_id",))
    toks = F.filter(tokens.token_array(F.col("text")), lambda t: t != "")
    # Files without tokens go inside the generator: a filter of its own would tokenize every text twice.
    return texts.select("file_id", F.explode(F.filter(F.array(toks), lambda t: F.size(t) > 0)).alias("tokens"))


def word_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pair of neighbouring non-empty tokens, with its count and how much more often it occurs than by chance."""
    def neighbours(toks):
        pairs = F.greatest(F.size(toks) - 1, F.lit(0))
        return F.arrays_zip(F.slice(toks, F.lit(1), pairs).alias("first"), F.slice(toks, F.lit(2), pairs).alias("second"))

    toks = F.filter(tokens.token_array(F.col("text")), lambda t: t != "")
    found = pending_texts(spark, tables_dir).select(F.inline(tx.computed_once(toks, neighbours)).alias("first", "second"))
    # Hardly any pair is frequent, so the pairs are dealt to enough tasks before they are counted.
    dealt = found.repartition(objects.tasks_for(read_listing(spark, tables_dir)), "first", "second")
    pairs = objects.materialize(dealt.groupBy("first", "second").agg(F.count("*").alias("count")))
    total = pairs.agg(F.sum("count")).first()[0] or 0
    # The vocabulary stays spread over the tasks: collecting it for a broadcast would take the driver's memory.
    firsts, seconds = (pairs.groupBy(side).agg(F.sum("count").alias(f"_{side}")).hint("shuffle_hash") for side in ("first", "second"))
    lift = F.col("count").cast("double") * F.lit(float(total)) / (F.col("_first").cast("double") * F.col("_second"))
    return pairs.join(firsts, "first").join(seconds, "second").select("first", "second", "count", lift.alias("lift"))


def cluster_token_arrays(docs: DataFrame, k: int = 8, features: int = 1 << 18, seed: int = 7, top: int = 5) -> DataFrame:
    """Topic clusters of ``(file_id, tokens)`` rows: k-means over their TF-IDF vectors.

    Vectors are hashed (``features`` buckets) and L2-normalized, so the
    Euclidean k-means behaves like cosine similarity. Returns ``(file_id,
    cluster, top_terms)``, ``top_terms`` being the ``top`` most frequent
    tokens of the file's cluster.
    """
    from pyspark.ml import Pipeline as MLStages
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import IDF, HashingTF, Normalizer

    stages = MLStages(
        stages=[
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=features),
            IDF(inputCol="tf", outputCol="tfidf"),
            Normalizer(inputCol="tfidf", outputCol="features"),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=20),
        ]
    )
    # Fitting and assigning read the tokens many times, so the texts are tokenized once.
    docs = objects.materialize(docs)
    assigned = stages.fit(docs).transform(docs).select("file_id", F.col("cluster").cast("int").alias("cluster"), "tokens")
    terms = counts.count_per_element(assigned.select("cluster", F.explode("tokens").alias("token")), by=("cluster",))
    ranked = counts.rank_by_count(terms, top, by=("cluster",)).groupBy("cluster").agg(
        F.array_sort(F.collect_list(F.struct("rank", "name"))).alias("_t")
    )
    names = ranked.select("cluster", F.transform("_t", lambda t: t["name"]).alias("top_terms"))
    return assigned.select("file_id", "cluster").join(F.broadcast(names), "cluster", "left").select("file_id", "cluster", "top_terms")


def cluster_files_by_words(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """Topic clusters of the pending files by their token-count vectors; files without tokens are left out."""
    return cluster_token_arrays(file_token_arrays(spark, tables_dir), k=k)


def word_count_of_table(spark: SparkSession, tables_dir: str, table: str, text: str = "text", key: str | None = None) -> DataFrame:
    """The job's token counts over any table with a text column (one row = one whole text)."""
    from inkling.sources.tables import read_table

    scan = read_table(spark, tables_dir, table)
    texts = scan.select(*([key] if key else []), F.col(text).alias("text"))
    if key:
        texts = objects.spread(texts, scan, key=key)
    return counts.count_per_element(tokens.tokenize(texts.select("text")))


def word_count_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts over the ``documents`` table, each document treated as one whole file."""
    return word_count_of_table(spark, tables_dir, "documents", "text", key="doc_id")


# DuckDB statement for ``word_count_documents``. DuckDB's one-argument rtrim also
# strips no-break spaces and its lower() differs on a few letters, so the
# statement trims spaces only and spells out the case-insensitive stop list.
WORD_COUNT_DOCUMENTS_SQL = """
SELECT regexp_replace(piece, '[^A-Za-z0-9_]', '', 'g') AS name, count(*) AS count
FROM (SELECT unnest(string_split(nullif(rtrim(text, ' '), ''), ' ')) AS piece
      FROM documents WHERE regexp_matches(text, '[^\\x00-\\x20]'))
WHERE NOT regexp_full_match(piece, '(?i)a|an|the|of|then|because|by|in|at')
GROUP BY 1
"""
