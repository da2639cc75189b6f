"""The tokenizer of the word count, as composable DataFrame steps.

Order matters and is kept: blank texts are dropped, the text is split at
U+0020 only, stop words are tested on the raw piece, and only then is every
character outside ``[A-Za-z0-9_]`` deleted. Each step keeps the other columns,
so a caller can carry ``file_id``, ``source`` or a date through to its counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkling.functions import text as tx

EMPTY_TEXT_MESSAGE = "Empty Text was passed"


def drop_blank_documents(df: DataFrame, text: str = "text") -> DataFrame:
    """Keep texts with a character above U+0020; the kept text is not trimmed."""
    return df.where(tx.has_text(F.col(text)))


def validate_documents(df: DataFrame, text: str = "text", error: str = "error") -> DataFrame:
    """Flag null or zero-length texts with the fixed failure message; others get null."""
    return df.withColumn(error, F.when(tx.is_empty_text(F.col(text)), F.lit(EMPTY_TEXT_MESSAGE)))


def _pieces_of_non_blank(text: str):
    # Blank texts give a null array, which explodes to no rows. Testing inside
    # the generator keeps the decoded text computed once: a separate filter
    # would be pushed below the decoding and decode every text twice.
    return F.when(tx.has_text(F.col(text)), tx.split_pieces(F.col(text)))


def split_tokens(df: DataFrame, text: str = "text", position: str = "position", piece: str = "piece") -> DataFrame:
    """One row per raw piece of a non-blank text, with its 0-based index in the split.

    The text column is replaced by the pieces.
    """
    cols = [c for c in df.columns if c != text]
    return df.select(*cols, F.posexplode(_pieces_of_non_blank(text)).alias(position, piece))


def split_pieces_only(df: DataFrame, text: str = "text", piece: str = "piece", keep_blank: bool = False) -> DataFrame:
    """Like ``split_tokens`` without positions, for counting.

    With ``keep_blank``, a text without pieces still gives one row, with a null piece.
    """
    cols = [c for c in df.columns if c != text]
    explode = F.explode_outer if keep_blank else F.explode
    return df.select(*cols, explode(_pieces_of_non_blank(text)).alias(piece))


def remove_stop_words(df: DataFrame, piece: str = "piece", stop_words=tx.STOP_WORDS) -> DataFrame:
    """Drop stop pieces; null pieces (placeholders of blank texts) are kept."""
    return df.where(F.col(piece).isNull() | ~tx.is_stop_piece(F.col(piece), stop_words))


def strip_non_word(df: DataFrame, piece: str = "piece", token: str = "token") -> DataFrame:
    """Replace the piece column by its token: characters outside [A-Za-z0-9_] deleted."""
    cols = [c for c in df.columns if c != piece]
    return df.select(*cols, tx.strip_non_word(F.col(piece)).alias(token))


def tokenize(df: DataFrame, text: str = "text", token: str = "token", with_position: bool = False, keep_blank: bool = False) -> DataFrame:
    """Text rows -> token rows (empty tokens are kept).

    Blank texts give no rows, or with ``keep_blank`` one row with a null token,
    so per-text reports can include them without joining back to the texts.
    """
    pieces = split_tokens(df, text) if with_position else split_pieces_only(df, text, keep_blank=keep_blank)
    return strip_non_word(remove_stop_words(pieces), token=token)


def token_array(text: Column) -> Column:
    """The tokens of a text in order, as one array; null for a blank text."""
    pieces = F.when(tx.has_text(text), tx.split_pieces(text))
    return F.transform(F.filter(pieces, lambda p: ~tx.is_stop_piece(p)), tx.strip_non_word)


def count_within_texts(df: DataFrame, text: str = "text", name: str = "name", count: str = "count", words: str = "words") -> DataFrame:
    """One row per text and distinct token: its occurrences there, and how many non-empty tokens the text has.

    The text column is replaced. Every text is counted inside its own row, so
    nothing is shuffled and a task needs memory for one text at a time.
    """
    cols = [c for c in df.columns if c != text]

    def tally(toks: Column) -> Column:
        # Equal tokens stand together in a sorted array, so each count is the distance between two starts.
        at = F.sequence(F.lit(0), F.size(toks) - 1)
        starts = F.filter(at, lambda i: (i == 0) | (F.get(toks, i) != F.get(toks, i - 1)))
        total = F.size(F.filter(toks, lambda t: t != "")).cast("long")
        return tx.computed_once(F.struct(starts.alias("at"), total.alias("total")), lambda found: F.transform(
            found["at"],
            lambda i, n: F.struct(
                found["total"].alias(words), F.get(toks, i).alias(name), (F.coalesce(F.get(found["at"], n + 1), F.size(toks)) - i).cast("long").alias(count)
            ),
        ))

    # An array without tokens would give a descending sequence.
    tallies = tx.computed_once(F.sort_array(token_array(F.col(text))), lambda toks: F.when(F.size(toks) > 0, tally(toks)))
    return df.select(*cols, F.inline(tallies))


def stop_piece_counts(df: DataFrame, text: str = "text", stop_words=tx.STOP_WORDS) -> DataFrame:
    """How many raw pieces each stop word removed (all listed words, 0 when unused)."""
    pieces = split_pieces_only(df.select(text), text)
    hits = pieces.where(tx.is_stop_piece(F.col("piece"), stop_words)).groupBy(F.lower("piece").alias("stop_word")).agg(
        F.count(F.lit(1)).alias("dropped")
    )
    words = df.sparkSession.createDataFrame([(w,) for w in stop_words], "stop_word string")
    return words.join(F.broadcast(hits), "stop_word", "left").select("stop_word", F.coalesce("dropped", F.lit(0)).cast("long").alias("dropped"))
