"""Column expressions for turning stored bytes into counted tokens.

The word count treats a file's whole text as one string. It splits on the plain
space character only, drops stop words *before* punctuation is removed, and
then keeps only ASCII word characters, so that newlines and tabs fuse
neighbouring words and the empty string is a valid, counted token.
"""

from __future__ import annotations

import gzip
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The fixed stop-word list of the word count, compared with the lower-cased raw piece.
STOP_WORDS = ("a", "an", "the", "of", "then", "because", "by", "in", "at")

# Characters that survive stripping: ASCII letters, digits and underscore.
NON_WORD_PATTERN = "[^A-Za-z0-9_]"

# A text is blank in the narrow sense when every character is at or below U+0020.
NOT_NARROW_BLANK_PATTERN = "[^\\x00-\\x20]"

# Broad white space for failure messages: U+0009-U+000D, U+001C-U+001F and the
# Unicode space separators except the no-break ones U+00A0, U+2007 and U+202F.
BROAD_WHITESPACE_CLASS = (
    "\\x{0009}-\\x{000D}\\x{001C}-\\x{001F}\\x{0020}\\x{1680}"
    "\\x{2000}-\\x{2006}\\x{2008}-\\x{200A}\\x{2028}\\x{2029}\\x{205F}\\x{3000}"
)
NOT_BROAD_BLANK_PATTERN = "[^" + BROAD_WHITESPACE_CLASS + "]"


GZIP_HEADER = b"\x1f\x8b"


def gunzip_or_plain(data: bytes | None) -> bytes | None:
    """Gzip bytes decompressed, and bytes without a gzip header as they are; a damaged gzip stream is an error."""
    return gzip.decompress(data) if data is not None and data[:2] == GZIP_HEADER else data


@F.pandas_udf(T.BinaryType())
def gunzip(data: pd.Series) -> pd.Series:
    """Decompress gzip bytes (all members); null stays null."""
    return data.map(gunzip_or_plain)


def is_gzip_name(path: Column) -> Column:
    """Objects stored gzipped: names ending in '.gz'."""
    return path.endswith(".gz")


def stored_bytes(content: Column, path: Column) -> Column:
    """The object's bytes, gunzipped when its name ends in ``.gz``.

    Only gzip rows are sent to Python: the UDF argument is null for the others,
    so the bulk of the content stays in the JVM.
    """
    gz = is_gzip_name(path)
    return F.when(gz, gunzip(F.when(gz, content))).otherwise(content)


def decode_utf8(data: Column) -> Column:
    """UTF-8 decode, each maximal ill-formed byte subsequence becoming U+FFFD."""
    return F.make_valid_utf8(data.cast("string"))


def decoded_text(content: Column, path: Column) -> Column:
    """The whole text of an object: gunzipped when named so, then UTF-8 decoded with replacement."""
    return decode_utf8(stored_bytes(content, path))


def has_text(text: Column) -> Column:
    """True when the text has a character above U+0020 (null and blank are False)."""
    return F.coalesce(text.rlike(NOT_NARROW_BLANK_PATTERN), F.lit(False))


def is_empty_text(text: Column) -> Column:
    """Null or zero-length: the texts that validation rejects."""
    return F.coalesce(F.length(text), F.lit(0)) == 0


def split_pieces(text: Column) -> Column:
    """Array of raw pieces: split at U+0020 only, trailing empty pieces dropped.

    ``rtrim`` removes trailing spaces only, so no trailing empty piece can
    appear, while leading and doubled spaces still give empty pieces.
    """
    return F.split(F.nullif(F.rtrim(text), F.lit("")), " ")


def is_stop_piece(piece: Column, stop_words=STOP_WORDS) -> Column:
    # No stop word is longer than seven characters; skip lower-casing long pieces.
    """True for a raw piece whose lower case is one of ``stop_words``."""
    longest = max(len(w) for w in stop_words)
    return (F.length(piece) <= longest) & F.lower(piece).isin(list(stop_words))


def strip_non_word(piece: Column) -> Column:
    """The piece with every character outside [A-Za-z0-9_] deleted."""
    return F.regexp_replace(piece, NON_WORD_PATTERN, "")


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once per row however often it is used.

    A column that is only named in between may be computed again at every use,
    even for every element of an array.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def has_broad_text(message: Column) -> Column:
    """True when a message has a character that is not broad white space."""
    return F.coalesce(message.rlike(NOT_BROAD_BLANK_PATTERN), F.lit(False))
