"""Column expressions over object locations: URIs, archive names, globs."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ARCHIVE_FOLDER = "processed"
ARCHIVE_MARK = "/processed/"
_WILDCARDS = {"**": ".*", "*": "[^/]*", "?": "[^/]"}


def object_uri(bucket: Column, path: Column, scheme: str = "gs") -> Column:
    """``<scheme>://<bucket>/<path>``, exactly as stored (no percent decoding)."""
    return F.concat(F.lit(scheme + "://"), bucket, F.lit("/"), path)


def is_folder(path: Column) -> Column:
    """Folder placeholders: object names ending in '/'."""
    return path.endswith("/")


def is_archived(path: Column) -> Column:
    """Archived by an earlier run: a ``/processed/`` folder anywhere (case-sensitive)."""
    return path.contains(ARCHIVE_MARK)


def is_ingestable(path: Column) -> Column:
    """Files a run ingests: not folders and not already archived."""
    return ~is_folder(path) & ~is_archived(path)


def last_segment(path: Column) -> Column:
    """The name after the last '/'."""
    return F.regexp_extract(path, "([^/]*)\\z", 1)


def is_hidden(path: Column) -> Column:
    """Names starting with '_' or '.', which Spark's own file index skips."""
    return last_segment(path).rlike("^[_.]")


def archive_destination(uri: Column, stamp: Column) -> Column:
    """``<dir>/processed/<stem>-processed-<stamp><.ext>`` for a file location.

    The name is split at its last dot; a name without a dot keeps all of it
    as the stem and gets no extension.
    """
    folder = F.regexp_extract(uri, "(?s)^(.*/)", 1)
    name = F.regexp_extract(uri, "([^/]*)\\z", 1)
    has_dot = name.contains(".")
    stem = F.when(has_dot, F.regexp_extract(name, "(?s)^(.*)\\.[^.]*\\z", 1)).otherwise(name)
    ext = F.when(has_dot, F.regexp_extract(name, "(\\.[^.]*)\\z", 1)).otherwise(F.lit(""))
    return F.concat(folder, F.lit(ARCHIVE_FOLDER + "/"), stem, F.lit("-processed-"), stamp, ext)


def glob_regex(glob: Column) -> Column:
    """Anchored Java regex for a glob: ``**`` any characters, ``*`` any but ``/``.

    Every other character matches itself: the runs between stars are quoted
    with ``\\Q...\\E``. ``**`` is first parked on U+0000, which no glob holds.
    """
    quoted = F.concat(F.lit("\\Q"), F.regexp_replace(glob, "\\\\E", "\\\\E\\\\\\\\E\\\\Q"), F.lit("\\E"))
    parked = F.regexp_replace(quoted, "\\*\\*", "\u0000")
    single = F.regexp_replace(parked, "\\*", "\\\\E[^/]*\\\\Q")
    double = F.regexp_replace(single, "\u0000", "\\\\E.*\\\\Q")
    return F.concat(F.lit("(?s)^"), double, F.lit("\\z"))


def _glob_pattern(glob: str) -> str:
    """A glob as a pattern for Java and Python alike, without anchors."""
    out = []
    for part in re.findall(r"\*\*|\*|\?|\[[^\]]+\]|.", glob, re.DOTALL):
        if part in _WILDCARDS:
            out.append(_WILDCARDS[part])
        elif len(part) > 1:
            # Ranges keep their hyphen; all else in the brackets stands for itself.
            out.append("[" + re.sub(r"([^\w-])", r"\\\1", part[1:-1], flags=re.ASCII) + "]")
        else:
            out.append(re.sub(r"([^\w])", r"\\\1", part, flags=re.ASCII))
    return "".join(out)


def glob_regex_text(glob: str) -> str:
    """Like ``glob_regex`` for a glob given as a string, where ``?`` is one character but ``/`` and ``[...]`` one of those listed."""
    return "(?s)^" + _glob_pattern(glob) + "\\z"


def folders_above_matches(glob: str) -> re.Pattern:
    """Matches, as a whole, the folders (ending in ``/``) below which a file can match ``glob``."""
    if re.search(r"\[[^\]]*/", glob):
        return re.compile(".*", re.DOTALL)
    parts, found = glob.split("/"), []
    for count, part in enumerate(parts):
        above = "".join(folder + "/" for folder in parts[:count])
        found.append(_glob_pattern(above))
        if "**" in part:
            found.append(_glob_pattern(above + part.split("**")[0]) + ".*")
            break
    return re.compile("|".join(found), re.DOTALL)
