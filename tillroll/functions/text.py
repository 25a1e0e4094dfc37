"""String column expressions shared by the line-oriented jobs."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_REGEX_SPECIAL = re.compile(r"([\\^$.|?*+()\[\]{}])")


def literal_pattern(sep: str) -> str:
    """A Java regular expression that matches ``sep`` literally."""
    return _REGEX_SPECIAL.sub(r"\\\1", sep)


def split_keep_empty(col: Column, sep: str) -> Column:
    """Split at every ``sep``, keeping empty tokens, trailing ones included."""
    return F.split(col, literal_pattern(sep), -1)


def split_drop_trailing_empty(col: Column, sep: str) -> Column:
    """Split at every ``sep`` the way a JVM ``String.split`` does.

    Empty tokens at the end are dropped, empty tokens elsewhere are kept, and a
    value made only of separators (or empty) gives no tokens at all.
    """
    pattern = literal_pattern(sep)
    stripped = F.regexp_replace(col, f"(?:{pattern})+$", "")
    return (F.when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, pattern, -1)))


def strip_enclosing_quotes(col: Column) -> Column:
    """Remove one pair of double quotes that encloses the whole value."""
    enclosed = (F.length(col) >= 2) & col.startswith('"') & col.endswith('"')
    return F.when(enclosed, col.substr(F.lit(2), F.length(col) - 2)).otherwise(col)


def join_fields(sep: str, *cols: str | Column) -> Column:
    """Fields in their plain text form joined by ``sep``; a null field is skipped with its separator."""
    return F.concat_ws(sep, *[(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols])


def plain_path_segment(col: Column) -> Column:
    """True when the value can name exactly one folder.

    It must be non-empty, hold no slash, backslash or control character, not be
    a dot segment, and have no leading or trailing whitespace.
    """
    return (col.isNotNull() & (col != "") & ~col.contains("/") & ~col.contains("\\")
            & ~col.isin(".", "..") & (col == F.trim(col))
            & ~col.rlike(r"^\s|\s$|[\x00-\x1f]"))
