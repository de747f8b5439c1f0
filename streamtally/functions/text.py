"""Text derivations: tokens, store keys and tuple lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_tokens(line: Column, sep: str) -> Column:
    """Split ``line`` at every ``sep`` like Java's ``String.split``.

    Inner and leading empty tokens are kept, trailing empty tokens are removed,
    an empty line gives one empty token and a line made only of separators gives
    none.  ``sep`` is a literal character, not a pattern.
    """
    if len(sep) != 1:
        raise ValueError("separator must be one character")
    quoted = "\\" + sep if not sep.isalnum() else sep
    trimmed = F.regexp_replace(line, f"{quoted}+\\z", "")
    only_separators = (F.length(line) > 0) & (F.length(trimmed) == 0)
    return F.when(only_separators, F.array().cast("array<string>")).otherwise(
        F.split(trimmed, quoted, -1)
    )


def null_text(c: Column) -> Column:
    """A column as text, with the word ``null`` for SQL null."""
    return F.coalesce(c.cast("string"), F.lit("null"))


def store_key(isp: Column, business: Column, stamp_ms: Column) -> Column:
    """Key ``<isp>-<business>:<millis>``; a null label prints as ``null``."""
    return F.concat(null_text(isp), F.lit("-"), null_text(business), F.lit(":"), stamp_ms.cast("string"))


def tuple_line(*cols: Column) -> Column:
    """A tuple rendered as ``(a,b,...)`` with ``null`` for null fields."""
    parts = [null_text(c) for c in cols]
    return F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))
