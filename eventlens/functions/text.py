"""Tokenizers for text lines, as array expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s: space, tab, newline, vertical tab, form feed, carriage return.
WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"


def word_tokens(line: Column) -> Column:
    """Lower-case (Unicode) then split at every character that is not an
    ASCII letter, digit or underscore; empty tokens dropped."""
    parts = F.split(F.lower(line), "[^a-z0-9_]+", -1)
    return F.filter(parts, lambda t: t != "")


def whitespace_tokens(line: Column) -> Column:
    """Split at each single whitespace character, keeping case and leading or
    inner empty tokens; trailing empty tokens are removed, so a line of only
    whitespace gives no token and an empty line gives one empty token."""
    stripped = F.regexp_replace(line, WHITESPACE + "+$", "")
    only_space = line.rlike("^" + WHITESPACE + "+$")
    return F.when(only_space, F.array().cast("array<string>")).otherwise(
        F.split(stripped, WHITESPACE, -1)
    )
