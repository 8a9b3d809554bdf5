"""Splitting text lines into tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_tokens(line) -> Column:
    """Tokens of one line, cut at every single space (U+0020):
    an empty line gives [''], a line of only spaces gives [], otherwise trailing spaces are
    dropped and leading or doubled spaces give empty tokens. Tabs and any other characters
    stay inside tokens; nothing is case-folded or normalised."""
    s = F.col(line) if isinstance(line, str) else line
    trimmed = F.rtrim(s)  # removes trailing U+0020 only
    return (F.when(s == F.lit(""), F.array(F.lit("")))
            .when(trimmed == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))
