"""Parsing numbers written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (?![\s\S]) is the very end of a text, where $ would allow a line break.
# Optional sign, digits with an optional fraction (or a bare fraction), optional exponent.
DECIMAL_LITERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?(?![\s\S])"
DIGITS = r"^[0-9]+(?![\s\S])"
# Unicode White_Space characters: tab..carriage return, space, next line, no-break space,
# ogham space mark, en quad..hair space, line and paragraph separators, narrow no-break
# space, medium mathematical space, ideographic space.
WHITE_SPACE = ("\t\n\u000b\f\r \u0085\u00a0\u1680"
               + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")


def _c(c):
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove white space at both ends (Unicode white space, not just ' ')."""
    return F.btrim(_c(c), F.lit(WHITE_SPACE))


def is_decimal_literal(c) -> Column:
    return _c(c).rlike(DECIMAL_LITERAL)


def is_digits(c) -> Column:
    return _c(c).rlike(DIGITS)


def parse_decimal(c) -> Column:
    """Text to double: after trimming, a decimal literal gives its value and exactly 'NaN'
    gives NaN; anything else (including '', 'n/a', '-') and null give null.
    Never raises, whatever the session's ANSI setting."""
    s = strip_space(c)
    return (F.when(s.rlike(DECIMAL_LITERAL), s.try_cast("double"))
            .when(s == F.lit("NaN"), F.lit(float("nan")))
            .otherwise(F.lit(None).cast("double")))
