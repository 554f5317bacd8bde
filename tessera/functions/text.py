"""Text expressions: tokens, blank tests, field splitting and number checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of characters other than these five separators:
# space, tab, line feed, carriage return and form feed. Vertical tab and
# no-break space belong to tokens.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"

# Java's notion of white space, used to decide that a value is blank.
NON_BLANK_PATTERN = r"\P{javaWhitespace}"

SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
DIGITS = r"^[0-9]+\z"


def tokens(line: Column) -> Column:
    """Array of the tokens of a line, in order; never an empty token."""
    return F.regexp_extract_all(line, F.lit(TOKEN_PATTERN), 0)


def has_text(c: Column) -> Column:
    """True when the value is non-null and holds a non-whitespace character."""
    return F.coalesce(c.rlike(NON_BLANK_PATTERN), F.lit(False))


def split_fields(c: Column, sep: str) -> Column:
    """Split on a one-character separator after removing trailing empty fields.

    ``'a,b,,'`` gives ``['a', 'b']``; a line of separators only gives ``['']``.
    """
    return F.split(F.regexp_replace(c, f"{_escape(sep)}+\\z", ""), _escape(sep), -1)


def parse_long(c: Column) -> Column:
    """A string that is an optional sign and ASCII digits, as a long; else null.

    ``try_cast`` alone would accept surrounding spaces and other forms.
    """
    return F.when(c.rlike(SIGNED_DIGITS), c.try_cast("bigint"))


def parse_int(c: Column) -> Column:
    """Unsigned ASCII digits that fit an int, else null."""
    return F.when(c.rlike(DIGITS), c.try_cast("int"))


def _escape(sep: str) -> str:
    return "\\" + sep if sep in r".[]{}()\*+?^$|" else sep
