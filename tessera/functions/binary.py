"""Big-endian byte codecs for wide-column cell values, as JVM-side expressions.

Cell values are untyped bytes: UTF-8 text, 4-byte big-endian ints or 8-byte
big-endian longs. ``hex`` of a long prints its two's complement, so padding to
16 hex digits yields the 8 bytes of any long, and the last 8 digits are the
4 bytes of an int.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def _hex16(c: Column) -> Column:
    return F.lpad(F.hex(c.cast("bigint")), 16, "0")


def long_bytes(c: Column) -> Column:
    """8-byte big-endian encoding of a long (null stays null)."""
    return F.unhex(_hex16(c))


def int_bytes(c: Column) -> Column:
    """4-byte big-endian encoding of an int (null stays null)."""
    return F.unhex(F.substring(_hex16(c), 9, 8))


def text_bytes(c: Column) -> Column:
    """UTF-8 bytes of a string."""
    return F.encode(c, "UTF-8")


def bytes_long(b: Column) -> Column:
    """Signed long from exactly 8 big-endian bytes, else null."""
    return F.when(F.length(b) == 8, F.conv(F.hex(b), 16, -10).cast("bigint"))


def bytes_int(b: Column) -> Column:
    """Signed int from exactly 4 big-endian bytes, else null."""
    unsigned = F.conv(F.hex(b), 16, 10).cast("bigint")
    signed = F.when(unsigned >= _TWO_31, unsigned - _TWO_32).otherwise(unsigned)
    return F.when(F.length(b) == 4, signed.cast("int"))


def bytes_text(b: Column) -> Column:
    """UTF-8 text of a byte value, null if it is not valid UTF-8."""
    return F.try_validate_utf8(b.cast("string"))
