"""Time expressions over wall-clock timestamps (``TIMESTAMP_NTZ``).

The source tables store local wall-clock times with no zone. These helpers
never depend on the session time zone: the zone that gives the wall clock a
meaning is always an argument.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The zone of the platform's wall-clock times.
DEFAULT_TZ = "+08:00"


_EPOCH = "1970-01-01 00:00:00"


def _utc_micros(ts: Column, tz: str) -> Column:
    utc = F.convert_timezone(F.lit(tz), F.lit("UTC"), ts)
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), utc)


def _floor_div(c: Column, d: int) -> Column:
    return ((c - F.pmod(c, F.lit(d))) / d).cast("bigint")


def local_epoch_seconds(ts: Column, tz: str = DEFAULT_TZ) -> Column:
    """Epoch seconds (floored) of a wall-clock timestamp read in zone ``tz``."""
    return _floor_div(_utc_micros(ts, tz), 1_000_000)


def local_epoch_millis(ts: Column, tz: str = DEFAULT_TZ) -> Column:
    """Epoch milliseconds (floored) of a wall-clock timestamp read in zone ``tz``."""
    return _floor_div(_utc_micros(ts, tz), 1000)


def local_midnight_seconds(ts: Column, tz: str = DEFAULT_TZ) -> Column:
    """Epoch seconds of the midnight, in zone ``tz``, that starts the timestamp's date."""
    return local_epoch_seconds(F.to_date(ts).cast("timestamp_ntz"), tz)


def wall_clock(text: str) -> Column:
    """A literal wall-clock timestamp, e.g. ``'2018-02-01 00:00:00'``."""
    return F.lit(text).cast("timestamp_ntz")


def strict_datetime(text: Column, suffix: str = "") -> Column:
    """Parse exactly ``yyyy-MM-dd HH:mm:ss`` plus a literal suffix, else null.

    Fields must be zero-padded and name a real date and time: 30 February is
    null, never rolled over into March, and so is second 60.
    """
    pattern = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]" + _quote(suffix) + r"\z"

    def part(pos: int, length: int) -> Column:
        return F.substring(text, pos, length).try_cast("int")

    made = F.try_make_timestamp_ntz(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)
    )
    return F.when(text.rlike(pattern), made)


def compact_datetime(text: Column) -> Column:
    """Parse ``yyyyMMddHHmm`` (12 ASCII digits) naming a real time, else null."""

    def part(pos: int, length: int) -> Column:
        return F.substring(text, pos, length).try_cast("int")

    made = F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2), F.lit(0))
    return F.when(text.rlike(r"^[0-9]{12}\z"), made)


def _quote(s: str) -> str:
    return "".join("\\" + ch if ch in r".[]{}()\*+?^$|" else ch for ch in s)


def wall_clock_of_epoch_seconds(seconds: Column, tz: str = DEFAULT_TZ) -> Column:
    """The wall-clock time in zone ``tz`` of an epoch-seconds value."""
    utc = F.timestamp_add("SECOND", seconds, F.lit(_EPOCH).cast("timestamp_ntz"))
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)
