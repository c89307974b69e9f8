"""Typing rules for the text columns of the stored tables.

Answer records arrive with every field as text, and item calibrations carry
their write time as text. These expressions turn them into typed values
without ever raising, whatever the session's ANSI setting: text that does
not follow the rule becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal digits only: no sign, no decimal point, no exponent.
_DIGITS = r"\A[0-9]+\z"
# Calibration write time: "YYYY-MM-DD HH:MM:SS" with an optional fraction.
_ITEM_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(c: Column | str) -> Column:
    """Read text as an int after trimming spaces; '01' gives 1.

    Anything but plain digits ('7.0', 'n/a', '', '-1', free text) gives NULL,
    and so does a value beyond the int range.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(_DIGITS), t.try_cast("int"))


def encode_correctness(c: Column | str) -> Column:
    """'Y' -> 1 and 'N' -> 0, compared exactly; anything else is NULL."""
    c = _col(c)
    return F.when(c == F.lit("Y"), F.lit(1)).when(c == F.lit("N"), F.lit(0)).cast("int")


def parse_item_time(c: Column | str) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS[.fraction]' text as a UTC timestamp.

    The result does not depend on the session time zone. Other text,
    impossible dates and NULL give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(_ITEM_TIME), F.concat(c, F.lit("Z")).try_cast("timestamp"))


_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding a timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """end - start in seconds, fractions kept."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))).cast("double") / F.lit(1e6)
