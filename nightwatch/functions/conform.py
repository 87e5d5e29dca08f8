"""Column conversions used by the warehouse builds.

All of them are native expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from nightwatch.functions.text import strip

DEFAULT_CUTOFF = "2017-01-01 00:00:00"  # first moment the warehouse keeps

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def ts_literal(value: str | dt.datetime) -> Column:
    """A wall-clock timestamp literal; strings are cast, never zoned."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def since(ts: Column, cutoff: str | dt.datetime = DEFAULT_CUTOFF) -> Column:
    """Rows at or after the cutoff; NULL times fail the test.

    A plain comparison with a literal reaches the Parquet scan as a pushed
    filter, which ``year(ts) >= 2017`` would not.
    """
    return ts >= ts_literal(cutoff)


def truncate(ts: Column, unit: str) -> Column:
    """Truncate a wall-clock timestamp to a ``second``, ``minute``, ``hour``, ``day`` or ``month``.

    Built from the value's own fields, so no session time zone (and no
    daylight-saving gap) is involved, unlike ``date_trunc``.
    """
    zero = F.lit(0)
    fields = {
        "second": (F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.second(ts)),
        "minute": (F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), zero),
        "hour": (F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), zero, zero),
        "day": (F.year(ts), F.month(ts), F.dayofmonth(ts), zero, zero, zero),
        "month": (F.year(ts), F.month(ts), F.lit(1), zero, zero, zero),
    }[unit]
    return F.make_timestamp_ntz(*fields)


def whole_second(ts: Column) -> Column:
    """Truncate a wall-clock timestamp to the whole second, keeping its type."""
    return truncate(ts, "second")


def month_key(ts: Column) -> Column:
    """Calendar month as an integer ``yyyymm``."""
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def parse_number(text: Column) -> Column:
    """Text with outer white space removed, read as a double; NULL if not a number."""
    s = strip(text)
    return F.when(s.rlike(DECIMAL_NUMBER), s.try_cast("double"))


def whole_in_range(value: Column, low: int, high: int) -> Column:
    """True when a number is whole and inside ``[low, high]``."""
    return (F.floor(value) == value) & (value >= low) & (value <= high)


def decode_flag(col: Column, token: str = "*") -> Column:
    """True exactly when the text equals the token; anything else, NULL included, is false."""
    return F.coalesce(col == F.lit(token), F.lit(False))


def load_time(loaded_at: str | dt.datetime) -> Column:
    """The run's load timestamp as a wall-clock literal, kept to microseconds."""
    return ts_literal(loaded_at)


def coerce_whole(text: Column, low: int, high: int, to_type: str) -> tuple[Column, Column]:
    """Lenient whole-number conversion: ``(value, violation)``.

    Text that is not a number gives NULL; a number that is fractional or
    outside ``[low, high]`` is a violation (for a guard or a report) and also
    gives NULL.  ``'7.0'`` reads as 7, which a plain ``try_cast`` to an
    integer would not.
    """
    n = parse_number(text.cast("string"))
    ok = whole_in_range(n, low, high)
    return F.when(ok, n.cast(to_type)), n.isNotNull() & ~ok


def coerce_time(text: Column) -> Column:
    """Lenient wall-clock time: unparsable text gives NULL, values are cut to whole seconds."""
    return whole_second(text.cast("string").try_cast("timestamp_ntz"))
