"""Typing of the feed's text leaves, as JVM-side column expressions.

Spark's own string casts accept forms the feed does not allow (``1d``, ``0x1p3``) and reject
some it does (``-nan``), so every cast sits behind a pattern guard.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airlake.config import LOCAL_TIMEZONE

# Plain decimal or exponent numbers, with an optional sign.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Special values, any case, optional sign.
_NAN = r"^[+-]?nan$"
_INF = r"^[+-]?inf(inity)?$"
_INTEGER = r"^[+-]?[0-9]+$"


def parse_long(text: Column) -> Column:
    """Bigint when the trimmed text is a plain integer that fits, else NULL."""
    t = F.trim(text)
    return F.when(t.rlike(_INTEGER), t.try_cast("bigint"))


def parse_double(text: Column) -> Column:
    """Double for decimal or exponent numbers, nan and inf (any case, signed), else NULL."""
    t = F.trim(text)
    low = F.lower(t)
    return (
        F.when(t.rlike(_NUMBER), t.try_cast("double"))
        .when(low.rlike(_NAN), F.lit(float("nan")))
        .when(low.rlike(_INF), F.when(t.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
    )


def parse_utc_timestamp(text: Column) -> Column:
    """``yyyy-M-d H:m:s`` with one space, read as UTC; NULL when empty or malformed.

    The session time zone must be UTC so that the zoned parse maps to the same wall time.
    """
    return F.try_to_timestamp(text, F.lit("yyyy-M-d H:m:s")).cast("timestamp_ntz")


def indoor_flag(text: Column) -> Column:
    """False when missing or exactly '', '0', '0.0' or 'false'; true otherwise. Never NULL."""
    return F.coalesce(~text.isin("", "0", "0.0", "false"), F.lit(False))


def _paris(ts_utc: Column) -> Column:
    return F.convert_timezone(F.lit("UTC"), F.lit(LOCAL_TIMEZONE), ts_utc)


def local_date(ts_utc: Column) -> Column:
    """Paris wall-clock date of a UTC instant held as ``timestamp_ntz``."""
    return F.to_date(_paris(ts_utc))


def local_hour(ts_utc: Column) -> Column:
    """Paris wall-clock hour, 0 to 23, with daylight saving."""
    return F.hour(_paris(ts_utc)).cast("smallint")


def to_decimal(value: Column, precision: int, scale: int) -> Column:
    """Double to decimal rounded half-up on its shortest printed form; NaN, infinity or
    overflow give NULL."""
    return F.when(~F.isnan(value), value.try_cast(f"decimal({precision},{scale})"))
