"""Datetime conversions shared by conforming, encoding and the time-bucketed reports.

The service stores datetimes as wall-clock values at whole seconds and exchanges
them as ``yyyy-MM-dd HH:mm:ss`` text with no zone. Zoned Spark timestamps are
shown as UTC wall-clock. All expressions here are independent of the session
time zone, so results do not change with ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The wire pattern for datetimes and dates.
WIRE_PATTERN = "yyyy-MM-dd HH:mm:ss"

def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")

def utc_wall(ts: Column) -> Column:
    """A zoned timestamp as its UTC wall-clock ``timestamp_ntz``, microseconds kept."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), _epoch_ntz())

def utc_wall_seconds(ts: Column) -> Column:
    """A zoned timestamp as UTC wall-clock ``timestamp_ntz``, cut down to the whole second."""
    return F.timestamp_add("SECOND", F.unix_seconds(ts), _epoch_ntz())

def ntz_floor_second(ntz: Column) -> Column:
    """A ``timestamp_ntz`` cut down to the whole second (never rounded up)."""
    return F.timestamp_add("MICROSECOND", -ntz_micros(ntz, 1), ntz)

def ntz_micros(ntz: Column, seconds: int) -> Column:
    """The microseconds of a ``timestamp_ntz`` since its last whole second (1) or minute (60)."""
    return (F.date_part(F.lit("SECOND"), ntz) * 1_000_000).cast("bigint") % (seconds * 1_000_000)

def ntz_unix_micros(ntz: Column) -> Column:
    """A ``timestamp_ntz`` as microseconds since 1970 on its own clock, whatever the session's time zone."""
    minutes = (F.unix_date(F.to_date(ntz)).cast("bigint") * 24 + F.hour(ntz)) * 60 + F.minute(ntz)
    return minutes * 60_000_000 + ntz_micros(ntz, 60)

def to_wall_seconds(c: Column, dt: T.DataType) -> Column:
    """Any date or timestamp column as ``timestamp_ntz`` at whole seconds (dates at midnight)."""
    if isinstance(dt, T.TimestampType):
        return utc_wall_seconds(c)
    if isinstance(dt, T.TimestampNTZType):
        return ntz_floor_second(c)
    if isinstance(dt, T.DateType):
        return c.cast(T.TimestampNTZType())
    raise TypeError(f"not a date or timestamp type: {dt.simpleString()}")

def wire_text(c: Column, dt: T.DataType) -> Column:
    """A date or timestamp column as wire text ``yyyy-MM-dd HH:mm:ss``."""
    # A cast, unlike date_format, never takes the value through the session's time zone.
    return to_wall_seconds(c, dt).cast("string")

def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a zoned timestamp."""
    return F.to_date(utc_wall(ts))

def utc_hour_ntz(ts: Column) -> Column:
    """The UTC hour of a zoned timestamp, as a ``timestamp_ntz`` at the start of the hour."""
    return F.timestamp_add("HOUR", F.floor(F.unix_seconds(ts) / 3600).cast("bigint"), _epoch_ntz())

def utc_hour(ts: Column) -> Column:
    """A zoned timestamp cut down to the start of its UTC hour, still zoned."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)

def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds, with the fraction."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def utc_instant(ntz: Column) -> Column:
    """A UTC wall-clock ``timestamp_ntz`` as the zoned instant it names."""
    return F.timestamp_micros(ntz_unix_micros(ntz))
