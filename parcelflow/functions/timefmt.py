"""Time helpers that do not depend on the session time zone.

Text dates on the wire are read as UTC and bounds are written as UTC text,
whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z:
# the instants a TIMESTAMP can hold.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999


def format_utc_trimmed(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC, then ``.`` and the fraction when it is not zero,
    without trailing zeros.

    The text is built from the epoch value: local time would be ambiguous in the
    hour that a session time zone repeats when summer time ends."""
    seconds = (F.unix_micros(ts).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (epoch + F.make_dt_interval(secs=seconds)).cast("string")


def format_utc(ts: Column) -> Column:
    """Format an instant as UTC text ``yyyy-MM-dd HH:mm:ss``."""
    return F.substring_index(format_utc_trimmed(ts), ".", 1)


def utc_hour_text(ts: Column) -> Column:
    """UTC day and hour of an instant, as text ``yyyy-MM-dd-HH``."""
    return F.translate(F.substring_index(format_utc_trimmed(ts), ":", 1), " ", "-")


def epoch_ms(ts: Column) -> Column:
    """Instant to epoch milliseconds (BIGINT)."""
    return F.unix_millis(ts)


def tumbling_start_ms(t_ms: Column, size_ms: int, offset_ms: int) -> Column:
    """Start of the tumbling window holding ``t_ms``: windows are ``size_ms`` long and
    start ``offset_ms`` past each multiple of the size.  Exact integer arithmetic
    with a non-negative remainder, so times before the epoch fall into the right
    window."""
    return t_ms - F.pmod(t_ms - F.lit(offset_ms), F.lit(size_ms))


def utc_hour(ts: Column) -> Column:
    """An instant truncated to the start of its UTC hour (independent of the
    session time zone, unlike ``date_trunc``)."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))


def utc_day(ts: Column) -> Column:
    """The UTC date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def event_time(send_time: Column, fallback: Column) -> Column:
    """Event time of a record: its send time, or ``fallback`` (arrival time or the
    clock) when the send time is null."""
    return F.coalesce(send_time, fallback)


def prefix_key(key: Column, prefix: str = "process-") -> Column:
    """Put ``prefix`` before an output key; a null key stays null."""
    return F.concat(F.lit(prefix), key)
