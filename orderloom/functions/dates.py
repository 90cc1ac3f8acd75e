"""Times and dates: batch stamps, dispatch dates and marketplace time formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hour of day from which parcels leave the next day.
DISPATCH_CUTOFF_HOUR = 18

# Record-time text stored in the sheets.
SHEET_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# All times here are wall-clock times without a zone (timestamp_ntz). Spark's
# timestamp_diff, date_trunc and to_timestamp pass through the session's zone,
# which shifts or loses times at a change to or from summer time, so they are not used.


def as_of(uploaded_at: Column) -> Column:
    """The batch stamp of an upload: its arrival time truncated to the second."""
    time = uploaded_at.cast("timestamp_ntz")
    return time - F.make_dt_interval(secs=F.extract(F.lit("SECOND"), time) % 1)


def dispatch_date(ts: Column) -> Column:
    """The upload day, or the next day for uploads from 18:00:00 on."""
    return F.date_add(F.to_date(ts), F.when(F.hour(ts) >= DISPATCH_CUTOFF_HOUR, 1).otherwise(0))


def parse_local_time(text: Column, pattern: str) -> Column:
    """Wall-clock text as timestamp_ntz; NULL unless it matches ``pattern`` and names a real time.

    The pattern has year, month and day in this order, then the time of day.
    """
    return F.when(text.rlike(pattern), F.translate(text, "./", "--").try_cast("timestamp_ntz"))


def sheet_time(text: Column) -> Column:
    """Record time of a sheet row ('YYYY-MM-DD HH:MM:SS', no zone), NULL if malformed."""
    return parse_local_time(text, SHEET_TIME_TEXT)


def clock_seconds(ts: Column) -> Column:
    """Whole seconds from the start of 1970 to a wall-clock time, as if no clock was ever changed."""
    return ((F.unix_date(F.to_date(ts)).cast("long") * 24 + F.hour(ts)) * 60 + F.minute(ts)) * 60 + F.second(ts)


def hours_between(start: Column, end: Column) -> Column:
    """Hours from ``start`` to ``end`` as a double."""
    def micros(ts: Column) -> Column:
        return clock_seconds(ts) * 1_000_000 + (F.extract(F.lit("SECOND"), ts) % 1 * 1_000_000).cast("long")

    return (micros(end) - micros(start)).cast("double") / F.lit(3_600_000_000.0)
