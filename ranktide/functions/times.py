"""Arithmetic and formatting for timezone-naive (``timestamp_ntz``) timestamps.

Spark's ``date_format``, ``date_trunc`` and ``timestampdiff`` convert naive values through the session time zone,
which shifts timestamps that fall in a daylight-saving gap. These helpers are independent of the session time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    floor,
    lit,
    pmod,
    regexp_replace,
    replace,
    substring,
    timestamp_add,
    timestamp_seconds,
    translate,
    unix_micros,
    when,
)

from ranktide.functions.fields import to_timestamp

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Feed capture interval, and the offset of Korean local time from scheduler time.
RUN_INTERVAL = timedelta(minutes=10)
LOCAL_OFFSET = timedelta(hours=9)

# Formats for run IDs in file names and hour keys in partition names.
RUN_ID_FORMAT = "%Y-%m-%d_%H-%M-%S"
HOUR_KEY_FORMAT = "%Y-%m-%d_%H-00-00"

_RUN_ID = r"\A(\d{4}-\d\d-\d\d)_(\d\d)-(\d\d)-(\d\d)\z"
_EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_lit(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal; plain ``lit`` would attach the session time zone."""
    return lit(value.isoformat(" ")).cast("timestamp_ntz")


def to_utc_ntz(ts: Column) -> Column:
    """Convert a timezone-aware timestamp to a naive timestamp in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(ts), timestamp_ntz_lit(_EPOCH))


def from_utc_ntz(ts: Column) -> Column:
    """Convert a naive UTC timestamp to a timezone-aware timestamp with second precision."""
    return timestamp_seconds(seconds_between(timestamp_ntz_lit(_EPOCH), ts))


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in whole seconds."""
    return (end - start).cast("bigint")


def exact_seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds with microsecond precision."""
    return (end - start).cast("decimal(18, 6)")


def floor_time(ts: Column, step: timedelta) -> Column:
    """Round ``ts`` down to a multiple of ``step`` since the epoch."""
    epoch = timestamp_ntz_lit(_EPOCH)
    seconds = seconds_between(epoch, ts)
    return epoch + (seconds - pmod(seconds, lit(int(step.total_seconds())))).cast(
        "interval second"
    )


def step_number(ts: Column, step: timedelta) -> Column:
    """Return the index of the :func:`floor_time` bucket containing ``ts``, counted from the epoch."""
    return floor(
        seconds_between(timestamp_ntz_lit(_EPOCH), ts) / int(step.total_seconds())
    )


def local_day(ts: Column) -> Column:
    """Convert a scheduler timestamp to the Korean local date."""
    return (ts + LOCAL_OFFSET).cast("date")


def run_id(ts: Column) -> Column:
    """Format ``ts`` as ``yyyy-MM-dd_HH-mm-ss``."""
    return translate(substring(ts.cast("string"), 1, 19), " :", "_-")


def parse_run_id(text: Column) -> Column:
    """Parse a run ID or hour key into a timestamp, returning null if it is invalid."""
    return when(
        text.rlike(_RUN_ID), to_timestamp(regexp_replace(text, _RUN_ID, "$1 $2:$3:$4"))
    )


def hour_key(ts: Column) -> Column:
    """Return the hourly partition key for ``ts``, formatted as ``yyyy-MM-dd_HH-00-00``."""
    date_and_hour = replace(substring(ts.cast("string"), 1, 13), lit(" "), lit("_"))
    return concat(date_and_hour, lit("-00-00"))


def hour_keys_seen(run_ts: Column) -> Column:
    """Return the keys of the two partitions a run reads: its own hour and the previous hour."""
    return array(hour_key(run_ts), hour_key(run_ts - HOUR))


def display_time(ts: Column) -> Column:
    """Format ``ts`` as ``yy/MM/dd HH:mm:ss`` for display in digests."""
    return translate(substring(ts.cast("string"), 3, 17), "-", "/")
