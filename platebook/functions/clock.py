"""Wall-clock time helpers.

Sightings are stored as local wall-clock time (``timestamp_ntz``) in whole seconds. Several Spark
functions, including ``date_format`` and ``date_trunc``, convert such values through the session time
zone and shift those that fall in a daylight-saving gap. The expressions here avoid that conversion.
"""

from dataclasses import dataclass
from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    convert_timezone,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    translate,
    unix_seconds,
)

DEFAULT_ZONE = "Asia/Ho_Chi_Minh"

HOUR = 3600
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1)


@dataclass(frozen=True)
class Clock:
    """The warehouse's time zone and source of the current time. Set ``fixed_at`` to run as of a past time."""

    fixed_at: datetime | None = None
    zone: str = DEFAULT_ZONE

    def now(self) -> datetime:
        """Return the local wall-clock time, truncated to seconds."""
        timestamp = self.fixed_at or datetime.now(ZoneInfo(self.zone))
        if timestamp.tzinfo:
            timestamp = timestamp.astimezone(ZoneInfo(self.zone))
        return timestamp.replace(microsecond=0, tzinfo=None)

    def today(self) -> date:
        """Return the local date."""
        return self.now().date()


SYSTEM_CLOCK = Clock()


def wall_clock_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a wall-clock time to whole seconds since 1970-01-01 00:00:00 on the same clock."""
    return (timestamp - wall_clock_literal(_EPOCH)).cast("long")


def from_epoch_seconds(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a wall-clock time; the inverse of :func:`to_epoch_seconds`."""
    return wall_clock_literal(_EPOCH) + epoch_seconds.cast("long").cast(
        "interval second"
    )


def time_bucket(epoch_seconds: Column, width: int) -> Column:
    """Return the index of the ``width``-second bucket that contains ``epoch_seconds``."""
    return floor(epoch_seconds / width)


def date_of(epoch_seconds: Column) -> Column:
    """Extract the date from a :func:`to_epoch_seconds` value."""
    return date_from_unix_date(time_bucket(epoch_seconds, DAY).cast("int"))


def hour_of(epoch_seconds: Column) -> Column:
    """Extract the hour of the day (0 to 23) from a :func:`to_epoch_seconds` value."""
    return pmod(time_bucket(epoch_seconds, HOUR), lit(24)).cast("int")


def local_time(instant: Column, zone: str) -> Column:
    """Convert an instant to wall-clock time in ``zone``, truncated to seconds."""
    return convert_timezone(
        lit("UTC"), lit(zone), from_epoch_seconds(unix_seconds(instant))
    )


def arrival_time(instant: Column, clock: Clock) -> Column:
    """Return a request's timestamp in local time, falling back to ``clock.now()`` if it is null."""
    return coalesce(local_time(instant, clock.zone), wall_clock_literal(clock.now()))


def format_compact_time(timestamp: Column) -> Column:
    """Format a whole-second wall-clock time as yyyyMMddHHmmss."""
    return translate(timestamp.cast("string"), "-: ", "")
