"""Date and timezone-naive timestamp expressions. All results are independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    convert_timezone,
    datediff,
    floor,
    least,
    lit,
    regexp_replace,
    timestamp_add,
    unix_micros,
    weekday,
    when,
)

# Export timestamp format: month/day/year hour:minute, with optional zero padding.
EXPORT_TIME_PATTERN = r"\A(\d{1,2})/(\d{1,2})/(?!0000)(\d{4}) (\d{1,2}):(\d{1,2})\z"

EPOCH = datetime(1970, 1, 1)
_REFERENCE_MONDAY = date(1970, 1, 5)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal; plain ``lit`` would interpret the value in the system time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def parse_export_time(text: Column) -> Column:
    """Parse an export timestamp; return null if it is blank, invalid or in another format."""
    iso = regexp_replace(text, EXPORT_TIME_PATTERN, "$3-$1-$2 $4:$5")
    return when(text.rlike(EXPORT_TIME_PATTERN), iso.try_cast("timestamp_ntz"))


def local_time_to_instant(local_time: Column, zone: str) -> Column:
    """Convert a ``timestamp_ntz`` local time in ``zone`` to an instant."""
    return concat(local_time.cast("string"), lit(f" {zone}")).cast("timestamp_ltz")


def instant_to_local_time(instant: Column, zone: str) -> Column:
    """Convert an instant to a ``timestamp_ntz`` local time in ``zone``."""
    utc_time = timestamp_add(
        "MICROSECOND", unix_micros(instant), timestamp_ntz_literal(EPOCH)
    )
    return convert_timezone(lit("UTC"), lit(zone), utc_time)


def as_date(timestamp: Column) -> Column:
    return timestamp.cast("date")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")


def is_weekend(day: Column) -> Column:
    return weekday(day) >= 5


def weekdays_between(start: Column, end: Column) -> Column:
    """Count weekdays (Monday to Friday) from ``start`` (exclusive) to ``end`` (inclusive)."""

    def weekdays_since_reference(day: Column) -> Column:
        whole_weeks = floor(datediff(day, lit(_REFERENCE_MONDAY)) / 7)
        return whole_weeks * 5 + least(weekday(day), lit(4))

    return (weekdays_since_reference(end) - weekdays_since_reference(start)).cast("int")
