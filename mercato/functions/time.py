"""Date arithmetic on zone-free timestamps.

Two day counts are used and they differ: delivery time counts calendar-date
boundaries (23:00 to 01:00 next day is 1), recency counts whole elapsed
24-hour periods (that span is 0). Subtracting two TIMESTAMP_NTZ values gives a
day-time interval computed without any time zone, so neither count depends on
the session zone or on daylight-saving changes.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(ts: Column) -> Column:
    """First day of the month of a timestamp or date, as a DATE."""
    return F.trunc(F.to_date(ts), "month")


def calendar_days(start: Column, end: Column) -> Column:
    """Calendar days from ``start``'s date to ``end``'s date (negative if earlier)."""
    return F.datediff(F.to_date(end), F.to_date(start)).cast("long")


def whole_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, truncated toward zero."""
    return F.extract(F.lit("DAY"), end - start).cast("long")


def whole_hours(start: Column, end: Column) -> Column:
    """Whole 3600-second periods from ``start`` to ``end``, truncated toward zero."""
    span = end - start
    return F.extract(F.lit("DAY"), span).cast("long") * 24 + F.extract(F.lit("HOUR"), span).cast("long")


def months_between_starts(start_month: Column, end_month: Column) -> Column:
    """Calendar months between two month starts (31 Jan and 1 Feb are 1 apart)."""
    return F.months_between(end_month, start_month).cast("long")


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end``, parts of a second included, as DOUBLE."""
    span = end - start
    days, hours, minutes, seconds = (F.extract(F.lit(part), span) for part in ("DAY", "HOUR", "MINUTE", "SECOND"))
    return (days.cast("long") * 86400 + hours * 3600 + minutes * 60).cast("double") + seconds.cast("double")
