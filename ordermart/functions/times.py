"""Column expressions for dates and timezone-naive timestamps.

Marketplace timestamps have no time zone. Spark's ``date_trunc``, ``timestampdiff`` and
``unix_timestamp`` use the session time zone and shift values near daylight-saving transitions, so
these helpers use only ``timestamp_ntz``, ``date`` and interval arithmetic.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,6})?)?)?\z"
)
_SLASH_TIMESTAMP_PATTERN = r"\A(\d{2})/(\d{2})/(\d{4}) (\d{2}:\d{2})\z"


def parse_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DD`` with an optional ``HH:MM[:SS[.f]]``; return null for anything else.

    A cast alone would also accept ``2018``, padded text and time zone offsets. The regex rejects
    those, and the cast rejects invalid dates and times.
    """
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def is_unreadable_time(text: Column) -> Column:
    """Return whether the text is a malformed timestamp. False for missing (null or empty) text."""
    return text.isNotNull() & (text != "") & parse_time(text).isNull()


def parse_slash_timestamp(text: Column, month_first: Column) -> Column:
    """Parse ``DD/MM/YYYY HH:MM``, or ``MM/DD/YYYY HH:MM`` if ``month_first``; null if invalid."""
    iso_template = F.when(month_first, "$3-$1-$2 $4").otherwise("$3-$2-$1 $4")
    iso_text = F.regexp_replace(text, F.lit(_SLASH_TIMESTAMP_PATTERN), iso_template)
    return F.when(
        text.rlike(_SLASH_TIMESTAMP_PATTERN), iso_text.try_cast("timestamp_ntz")
    )


def date_of(timestamp: Column) -> Column:
    """Cast a timestamp to a date."""
    return timestamp.cast("date")


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return date_of(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def week_start(timestamp: Column) -> Column:
    """Return the Monday of the timestamp's week."""
    return F.trunc(date_of(timestamp), "week")


def month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(date_of(timestamp), "month")


def add_hours(timestamp: Column, hours: int) -> Column:
    """Add wall-clock hours to a timestamp."""
    return timestamp + F.make_dt_interval(hours=F.lit(hours))


def add_weeks(date: Column, weeks: Column | int) -> Column:
    """Add weeks to a date; negative values subtract."""
    return F.date_add(date, (F.lit(weeks) * 7).cast("int"))


def weeks_between(start: Column, end: Column) -> Column:
    """Return the number of whole weeks between two Mondays."""
    return (F.datediff(end, start) / 7).cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(18,6)")


def days_between(start: Column, end: Column) -> Column:
    """Return the fractional number of days from ``start`` to ``end``."""
    return seconds_between(start, end).cast("double") / SECONDS_PER_DAY
