"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def count_whole_periods(elapsed_micros: Column, period: timedelta) -> Column:
    """Return the number of whole periods in ``elapsed_micros``, using integer floor division."""
    period_micros = F.lit(to_micros(period))
    return F.call_function(
        "div", elapsed_micros - F.pmod(elapsed_micros, period_micros), period_micros
    )


def utc_date(moment: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = count_whole_periods(F.unix_micros(moment), timedelta(days=1))
    return F.date_from_unix_date(epoch_days.cast("int"))


def utc_week_start(moment: Column | str) -> Column:
    """Return the date of the Monday that starts the timestamp's UTC week."""
    day = utc_date(moment)
    return F.date_sub(day, F.weekday(day))
