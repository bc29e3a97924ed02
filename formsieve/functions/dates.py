"""Date and time expressions for ``timestamp_ntz`` values, independent of the session time zone."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from formsieve.functions.columns import ColumnOrName, col

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def week_of_year(time: ColumnOrName) -> Column:
    """Return the week number (1 to 53), counting seven-day periods from 1 January. This is not the ISO week."""
    return F.ceil(F.dayofyear(col(time)) / 7).cast("int")


def week_midpoint(time: ColumnOrName, years: Collection[int] | None = None) -> Column:
    """Return the fourth day of the week defined by :func:`week_of_year`, used to align a week's visits in plots.

    The midpoint of week 53 falls in the next year. If ``years`` is given, dates in other years return null.
    """
    day = col(time).cast("date")
    midpoint = F.date_add(F.trunc(day, "year"), week_of_year(day) * 7 - 4)
    return midpoint if years is None else F.when(F.year(day).isin(*years), midpoint)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (col(end) - col(start)).cast("decimal(18,6)")


def epoch_seconds(time: ColumnOrName) -> Column:
    """Return the seconds since the Unix epoch as a double."""
    return seconds_between(F.expr(_EPOCH), time).cast("double")


def from_epoch_micros(microseconds: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return F.expr(_EPOCH) + F.expr("INTERVAL '0.000001' SECOND") * microseconds


def display_time(time: ColumnOrName) -> Column:
    """Format as ``yyyy-mm-dd hh:mm:ss``. Avoids ``date_format``, which shifts times in a daylight saving gap."""
    return F.substring_index(col(time).cast("string"), ".", 1)


def display_month(time: ColumnOrName) -> Column:
    """Format as ``yyyy-mm``."""
    return F.substring_index(col(time).cast("date").cast("string"), "-", 2)
