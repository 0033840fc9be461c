"""Calendar arithmetic that counts boundaries crossed, as reporting expects.

``day_lag`` counts calendar dates, ``hour_lag`` hour boundaries and ``month_lag`` month
boundaries between two instants, so 23:50 on Jan 31 to 00:10 on Feb 1 is one day, one
hour and one month.  Spark's ``timestampdiff`` and ``months_between`` measure elapsed time
instead and would give other answers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def day_lag(start: Column | str, end: Column | str) -> Column:
    """Calendar dates from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.datediff(_c(end), _c(start)).cast("bigint")


def hour_lag(start: Column | str, end: Column | str) -> Column:
    """Hour boundaries crossed from ``start`` to ``end``."""
    s, e = _c(start), _c(end)
    return (F.datediff(e, s).cast("bigint") * 24 + F.hour(e) - F.hour(s)).cast("bigint")


def month_index(col: Column | str) -> Column:
    c = _c(col)
    return F.year(c).cast("bigint") * 12 + F.month(c)


def month_lag(start: Column | str, end: Column | str) -> Column:
    """Month boundaries crossed from ``start`` to ``end``."""
    return (month_index(end) - month_index(start)).cast("bigint")


def epoch_micros(col: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a timestamp without time zone.

    Computed from calendar fields, so the result never depends on the session's zone
    (casting to a zoned timestamp would merge or reorder times near clock changes).
    """
    c = _c(col)
    return (
        F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long") * 86_400_000_000
        + F.hour(c).cast("long") * 3_600_000_000
        + F.minute(c).cast("long") * 60_000_000
        + (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("long")
    )


def week_start(col: Column | str) -> Column:
    """Monday of the week containing the instant, as a date."""
    return F.trunc(F.to_date(_c(col)), "week")


def month_start(col: Column | str) -> Column:
    """First day of the month containing the instant, as a date."""
    return F.trunc(F.to_date(_c(col)), "month")


def quarter_start(col: Column | str) -> Column:
    """First day of the quarter containing the instant, as a date."""
    return F.trunc(F.to_date(_c(col)), "quarter")


def as_of_date(as_of) -> Column:
    """A fixed reporting date as a DATE literal; accepts a date or ``'YYYY-MM-DD'`` text."""
    return F.to_date(F.lit(str(as_of)))
