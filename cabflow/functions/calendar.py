"""Calendar parts of trip times and period predicates.

Trip times are wall-clock times without a zone (``timestamp_ntz``), so the
year, month and hour read here never shift with the session time zone.
Period predicates are written as half-open timestamp ranges: Spark pushes a
range on a timestamp column down to the Parquet reader, while it cannot push
``year(ts) = 2023``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabflow.config import TRIP_HOUR_COL, TRIP_MONTH_COL, TRIP_YEAR_COL, PeriodRange


def calendar_parts(pickup: str) -> dict[str, Column]:
    """``trip_year``, ``trip_month`` and ``trip_hour`` (0-23) of the pickup time."""
    ts = F.col(pickup)
    return {
        TRIP_YEAR_COL: F.year(ts),
        TRIP_MONTH_COL: F.month(ts),
        TRIP_HOUR_COL: F.hour(ts),
    }


def _ntz(value) -> Column:
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def period_bounds(months: PeriodRange) -> tuple[Column, Column]:
    """Inclusive start and exclusive end of a range of months, as ``timestamp_ntz`` literals."""
    return _ntz(months.start()), _ntz(months.end())


def micros_since(origin: datetime, ts: str) -> Column:
    """Microseconds of wall-clock time from ``origin`` (a midnight) to ``ts``.

    Spark's own difference of two times reads zone-less ones in the session time
    zone, where a change to summer time adds or removes an hour.
    """
    c = F.col(ts)
    days = F.date_diff(c.cast("date"), F.lit(origin.date()))
    micros = (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("bigint")
    return ((days * 24 + F.hour(c)).cast("bigint") * 60 + F.minute(c)) * 60_000_000 + micros


def in_period_range(ts: str, months: PeriodRange) -> Column:
    """True when ``ts`` falls in the months of ``months``; NULL when ``ts`` is NULL.

    Equal to ``year(ts) = y AND month(ts) BETWEEN first AND last``, written so
    that the Parquet scan can skip row groups outside the range.
    """
    start, end = period_bounds(months)
    c = F.col(ts)
    return (c >= start) & (c < end)


def in_same_period(ts: str, year_col: str, month_col: str) -> Column:
    """True when the calendar year and month of ``ts`` equal the two given columns."""
    c = F.col(ts)
    return (F.year(c) == F.col(year_col)) & (F.month(c) == F.col(month_col))
