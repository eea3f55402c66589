"""Casts that behave the same whatever the session's ANSI setting is.

Spark with ANSI mode on throws on a NaN or overflowing cast to an integer;
with it off, NaN becomes 0 and overflow wraps.  ``try_cast`` gives the one
behaviour the layers want: truncation toward zero for representable values
and NULL for everything else.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncating_int(col: str | Column) -> Column:
    """Cast to int, truncating toward zero (0.9 -> 0, 1.9 -> 1, -0.9 -> 0).

    NaN, infinities and values outside the int range become NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast("int")


def widen(col: str | Column, type_name: str) -> Column:
    """Cast to a type that holds every value of the source (int -> bigint, bigint -> double)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast(type_name)
