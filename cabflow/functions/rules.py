"""Data-quality rules of the silver layer.

A rule is a name and a boolean column.  A row passes a rule only when the
column is TRUE; FALSE and NULL both fail, which is how ``DataFrame.filter``
treats them too.  The order of :func:`cleaning_rules` is the order in which
a rejected row is attributed to its first failed rule.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabflow.config import (
    FILE_MONTH_COL,
    FILE_YEAR_COL,
    SERVING_RANGE,
    YELLOW,
    Fleet,
    PeriodRange,
)
from cabflow.functions.calendar import in_period_range, in_same_period


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: Column

    def passes(self) -> Column:
        """Non-null boolean: TRUE only where the predicate is TRUE."""
        return F.coalesce(self.predicate, F.lit(False))

    def fails(self) -> Column:
        return ~self.passes()


def passengers_rule() -> Rule:
    """A known passenger count strictly above zero (after truncation to int)."""
    c = F.col("passenger_count")
    return Rule("passengers", c.isNotNull() & (c > 0))


def amount_rule() -> Rule:
    """A known total of zero or more.  Spark orders NaN above every number, so NaN passes."""
    c = F.col("total_amount")
    return Rule("amount", c.isNotNull() & (c >= 0))


def chronology_rule(fleet: Fleet = YELLOW) -> Rule:
    """Both trip times known and the dropoff not before the pickup."""
    start, end = F.col(fleet.pickup), F.col(fleet.dropoff)
    return Rule("chronology", start.isNotNull() & end.isNotNull() & (end >= start))


def period_rule(fleet: Fleet = YELLOW, months: PeriodRange = SERVING_RANGE) -> Rule:
    """Pickup inside the served months."""
    return Rule("period", in_period_range(fleet.pickup, months))


def own_period_rule(
    fleet: Fleet = YELLOW, year_col: str = FILE_YEAR_COL, month_col: str = FILE_MONTH_COL
) -> Rule:
    """Pickup in the same calendar month as the file that delivered the row."""
    return Rule("own_period", in_same_period(fleet.pickup, year_col, month_col))


def cleaning_rules(fleet: Fleet = YELLOW, months: PeriodRange = SERVING_RANGE) -> list[Rule]:
    """The four silver rules, in attribution order."""
    return [passengers_rule(), amount_rule(), chronology_rule(fleet), period_rule(fleet, months)]


def first_failed_rule(rules: Sequence[Rule]) -> Column:
    """Name of the first rule a row fails, or NULL when it passes all of them."""
    expr = None
    for r in rules:
        expr = F.when(r.fails(), F.lit(r.name)) if expr is None else expr.when(r.fails(), F.lit(r.name))
    return expr if expr is not None else F.lit(None).cast("string")
