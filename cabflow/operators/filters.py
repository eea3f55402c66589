"""Row filters: one per cleaning rule, plus period selections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.config import (
    BRONZE_MONTH_COL,
    BRONZE_YEAR_COL,
    QUESTION_MONTH,
    SERVING_RANGE,
    TRIP_MONTH_COL,
    TRIP_YEAR_COL,
    YELLOW,
    Fleet,
    Period,
    PeriodRange,
)
from cabflow.functions.calendar import in_period_range
from cabflow.functions.rules import (
    Rule,
    amount_rule,
    chronology_rule,
    own_period_rule,
    passengers_rule,
    period_rule,
)


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Keep rows passing every rule (a NULL predicate drops the row).

    The predicates are combined as they are, without turning NULL into
    FALSE: a filter drops both, and the bare comparisons (``total_amount >=
    0``, the pickup range, the not-null tests) reach the Parquet scan as
    pushed filters.
    """
    if not rules:
        return df
    cond = rules[0].predicate
    for r in rules[1:]:
        cond = cond & r.predicate
    return df.filter(cond)


def require_passengers(df: DataFrame) -> DataFrame:
    return apply_rules(df, [passengers_rule()])


def require_nonnegative_amount(df: DataFrame) -> DataFrame:
    return apply_rules(df, [amount_rule()])


def require_chronology(df: DataFrame, fleet: Fleet = YELLOW) -> DataFrame:
    return apply_rules(df, [chronology_rule(fleet)])


def restrict_period_range(
    df: DataFrame, fleet: Fleet = YELLOW, months: PeriodRange = SERVING_RANGE
) -> DataFrame:
    return apply_rules(df, [period_rule(fleet, months)])


def require_own_period(
    df: DataFrame,
    fleet: Fleet = YELLOW,
    year_col: str = BRONZE_YEAR_COL,
    month_col: str = BRONZE_MONTH_COL,
) -> DataFrame:
    """Keep rows whose pickup month is the month of their own file.

    Needs the file period, so it runs while lineage is still present.
    """
    return apply_rules(df, [own_period_rule(fleet, year_col, month_col)])


def select_period(
    df: DataFrame, period: Period = QUESTION_MONTH, fleet: Fleet = YELLOW, pickup_range: bool = True
) -> DataFrame:
    """One pickup month of silver.

    On the silver table the month columns prune to one partition.  With
    ``pickup_range`` the same month is also stated as a pickup-time range,
    which is equivalent and reaches the Parquet scan when silver is computed
    from deliveries.
    """
    month = (F.col(TRIP_YEAR_COL) == period.year) & (F.col(TRIP_MONTH_COL) == period.month)
    if pickup_range and fleet.pickup in df.columns:
        month = month & in_period_range(fleet.pickup, PeriodRange(period.year, period.month, period.month))
    return df.filter(month)
