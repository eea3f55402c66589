"""Column expressions: built-in Spark functions only, so they stay inside codegen."""

from cabflow.functions.calendar import calendar_parts, in_period_range, in_same_period, period_bounds
from cabflow.functions.casts import truncating_int, widen
from cabflow.functions.rules import Rule, cleaning_rules, first_failed_rule, own_period_rule
from cabflow.functions.stats import exact_mean, exact_mean_sql, rounded_mean

__all__ = [
    "Rule",
    "calendar_parts",
    "cleaning_rules",
    "exact_mean",
    "exact_mean_sql",
    "first_failed_rule",
    "in_period_range",
    "in_same_period",
    "own_period_rule",
    "period_bounds",
    "rounded_mean",
    "truncating_int",
    "widen",
]
