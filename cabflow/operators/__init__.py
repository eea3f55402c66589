"""DataFrame transformations; each takes and returns a DataFrame."""

from cabflow.operators.aggregates import (
    grouped_counts,
    mean_and_count,
    preview,
    row_count,
    rule_outcomes,
    sort_by_keys,
)
from cabflow.operators.dedupe import dedupe_rows, duplicate_report
from cabflow.operators.filters import (
    apply_rules,
    require_chronology,
    require_nonnegative_amount,
    require_own_period,
    require_passengers,
    restrict_period_range,
    select_period,
)
from cabflow.operators.merge import insert_absent, latest_per_key, upsert_latest, without_keys_of
from cabflow.operators.projections import (
    MissingColumnsError,
    cast_serving_types,
    derive_calendar,
    normalize_types,
    rename_drifted_columns,
    select_required,
    tag_ingestion_time,
    tag_period,
    tag_source_file,
    typed_trips,
)
from cabflow.operators.union import union_drifted

__all__ = [
    "MissingColumnsError",
    "apply_rules",
    "cast_serving_types",
    "dedupe_rows",
    "derive_calendar",
    "duplicate_report",
    "grouped_counts",
    "insert_absent",
    "latest_per_key",
    "mean_and_count",
    "normalize_types",
    "preview",
    "rename_drifted_columns",
    "require_chronology",
    "require_nonnegative_amount",
    "require_own_period",
    "require_passengers",
    "restrict_period_range",
    "row_count",
    "rule_outcomes",
    "select_period",
    "select_required",
    "sort_by_keys",
    "tag_ingestion_time",
    "tag_period",
    "tag_source_file",
    "typed_trips",
    "union_drifted",
    "upsert_latest",
    "without_keys_of",
]
