"""Reading the landing zone and filling it."""

from cabflow.sources.landing import (
    PeriodNotDeliveredError,
    RequiredColumnsError,
    check_required_columns,
    read_layouts,
    required_columns_report,
    scan_period,
    scan_period_files,
    schema_drift,
)
from cabflow.sources.manifest import list_landing, plan_landing, source_manifest, visible_files
from cabflow.sources.transfer import copy_files

__all__ = [
    "PeriodNotDeliveredError",
    "RequiredColumnsError",
    "check_required_columns",
    "copy_files",
    "list_landing",
    "plan_landing",
    "read_layouts",
    "required_columns_report",
    "scan_period",
    "scan_period_files",
    "schema_drift",
    "source_manifest",
    "visible_files",
]
