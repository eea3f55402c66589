"""Union of deliveries whose physical layouts differ."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame


def union_drifted(frames: Sequence[DataFrame]) -> DataFrame:
    """``UNION ALL`` matching columns by name; a column missing from a frame is NULL.

    Duplicates stay.  Column order is that of the first frame, then the new
    columns of each later frame in turn.  Pass one frame per physical layout,
    not per month: every branch is a separate scan.
    """
    if not frames:
        raise ValueError("union_drifted needs at least one frame")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
