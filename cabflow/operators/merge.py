"""Key-based merges: insert-if-absent and upsert-latest.

Both are equi-joins on null-safe keys (``<=>``), which Spark plans as hash
or sort-merge joins, never nested loops.  The side built from the incoming
batch is reduced to one row per key before the join, so it cannot be
skewed; adaptive execution turns the join into a broadcast at run time when
that side measures below the broadcast threshold, and splits skewed
partitions of the other side otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_match(keys: Sequence[str], left: str = "_l", right: str = "_r") -> Column:
    """Join condition between aliases ``left`` and ``right``: every key equal, NULL equal to NULL."""
    return reduce(lambda a, b: a & b, [F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in keys])


def anti_join_null_safe(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` matching no row of ``other`` on ``keys`` (NULL equal to NULL)."""
    joined = df.alias("_l").join(other.select(*keys).alias("_r"), null_safe_match(keys), "left_anti")
    return joined.select(*[F.col(f"_l.{c}").alias(c) for c in df.columns])


def without_keys_of(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key matches no row of ``other`` (a null-safe anti-join)."""
    return anti_join_null_safe(df, other, keys)


def insert_absent(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str] | None = None, small: bool = False, distinct: bool = False
) -> DataFrame:
    """Rows of ``incoming`` (deduplicated) that ``existing`` does not hold yet.

    With ``keys`` unset every column is a key.  Applying the result twice adds
    nothing the second time, which makes the merge safe to replay.

    An anti-join can only broadcast its right side, here the large one.  Pass
    ``small`` when ``incoming`` is known to fit a broadcast: it is then sent to
    ``existing``, which is scanned without a shuffle, and compared with the
    few rows that match.  Pass ``distinct`` when no key repeats in ``incoming``.
    """
    keys = list(keys or incoming.columns)
    fresh = incoming if distinct else incoming.dropDuplicates(keys)
    if small:
        batch = F.broadcast(fresh.select(*keys)).alias("_r")
        existing = existing.alias("_l").join(batch, null_safe_match(keys), "left_semi")
    return anti_join_null_safe(fresh, existing, keys)


def latest_per_key(updates: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key: the ``values`` of the row greatest in ``order``.

    Uses ``max`` over a struct, which Spark aggregates partially before the
    shuffle; a key repeated in a third of the batch costs one row per task.
    """
    ranked = F.struct(*[F.col(c) for c in order], F.struct(*[F.col(c) for c in values]).alias("_v"))
    best = updates.groupBy(*keys).agg(F.max(ranked).alias("_best"))
    return best.select(*[F.col(f"_best._v.{c}").alias(c) for c in values])


def upsert_latest(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    winners: DataFrame | None = None,
) -> DataFrame:
    """Target rows with no update, plus one winning update per key.

    The winner per key is the update greatest in ``order`` (for instance
    latest ``updated_at``, then largest id).  Every target row sharing an
    updated key is replaced, repeats included, so applying the same updates
    again gives the same rows.  ``winners`` passes winners already computed
    (with any extra target columns filled in).
    """
    if winners is None:
        winners = latest_per_key(updates, keys, order, target.columns)
    kept = without_keys_of(target, winners, keys)
    return kept.unionByName(winners.select(*target.columns))
