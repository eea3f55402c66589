"""Joins over time, computed by sweeping each key's events in time order.

A key (a taxi zone, say) may hold a large share of all events, so its timeline is cut
into slots, and each slot is swept by itself.  What a slot must know of the others
is one number for each key and slot, computed first and added to the slot as an
event of its own.  No task holds a whole key, and no pair of events is written out.

Times are whole numbers, in whatever unit the caller counts.  A NULL key is a key
of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOT = "_slot"


def _slot(at: str, width: int) -> Column:
    return F.floor(F.col(at) / width).alias(SLOT)


def carried_totals(events: DataFrame, key: str, at: str, amount: str, width: int, until: int | None = None) -> DataFrame:
    """``(key, slot, amount)``: what the ``amount`` of all events before each slot adds up to.

    Covers every slot with events and, with ``until`` given, also those between and
    behind them, up to that time, in which the total is not zero.
    """
    totals = events.groupBy(key, _slot(at, width)).agg(F.sum(amount).alias("_own"))
    slots = Window.partitionBy(key).orderBy(SLOT)
    known = totals.select(
        key,
        SLOT,
        (F.sum("_own").over(slots) - F.col("_own")).alias(amount),
        F.sum("_own").over(slots).alias("_after"),
        F.lead(SLOT).over(slots).alias("_next"),
    )
    own = known.select(key, SLOT, amount)
    if until is None:
        return own
    last = F.coalesce("_next", F.lit(-(-until // width)))
    gaps = known.filter((F.col("_after") != 0) & (last > F.col(SLOT) + 1))
    return own.unionByName(gaps.select(key, F.explode(F.sequence(F.col(SLOT) + 1, last - 1)).alias(SLOT), F.col("_after").alias(amount)))


def running_levels(events: DataFrame, key: str, at: str, amount: str, width: int, until: int) -> DataFrame:
    """``(key, at, amount)`` for every time up to ``until`` at which the events so far do not add up to zero.

    Events raise or lower a level; times between two events keep the level of the
    first.  ``width`` is the length of a slot.
    """
    steps = events.groupBy(key, at).agg(F.sum(amount).alias(amount)).select(key, _slot(at, width), at, amount)
    carried = carried_totals(events, key, at, amount, width, until).select(key, SLOT, (F.col(SLOT) * width).alias(at), amount)
    slot = Window.partitionBy(key, SLOT).orderBy(at)
    level = F.sum(amount).over(slot.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    end = F.least(F.lead(at).over(slot), (F.col(SLOT) + 1) * width, F.lit(until))
    spans = steps.unionByName(carried).select(key, at, level.alias(amount), end.alias("_end"))
    # Of several events at one time the last has the level, and the others span no time.
    lasting = spans.filter((F.col(amount) != 0) & (F.col("_end") > F.col(at)))
    return lasting.select(key, F.explode(F.sequence(F.col(at), F.col("_end") - 1)).alias(at), amount)


def with_total_before(probes: DataFrame, events: DataFrame, key: str, at: str, amount: str, width: int, name: str) -> DataFrame:
    """``probes`` with column ``name``: the ``amount`` of all events of their key before their own time.

    An event that adds one when a span opens and takes it away when it closes makes
    this the number of spans that a probe lies in: a range join that only counts.
    """
    steps = events.groupBy(key, at).agg(F.sum(amount).alias(amount)).select(key, _slot(at, width), at, amount)
    both = probes.select(key, at).distinct().withColumn(amount, F.lit(0).cast("bigint"))
    carried = carried_totals(events.select(key, at, amount).unionByName(both), key, at, amount, width)
    # Before anything else in its slot.
    first = carried.select(key, SLOT, (F.col(SLOT) * width - 1).alias(at), amount)
    steps = steps.unionByName(first).select("*", F.lit(None).cast(_rest(probes, key, at)).alias("_probe"))
    asked = probes.select(key, _slot(at, width), at, F.lit(0).cast("bigint").alias(amount), _packed(probes, key, at))
    earlier = Window.partitionBy(key, SLOT).orderBy(at).rangeBetween(Window.unboundedPreceding, -1)
    total = F.coalesce(F.sum(amount).over(earlier), F.lit(0)).alias(name)
    return _unpacked(steps.unionByName(asked).select(key, at, "_probe", total), probes, name)


def with_next_after(probes: DataFrame, marks: DataFrame, key: str, at: str, width: int, name: str) -> DataFrame:
    """``probes`` with column ``name``: the earliest time of a mark with their key later than their own time, NULL without one."""
    times = marks.select(key, at).distinct().select(key, _slot(at, width), F.col(at).alias("_mark"))
    slots = times.unionByName(probes.select(key, _slot(at, width)).distinct().withColumn("_mark", F.lit(None).cast("bigint")))
    later = Window.partitionBy(key).orderBy(F.desc(SLOT)).rowsBetween(Window.unboundedPreceding, -1)
    first = slots.groupBy(key, SLOT).agg(F.min("_mark").alias("_mark"))
    carried = first.select(key, SLOT, F.min("_mark").over(later).alias("_mark")).filter("_mark is not null")
    steps = times.unionByName(carried).select(key, SLOT, F.col("_mark").alias(at), "_mark", F.lit(None).cast(_rest(probes, key, at)).alias("_probe"))
    asked = probes.select(key, _slot(at, width), at, F.lit(None).cast("bigint").alias("_mark"), _packed(probes, key, at))
    # Latest first: the frame then only grows, and the whole slot is read once.
    after = Window.partitionBy(key, SLOT).orderBy(F.desc(at)).rangeBetween(Window.unboundedPreceding, -1)
    return _unpacked(steps.unionByName(asked).select(key, at, "_probe", F.min("_mark").over(after).alias(name)), probes, name)


def _others(probes: DataFrame, key: str, at: str) -> list[str]:
    return [c for c in probes.columns if c not in (key, at)]


def _packed(probes: DataFrame, key: str, at: str) -> Column:
    return F.struct(F.lit(True).alias("_asked"), *_others(probes, key, at)).alias("_probe")


def _rest(probes: DataFrame, key: str, at: str):
    return probes.select(_packed(probes, key, at)).schema["_probe"].dataType


def _unpacked(swept: DataFrame, probes: DataFrame, name: str) -> DataFrame:
    mixed = swept.filter("_probe is not null")
    columns = [F.col(c) if c in swept.columns else F.col(f"_probe.{c}").alias(c) for c in probes.columns]
    return mixed.select(*columns, name)
