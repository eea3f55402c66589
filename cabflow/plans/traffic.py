"""Silver to gold: where taxis are, where they become free, and where they are missing.

All of it comes from trips that keep their pickup and dropoff zone
(:func:`cabflow.plans.silver.zoned_silver_frame`).  Zones are very uneven, so each
zone's timeline is swept in slots (:mod:`cabflow.operators.sweep`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.config import SERVING_RANGE, TRIP_HOUR_COL, YELLOW, Fleet, PeriodRange
from cabflow.functions.calendar import micros_since, period_bounds
from cabflow.operators.sweep import running_levels, with_next_after, with_total_before

MINUTES_A_DAY = 24 * 60
HOUR_MICROS = 3_600_000_000
#: A taxi that became free at most this long ago counts as supply.
SUPPLY_MICROS = 5 * 60_000_000


def _micros(time: str, served: PeriodRange) -> Column:
    """Microseconds from the start of the served months, the same in every session time zone."""
    return micros_since(served.start(), time)


def taxis_on_road(trips: DataFrame, fleet: Fleet = YELLOW, served: PeriodRange = SERVING_RANGE) -> DataFrame:
    """``(PULocationID, minute, taxis)``: taxis with passengers at each full minute, by the zone they were picked up in.

    A trip counts from its pickup up to but excluding its dropoff, and not beyond
    the served months.  Only minutes with a taxi on the road have a row.
    """
    minutes = int((served.end() - served.start()).total_seconds()) // 60
    first, end = (F.ceil(_micros(time, served) / 60_000_000) for time in (fleet.pickup, fleet.dropoff))
    spans = trips.select("PULocationID", first.alias("first"), F.least(end, F.lit(minutes)).alias("end")).filter("first < end")
    steps = F.inline(F.array(F.struct(F.col("first").alias("at"), F.lit(1).alias("taxis")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("taxis"))))
    levels = running_levels(spans.select("PULocationID", steps), "PULocationID", "at", "taxis", MINUTES_A_DAY, minutes)
    return levels.select(
        "PULocationID", F.timestamp_add("MINUTE", F.col("at"), period_bounds(served)[0]).alias("minute"), F.col("taxis").cast("bigint").alias("taxis")
    )


def next_pickup_in_zone(trips: DataFrame, fleet: Fleet = YELLOW, served: PeriodRange = SERVING_RANGE) -> DataFrame:
    """Each trip with ``next_pickup_datetime``: when the next trip starts in the zone where it ended, after it ended."""
    ended = trips.select("*", F.col("DOLocationID").alias("_zone"), _micros(fleet.dropoff, served).alias("_at"))
    pickups = trips.select(F.col("PULocationID").alias("_zone"), _micros(fleet.pickup, served).alias("_at"))
    found = with_next_after(ended, pickups, "_zone", "_at", HOUR_MICROS, "_next")
    following = F.timestamp_add("MICROSECOND", F.col("_next"), period_bounds(served)[0])
    return found.select(*trips.columns, following.alias("next_pickup_datetime"))


def pickup_supply(trips: DataFrame, fleet: Fleet = YELLOW, served: PeriodRange = SERVING_RANGE) -> DataFrame:
    """Per pickup zone and hour of day: trips, how often a taxi had just become free there for them, and trips without one.

    Returns ``(PULocationID, trip_hour, qtd_corridas, supplying_pairs, unsupplied)``.
    A taxi freed in the five minutes before a pickup supplies it.
    """
    freed = _micros(fleet.dropoff, served)
    # Counted from its dropoff on, and no more after five minutes.
    changes = [F.struct(at.alias("_at"), F.lit(by).cast("bigint").alias("free")) for at, by in ((freed, 1), (freed + SUPPLY_MICROS, -1))]
    dropoffs = trips.select(F.col("DOLocationID").alias("PULocationID"), F.inline(F.array(*changes)))
    pickups = trips.groupBy("PULocationID", _micros(fleet.pickup, served).alias("_at"), TRIP_HOUR_COL).agg(F.count(F.lit(1)).alias("trips"))
    supplied = with_total_before(pickups, dropoffs, "PULocationID", "_at", "free", HOUR_MICROS, "suppliers")
    return supplied.groupBy("PULocationID", TRIP_HOUR_COL).agg(
        F.sum("trips").alias("qtd_corridas"),
        F.sum(F.col("trips") * F.col("suppliers")).alias("supplying_pairs"),
        F.sum(F.when(F.col("suppliers") == 0, F.col("trips")).otherwise(0)).alias("unsupplied"),
    )


def zone_bursts(trips: DataFrame, fleet: Fleet = YELLOW) -> DataFrame:
    """Bursts of pickups in each zone: ``(PULocationID, burst_start, burst_end, qtd_corridas)``.

    A pickup less than ten minutes after the one before belongs to the same burst.
    Works on a stream too.  Without a watermark every burst stays open there, so a
    late row may still extend one or join two; what is kept grows with the bursts, not the trips.
    """
    pickup = F.col(fleet.pickup)
    # Sessions also join where one ends as the next begins, so the gap is a microsecond short of ten minutes.
    burst = F.session_window(pickup, "9 minutes 59 seconds 999 milliseconds 999 microseconds")
    return trips.groupBy("PULocationID", burst).agg(
        F.min(pickup).alias("burst_start"), F.max(pickup).alias("burst_end"), F.count(F.lit(1)).alias("qtd_corridas")
    ).select("PULocationID", "burst_start", "burst_end", "qtd_corridas")
