"""Forecast of the pickups in each zone, hour by hour, for a week ahead."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.config import SERVING_RANGE, YELLOW, Fleet, PeriodRange
from cabflow.functions.calendar import micros_since, period_bounds

#: How many weeks of a zone's own history the usual course of a week counts for.
USUAL_WEEKS = 10
WEEK_HOURS, HOUR_MICROS = 7 * 24, 3_600_000_000


def forecast_zone_demand(
    trips: DataFrame, first_day: datetime, fleet: Fleet = YELLOW, served: PeriodRange = SERVING_RANGE, usual_weeks: float = USUAL_WEEKS
) -> DataFrame:
    """``(PULocationID, pickup_hour, actual_trips, expected_trips)`` for the seven days from ``first_day``.

    Learned only from trips before ``first_day``.  An hour of the week is expected to
    bring what it brought in that zone on average.  Most zones have few trips, so this
    average is drawn towards the zone's weekly trips spread like those of the whole
    city.  Trips are counted per zone and hour at once; all further steps see only
    these counts.
    """
    hour = F.floor(micros_since(served.start(), fleet.pickup) / HOUR_MICROS).alias("hour")
    counted = trips.groupBy("PULocationID", hour).agg(F.count(F.lit(1)).alias("trips"))
    first = (first_day - served.start()).days * 24
    weeks = first / WEEK_HOURS

    week_hour = F.pmod("hour", F.lit(WEEK_HOURS)).alias("week_hour")
    history = counted.filter(F.col("hour") < first).groupBy("PULocationID", week_hour).agg(F.sum("trips").alias("own"))
    zones = history.groupBy("PULocationID").agg(F.sum("own").alias("zone_trips"))
    course = history.groupBy("week_hour").agg(F.sum("own").alias("hour_trips"))
    # One row for each hour of the week.
    course = course.select("week_hour", (F.col("hour_trips") / F.sum("hour_trips").over(Window.partitionBy())).alias("share"))

    ahead = zones.select("*", F.explode(F.sequence(*(F.lit(h).cast("bigint") for h in (first, first + WEEK_HOURS - 1)))).alias("hour")).select("*", week_hour)
    known = ahead.join(history, ["PULocationID", "week_hour"], "left").join(course, "week_hour", "left").join(counted, ["PULocationID", "hour"], "left")
    usual = F.col("zone_trips") * F.coalesce("share", F.lit(0.0)) / weeks
    expected = (F.coalesce("own", F.lit(0)) + usual_weeks * usual) / (weeks + usual_weeks)
    return known.select(
        "PULocationID",
        F.timestamp_add("HOUR", F.col("hour"), period_bounds(served)[0]).alias("pickup_hour"),
        F.coalesce("trips", F.lit(0)).cast("bigint").alias("actual_trips"),
        expected.alias("expected_trips"),
    )
