"""Silver trips with their zones, laid out for queries by zone and by time.

Inside each month the rows follow a curve through zone and time of pickup that
takes bits of both in turn, so neighbours on the curve are close in both.  Parquet
keeps the least and greatest value of each page of rows; a query for one zone, one
day, or both then reads only the pages in reach.

Spark does not compare zone-less times with those values, only dates.  So the table
also has the date of each pickup, and :func:`read_clustered` selects by it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.config import SILVER_PARTITIONS, TRIP_MONTH_COL, TRIP_YEAR_COL, YELLOW, Fleet, silver_columns
from cabflow.sinks.tables import overwrite_table

#: Bits of the zone and of the time on the curve, and the number of zones and hours spread over them.
CURVE_BITS = 10
ZONES, HOURS = 266, 31 * 24
#: Rows of a page, the least that a query reads of a column.
PAGE_ROWS = 1_000
PICKUP_DATE_COL = "pickup_date"


def curve_position(fleet: Fleet = YELLOW, zone: str = "PULocationID") -> Column:
    """The place of a trip on the curve: bits of its pickup zone and of its pickup hour in the month in turn."""
    pickup, size = F.col(fleet.pickup), 1 << CURVE_BITS
    hour = (F.dayofmonth(pickup) - 1) * 24 + F.hour(pickup)
    place = {0: hour * size / HOURS, 1: F.coalesce(F.col(zone), F.lit(0)) * size / ZONES}
    position = F.lit(0).cast("bigint")
    for offset, value in place.items():
        spread = F.greatest(F.lit(0), F.least(F.floor(value), F.lit(size - 1))).cast("bigint")
        for bit in range(CURVE_BITS):
            position = position.bitwiseOR(F.shiftleft(F.shiftright(spread, bit).bitwiseAND(1), 2 * bit + offset))
    return position


def write_clustered(
    trips: DataFrame, table_name: str, fleet: Fleet = YELLOW, table_format: str = "parquet", page_rows: int = PAGE_ROWS
) -> None:
    """Replace ``table_name`` by ``trips``, partitioned by pickup month and ordered along the curve.

    Ranges of the curve are dealt to tasks by their number of rows, so a busy zone is
    split over several files and a quiet month is one.
    """
    order = [*SILVER_PARTITIONS, "_curve", fleet.pickup]
    dated = trips.withColumns({PICKUP_DATE_COL: F.col(fleet.pickup).cast("date"), "_curve": curve_position(fleet)})
    laid_out = dated.repartitionByRange(*order).sortWithinPartitions(*order)
    overwrite_table(laid_out.drop("_curve"), table_name, SILVER_PARTITIONS, None, table_format, {"parquet.page.row.count.limit": str(page_rows)})


def read_clustered(
    spark: SparkSession,
    table_name: str,
    zone: int | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
    fleet: Fleet = YELLOW,
) -> DataFrame:
    """The trips of the table, or only those picked up in ``zone`` and from ``first_day`` to ``last_day``."""
    table = spark.table(table_name)
    if zone is not None:
        table = table.filter(F.col("PULocationID") == zone)
    month = F.col(TRIP_YEAR_COL) * 12 + F.col(TRIP_MONTH_COL)
    if first_day is not None:
        table = table.filter((F.col(PICKUP_DATE_COL) >= F.lit(first_day)) & (month >= first_day.year * 12 + first_day.month))
    if last_day is not None:
        table = table.filter((F.col(PICKUP_DATE_COL) <= F.lit(last_day)) & (month <= last_day.year * 12 + last_day.month))
    return table.select(*silver_columns(fleet), "PULocationID", "DOLocationID")
