"""Silver to gold: revenue by every combination of month, borough, hour and provider, and the spread of totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.config import TRIP_HOUR_COL, TRIP_MONTH_COL, TRIP_YEAR_COL
from cabflow.operators.percentiles import FEW_VALUES, exact_percentiles

PERCENTS = (25, 50, 75, 95, 99)


def total_percentiles(silver: DataFrame, few_values: int = FEW_VALUES) -> DataFrame:
    """Per pickup month: exact percentiles of the total amount, each a total that occurs, and the trips."""
    return exact_percentiles(silver, [TRIP_YEAR_COL, TRIP_MONTH_COL], "total_amount", PERCENTS, "qtd_corridas", few_values)


def revenue_cube(zoned_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and summed totals for every subset of the dimensions month, pickup borough, hour and provider.

    ``by_month`` and so on tell by which dimensions a row is split; the columns of
    the others are NULL.  The trips are summed once, to the finest combination, and
    all 16 subsets come from those few rows.
    """
    sums = [F.sum("trips").alias("trips"), F.sum("total").alias("total")]
    per_zone = zoned_trips.groupBy(TRIP_YEAR_COL, TRIP_MONTH_COL, "PULocationID", TRIP_HOUR_COL, "VendorID").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total")
    )
    boroughs = zones.select(F.col("LocationID").alias("PULocationID"), F.col("borough").alias("pickup_borough"))
    month = F.struct(TRIP_YEAR_COL, TRIP_MONTH_COL).alias("month")
    dimensions = {"month": "month", "borough": "pickup_borough", "hour": TRIP_HOUR_COL, "vendor": "VendorID"}
    finest = per_zone.join(boroughs, "PULocationID", "left").groupBy(month, "pickup_borough", TRIP_HOUR_COL, "VendorID").agg(*sums)
    split_by = [(F.grouping(column) == 0).alias(f"by_{name}") for name, column in dimensions.items()]
    return finest.cube(*dimensions.values()).agg(*sums, *split_by).select(
        *(f"by_{name}" for name in dimensions),
        f"month.{TRIP_YEAR_COL}",
        f"month.{TRIP_MONTH_COL}",
        "pickup_borough",
        TRIP_HOUR_COL,
        "VendorID",
        F.col("trips").alias("qtd_corridas"),
        F.col("total").alias("soma_total_amount"),
    )
