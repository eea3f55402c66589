"""Names, periods and layouts shared by the whole package.

Nothing here touches Spark; these are plain values that callers may
replace with their own (another fleet, another period, other table names).
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime


# Bronze types of the seven columns whose physical type drifts between layouts.
BRONZE_TYPES = {
    "VendorID": "bigint",
    "passenger_count": "double",
    "RatecodeID": "double",
    "PULocationID": "bigint",
    "DOLocationID": "bigint",
    "payment_type": "bigint",
    "airport_fee": "double",
}


@dataclass(frozen=True)
class Fleet:
    """One taxi fleet: its dataset name, its trip-time columns and the bronze types of its drifting columns."""

    dataset: str
    pickup: str
    dropoff: str
    bronze_types: Mapping[str, str] = field(default_factory=lambda: BRONZE_TYPES, compare=False)

    def file_name(self, year: int, month: int) -> str:
        """Name of the monthly delivery file, e.g. ``yellow_tripdata_2023-01.parquet``."""
        return f"{self.dataset}_{year:04d}-{month:02d}.parquet"


# The two fleets the source publishes in the layouts this package reads.
YELLOW = Fleet("yellow_tripdata", "tpep_pickup_datetime", "tpep_dropoff_datetime")
# Green deliveries have no airport fee, and carry the payment type as a double.
GREEN_BRONZE_TYPES = {c: t for c, t in BRONZE_TYPES.items() if c != "airport_fee"} | {"payment_type": "double"}
GREEN = Fleet("green_tripdata", "lpep_pickup_datetime", "lpep_dropoff_datetime", GREEN_BRONZE_TYPES)


@dataclass(frozen=True)
class Period:
    """A calendar month, the unit in which trips are delivered."""

    year: int
    month: int

    def start(self) -> datetime:
        return datetime(self.year, self.month, 1)

    def end(self) -> datetime:
        """First instant after the month (exclusive bound)."""
        if self.month == 12:
            return datetime(self.year + 1, 1, 1)
        return datetime(self.year, self.month + 1, 1)


@dataclass(frozen=True)
class PeriodRange:
    """Consecutive months, inclusive on both ends; ``last_year`` is set when they cross a year end."""

    year: int
    first_month: int
    last_month: int
    last_year: int | None = None

    def periods(self) -> list[Period]:
        first, last = self.year * 12 + self.first_month - 1, (self.last_year or self.year) * 12 + self.last_month - 1
        return [Period(m // 12, m % 12 + 1) for m in range(first, last + 1)]

    def start(self) -> datetime:
        return Period(self.year, self.first_month).start()

    def end(self) -> datetime:
        return Period(self.last_year or self.year, self.last_month).end()


# The served period: trips picked up from January to May 2023.
SERVING_RANGE = PeriodRange(2023, 1, 5)
# The month Question 2 looks at.
QUESTION_MONTH = Period(2023, 5)

# Columns of a delivery that say which file (and file period) a row came from.
FILE_NAME_COL = "file_name"
FILE_YEAR_COL = "file_year"
FILE_MONTH_COL = "file_month"
FILE_COLUMNS = (FILE_NAME_COL, FILE_YEAR_COL, FILE_MONTH_COL)

# Lineage columns added by the bronze load.
SOURCE_FILE_COL = "_source_file"
INGESTION_TIME_COL = "_ingestion_timestamp"
BRONZE_YEAR_COL = "_year"
BRONZE_MONTH_COL = "_month"
LINEAGE_COLUMNS = (SOURCE_FILE_COL, INGESTION_TIME_COL, BRONZE_YEAR_COL, BRONZE_MONTH_COL)
BRONZE_PARTITIONS = (BRONZE_YEAR_COL, BRONZE_MONTH_COL)

# Columns renamed when an older layout spells them differently: old -> current.
DRIFTED_NAMES = {"Airport_fee": "airport_fee"}

# Calendar columns derived from the pickup time; the first two partition silver.
TRIP_YEAR_COL = "trip_year"
TRIP_MONTH_COL = "trip_month"
TRIP_HOUR_COL = "trip_hour"
SILVER_PARTITIONS = (TRIP_YEAR_COL, TRIP_MONTH_COL)


def serving_columns(fleet: Fleet = YELLOW) -> list[str]:
    """The five columns the serving layer keeps, in their fixed order."""
    return ["VendorID", "passenger_count", "total_amount", fleet.pickup, fleet.dropoff]


def silver_columns(fleet: Fleet = YELLOW) -> list[str]:
    """The eight silver columns, in their published order."""
    return serving_columns(fleet) + [TRIP_YEAR_COL, TRIP_MONTH_COL, TRIP_HOUR_COL]


def required_landing_columns(fleet: Fleet = YELLOW) -> list[str]:
    """Columns every landing layout must carry: the cast ones and the serving ones."""
    names = list(fleet.bronze_types)
    for c in serving_columns(fleet):
        if c not in names:
            names.append(c)
    return names


@dataclass(frozen=True)
class Lake:
    """Catalog names of the layers.

    ``bronze_db``, ``silver_db`` and ``gold_db`` are namespaces; the table
    names follow the layout ``<layer>.<dataset>``.
    """

    bronze_db: str = "bronze"
    silver_db: str = "silver"
    gold_db: str = "gold"
    table_format: str = "parquet"
    gold_tables: dict = field(
        default_factory=lambda: {
            "monthly_mean_total": "media_total_amount_por_mes",
            "hourly_mean_passengers": "media_passageiros_por_hora_maio",
        }
    )

    def bronze(self, fleet: Fleet = YELLOW) -> str:
        return f"{self.bronze_db}.{fleet.dataset}"

    def silver(self, fleet: Fleet = YELLOW) -> str:
        return f"{self.silver_db}.{fleet.dataset}"

    def quarantine(self, fleet: Fleet = YELLOW) -> str:
        return f"{self.silver_db}.{fleet.dataset}_rejects"

    def gold(self, question: str) -> str:
        return f"{self.gold_db}.{self.gold_tables[question]}"


DEFAULT_LAKE = Lake()
