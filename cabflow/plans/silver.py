"""Bronze to silver: typed, deduplicated rows that pass every quality rule.

Order matters: rows are projected to the five serving columns and cast
*before* deduplication, so two deliveries that differ only in a dropped
column (a pickup zone, a file) become one row.  The rules are written after
the deduplication; each depends only on the deduplicated columns, so in
:func:`silver_frame`, which the writing build uses too, Catalyst evaluates
them before the shuffle and pushes their comparisons to the Parquet scan.  The
deduplication is a hash aggregate with a map-side partial step.  The writing
build then gathers the clean rows by month, so that a month is stored in a few
files of even size instead of one from every task.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cabflow.config import (
    BRONZE_MONTH_COL,
    BRONZE_PARTITIONS,
    BRONZE_YEAR_COL,
    DEFAULT_LAKE,
    SERVING_RANGE,
    SILVER_PARTITIONS,
    SOURCE_FILE_COL,
    YELLOW,
    Fleet,
    Lake,
    PeriodRange,
    silver_columns,
)
from cabflow.functions.rules import Rule, cleaning_rules, first_failed_rule, own_period_rule
from cabflow.operators.aggregates import grouped_counts, rule_outcomes
from cabflow.operators.dedupe import dedupe_rows
from cabflow.operators.filters import apply_rules
from cabflow.operators.projections import typed_trips
from cabflow.sinks.tables import overwrite_table, read_table

log = logging.getLogger(__name__)

REJECT_REASON_COL = "reject_reason"


@dataclass
class SilverBuild:
    """The silver table read back and the cleaning audit observed while writing it."""

    table_name: str
    table: DataFrame
    rows_before: int
    rows_after: int

    @property
    def rows_removed(self) -> int:
        return self.rows_before - self.rows_after

    @property
    def partition_counts(self) -> DataFrame:
        """Rows per pickup period of the written table (computed when used)."""
        return silver_partition_counts(self.table)

    def audit(self, spark: SparkSession) -> DataFrame:
        """``rows_before``, ``rows_after``, ``rows_removed`` as one row."""
        return spark.createDataFrame(
            [(self.rows_before, self.rows_after, self.rows_removed)],
            "rows_before bigint, rows_after bigint, rows_removed bigint",
        )


def clean(typed: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Deduplicate typed rows, then keep those passing every rule."""
    return apply_rules(dedupe_rows(typed), rules)


def silver_frame(
    bronze: DataFrame,
    fleet: Fleet = YELLOW,
    months: PeriodRange = SERVING_RANGE,
    before: Observation | None = None,
    after: Observation | None = None,
) -> DataFrame:
    """Silver rows of bronze-shaped rows, without writing them.

    ``before``/``after`` observe the typed row count and the silver row count
    during whatever action runs the frame.
    """
    typed = typed_trips(bronze, fleet)
    if before is not None:
        typed = typed.observe(before, F.count(F.lit(1)).alias("rows"))
    result = clean(typed, cleaning_rules(fleet, months))
    if after is not None:
        result = result.observe(after, F.count(F.lit(1)).alias("rows"))
    return result


def zoned_silver_frame(
    bronze: DataFrame,
    zones: Sequence[str] = ("PULocationID",),
    fleet: Fleet = YELLOW,
    months: PeriodRange = SERVING_RANGE,
) -> DataFrame:
    """Silver rows that keep their pickup zone, or other ``zones``, beside the eight silver columns.

    Deduplicated over all these columns, so deliveries that differ only in a
    zone stay apart; the rules are those of silver.
    """
    typed = typed_trips(bronze, fleet, keep=zones)
    return clean(typed, cleaning_rules(fleet, months))


def own_period_silver_frame(bronze: DataFrame, fleet: Fleet = YELLOW, months: PeriodRange = SERVING_RANGE) -> DataFrame:
    """Silver rows of the bronze rows whose pickup lies in the month of their own file.

    The own-period rule needs the file period, so it runs on bronze rows,
    before the projection drops the lineage.
    """
    own = apply_rules(bronze, [own_period_rule(fleet, BRONZE_YEAR_COL, BRONZE_MONTH_COL)])
    return silver_frame(own, fleet, months)


def build_silver(
    spark: SparkSession,
    lake: Lake = DEFAULT_LAKE,
    fleet: Fleet = YELLOW,
    path: str | None = None,
    source: DataFrame | None = None,
    table_name: str | None = None,
    months: PeriodRange = SERVING_RANGE,
) -> SilverBuild:
    """Read bronze by name, clean it and replace silver, partitioned by pickup year and month.

    ``path`` makes silver an external table stored there.  ``source``
    replaces the bronze table as input (for variants such as the own-period
    silver).  The rules run before the shuffle and reach the scan.  Rows after
    cleaning are observed during the write; rows before it are counted
    separately, which reads no column.
    """
    name = table_name or lake.silver(fleet)
    bronze = source if source is not None else spark.table(lake.bronze(fleet))
    after = Observation("silver_out")
    # Each month goes to few tasks, a large one to several: files of even size.
    by_month = silver_frame(bronze, fleet, months).hint("rebalance", *[F.col(c) for c in SILVER_PARTITIONS])
    frame = by_month.observe(after, F.count(F.lit(1)).alias("rows"))
    overwrite_table(frame, name, SILVER_PARTITIONS, path, lake.table_format)
    build = SilverBuild(name, read_silver(spark, name, fleet), bronze.count(), int(after.get["rows"]))
    if log.isEnabledFor(logging.INFO):
        log.info(
            "silver %s: %d rows before cleaning, %d after, %d removed; schema %s",
            name,
            build.rows_before,
            build.rows_after,
            build.rows_removed,
            build.table.schema.simpleString(),
        )
        log.info("silver %s rows per partition: %s", name, [tuple(r) for r in build.partition_counts.collect()])
    return build


def read_silver(spark: SparkSession, name: str, fleet: Fleet = YELLOW) -> DataFrame:
    return read_table(spark, name, silver_columns(fleet))


def silver_partition_counts(silver: DataFrame) -> DataFrame:
    """Rows per pickup period ``(trip_year, trip_month, qtd)``, ordered by period."""
    return grouped_counts(silver, SILVER_PARTITIONS, "qtd")


LINEAGE_KEPT = (SOURCE_FILE_COL, BRONZE_YEAR_COL, BRONZE_MONTH_COL)


def rejected_rows(bronze: DataFrame, fleet: Fleet = YELLOW, months: PeriodRange = SERVING_RANGE) -> DataFrame:
    """Every typed row failing a rule, repeats kept, with its file, file period and first failed rule."""
    typed = typed_trips(bronze, fleet, keep=LINEAGE_KEPT)
    reason = first_failed_rule(cleaning_rules(fleet, months))
    return typed.withColumn(REJECT_REASON_COL, reason).filter(F.col(REJECT_REASON_COL).isNotNull())


def quarantine_rejects(
    spark: SparkSession,
    bronze: DataFrame,
    lake: Lake = DEFAULT_LAKE,
    fleet: Fleet = YELLOW,
    months: PeriodRange = SERVING_RANGE,
) -> DataFrame:
    """Write the rejected rows to the quarantine table beside silver and read them back."""
    name = lake.quarantine(fleet)
    overwrite_table(rejected_rows(bronze, fleet, months), name, BRONZE_PARTITIONS, None, lake.table_format)
    return read_table(spark, name, [*silver_columns(fleet), *LINEAGE_KEPT, REJECT_REASON_COL])


def rule_failure_counts(bronze: DataFrame, fleet: Fleet = YELLOW, months: PeriodRange = SERVING_RANGE) -> DataFrame:
    """Per rule on its own, typed rows failing and passing it; plus the own-period
    rule and the conjunction of the four silver rules.  One pass, no shuffle of rows."""
    typed = typed_trips(bronze, fleet, keep=(BRONZE_YEAR_COL, BRONZE_MONTH_COL))
    rules = cleaning_rules(fleet, months)
    own = own_period_rule(fleet, BRONZE_YEAR_COL, BRONZE_MONTH_COL)
    return rule_outcomes(typed, [*rules, own], combined=[("all_four", rules)])
