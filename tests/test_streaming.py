"""Streams stop and restart without losing or repeating rows, and dedupe across batches."""

from __future__ import annotations

from edge_rows import EDGE_ROWS, YELLOW_SCHEMA, edge_deliveries, yellow_row
from pyspark.sql import functions as F

from cabflow.config import Lake
from cabflow.jobs import inputs, questions, streams
from cabflow.operators.projections import normalize_types, rename_drifted_columns
from cabflow.plans.bronze import bronze_frame, read_bronze
from cabflow.plans.gold import monthly_mean_total
from cabflow.plans.silver import read_silver, silver_frame
from cabflow.plans.traffic import zone_bursts
from cabflow.sinks.tables import overwrite_table
from cabflow.streaming import layers

LAKE = Lake(bronze_db="stream_bronze", silver_db="stream_silver", gold_db="stream_gold")


def _same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _streams(spark, current, older):
    return {
        "current": layers.file_stream(spark, str(current), "*.parquet"),
        "older": layers.file_stream(spark, str(older), "*.parquet"),
    }


def test_bronze_and_silver_streams_survive_restarts(spark, sf001, fresh_dir):
    current, older = fresh_dir / "current", fresh_dir / "older"
    yellow = spark.read.parquet(f"{sf001}/yellow_trips.parquet")
    alt = spark.read.parquet(f"{sf001}/yellow_trips_alt.parquet")
    a, b, c = yellow.randomSplit([1.0, 1.0, 1.0], seed=3)
    a.coalesce(1).write.parquet(str(current))
    alt.coalesce(1).write.parquet(str(older))

    layers.start_landing_to_bronze(spark, _streams(spark, current, older), LAKE.bronze(), str(fresh_dir), LAKE)
    layers.start_bronze_to_silver(spark, LAKE.bronze(), LAKE.silver(), LAKE)
    assert spark.table(LAKE.bronze()).count() == a.count() + alt.count()

    # Restart after more deliveries; the last one repeats rows already delivered.
    b.coalesce(1).write.mode("append").parquet(str(current))
    c.union(a.limit(20)).coalesce(1).write.mode("append").parquet(str(current))
    layers.start_landing_to_bronze(spark, _streams(spark, current, older), LAKE.bronze(), str(fresh_dir), LAKE)
    layers.start_bronze_to_silver(spark, LAKE.bronze(), LAKE.silver(), LAKE, max_files_per_trigger=1)
    # And once more with nothing new: nothing changes.
    layers.start_landing_to_bronze(spark, _streams(spark, current, older), LAKE.bronze(), str(fresh_dir), LAKE)
    layers.start_bronze_to_silver(spark, LAKE.bronze(), LAKE.silver(), LAKE)

    delivered = {"current": a.union(b).union(c).union(a.limit(20)), "older": alt}
    bronze_rows = read_bronze(spark, LAKE.bronze())
    assert bronze_rows.count() == yellow.count() + 20 + alt.count()
    assert _same_rows(bronze_rows.drop("_ingestion_timestamp"), bronze_frame(delivered).drop("_ingestion_timestamp"))
    assert _same_rows(read_silver(spark, LAKE.silver()), silver_frame(bronze_frame(delivered)))


def test_question_stream_does_not_double_count_after_restart(spark, sf001, fresh_dir):
    current, older = fresh_dir / "current", fresh_dir / "older"
    yellow = spark.read.parquet(f"{sf001}/yellow_trips.parquet")
    alt = spark.read.parquet(f"{sf001}/yellow_trips_alt.parquet")
    first, second = yellow.randomSplit([1.0, 1.0], seed=5)
    first.coalesce(1).write.parquet(str(current))
    alt.coalesce(1).write.parquet(str(older))
    bronze_t, silver_t, answer_t = (f"{LAKE.bronze_db}.q_bronze", f"{LAKE.silver_db}.q_silver", f"{LAKE.gold_db}.q1_live")

    def run():
        layers.start_landing_to_bronze(spark, _streams(spark, current, older), bronze_t, str(fresh_dir), LAKE)
        layers.start_bronze_to_silver(spark, bronze_t, silver_t, LAKE)
        layers.start_question(spark, silver_t, "monthly_mean_total", answer_t, LAKE)

    run()
    second.union(first.limit(50)).coalesce(1).write.mode("append").parquet(str(current))
    run()
    run()
    expected = monthly_mean_total(silver_frame(bronze_frame({"current": yellow, "older": alt})))
    assert _same_rows(spark.table(answer_t), expected)


def test_hot_copies_collapse_in_the_merge(spark, fresh_dir):
    # Made-up deliveries: one trip delivered 3000 times among 6000 rows.
    from edge_rows import YELLOW_SCHEMA, yellow_row

    hot = yellow_row(1, 1.0, 10.0, "2023-03-01 08:00:00", "2023-03-01 08:10:00", file_month=3)
    rows = [hot] * 3000 + [
        yellow_row(2, 1.0, 5.0 + i / 100, "2023-03-02 08:00:00", "2023-03-02 08:10:00", file_month=3) for i in range(3000)
    ]
    folder = fresh_dir / "hot"
    spark.createDataFrame(rows, YELLOW_SCHEMA).repartition(4).write.parquet(str(folder))
    bronze_t, silver_t = f"{LAKE.bronze_db}.hot_bronze", f"{LAKE.silver_db}.hot_silver"
    layers.start_landing_to_bronze(spark, {"d": layers.file_stream(spark, str(folder))}, bronze_t, str(folder), LAKE)
    layers.start_bronze_to_silver(spark, bronze_t, silver_t, LAKE)
    assert spark.table(silver_t).count() == 3001


def test_stream_reads_each_layout_with_its_own_schema(spark, sf001, fresh_dir):
    older = fresh_dir / "older"
    spark.read.parquet(f"{sf001}/yellow_trips_alt.parquet").write.parquet(str(older))
    stream = layers.file_stream(spark, str(older))
    assert stream.isStreaming
    assert "Airport_fee" in stream.columns
    normalized = normalize_types(rename_drifted_columns(stream))
    assert dict(normalized.dtypes)["VendorID"] == "bigint"


def test_stream_jobs_follow_a_change_of_source(spark, sf001, odd):
    from cabflow.jobs import deliveries, streams

    streams.stream_bronze_to_silver(spark, sf001)
    again = streams.stream_bronze_to_silver(spark, odd)
    assert _same_rows(again, deliveries.clean_trips(spark, odd))
    q1 = streams.stream_monthly_mean_total(spark, odd)
    assert _same_rows(q1, monthly_mean_total(deliveries.clean_trips(spark, odd)))


def test_stream_jobs_return_to_an_earlier_source(spark, sf001, odd):
    from cabflow.jobs import deliveries, streams

    streams.stream_bronze_to_silver(spark, sf001)
    streams.stream_bronze_to_silver(spark, odd)
    back = streams.stream_bronze_to_silver(spark, sf001)
    assert _same_rows(back, deliveries.clean_trips(spark, sf001))


def test_restarted_bronze_stream_shows_a_new_column(spark, fresh_dir):
    lake, feed = Lake(bronze_db="stream_new_column"), fresh_dir / "feed"
    # Made-up trips.
    january = spark.createDataFrame([yellow_row(1, 1.0, 10.0, "2023-01-10 08:00:00", "2023-01-10 08:05:00")], YELLOW_SCHEMA)
    january.coalesce(1).write.parquet(str(feed))
    layers.start_landing_to_bronze(spark, {"feed": layers.file_stream(spark, str(feed))}, lake.bronze(), str(feed), lake)
    wider = january.withColumn("surge", F.lit(1.5))
    wider.coalesce(1).write.mode("append").parquet(str(feed))
    stream = spark.readStream.schema(wider.schema).parquet(str(feed))
    layers.start_landing_to_bronze(spark, {"feed": stream}, lake.bronze(), str(feed), lake)
    assert sorted((r.surge for r in spark.table(lake.bronze()).collect()), key=str) == [1.5, None]


def _tables_in_folders(spark, root) -> str:
    """A source folder in which each table is a folder of several files; the trips are made up."""
    trips = edge_deliveries(spark)
    trips.repartition(3).write.parquet(f"{root}/yellow_trips.parquet")
    older = trips.withColumnRenamed("airport_fee", "Airport_fee").withColumns({"extra_note": F.lit("note"), "VendorID": F.lit(7)})
    older.repartition(2).write.parquet(f"{root}/yellow_trips_alt.parquet")
    return str(root)


def test_bronze_stream_reads_tables_of_several_files(spark, fresh_dir):
    source = _tables_in_folders(spark, fresh_dir)
    streamed = streams.stream_landing_to_bronze(spark, source).drop("_ingestion_timestamp")
    assert streamed.count() == 2 * len(EDGE_ROWS)
    assert _same_rows(streamed, inputs.yellow_bronze(spark, source).drop("_ingestion_timestamp"))


def test_silver_stream_reads_tables_of_several_files(spark, fresh_dir):
    source = _tables_in_folders(spark, fresh_dir)
    assert _same_rows(streams.stream_bronze_to_silver(spark, source), inputs.yellow_silver(spark, source))


def test_hourly_stream_reads_tables_of_several_files(spark, fresh_dir):
    source = _tables_in_folders(spark, fresh_dir)
    assert _same_rows(streams.stream_hourly_mean_passengers(spark, source), questions.hourly_mean_passengers(spark, source))


def test_monthly_stream_reads_tables_of_several_files(spark, fresh_dir):
    source = _tables_in_folders(spark, fresh_dir)
    assert _same_rows(streams.stream_monthly_mean_total(spark, source), questions.monthly_mean_total(spark, source))


def test_burst_stream_reads_tables_of_several_files(spark, fresh_dir):
    source = _tables_in_folders(spark, fresh_dir)
    assert _same_rows(streams.stream_zone_bursts(spark, source), zone_bursts(inputs.zoned_trips(spark, source)))


def _lose_files(spark, table) -> None:
    """Leave ``table`` in the catalog, with the checkpoint that owns it, but without its files."""
    owner, schema = layers.stream_owner(spark, table), spark.table(table).schema
    overwrite_table(spark.createDataFrame([], schema), table)
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{layers.OWNER_PROPERTY}' = '{owner}')")


def test_silver_stream_starts_over_where_bronze_lost_its_files(spark, fresh_dir):
    source = _tables_in_folders(spark, fresh_dir)
    streams.stream_landing_to_bronze(spark, source)
    _lose_files(spark, streams.STREAMED_BRONZE_TABLE)
    assert _same_rows(streams.stream_bronze_to_silver(spark, source), inputs.yellow_silver(spark, source))


def test_silver_stream_starts_over_where_silver_lost_its_files(spark, fresh_dir):
    source = _tables_in_folders(spark, fresh_dir)
    streams.stream_bronze_to_silver(spark, source)
    _lose_files(spark, streams.STREAMED_SILVER_TABLE)
    assert _same_rows(streams.stream_bronze_to_silver(spark, source), inputs.yellow_silver(spark, source))


def _uncounted_deliveries(spark, root) -> str:
    """A source folder of made-up trips without passengers, none of which belongs in silver."""
    trip = yellow_row(1, 0.0, 10.0, "2023-05-10 08:00:00", "2023-05-10 08:05:00", file_month=5)
    for name in inputs.YELLOW_LAYOUTS:
        spark.createDataFrame([trip], YELLOW_SCHEMA).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def test_hourly_stream_answers_without_silver_rows(spark, fresh_dir):
    spark.sql(f"DROP TABLE IF EXISTS {streams.HOURLY_ANSWER_TABLE}")
    assert streams.stream_hourly_mean_passengers(spark, _uncounted_deliveries(spark, fresh_dir)).isEmpty()


def test_hourly_stream_starts_over_where_the_answer_lost_its_files(spark, fresh_dir):
    source = _tables_in_folders(spark, fresh_dir)
    streams.stream_hourly_mean_passengers(spark, source)
    _lose_files(spark, streams.HOURLY_ANSWER_TABLE)
    assert _same_rows(streams.stream_hourly_mean_passengers(spark, source), questions.hourly_mean_passengers(spark, source))


def test_monthly_stream_answers_without_silver_rows(spark, fresh_dir):
    spark.sql(f"DROP TABLE IF EXISTS {streams.MONTHLY_ANSWER_TABLE}")
    assert streams.stream_monthly_mean_total(spark, _uncounted_deliveries(spark, fresh_dir)).isEmpty()


def test_burst_stream_answers_without_silver_rows(spark, fresh_dir):
    spark.sql(f"DROP TABLE IF EXISTS {streams.ZONE_BURSTS_TABLE}")
    assert streams.stream_zone_bursts(spark, _uncounted_deliveries(spark, fresh_dir)).isEmpty()
