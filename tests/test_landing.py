"""Landing runs: plan per file, byte-for-byte copies under hidden names, retries and reruns."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cabflow.config import YELLOW, Lake, PeriodRange
from cabflow.jobs import maintenance
from cabflow.plans.bronze import bronze_frame
from cabflow.plans.gold import build_gold
from cabflow.plans.landing import LandingRunError, land_missing_files, load_landing_zone
from cabflow.plans.silver import build_silver, silver_frame
from cabflow.sources import transfer
from cabflow.sources.landing import PeriodNotDeliveredError
from cabflow.sources.manifest import list_landing, plan_landing, source_manifest

MONTHS = PeriodRange(2023, 1, 3)


def _published(spark, folder: Path, sizes: dict[int, int], missing=()):
    """Made-up source files (random bytes) and the catalogue describing them."""
    rows = []
    for month, size in sizes.items():
        name = YELLOW.file_name(2023, month)
        path = folder / name
        path.write_bytes(bytes((i * 7 + month) % 256 for i in range(size)))
        if month not in missing:
            rows.append((name, "yellow_tripdata", 2023, month, path.as_uri(), size))
    schema = "file_name string, dataset string, file_year int, file_month int, source_uri string, content_length bigint"
    return spark.createDataFrame(rows, schema)


def test_manifest_names_and_paths(spark):
    rows = source_manifest(spark, YELLOW, MONTHS).collect()
    assert [r.file_name for r in rows] == [f"yellow_tripdata_2023-0{m}.parquet" for m in (1, 2, 3)]
    assert rows[0].landing_path == "landing/yellow_tripdata/year=2023/month=01/yellow_tripdata_2023-01.parquet"


def test_plan_over_the_given_listing(spark, sf001):
    got = {r.file_name: (r.status, r.landed_length) for r in maintenance.land_missing_files(spark, sf001).collect()}
    assert got["yellow_tripdata_2023-01.parquet"][0] == "skipped"
    assert got["yellow_tripdata_2023-03.parquet"][0] == "copied"
    # Only a hidden temporary copy is listed for April: it never counts as landed.
    assert got["yellow_tripdata_2023-04.parquet"] == ("copied", None)


def test_copy_then_rerun_skips_everything(spark, fresh_dir):
    source = fresh_dir / "source"
    source.mkdir()
    remote = _published(spark, source, {1: 1000, 2: 20000, 3: 5})
    root = fresh_dir / "lake"
    first = {r.file_name: r.status for r in land_missing_files(spark, remote, str(root), months=MONTHS).report.collect()}
    assert set(first.values()) == {"copied"}
    for month in (1, 2, 3):
        name = YELLOW.file_name(2023, month)
        landed = root / f"landing/yellow_tripdata/year=2023/month={month:02d}/{name}"
        assert landed.read_bytes() == (source / name).read_bytes()
        assert not list(landed.parent.glob(".*"))
    second = {r.file_name: r.status for r in land_missing_files(spark, remote, str(root), months=MONTHS).report.collect()}
    assert set(second.values()) == {"skipped"}


def test_interrupted_copy_is_fetched_again(spark, fresh_dir):
    source = fresh_dir / "source"
    source.mkdir()
    remote = _published(spark, source, {1: 3000, 2: 3000, 3: 3000})
    root = fresh_dir / "lake"
    name = YELLOW.file_name(2023, 2)
    broken = root / f"landing/yellow_tripdata/year=2023/month=02/{name}"
    broken.parent.mkdir(parents=True)
    broken.write_bytes(b"partial")
    listing = list_landing(spark, str(root))
    plan = {r.file_name: r.status for r in plan_landing(source_manifest(spark, YELLOW, MONTHS), remote, listing).collect()}
    assert plan[name] == "copied"
    land_missing_files(spark, remote, str(root), months=MONTHS)
    assert broken.read_bytes() == (source / name).read_bytes()


def test_unavailable_file_fails_after_the_report(spark, fresh_dir):
    source = fresh_dir / "source"
    source.mkdir()
    remote = _published(spark, source, {1: 100, 2: 100, 3: 100}, missing=(3,))
    root = fresh_dir / "lake"
    with pytest.raises(LandingRunError) as failure:
        land_missing_files(spark, remote, str(root), months=MONTHS, status_table="landing_runs.yellow_status")
    statuses = {row[0]: row[5] for row in failure.value.report}
    saved = {r.file_name: r.status for r in spark.table("landing_runs.yellow_status").collect()}
    assert saved == statuses
    assert statuses == {
        YELLOW.file_name(2023, 1): "copied",
        YELLOW.file_name(2023, 2): "copied",
        YELLOW.file_name(2023, 3): "unavailable",
    }
    assert (root / "landing/yellow_tripdata/year=2023/month=01" / YELLOW.file_name(2023, 1)).exists()


def test_listing_sees_only_visible_files(spark, fresh_dir):
    root = fresh_dir / "lake"
    folder = root / "landing/yellow_tripdata/year=2023/month=01"
    folder.mkdir(parents=True)
    (folder / "yellow_tripdata_2023-01.parquet").write_bytes(b"x" * 10)
    (folder / ".yellow_tripdata_2023-01.parquet.tmp").write_bytes(b"x")
    (folder / "_SUCCESS").write_bytes(b"")
    rows = list_landing(spark, str(root)).collect()
    assert [(r.path, r.length) for r in rows] == [
        ("landing/yellow_tripdata/year=2023/month=01/yellow_tripdata_2023-01.parquet", 10)
    ]


def test_hadoop_spellings_map_to_arrow_ones():
    from cabflow.sources.transfer import arrow_uri

    assert arrow_uri("s3a://bucket/landing/x.parquet") == "s3://bucket/landing/x.parquet"
    assert arrow_uri("file:/tmp/x") == "file:///tmp/x"
    assert arrow_uri("/tmp/x") == "/tmp/x"


def test_broken_off_copy_leaves_no_file(tmp_path):
    source = tmp_path / "source.parquet"
    source.write_bytes(b"12345")
    with pytest.raises(OSError):
        transfer._copy_one(source.as_uri(), (tmp_path / "landing" / "a.parquet").as_uri(), 9)
    assert not list((tmp_path / "landing").iterdir())


def _delivered_file(rows, folder: Path, name: str) -> Path:
    """The rows as one Parquet file without the columns that name their file."""
    rows.drop("file_name", "file_year", "file_month").coalesce(1).write.parquet(str(folder / name))
    return next((folder / name).glob("part-*.parquet"))


def test_land_load_clean_and_answer_months_of_different_layout(spark, sf001, fresh_dir):
    april = spark.read.parquet(f"{sf001}/yellow_trips.parquet").filter("file_month = 4")
    may = spark.read.parquet(f"{sf001}/yellow_trips_alt.parquet")
    # April comes in two files, May in one of another layout.
    first, second = april.filter("VendorID = 1"), april.filter("VendorID <> 1 or VendorID is null")
    files = [(4, _delivered_file(first, fresh_dir, "a")), (4, _delivered_file(second, fresh_dir, "b")), (5, _delivered_file(may, fresh_dir, "c"))]
    remote = spark.createDataFrame(
        [(f"{p.parent.name}.parquet", "yellow_tripdata", 2023, m, p.as_uri(), p.stat().st_size) for m, p in files],
        "file_name string, dataset string, file_year int, file_month int, source_uri string, content_length bigint",
    )
    months, root, lake = PeriodRange(2023, 4, 5), str(fresh_dir / "lake"), Lake("landed_bronze", "landed_silver", "landed_gold")
    land_missing_files(spark, remote, root, months=months)
    folder = fresh_dir / "lake/landing/yellow_tripdata/year=2023/month=04"
    # Made-up leftovers that are no deliveries.
    (folder / ".c.parquet.tmp").write_bytes(b"x")
    (folder / "_SUCCESS").write_bytes(b"")

    build = load_landing_zone(spark, root, months, lake)
    assert {tuple(r) for r in build.partition_counts.collect()} == {(2023, 4, april.count()), (2023, 5, may.count())}
    assert {Path(r[0]).name for r in build.table.select("_source_file").distinct().collect()} == {"a.parquet", "b.parquet", "c.parquet"}
    delivered = bronze_frame([april, may])
    lineage = ["_source_file", "_ingestion_timestamp"]
    loaded = build.table.select(*delivered.columns).drop(*lineage)
    assert loaded.exceptAll(delivered.drop(*lineage)).isEmpty() and build.rows == delivered.count()

    silver = build_silver(spark, lake).table
    expected = silver_frame(delivered)
    assert silver.exceptAll(expected).isEmpty() and silver.count() == expected.count()
    assert build_gold(spark, lake).tables[lake.gold("monthly_mean_total")] == expected.select("trip_month").distinct().count()


def test_load_fails_when_a_month_has_no_file(spark, fresh_dir):
    with pytest.raises(PeriodNotDeliveredError, match="2023-01, 2023-02, 2023-03"):
        load_landing_zone(spark, str(fresh_dir), MONTHS)


def test_every_copy_has_a_task_of_its_own(spark, fresh_dir):
    remote = _published(spark, fresh_dir, dict.fromkeys(range(1, 13), 10))
    year = PeriodRange(2023, 1, 12)
    plan = plan_landing(source_manifest(spark, YELLOW, year), remote, list_landing(spark, str(fresh_dir / "lake")))
    copied = transfer.copy_files(plan, str(fresh_dir / "lake")).withColumn("task", F.spark_partition_id()).collect()
    assert len({r.task for r in copied}) == len(copied) == 12


def test_location_without_scheme_is_on_the_filesystem_spark_reads(spark):
    assert transfer.qualified_location(spark, "/lake") == "file:///lake"
