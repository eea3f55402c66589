"""The command line lists and runs jobs."""

from __future__ import annotations

from cabflow.__main__ import available_jobs, main


def test_every_job_is_listed(capsys):
    jobs = available_jobs()
    assert "build_gold" in jobs and "stream_bronze_to_silver" in jobs and len(jobs) == 83
    assert main(["list"]) == 0
    assert "monthly_mean_total:" in capsys.readouterr().out


def test_a_job_runs_and_writes_its_result(spark, sf001, fresh_dir):
    out = fresh_dir / "q1"
    assert main(["monthly_mean_total", sf001, "--output", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() == 5
