"""Run one job from the command line.

    python -m cabflow list
    python -m cabflow build_gold /data/deliveries
    python -m cabflow monthly_mean_total /data/deliveries --show 24
    python -m cabflow clean_trips /data/deliveries --output /data/exports/silver_rows

The session comes from ``SparkSession.builder.getOrCreate()``, so the usual
``spark-submit`` options and ``spark-defaults.conf`` apply.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from cabflow.jobs import deliveries, layers, maintenance, questions, streams, traffic


def available_jobs() -> dict[str, Callable]:
    """Every job of :mod:`cabflow.jobs`: public functions taking ``(spark, source_dir)``."""
    jobs = {}
    for module in (deliveries, layers, questions, maintenance, streams, traffic):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]:
                jobs[name] = fn
    return dict(sorted(jobs.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m cabflow", description="Run a cabflow job.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("source_dir", nargs="?", help="folder holding the delivery tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--output", help="write the result as Parquet to this path instead of printing")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.job == "list":
        for name, fn in jobs.items():
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in jobs or not args.source_dir:
        parser.error(f"unknown job or missing source_dir; known jobs: {', '.join(jobs)}")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"cabflow-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.source_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
