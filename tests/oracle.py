"""Compare a job's rows with its DuckDB expected-rows query over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb

SOURCE_TABLES = (
    "yellow_trips",
    "yellow_trips_alt",
    "yellow_trips_2022",
    "taxi_zones",
    "green_trips",
    "trip_updates",
    "remote_files",
    "landed_files",
)


def duckdb_over(source_dir: str | Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        path = Path(source_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, (float, Decimal)):
        return "NaN" if math.isnan(value) else float(value)
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def _exact(row: tuple) -> tuple:
    """A row without its floating-point values, which are compared with a tolerance."""
    return tuple("~" if isinstance(v, float) else v for v in row)


def _close(a: tuple, b: tuple) -> bool:
    return all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) if isinstance(x, float) else x == y for x, y in zip(a, b, strict=True))


def differing(got, expected) -> tuple[list[tuple], list[tuple]]:
    """Rows of each side without a partner on the other, whatever the order."""
    left, right = (Counter(tuple(_norm(v) for v in row) for row in rows) for rows in (got, expected))
    sides = ([*(left - right).elements()], [*(right - left).elements()])
    # What is left differs at most in the last digits of floating-point values.
    waiting = defaultdict(list)
    for row in sides[1]:
        waiting[_exact(row)].append(row)
    only_got = []
    for row in sides[0]:
        same = waiting[_exact(row)]
        match = next((other for other in same if _close(row, other)), None)
        if match is None:
            only_got.append(row)
        else:
            same.remove(match)
    return only_got, [row for rows in waiting.values() for row in rows]


def expected_rows(source_dir: str | Path, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb_over(source_dir)
    try:
        cur = con.execute(sql)
        names = [d[0] for d in cur.description]
        return names, cur.fetchall()
    finally:
        con.close()


def compare(df, source_dir: str | Path, sql: str) -> tuple[bool, str]:
    """True when ``df`` holds the same multiset of rows (and column names) as ``sql``."""
    names, expected = expected_rows(source_dir, sql)
    got = [tuple(r) for r in df.collect()]
    if list(df.columns) != names:
        return False, f"columns differ: {df.columns} vs {names}"
    only_got, only_expected = differing(got, expected)
    if not only_got and not only_expected:
        return True, f"{len(got)} rows equal"
    return False, f"{len(got)} vs {len(expected)} rows; only in job {only_got[:5]}; only in expected {only_expected[:5]}"
