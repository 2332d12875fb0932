"""Running totals, batch progress and cutoff sides against brute force."""

from __future__ import annotations

import random

from coldvault.operators import reports


def test_running_total_crosses_blocks(spark):
    rnd = random.Random(1)
    rows = [(b, rnd.randint(1, 9)) for b in sorted(rnd.sample(range(0, 5000), 300))]
    df = spark.createDataFrame(rows, "batch bigint, rows bigint")
    got = {r["batch"]: (r["moved_total"], r["total"]) for r in reports.running_total(df, "batch", "rows", "moved_total", "total", block=64).collect()}
    running, total = 0, sum(n for _, n in rows)
    for b, n in rows:
        running += n
        assert got[b] == (running, total)


def test_batch_progress(spark):
    ids = [5, 9_999, 10_000, 10_001, 10_001, 35_000]
    df = spark.createDataFrame([(i,) for i in ids] + [(None,)], "id bigint")
    got = sorted(tuple(r) for r in reports.batch_progress(df, "id", 10_000).collect())
    assert got == [(0, 2, 2, 6), (1, 3, 5, 6), (3, 1, 6, 6)]


def test_cutoff_sides_leave_nulls_out(spark):
    df = spark.createDataFrame(
        [("2025-06-30 23:59:59",), ("2025-07-01 00:00:00",), ("2025-07-01 00:00:01",), (None,)], "t string"
    ).selectExpr("CAST(t AS TIMESTAMP_NTZ) AS t")
    assert tuple(reports.cutoff_sides(df, "t", "2025-07-01").first()) == (1, 1, 1)
