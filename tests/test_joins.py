"""The semi and anti joins agree with a brute-force answer."""

from __future__ import annotations

import random

import pytest

from coldvault.operators.joins import key_join


def _rows(seed: int):
    rnd = random.Random(seed)
    rows = []
    for i in range(600):
        r = rnd.random()
        key = 7 if r < 0.35 else (None if r < 0.40 else rnd.randint(1, 60))
        rows.append((i, key, f"v{rnd.randint(0, 3)}"))
    return rows


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_key_join_matches_brute_force(spark, how):
    rows = _rows(3)
    left = spark.createDataFrame(rows, "id bigint, order_id bigint, v string")
    parents = list(range(1, 40, 2)) + [7, 7]
    right = spark.createDataFrame([(p,) for p in parents] + [(None,)], "id bigint")
    got = sorted(r["id"] for r in key_join(left, right, ["order_id"], ["id"], how=how).collect())
    wanted = set(parents)
    if how == "left_semi":
        expect = sorted(i for i, k, _ in rows if k is not None and k in wanted)
    else:
        expect = sorted(i for i, k, _ in rows if k is None or k not in wanted)
    assert got == expect


def test_join_keeps_identical_rows(spark):
    rows = [(1, 7, "x")] * 30 + [(2, 8, "y")]
    left = spark.createDataFrame(rows, "id bigint, order_id bigint, v string")
    right = spark.createDataFrame([(7,)], "id bigint")
    assert key_join(left, right, ["order_id"], ["id"]).count() == 30
    assert key_join(left, right, ["order_id"], ["id"], how="left_anti").count() == 1


def test_no_job_runs_while_the_join_is_built(spark):
    left = spark.createDataFrame([(1, 7)], "id bigint, order_id bigint").selectExpr("id", "raise_error('read')", "order_id")
    key_join(left, spark.createDataFrame([(7,)], "id bigint"), ["order_id"], ["id"])
