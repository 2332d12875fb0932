"""Hard negatives against a search over all pairs, with ties, repeated rows and blocks of few anchors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from coldvault.llm import hard_negatives
from coldvault.llm.hard_negatives import mine

SCHEMA = "vec_id long, label int, v array<long>, score string"


def brute_force(rows, every, positives=5, negatives=3):
    out = set()
    for anchor, label, a in rows:
        if anchor % every:
            continue
        scores = sorted((-sum(p * q for p, q in zip(a, v)), i, lab) for i, lab, v in rows if i != anchor)
        for s, positive, _ in [r for r in scores if r[2] == label][:positives]:
            fits = [r for r in scores if r[2] != label and 50 * -s <= 100 * -r[0] <= 95 * -s]
            out |= {(anchor, positive, n, r[1], -s, -r[0]) for n, r in enumerate(fits[:negatives], 1)}
    return out


def made_up(seed, n, spread):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, 8)) * 30
    group = rng.integers(0, 6, n)
    vectors = np.floor(centres[group] + rng.normal(size=(n, 8)) * spread).astype(int)
    return [(i, int(rng.integers(0, 3)), [int(c) for c in v]) for i, v in enumerate(vectors)]


@pytest.mark.parametrize("block,split,spread", [(1024, 20_000, 20), (7, 50, 20), (5, 60, 2)])
def test_negatives_match_all_pairs(spark, monkeypatch, block, split, spread):
    for name, value in (("BLOCK", block), ("SPLIT", split), ("STEP", 40)):
        monkeypatch.setattr(hard_negatives, name, value)
    rows = made_up(block, 400, spread)
    rows += [(1000 + i, r[1], r[2]) for i, r in enumerate(rows[:30])]  # equal vectors, so scores tie
    given = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    got = {tuple(r) for r in mine(given, F.col("vec_id") % 10 == 0).collect()}
    assert got == brute_force(rows, 10) and got


def test_the_tree_holds_every_anchor_after_its_parent():
    tree = hard_negatives._tree(np.random.default_rng(2).normal(size=(50, 4)))
    assert sorted(node for node, *_ in tree) == list(range(50))
    placed = set()
    for node, parent, edge in tree:
        assert not placed or parent in placed
        placed.add(node)


def test_odd_rows_take_no_part(spark):
    rows = made_up(5, 60, 20)
    odd = [(500, None, rows[0][2], ""), (None, 1, rows[0][2], ""), (501, 1, None, ""), (502, 1, [1], ""), (*rows[3], "again")]
    got = {tuple(r) for r in mine(spark.createDataFrame([(*r, "") for r in rows] + odd, SCHEMA), F.col("vec_id") % 10 == 0).collect()}
    assert got == brute_force(rows, 10)


def test_no_rows_and_no_anchors(spark):
    assert mine(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).collect() == []
    lone = spark.createDataFrame([(10, 1, [1, 2], ""), (11, 2, [1, 2], "")], SCHEMA)
    assert mine(lone, F.col("vec_id") % 10 == 0).collect() == []
