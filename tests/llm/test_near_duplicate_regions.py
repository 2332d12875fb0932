"""Near duplicates in clusters of many pivots, against all pairs, on texts made up here."""

from __future__ import annotations

import random

import numpy as np

from coldvault.llm import near_duplicates
from coldvault.llm.shingles import sets_of


def words(rng: random.Random, n: int) -> list[str]:
    return [f"w{rng.randrange(10**6)}" for _ in range(n)]


def groups_of(texts: list[str]) -> dict[int, int]:
    sets = [set(s.tolist()) for s in sets_of(texts)]
    group = np.arange(len(sets))
    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= 75 * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group[group == high] = low
    return dict(enumerate(group.tolist()))


def found(spark, texts: list[str]) -> dict[int, int]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()}


def drifting(rng: random.Random, steps: int, changed: int) -> list[str]:
    """Texts that each differ a little from the one before."""
    text, made = words(rng, 120), []
    for _ in range(steps):
        at = rng.randrange(len(text) - changed)
        text[at : at + changed] = words(rng, changed)
        made.append(" ".join(text))
    return made


def test_long_chains_need_pivots_of_several_rounds(spark):
    rng = random.Random(5)
    texts = [t for changed in (4, 8, 11, 14) for t in drifting(rng, 150, changed)]
    rng.shuffle(texts)
    assert found(spark, texts) == groups_of(texts)


def test_links_at_the_threshold_are_kept_and_below_it_are_not(spark):
    rng = random.Random(6)
    texts = []
    for n in (*range(24, 64), 600, 680, 1200, 1300, 2500):
        base = words(rng, n)
        # n - 4 shingles of which some are lost at the end, on one side only.
        for kept in range(int(0.75 * (n - 4)) - 1, int(0.75 * (n - 4)) + 3):
            texts += [" ".join([f"t{kept}", *base]), " ".join([f"t{kept}", *base[: kept + 3]])]
    assert found(spark, texts) == groups_of(texts)


def test_pages_of_one_template_stay_apart_before_texts_are_compared(spark, monkeypatch):
    rng = random.Random(7)
    template = words(rng, 150)
    texts = [" ".join(template + words(rng, 110)) for _ in range(400)]
    clusters = []
    links = near_duplicates._links
    monkeypatch.setattr(near_duplicates, "_links", lambda docs, members: clusters.append(members.count()) or links(docs, members))
    assert found(spark, texts) == {i: i for i in range(len(texts))}
    assert clusters == [0]
