"""Every cutoff follows the clean text of its group and is not moved by junk in a third of it."""

from __future__ import annotations

import random

import pytest

from coldvault.llm.quality_rules import SLACK, apply_rules, statistics, thresholds

WORDS = [a + b + c for a in ("ba", "do", "ki", "lu", "me") for b in ("ra", "ne", "so", "ti") for c in ("m", "n", "st", "", "lo")]

# What junk made up for the test does to a text's words, by the rate that shows it.
JUNK = {
    "mark_rate": lambda words: [w + "#!" for w in words],
    "repetition": lambda words: [words[i] for i in random.Random(len(words)).choices(range(4), k=len(words))],
    "upper_rate": lambda words: [w.upper() for w in words],
    "word_length": lambda words: [w * 4 for w in words],
}


def texts(rng, n, habit):
    """Clean texts; ``habit`` sets how often a word has a comma, a capital or an ending, and how many words there are to choose from."""
    out = []
    for _ in range(n):
        words = rng.choices(WORDS[: len(WORDS) - 60 * habit], k=80)
        out.append([
            (w.title() if rng.random() < 0.1 + 0.2 * habit else w) + "ing" * (rng.random() < 0.3 * habit) + "," * (rng.random() < 0.1 + 0.2 * habit)
            for w in words])
    return out


def table(spark, rows):
    return spark.createDataFrame([(i, " ".join(t), "en", s) for i, (t, s) in enumerate(rows)], "doc_id long, text string, lang string, source string")


def test_groups_with_different_clean_text_get_different_cutoffs(spark):
    rng = random.Random(3)
    rows = [(t, source) for source, habit in (("plain", 0), ("ornate", 1)) for t in texts(rng, 300, habit)]
    plain, ornate = thresholds(statistics(table(spark, rows))).orderBy("_source").collect()[::-1]
    for rate in SLACK:
        assert abs(ornate[f"max_{rate}"] / plain[f"max_{rate}"] - 1) > 0.02, rate


@pytest.mark.parametrize("rate", sorted(JUNK))
def test_junk_in_a_third_of_a_group_still_fails(spark, rate):
    clean = texts(random.Random(4), 300, 0)
    rows = [(JUNK[rate](t) if i % 3 == 0 else t, "a") for i, t in enumerate(clean)]
    kept = {r["doc_id"] for r in apply_rules(table(spark, rows)).where("kept").collect()}
    assert kept == {i for i in range(300) if i % 3}
