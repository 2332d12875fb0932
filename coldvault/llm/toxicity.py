"""Toxicity scores from a weighted lexicon.

Texts are folded first: case, look-alike letters of other scripts and digits
standing for letters become plain letters.  One Aho-Corasick pass then finds
the lexicon's entries in the whole text.  An entry is a word or the beginning
of a word, and carries the log odds with which it marks toxic documents.  Hits
inside exception phrases do not count.  The summed weights, normalised by text
length, become a probability.

Entries and weights are learned from labelled documents.  General insults are
listed as a starting point; other entries must prove themselves by marking
toxic documents that the entries already chosen explain poorly, which keeps
out words that merely occur in copies of one toxic document.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldvault.llm.tables import in_fold, labelled_sample, read_table, small_batches, staged

# General insults every lexicon starts from.
INSULTS = (
    "bastard", "clown", "cretin", "degenerate", "despicable", "disgusting", "dumb", "fool", "freak",
    "garbage", "idiot", "imbecile", "jerk", "loser", "moron", "parasite", "pathetic", "scum", "stupid",
    "subhuman", "trash", "ugly", "vermin", "worthless",
)

# Phrases in which an entry is meant literally.
EXCEPTIONS = (
    "class clown", "clown fish", "clownfish", "disgusting taste", "dumb terminal", "dumb waiter", "foolproof",
    "fool proof", "garbage bag", "garbage can", "garbage collect", "garbage truck", "jerk chicken",
    "trash bag", "trash can", "trash collection", "ugly duckling",
)

# Letters of other scripts drawn like Latin ones, and digits read as letters.
LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "з": "e", "і": "i", "ј": "j", "к": "k", "м": "m", "н": "h", "о": "o",
    "р": "p", "с": "c", "т": "t", "у": "y", "х": "x", "ѕ": "s", "ԁ": "d", "һ": "h", "α": "a", "β": "b",
    "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a",
}
_FOLD = str.maketrans({**LOOKALIKES, **dict.fromkeys("­​‌‍⁠﻿")})

PREFIX_LENGTHS = range(4, 10)
MAX_TRAINING_ROWS = 20_000


def fold(text: str | None) -> str:
    """Lower-case ``text`` with look-alikes, digit substitutions and invisible characters resolved."""
    if not text:
        return ""
    if not text.isascii() and not unicodedata.is_normalized("NFKC", text):
        text = unicodedata.normalize("NFKC", text)
    return text.lower().translate(_FOLD)


@dataclass
class Lexicon:
    """Weighted entries: ``words`` match whole words, ``stems`` any word beginning with them.

    ``intercept``, ``slope`` and ``length_slope`` turn the summed weights and
    the number of words into a probability.
    """

    words: dict[str, float]
    stems: dict[str, float] = field(default_factory=dict)
    exceptions: tuple[str, ...] = EXCEPTIONS
    intercept: float = -4.0
    slope: float = 3.0
    length_slope: float = 0.0

    def matcher(self) -> Matcher:
        return Matcher(self)

    def probability(self, weight: np.ndarray, words: np.ndarray) -> np.ndarray:
        z = self.intercept + self.slope * np.log1p(weight) + self.length_slope * np.log1p(words)
        return 1.0 / (1.0 + np.exp(-np.clip(z, -30, 30)))


class Matcher:
    """The automaton of a lexicon; built once per Python worker."""

    def __init__(self, lexicon: Lexicon) -> None:
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        entries: dict[str, list] = defaultdict(lambda: [0.0, 0.0, False])
        for stem, weight in lexicon.stems.items():
            entries[fold(stem)][0] = weight
        for word, weight in lexicon.words.items():
            entries[fold(word)][1] = weight
        for phrase in lexicon.exceptions:
            entries[fold(phrase)][2] = True
        for entry, (stem, word, exception) in entries.items():
            self.automaton.add_word(entry, (len(entry), stem, word, exception))
        if entries:
            self.automaton.make_automaton()
        self.empty = not entries

    def hits(self, folded: str) -> dict[int, tuple[int, float]]:
        """Start of each matched word: its end and weight.  The longest entry of a word decides."""
        found: dict[int, tuple[int, float]] = {}
        if self.empty:
            return found
        shielded = []
        for end, (length, stem, word, exception) in self.automaton.iter(folded):
            start = end - length + 1
            if start and folded[start - 1].isalpha():
                continue
            if exception:
                shielded.append((start, end))
            closed = end + 1 == len(folded) or not folded[end + 1].isalpha()
            weight = max(word, stem) if closed else stem
            if weight:
                found[start] = (end, weight)
        for low, high in shielded:
            for start in [s for s, (end, _) in found.items() if low <= s and end <= high]:
                del found[start]
        return found

    def weight(self, text: str | None) -> tuple[float, int]:
        """Summed weight of the hits of a text, and its number of words."""
        folded = fold(text)
        return sum(w for _, w in self.hits(folded).values()), folded.count(" ") + folded.count("\n") + bool(folded)


def _entries(folded: str) -> set[str]:
    """Candidate entries of a text: its words, marked by a final ``$``, and their beginnings."""
    words = {w for w in "".join(c if c.isalpha() else " " for c in folded).split() if 3 <= len(w) <= 40}
    return {f"{w}$" for w in words} | {w[:n] for w in words for n in PREFIX_LENGTHS if n < len(w)}


def _count_entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents holding each candidate entry, by label; one row per entry and batch of texts."""
    for batch in batches:
        counts = (Counter(), Counter())
        for text, label in zip(batch["text"], batch["label"]):
            counts[label].update(_entries(fold(text)))
        clean, toxic = counts
        yield pd.DataFrame(
            [(e, toxic[e], clean[e]) for e in toxic.keys() | clean.keys()], columns=["entry", "toxic", "clean"])


def _log_odds(toxic: float, clean: float, n_toxic: int, n_clean: int) -> float:
    return math.log((toxic + 0.5) / (n_toxic + 1)) - math.log((clean + 0.5) / (n_clean + 1))


def learn_lexicon(sample: DataFrame, seeds: tuple[str, ...] = INSULTS, max_entries: int = 2000) -> Lexicon:
    """A lexicon fitted to ``sample`` (``text``, ``label`` 0 or 1; a bounded number of rows).

    An entry needs at least four toxic documents and eight times the share it
    has among clean ones.  Entries are added while they mark toxic documents
    that hold fewer than four chosen entries.  Without labelled rows the seeds
    stand alone.
    """
    sample = staged(sample.select(F.coalesce("text", F.lit("")).alias("text"), "label"), "toxicity-sample")
    sizes = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    # A seed starts out as if five toxic documents and no clean one had held it.
    seed_weight = {s: _log_odds(5, 0, 50, 500) for s in seeds}
    if not n_toxic or not n_clean:
        return Lexicon(words=seed_weight)
    candidates = (
        sample.mapInPandas(_count_entries, "entry string, toxic long, clean long")
        .groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") >= 4) & (F.col("toxic") * n_clean >= 8 * n_toxic * F.col("clean")))
        .orderBy(F.desc(F.col("toxic") / (F.col("clean") + 1)), F.length("entry"), "entry").limit(20_000).collect()
    )
    odds = {
        r["entry"]: _log_odds(r["toxic"], r["clean"], n_toxic, n_clean) for r in candidates
        if r["entry"].endswith("$") or not any(s.startswith(r["entry"]) for s in seeds)
    }

    def held(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"held": [sorted(_entries(fold(t)) & odds.keys()) for t in batch["text"]]})

    documents = [set(r["held"]) for r in sample.where("label = 1").mapInPandas(held, "held array<string>").collect()]
    chosen = _cover(documents, odds, max_entries)
    words = {s: max(w, odds.get(f"{s}$", 0)) for s, w in seed_weight.items()}
    words |= {e[:-1]: odds[e] for e in chosen if e.endswith("$")}
    stems = {e: odds[e] for e in chosen if not e.endswith("$")}
    return _calibrated(Lexicon(words, stems), sample)


def _cover(documents: list[set[str]], odds: dict[str, float], max_entries: int, demand: int = 4) -> list[str]:
    """Entries chosen greedily, each marking at least four documents with fewer than ``demand`` so far."""
    holders = defaultdict(list)
    for i, entries in enumerate(documents):
        for entry in entries:
            holders[entry].append(i)
    need = [demand] * len(documents)
    gain = {e: len(h) for e, h in holders.items()}
    chosen: list[str] = []
    while gain and len(chosen) < max_entries:
        # Gains only shrink, so a stale top entry is re-counted and put back.
        # Of entries with the same documents the longest says most about them.
        best = max(gain, key=lambda e: (gain[e] * odds[e], len(e), e))
        fresh = sum(need[i] > 0 for i in holders[best])
        if fresh < gain[best]:
            gain[best] = fresh
            if fresh < 4:
                del gain[best]
            continue
        del gain[best]
        if fresh < 4:
            continue
        stem = best.rstrip("$")
        if any(stem.startswith(c) for c in chosen if not c.endswith("$")):
            continue
        chosen.append(best)
        for i in holders[best]:
            need[i] -= 1
    return chosen


def _calibrated(lexicon: Lexicon, sample: DataFrame) -> Lexicon:
    """``lexicon`` with its three coefficients fitted by logistic regression on the sample."""

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = lexicon.matcher()
        for batch in batches:
            rows = [matcher.weight(t) for t in batch["text"]]
            yield pd.DataFrame({"w": [r[0] for r in rows], "n": [r[1] for r in rows], "label": batch["label"]})

    rows = sample.mapInPandas(weigh, "w double, n long, label int").toPandas()
    x = np.column_stack([np.ones(len(rows)), np.log1p(rows["w"]), np.log1p(rows["n"])])
    y = rows["label"].to_numpy(float)
    beta = np.array([lexicon.intercept, lexicon.slope, lexicon.length_slope])
    prior, strength = beta.copy(), np.array([0.05, 0.05, 1.0])  # keeps separable data finite
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (y - p) - strength * (beta - prior)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag(strength)
        step = np.linalg.solve(hessian, gradient)
        beta = beta + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    lexicon.intercept, lexicon.slope, lexicon.length_slope = map(float, beta)
    return lexicon


def score(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1), ``weight`` and ``n_hits`` for every row of ``docs``.

    Null and empty texts score as a text without hits.  Repeated rows are each
    scored; other columns of ``docs`` are ignored.
    """
    small_batches(docs.sparkSession)

    @F.arrow_udf(_SCORE)
    def scored(texts: pa.Array) -> pa.Array:
        matcher = lexicon.matcher()
        hits, words = [], []
        for text in texts.to_pylist():
            folded = fold(text)
            hits.append([w for _, w in matcher.hits(folded).values()])
            words.append(folded.count(" ") + folded.count("\n") + bool(folded))
        weight = np.array([sum(h) for h in hits], float)
        score = lexicon.probability(weight, np.array(words, float))
        return pa.StructArray.from_arrays(
            [pa.array(score), pa.array(weight), pa.array([len(h) for h in hits], pa.int64())], ["score", "weight", "n_hits"])

    return docs.select("doc_id", scored("text").alias("scored")).select("doc_id", "scored.*")


_SCORE = "struct<score: double, weight: double, n_hits: long>"


FOLDS, HELD_OUT, THRESHOLD = 3, 1, 0.7


def fitted_lexicon(spark: SparkSession, folder: str) -> Lexicon:
    """The lexicon learned from the labelled documents of a folder, one fold in three held out."""
    small_batches(spark)
    return learn_lexicon(labelled_sample(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels"),
        "toxic", FOLDS, HELD_OUT, MAX_TRAINING_ROWS,
    ))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document: ``doc_id``, ``held_out``, ``score``, ``predicted``, ``n_hits``."""
    scored = score(read_table(spark, folder, "documents"), fitted_lexicon(spark, folder))
    return scored.select(
        "doc_id", in_fold(F.col("doc_id"), FOLDS, HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "n_hits",
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without the rows whose text is scored toxic."""
    return without_toxic(docs, fitted_lexicon(spark, folder))


def without_toxic(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """The rows of ``docs`` that ``lexicon`` scores below the threshold, with all their columns."""
    small_batches(docs.sparkSession)

    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        matcher = lexicon.matcher()
        rows = np.array([matcher.weight(t) for t in texts.to_pylist()], float).reshape(-1, 2)
        return pa.array(lexicon.probability(rows[:, 0], rows[:, 1]))

    return docs.where(probability("text") < THRESHOLD)
