"""Hashed word shingles of whole texts, computed for many texts at once on their bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

WIDTH = 5
_U = np.uint64
_rng = np.random.default_rng(20_240_501)
_BYTE = _rng.integers(1, 2**64, 256, _U) | _U(1)
_BYTE[65:91] = _BYTE[97:123]  # A-Z hash as a-z
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_STEP = _U(0x9E3779B97F4A7C15)
_TURNS = _rng.integers(1, 2**64, WIDTH, _U) | _U(1)
# Bytes hashed in one go.
_GROUP_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Every bit of a 64-bit number spread over all bits of the result."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _word_hashes(raw: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word, and the number of words before each text."""
    inside = ~_SPACE[raw]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    first = starts[:-1][starts[:-1] < starts[1:]]
    opens[first] = inside[first]
    upto = np.concatenate([[0], np.cumsum(opens)])
    place = np.flatnonzero(inside)
    if not len(place):
        return np.zeros(0, _U), upto[starts]
    head = np.flatnonzero(opens[place])  # where each word begins among the bytes of words
    length = np.diff(np.append(head, len(place)))
    position = np.arange(len(place)) - np.repeat(head, length)
    powers = np.concatenate([[_U(1)], np.cumprod(np.full(int(length.max()), _STEP))])
    return mix(np.add.reduceat(_BYTE[raw[place]] * powers[position], head)), upto[starts]


def shingle_sets(raw: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text; ``raw`` holds the texts' bytes, ``starts`` their bounds.

    A text of fewer than five words has one shingle, one without words none.
    """
    at = 0
    while at < len(starts) - 1:
        # As many texts as fit a group, at least one.
        upto = max(at + 1, int(np.searchsorted(starts, starts[at] + _GROUP_BYTES, "right")) - 1)
        bounds = starts[at : upto + 1]
        words, before = _word_hashes(raw[bounds[0] : bounds[-1]], bounds - bounds[0])
        n = len(words) - WIDTH + 1
        grams = mix(sum(words[k : n + k] * _TURNS[k] for k in range(WIDTH))) if n > 0 else np.zeros(0, _U)
        for low, high in zip(before[:-1].tolist(), before[1:].tolist()):
            if high - low >= WIDTH:
                yield np.unique(grams[low : high - WIDTH + 1])
            elif high > low:
                short = np.array([high - low], _U)
                for k in range(low, high):
                    short = mix(short * _STEP + words[k : k + 1])
                yield short
            else:
                yield np.zeros(0, _U)
        at = upto


def sets_of(texts: list[str | None]) -> list[np.ndarray]:
    encoded = [(t or "").encode() for t in texts]
    starts = np.concatenate([[0], np.cumsum([len(e) for e in encoded])]).astype(np.int64)
    return list(shingle_sets(np.frombuffer(b"".join(encoded), np.uint8), starts))


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Frames that never split a group, from batches sorted by ``keys``."""
    kept: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        last = batch[keys].to_numpy()
        breaks = np.flatnonzero((last[1:] != last[:-1]).any(1)) + 1
        if kept and (kept[-1][keys].iloc[-1].to_numpy() != last[0]).any():
            yield pd.concat(kept, ignore_index=True)
            kept = []
        if len(breaks):
            yield pd.concat([*kept, batch.iloc[: breaks[-1]]], ignore_index=True)
            kept = []
            batch = batch.iloc[breaks[-1] :]
        kept.append(batch)
    if kept:
        yield pd.concat(kept, ignore_index=True)
