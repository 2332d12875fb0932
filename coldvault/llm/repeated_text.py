"""Removal of long byte strings that occur more than once in a corpus.

A string of 200 bytes that starts in two places is removed from both.  Sorting
every suffix of a corpus would show all such strings, but moves each byte
hundreds of times.  This job sorts only suffixes that can matter:

1. In every 200-byte window the 64 bytes with the least hash are its anchor.
   Equal windows have equal anchors at the same place, so only texts around
   anchors that occur twice can hold repeated strings.  Anchors are a hundredth
   of all positions.  Where the whole surroundings of an anchor are repeated,
   all its windows are, and nothing needs sorting.
2. The surroundings of the other repeated anchors meet in one place per anchor.
   Their suffixes are sorted deep-shallow: a multikey quicksort on eight bytes
   at a time orders them to a shallow depth, and what is still tied is ordered
   by blind tries, which look at the places where strings branch only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldvault.llm.shingles import mix, whole_groups
from coldvault.llm.tables import read_table, small_batches, staged, utf8

LENGTH = 200
ANCHOR = 64
_PLACES = LENGTH - ANCHOR + 1  # anchors that a window can have
_U = np.uint64
_PLACE_BITS = _U(2**28 - 1)
_BYTES = np.random.default_rng(3).integers(1, 2**64, 256, _U) | _U(1)
_FACTORS = np.random.default_rng(4).integers(1, 2**64, 12, _U) | _U(1)
# Words of eight bytes compared by the quicksort before the tries take over.
SHALLOW = 4
_GROUP_BYTES = 1 << 20
# Bytes of surroundings sorted together.
_SORT_BYTES = 1 << 20

# What becomes of an anchor's surroundings: repeated as a whole; to be sorted;
# repeated, and sorted as well so that others can be compared with them.
REPEATED, OPEN, WITNESS = 1, 2, 3


def _block_hashes(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the 64 and of the 128 bytes from every position, by doubling."""
    h = _BYTES[raw]
    anchors = h
    for level in range(7):
        step = 1 << level
        h = h[:-step] * _FACTORS[level] + h[step:] if len(h) > step else h[:0]
        h ^= h >> _U(29)
        if level == 5:
            anchors = h
    return anchors, h


def surroundings(raw: np.ndarray, starts: np.ndarray) -> pd.DataFrame:
    """The anchors of all windows in some texts.

    ``row`` is the text, ``low`` to ``high`` the starts of the windows with
    this anchor (in ``raw``), ``place`` that of the anchor, ``anchor`` its hash
    and ``around`` that of all bytes of those windows.
    """
    names = ["row", "low", "high", "place", "anchor", "around"]
    if len(raw) < LENGTH:
        return pd.DataFrame({n: np.zeros(0, np.int64) for n in names})
    anchors, blocks = _block_hashes(raw)
    least = (mix(anchors) & ~_PLACE_BITS) | np.arange(len(anchors), dtype=_U)
    width = 1
    while width < _PLACES:
        step = min(width, _PLACES - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    place = (least & _PLACE_BITS).astype(np.int64)
    row = np.searchsorted(starts, np.arange(len(place)), "right") - 1
    inside = np.arange(len(place)) + LENGTH <= starts[row + 1]
    begins = np.flatnonzero(inside & np.concatenate([[True], (place[1:] != place[:-1]) | ~inside[:-1]]))
    ends = np.flatnonzero(inside & np.concatenate([(place[1:] != place[:-1]) | ~inside[1:], [True]]))
    at, size = place[begins], ends - begins + LENGTH
    around = mix(blocks[begins] * _FACTORS[8] + blocks[begins + np.minimum(128, size - 128)])
    around = mix(around * _FACTORS[9] + blocks[begins + size - 128])
    around = mix(around * _FACTORS[10] + ((at - begins) * 1024 + ends - begins).astype(_U))
    return pd.DataFrame(dict(zip(names, (row[begins], begins, ends, at, anchors[at].view(np.int64), around.view(np.int64)))))


def _slices(starts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about a million bytes, at least one text each."""
    at = 0
    while at < len(starts) - 1:
        upto = max(at + 1, int(np.searchsorted(starts, starts[at] + _GROUP_BYTES, "right")) - 1)
        yield at, upto
        at = upto


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct surroundings, and whether the text itself holds them twice."""
    for batch in batches:
        keys = batch.column(0).to_numpy()
        raw, starts = utf8(batch.column(1))
        for at, upto in _slices(starts):
            bounds = starts[at : upto + 1]
            found = surroundings(raw[bounds[0] : bounds[-1]], bounds - bounds[0])
            found["row"] = keys[at:upto][found["row"]]
            order = np.lexsort((found["around"], found["row"]))
            row, around = found["row"].to_numpy()[order], found["around"].to_numpy()[order]
            first = np.concatenate([[True], (row[1:] != row[:-1]) | (around[1:] != around[:-1])])[: len(row)]
            heads = np.flatnonzero(first)
            times = np.diff(np.append(heads, len(row)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found["anchor"].to_numpy()[order][heads]), pa.array(around[heads]), pa.array(row[heads]), pa.array(times > 1)],
                ["anchor", "around", "row", "twice"])


def _judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What becomes of the surroundings of anchors that occur more than once."""
    for frame in whole_groups(batches, ["anchor"]):
        anchor, around = frame["anchor"].to_numpy(), frame["around"].to_numpy()
        new_anchor = np.concatenate([[True], anchor[1:] != anchor[:-1]])
        new_around = new_anchor | np.concatenate([[True], around[1:] != around[:-1]])
        kind = np.cumsum(new_around) - 1
        n = np.bincount(kind)
        twice = np.bincount(kind, frame["twice"].to_numpy(float)) > 0
        repeated = ((n > 1) | twice)[kind]
        group = np.cumsum(new_anchor) - 1
        several = (np.bincount(group, new_around) > 1)[group]
        verdict = np.where(repeated, np.where(several & new_around, WITNESS, REPEATED), np.where(several, OPEN, 0))
        keep = verdict > 0
        yield pd.DataFrame({"row": frame["row"][keep], "around": around[keep], "verdict": verdict[keep]})


def _tied_words(words: np.ndarray, at: np.ndarray, group: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """One step of the quicksort: the suffixes that share group and next eight bytes with another, and their new groups."""
    word = words[at + 8 * depth]
    order = np.lexsort((word, group))
    g, w = group[order], word[order]
    new = np.concatenate([[True], (g[1:] != g[:-1]) | (w[1:] != w[:-1])])
    label = np.cumsum(new) - 1
    tied = np.bincount(label)[label] > 1
    return order[tied], label[tied]


def repeated_starts(raw: np.ndarray, at: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Whether the 200 bytes from each position in ``at`` equal those from another position of the same ``group``."""
    out = np.zeros(len(at), bool)
    if not len(at):
        return out
    padded = np.concatenate([raw, np.zeros(8, np.uint8)])
    words = np.zeros(len(raw), _U)
    for k in range(8):
        words = (words << _U(8)) | padded[k : k + len(raw)]
    index = np.arange(len(at))
    for depth in range(SHALLOW):
        tied, group = _tied_words(words, at[index], group[index] if depth == 0 else group, depth)
        index = index[tied]
        if not len(index):
            return out
    # Blind tries: a group's first suffix is the trunk; others leave it where
    # they first differ, and only those that leave at one place with the same
    # bytes still have to be told apart.
    while len(index):
        trunk = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        leader = np.repeat(trunk, np.diff(np.append(trunk, len(group))))
        here, there = at[index], at[index[leader]]
        leaves, branch = np.zeros(len(index), np.int64), np.zeros(len(index), _U)
        for depth in range(SHALLOW, LENGTH // 8):
            word = words[here + 8 * depth]
            parts = (leaves == 0) & (word != words[there + 8 * depth])
            leaves[parts], branch[parts] = depth, word[parts]
        same = leaves == 0
        same_n = np.add.reduceat(same, trunk)
        out[index[same & np.repeat(same_n > 1, np.diff(np.append(trunk, len(group))))]] = True
        rest = np.flatnonzero(~same)
        order = rest[np.lexsort((branch[rest], leaves[rest], group[rest]))]
        keys = (group[order], leaves[order], branch[order])
        new = np.concatenate([[True], np.any([k[1:] != k[:-1] for k in keys], axis=0)])[: len(order)]
        label = np.cumsum(new) - 1
        tied = np.bincount(label, minlength=1)[label] > 1
        index, group = index[order[tied]], label[tied]
    return out


def _open_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The surroundings that have to be sorted, with their bytes."""
    for batch in batches:
        for row, text, arounds, verdicts in zip(batch["row"], batch["text"], batch["arounds"], batch["verdicts"]):
            wanted = np.asarray(arounds)[np.asarray(verdicts) >= OPEN]
            if not len(wanted):
                continue
            raw = text.encode()
            found = surroundings(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]))
            found = found[found["around"].isin(wanted)].drop_duplicates("around")
            yield pd.DataFrame({
                "anchor": found["anchor"], "around": found["around"], "row": row, "before": found["place"] - found["low"],
                "bytes": [raw[a : b + LENGTH] for a, b in zip(found["low"], found["high"])],
            })


def _sort_open(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Which windows of the surroundings are repeated, as offsets from the surroundings' start."""
    for whole in whole_groups(batches, ["anchor"]):
        sizes = whole["bytes"].str.len().to_numpy()
        breaks = np.concatenate([[0], np.flatnonzero(np.diff(whole["anchor"])) + 1, [len(whole)]])
        filled, start = np.concatenate([[0], np.cumsum(sizes)]), 0
        for stop in breaks[1:].tolist():
            if filled[stop] - filled[start] < _SORT_BYTES and stop < len(whole):
                continue
            frame, size = whole.iloc[start:stop], sizes[start:stop]
            start = stop
            begins = np.concatenate([[0], np.cumsum(size)])[:-1]
            n = size - LENGTH + 1
            owner = np.repeat(np.arange(len(frame)), n)
            offset = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
            # Equal windows have their anchor at the same distance.
            anchor = np.concatenate([[0], np.cumsum(np.diff(frame["anchor"]) != 0)])
            group = anchor[owner] * 256 + frame["before"].to_numpy()[owner] - offset
            hit = repeated_starts(np.frombuffer(b"".join(frame["bytes"]), np.uint8), begins[owner] + offset, group)
            at = np.flatnonzero(hit)
            new = np.concatenate([[True], (owner[at][1:] != owner[at][:-1]) | (np.diff(at) > 1)])[: len(at)]
            last = np.concatenate([new[1:], [True]])[: len(at)]
            runs = frame.iloc[owner[at[new]]]
            yield pd.DataFrame({
                "row": runs["row"].to_numpy(), "around": runs["around"].to_numpy(),
                "low": offset[at[new]], "high": offset[at[last]]}).astype("int64")


def removed_spans(raw: bytes, repeated: np.ndarray, partly: dict[int, list[tuple[int, int]]]) -> list[tuple[int, int]]:
    """Maximal runs of bytes to remove, from surroundings repeated as a whole and windows repeated in others."""
    found = surroundings(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]))
    whole = found[found["around"].isin(repeated)]
    spans = list(zip(whole["low"].tolist(), (whole["high"] + LENGTH).tolist()))
    if partly:
        some = found[found["around"].isin(list(partly))]
        spans += [
            (low + a, low + b + LENGTH)
            for low, around in zip(some["low"].tolist(), some["around"].tolist()) for a, b in partly[around]
        ]
    merged: list[tuple[int, int]] = []
    for low, high in sorted(spans):
        if merged and low <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], high))
        else:
            merged.append((low, high))
    return merged


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for row, text, arounds, verdicts, runs in zip(batch["row"], batch["text"], batch["arounds"], batch["verdicts"], batch["runs"]):
            raw, partly = text.encode(), {}
            for run in runs if runs is not None else ():
                partly.setdefault(run["around"], []).append((run["low"], run["high"]))
            spans = removed_spans(raw, np.asarray(arounds)[np.asarray(verdicts) != OPEN], partly)
            kept, at = [], 0
            for low, high in spans:
                kept.append(raw[at:low])
                at = high
            kept.append(raw[at:])
            rows.append((row, [{"start": a, "end": b} for a, b in spans], b"".join(kept)))
        yield pd.DataFrame(rows, columns=["row", "spans", "kept"])


def remove_repeated(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``'s ``spans`` to remove and the ``kept`` bytes, for the rows of ``docs`` that lose any.

    Spans are byte positions in the UTF-8 text.  ``row`` identifies a row of
    ``docs`` by its id and text; equal rows repeat each other and lose all that
    lies in strings of 200 bytes.  Texts under 200 bytes lose nothing.
    """
    small_batches(docs.sparkSession)
    texts = docs.select(F.xxhash64("doc_id", "text").alias("row"), "text").where(F.octet_length("text") >= LENGTH)
    found = texts.mapInArrow(_scan, "anchor long, around long, row long, twice boolean")
    judged = found.repartition("anchor").sortWithinPartitions("anchor", "around").mapInPandas(
        _judge, "row long, around long, verdict int")
    lists = judged.groupBy("row").agg(F.collect_list(F.struct("around", "verdict")).alias("l")).select(
        "row", F.col("l.around").alias("arounds"), F.col("l.verdict").alias("verdicts"))
    touched = staged(texts.dropDuplicates(["row"]).join(lists, "row"), "repeated-texts")
    opened = touched.mapInPandas(_open_texts, "anchor long, around long, row long, before int, bytes binary")
    runs = opened.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(
        _sort_open, "row long, around long, low int, high int")
    runs = runs.groupBy("row").agg(F.collect_list(F.struct("around", "low", "high")).alias("runs"))
    return touched.join(runs, "row", "left").mapInPandas(
        _cut, "row long, spans array<struct<start: int, end: int>>, kept binary").where(F.size("spans") > 0)


def clean_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses to repeated strings, with a digest of what it keeps."""
    docs = read_table(spark, folder, "documents")
    cut = remove_repeated(docs).select(
        "row", F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("lost"),
        F.size("spans").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
    whole = docs.select(
        F.xxhash64("doc_id", "text").alias("row"), "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("whole_sha256"))
    return whole.join(cut, "row", "left").select(
        "doc_id", "n_bytes", F.coalesce("lost", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).cast("long").alias("n_spans"), F.coalesce("kept_sha256", "whole_sha256").alias("kept_sha256"))
