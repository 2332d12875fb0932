"""Packing tokenized documents into fixed-length training sequences.

Documents longer than a sequence are cut into full pieces, with the remainder
first.  The rest is packed best-two-fit: a sequence is filled greedily with
the largest pieces that fit, then its smallest piece gives way to two unpacked
pieces that fill the gap more tightly.

Each task packs the documents it reads, a bounded block at a time, so texts
never move between machines.  A block's sequences are full but for the last
few.  Small input partitions are read by one task together, so that these few
do not add up.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldvault.llm.tables import read_table, small_batches
from coldvault.llm.tokens import shared_encoder

SEQUENCE = 1024
END_ID = 2
# Pieces that one task holds while it packs them.
BLOCK = 20_000
SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"
# Documents that a task packs at least, where there are as many.
TASK_DOCS = 2000
# Ids encoded before they are cut into pieces.
GROUP_CHARS = 1 << 20


class _Pool:
    """Unpacked pieces by length; finds the longest one within a gap without a search."""

    def __init__(self, lengths: Iterable[int]) -> None:
        self.by_length: dict[int, list[int]] = {}
        self.mask = 0
        for item, length in enumerate(lengths):
            self.add(length, item)

    def add(self, length: int, item: int) -> None:
        self.by_length.setdefault(length, []).append(item)
        self.mask |= 1 << length

    def longest(self, room: int) -> int:
        """The greatest length of at most ``room``, or 0."""
        return max((self.mask & ((2 << room) - 1)).bit_length() - 1, 0) if room > 0 else 0

    def take(self, length: int) -> int:
        items = self.by_length[length]
        item = items.pop()
        if not items:
            self.mask &= ~(1 << length)
        return item

    def best_pair(self, room: int) -> tuple[int, int]:
        """Two lengths whose sum comes closest to ``room`` from below; (0, 0) if no two fit."""
        best = (0, 0)
        first = self.longest(room - 1)
        while 2 * first >= sum(best) and first:
            alone = len(self.by_length[first]) == 1
            second = self.longest(min(room - first, first - 1 if alone else first))
            if second and first + second > sum(best):
                best = (first, second)
                if first + second == room:
                    break
            first = self.longest(first - 1)
        return best


def best_two_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Items (indexes into ``lengths``, each from 1 to ``capacity``) by sequence."""
    pool = _Pool(lengths)
    bins = []
    while pool.mask:
        chosen, room = [], capacity
        while length := pool.longest(room):
            chosen.append(pool.take(length))
            room -= length
        if room and pool.mask:
            smallest = lengths[chosen[-1]]
            pair = pool.best_pair(room + smallest)
            if sum(pair) > smallest:
                out = chosen.pop()
                chosen += [pool.take(length) for length in pair]
                pool.add(smallest, out)
        bins.append(chosen)
    return bins


def cut(n_ids: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of the pieces of a document: full ones, after the remainder if there is one."""
    first = n_ids % capacity
    starts = ([0] if first else []) + list(range(first, n_ids, capacity))
    return [(s, (first if first and not s else capacity)) for s in starts]


def _rows(columns: list[list]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
    names = ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def pack(
    docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE, end_id: int = END_ID, block: int = BLOCK
) -> DataFrame:
    """The pieces of all rows of ``docs`` (``doc_id``, ``text``), each placed in a sequence.

    Every text is encoded whole and ended by ``end_id``; null counts as empty.
    ``ids`` holds a piece's ids as little-endian unsigned 32-bit numbers,
    ``start`` its place in the document and ``offset`` its place in sequence
    ``sequence_id``.  Repeated rows are packed as often as they occur.
    ``tokenizer`` is a tokenizer file readable on every machine.
    """
    small_batches(docs.sparkSession)
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer)
        sequence = TaskContext.get().partitionId() << 33
        waiting: list[tuple] = []

        def packed(pieces: list[tuple]) -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            rows = []
            for chosen in best_two_fit([p[3] for p in pieces], capacity):
                offset = 0
                for item in chosen:
                    rows.append((*pieces[item], sequence, offset))
                    offset += pieces[item][3]
                sequence += 1
                if len(rows) >= 4000:
                    yield _rows(list(map(list, zip(*rows))))
                    rows = []
            if rows:
                yield _rows(list(map(list, zip(*rows))))

        for batch in batches:
            doc_ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for group in _groups(texts):
                full = []
                for doc_id, ids in zip(doc_ids[group], encoder.encode([t or "" for t in texts[group]])):
                    ids += end
                    for piece, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                        row = (doc_id, piece, start, length, ids[4 * start : 4 * (start + length)])
                        if length == capacity:
                            full.append((*row, sequence, 0))
                            sequence += 1
                        else:
                            waiting.append(row)
                if full:
                    yield _rows(list(map(list, zip(*full))))
                if len(waiting) >= block:
                    yield from packed(waiting)
                    waiting = []
        yield from packed(waiting)

    texts = docs.select("doc_id", "text")
    return texts.coalesce(max(1, docs.count() // TASK_DOCS)).mapInArrow(run, SCHEMA)


def _groups(texts: list[str | None]) -> Iterator[slice]:
    """Slices of ``texts`` of about a million characters."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= GROUP_CHARS:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def pack_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids.

    ``tokenizer`` defaults to ``byte_bpe_50k.json`` in the folder that
    TOKENIZER_DIR names.
    """
    return digest(pack(read_table(spark, folder, "documents"), tokenizer or default_tokenizer()))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def digest(packed: DataFrame) -> DataFrame:
    """``packed`` with the CRC-32 of each piece's ids in place of the ids."""
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
