"""Exact Jaccard join of documents on word shingles, by regions around pivots.

Most documents share nothing and are at distance 1 from any pivot document, so
the join first has to find who may be near whom.

1. Documents with equal shingle sets become one.
2. In any common order of all shingles, two linked sets share one of their
   first quarter.  Those shingles open regions; frequent ones come last in the
   order, so passages that many documents share open few.  Within a region the
   parities of each set's shingles, counted over ``BITS`` slots, bound from
   below how much two sets differ.  Pairs that this leaves open form clusters.
3. In a cluster some documents become pivots and all others are compared with
   them exactly.  Some pivots are centres, one for every ``PART`` documents, and
   each document falls to the Voronoi region of its nearest centre.  Documents not yet connected to the cluster's main component are the
   next pivots, and go only to the regions within their triangle-inequality
   window, until none is left.

Both bounds hold for every linked pair, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coldvault.llm.links import components
from coldvault.llm.shingles import mix, sets_of, shingle_sets, whole_groups
from coldvault.llm.tables import dealt, read_table, small_batches, staged, utf8

# Similarity from which documents are linked, in percent.
SIMILARITY = 75
# Slots whose parities are kept.  Longer sets double them up to MAX_LEVEL times,
# as many more shingles than slots would tell nothing.
BITS = 512
MAX_LEVEL = 5
PIVOTS = 96
PART = 160
# Documents that tell which shingles are frequent, how many of them must hold
# one, and how many are kept.  They only set the order of shingles: any order
# finds every link.
ORDER_DOCS = 10_000
FREQUENT = 5
MAX_FREQUENT = 250_000


def _frequent_shingles(docs: DataFrame) -> np.ndarray:
    """At most ``MAX_FREQUENT`` shingles that many documents hold, sorted."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shingles in shingle_sets(*utf8(batch.column(0))):
                yield pa.RecordBatch.from_arrays([pa.array(shingles.view(np.int64))], ["shingle"])

    share = min(1.0, ORDER_DOCS / max(docs.count(), 1))
    some = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)).select("text")
    counts = some.mapInArrow(explode, "shingle long").groupBy("shingle").count().where(F.col("count") >= FREQUENT)
    top = counts.orderBy(F.desc("count"), "shingle").limit(MAX_FREQUENT).select("shingle").toPandas()
    return np.sort(top["shingle"].to_numpy(np.int64).view(np.uint64))


def _opening(shingles: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The shingles of a set of which every linked set shares one: the first in the common order."""
    n = len(shingles)
    if len(frequent):
        place = np.searchsorted(frequent, shingles)
        place[place == len(frequent)] = 0
        common = frequent[place] == shingles
        shingles = np.concatenate([shingles[~common], shingles[common]])
    return shingles[: n - -(-SIMILARITY * n // 100) + 1]


def _level(size: np.ndarray) -> np.ndarray:
    return np.clip(np.ceil(np.log2(np.maximum(size, 1) / BITS)), 0, MAX_LEVEL).astype(int)


def _signer(frequent: np.ndarray):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per document: set size, a 128-bit digest of the set, the regions it opens and its parities."""
        for batch in batches:
            raw, starts = utf8(batch.column(1))
            n = batch.num_rows
            sizes, digests, sketches, regions = np.zeros(n, np.int64), np.zeros((n, 2), np.uint64), [], []
            for i, shingles in enumerate(shingle_sets(raw, starts)):
                sizes[i] = len(shingles)
                if len(shingles):
                    digests[i] = shingles.sum(dtype=np.uint64), mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)
                bits = BITS << int(_level(sizes[i]))
                slots = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
                sketches.append(np.packbits((slots & 1).astype(np.uint8)).tobytes())
                regions.append(_opening(shingles, frequent) if len(shingles) else shingles)
            ends = np.cumsum([0] + [len(r) for r in regions])
            opened = np.concatenate(regions).view(np.int64) if regions else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), *(pa.array(digests[:, k].view(np.int64)) for k in (0, 1)),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(opened)), pa.array(sketches, pa.binary())],
                ["doc_id", "n_shingles", "d1", "d2", "regions", "sketch"])

    return sign


def _connected(sketch: np.ndarray, size: np.ndarray) -> np.ndarray:
    """For each row the first row of its component, where rows that may be linked are connected.

    Linked sets differ in at most a share (100 - s) / (100 + s) of their sizes' sum.
    """
    root = np.full(len(sketch), -1)
    for seed in range(len(sketch)):
        if root[seed] >= 0:
            continue
        root[seed], queue = seed, [seed]
        rest = np.flatnonzero(root < 0)
        while queue and len(rest):
            at = queue.pop()
            differ = np.bitwise_count(sketch[rest] ^ sketch[at]).sum(1, dtype=np.int64)
            near = (100 + SIMILARITY) * differ <= (100 - SIMILARITY) * (size[rest] + size[at])
            near &= 100 * np.minimum(size[rest], size[at]) >= SIMILARITY * np.maximum(size[rest], size[at])
            root[rest[near]] = seed
            queue += rest[near].tolist()
            rest = rest[~near]
    return root


def _folded(sketches: list[bytes], level: int) -> np.ndarray:
    """Sketches of this level or longer ones, as if counted over the slots of this level."""
    rows = []
    for sketch in sketches:
        row = np.frombuffer(sketch, np.uint64)
        while len(row) > BITS << level >> 6:
            row = row[: len(row) // 2] ^ row[len(row) // 2 :]
        rows.append(row)
    return np.stack(rows)


def _candidate_edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Edges that connect the documents of each region which may be linked, directly or over others."""
    for frame in whole_groups(batches, ["region"]):
        region, ids, size, sketch = (frame[c].to_numpy() for c in ("region", "doc_id", "n_shingles", "sketch"))
        # A set is compared at its own level and at that of the smallest set it can be linked with.
        own, lower = _level(size), _level(np.ceil(size * (SIMILARITY / 100)))
        bounds = np.concatenate([[0], np.flatnonzero(region[1:] != region[:-1]) + 1, [len(region)]])
        a, b = [], []
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            for level in set(lower[low:high].tolist()):
                rows = low + np.flatnonzero((own[low:high] == level) | (lower[low:high] == level))
                root = _connected(_folded(sketch[rows], level), size[rows])
                tied = np.flatnonzero(root != np.arange(len(rows)))
                a.append(ids[rows[root[tied]]])
                b.append(ids[rows[tied]])
        yield pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)}).drop_duplicates()


def _overlaps(pivots: list[np.ndarray], sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set shares with each pivot."""
    # For every shingle the pivots that hold it: one look-up gives a document's
    # overlap with all of them.
    held = np.concatenate(pivots)
    owner = np.repeat(np.arange(len(pivots)), [len(p) for p in pivots])
    order = np.argsort(held, kind="stable")
    owner = owner[order]
    known, first = np.unique(held[order], return_index=True)
    count = np.diff(np.append(first, len(held)))
    common = np.zeros((len(sets), len(pivots)), np.int64)
    for i, shingles in enumerate(sets):
        place = np.searchsorted(known, shingles)
        place[place == len(known)] = 0
        place = place[known[place] == shingles]
        n = count[place]
        entries = np.repeat(first[place] - np.cumsum(n) + n, n) + np.arange(n.sum())
        common[i] = np.bincount(owner[entries], minlength=len(pivots))
    return common


def _stars(ids: np.ndarray, linked: np.ndarray, pivots: np.ndarray) -> list[tuple[int, int]]:
    """Edges that connect documents as their links with pivots do, each from the smallest id of its component."""
    parent = list(range(len(ids)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i, p in zip(*(x.tolist() for x in np.nonzero(linked))):
        parent[root(i)] = root(int(pivots[p]))
    heads: dict[int, int] = {}
    for i, end in enumerate(ids.tolist()):
        heads[root(i)] = min(heads.get(root(i), end), end)
    return [(heads[root(i)], end) for i, end in enumerate(ids.tolist()) if heads[root(i)] != end]


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links of documents with the pivots sent to their part, and each document's place among the centres.

    Rows with ``cells`` are places: document ``a`` falls to the region of centre
    ``b``, and documents linked with it lie in the regions ``cells``.  If x is
    nearest to centre c and at most e from y, then y is at most 2 e farther from
    c than from its own nearest centre.
    """
    window = 2 * (1 - SIMILARITY / 100) + 1e-9
    for frame in whole_groups(batches, ["cluster", "cell", "part"]):
        rows: list[tuple] = []
        for (cluster, _, _), group in frame.groupby(["cluster", "cell", "part"], sort=False):
            # A pivot may also be among the part's own documents.
            group = group.sort_values("pivot", ascending=False, kind="stable").drop_duplicates("doc_id")
            pivots = np.flatnonzero(group["pivot"].to_numpy(bool))
            if not len(pivots):
                continue
            ids, sets = group["doc_id"].to_numpy(), sets_of(group["text"].tolist())
            size = np.array([len(s) for s in sets])
            common = _overlaps([sets[p] for p in pivots], sets)
            union = size[:, None] + size[pivots] - common
            rows += [(cluster, a, b, None) for a, b in _stars(ids, 100 * common >= SIMILARITY * union, pivots)]
            centres = np.argsort(ids[pivots])[: group["centres"].iloc[0]]
            if len(centres):
                names, distance = ids[pivots[centres]], 1 - (common / union)[:, centres]
                reach = distance <= distance.min(1)[:, None] + window
                rows += [(cluster, i, names[k], names[r].tolist()) for i, k, r in zip(ids, distance.argmin(1), reach)]
        yield pd.DataFrame(rows, columns=["cluster", "a", "b", "cells"])


def _links(docs: DataFrame, members: DataFrame) -> DataFrame:
    """``node`` and ``component`` of every linked document; ``members`` has ``doc_id`` and its ``cluster``."""
    by_hash = Window.partitionBy("cluster").orderBy(F.xxhash64("doc_id"), "doc_id")
    # Merged at every size: the ids grow with the corpus and could not stay a broadcast.
    texts = staged(docs.select("doc_id", "text").join(members.hint("merge"), "doc_id"), "near-texts")
    sizes = members.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"))
    pivots = staged(members.withColumn("r", F.row_number().over(by_hash)).where(F.col("r") <= PIVOTS).select(
        "doc_id", "cluster", F.array("cluster").alias("cells")), "near-pivots")
    # The first round has one region per cluster.
    homes = members.withColumn("cell", F.col("cluster"))
    wanted = F.when(F.col("n") > PIVOTS, F.least(F.ceil(F.col("n") / PART), F.lit(PIVOTS))).otherwise(0)
    centres = sizes.select("cluster", wanted.cast("int").alias("centres"))
    places, found, tied, tried, width = None, None, None, pivots.select("doc_id", "cluster"), PIVOTS
    while True:
        # Parts of a region each get a share of its documents and the pivots whose window it lies in.
        parts = homes.groupBy("cluster", "cell").agg(F.ceil(F.count(F.lit(1)) / PART).cast("int").alias("parts"))
        own = homes.join(parts, ["cluster", "cell"]).select(
            "doc_id", "cluster", "cell", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int").alias("part"), F.lit(False).alias("pivot"))
        sent = pivots.select("doc_id", "cluster", F.explode("cells").alias("cell")).join(parts, ["cluster", "cell"]).select(
            "doc_id", "cluster", "cell", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(True).alias("pivot"))
        rows = own.union(sent).join(texts, ["doc_id", "cluster"])
        rows = rows.join(centres, "cluster") if places is None else rows.withColumn("centres", F.lit(0))
        compared = staged(dealt(rows, "cluster", "cell", "part").sortWithinPartitions("cluster", "cell", "part").mapInPandas(
            _compare, "cluster long, a long, b long, cells array<long>"), "near-links")
        edges = compared.where("cells is null").select("a", "b")
        found = edges if found is None else found.union(edges)
        if places is None:
            places = compared.where("cells is not null").select(F.col("a").alias("doc_id"), "cluster", F.col("b").alias("cell"), "cells")
            places = places.dropDuplicates(["doc_id", "cluster"])
        if tied is None or not edges.isEmpty():
            tied = components(found)
        # Only documents that were no pivots yet can hide links.
        placed = places.join(tried, ["doc_id", "cluster"], "left_anti").join(tied, F.col("doc_id") == F.col("node"), "left").select(
            "doc_id", "cluster", "cells", F.coalesce("component", "doc_id").alias("component"))
        counts = placed.groupBy("cluster", "component").agg(F.count(F.lit(1)).alias("c"))
        main = counts.groupBy("cluster").agg(F.max(F.struct("c", "component"))["component"].alias("main"))
        width *= 4
        apart = placed.join(main, "cluster").where("component <> main").withColumn("r", F.row_number().over(by_hash))
        pivots = staged(apart.where(F.col("r") <= width).select("doc_id", "cluster", "cells"), "near-pivots")
        if pivots.isEmpty():
            return tied
        tried = tried.union(pivots.select("doc_id", "cluster"))
        homes = places.select("doc_id", "cluster", "cell").join(pivots.select("cluster").distinct(), "cluster", "left_semi")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    Texts are compared in lower case (A-Z) on their distinct shingles of five
    words; shorter texts count as one shingle.  ``component_id`` is the
    smallest id that links lead to, of at least 75 % similarity each.  Null
    and empty texts have no shingles and are linked with nothing.
    """
    small_batches(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    signed = staged(docs.mapInArrow(
        _signer(_frequent_shingles(docs)),
        "doc_id long, n_shingles long, d1 long, d2 long, regions array<long>, sketch binary"), "near-signatures")
    unique = staged(signed.where("n_shingles > 0 and doc_id is not null").groupBy("d1", "d2").agg(
        F.min(F.struct("doc_id", "n_shingles", "regions", "sketch")).alias("u")).select("d1", "d2", "u.*"), "near-unique")
    # Regions of the same documents are one; those of a single document hold no pair.
    same = Window.partitionBy("shingle")
    regions = unique.select(F.explode("regions").alias("shingle"), "doc_id").select(
        "doc_id", F.count(F.lit(1)).over(same).alias("n"), F.bit_xor(F.xxhash64("doc_id")).over(same).alias("region"),
    ).where("n > 1").select("region", "doc_id").distinct()
    placed = regions.join(unique.select("doc_id", "n_shingles", "sketch").hint("merge"), "doc_id")
    candidates = dealt(placed, "region").sortWithinPartitions("region", "doc_id").mapInPandas(_candidate_edges, "a long, b long")
    clusters = staged(components(candidates).select(F.col("node").alias("doc_id"), F.col("component").alias("cluster")), "near-clusters")
    tied = _links(docs, clusters)
    known = unique.select("d1", "d2", F.col("doc_id").alias("first_id")).join(tied, F.col("first_id") == F.col("node"), "left").select(
        "d1", "d2", F.coalesce("component", "first_id").alias("component_id"))
    empty = signed.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return signed.where("n_shingles > 0").join(known, ["d1", "d2"], "left").select(
        "doc_id", "n_shingles", "component_id").union(empty)


def group_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_duplicates(read_table(spark, folder, "documents"))


def keep_first(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near copies, that of the smallest id; rows without an id stay."""
    firsts = near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id is null")).select(docs.columns)
