"""Hard negatives for contrastive training, found through a spanning tree of anchors.

An anchor's positives are its closest vectors of the same label.  Its hard negatives
are the closest vectors of other labels whose score lies in a window below a
positive's score: near enough to teach, and not so near that they may be unmarked
positives.

Anchors are dealt into blocks of neighbours, and each block is joined by a minimum
spanning tree.  A vector x that scores s with a parent anchor p scores between
s - |c - p||x| and s + |c - p||x| with its child c.  Only vectors whose bounds meet
one of the child's windows are scored again; the rest hand their bounds on down the
tree.  The same bound at a block's pivot decides which vectors are sent to it at all.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coldvault.llm.tables import staged

# Anchors of one tree, blocks told apart by a pivot of their own, vectors that one
# task holds, and vectors that it takes through the tree at a time.
BLOCK = 1024
MAX_CELLS = 512
SPLIT = 20_000
STEP = 2048

_COLUMNS = ["anchor_id", "positive_id", "positive_score", "vec_id", "score"]
# Windows as positive, its score, least and greatest score, end to end.
_WINDOWS = "array<long>"
# The window of an anchor that looks for its positives: every score.
_OPEN = [(0, 0, -np.inf, np.inf)]


def _tree(v: np.ndarray) -> list[tuple[int, int, float]]:
    """A minimum spanning tree as (node, parent, edge length), parents first; the root is its own parent."""
    squares = (v**2).sum(1)
    far, parent = np.full(len(v), np.inf), np.zeros(len(v), int)
    out, node = [(0, 0, 0.0)], 0
    left = np.ones(len(v), bool)
    for _ in range(len(v) - 1):
        left[node] = False
        edge = np.sqrt(np.maximum(squares + squares[node] - 2 * v @ v[node], 0))
        nearer = left & (edge < far)
        far[nearer], parent[nearer] = edge[nearer], node
        node = int(np.where(left, far, np.inf).argmin())
        out.append((node, int(parent[node]), float(far[node])))
    return out


class _Best:
    """The ``k`` best scores between ``low`` and ``high`` seen so far, ties to the earlier id."""

    def __init__(self, low: float, high: float, k: int):
        self.low, self.high, self.k = low, high, k
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        inside = (scores >= self.low) & (scores <= self.high)
        if not inside.any():
            return
        self.ids = np.concatenate([self.ids, ids[inside]])
        self.scores = np.concatenate([self.scores, scores[inside]])
        order = np.argsort(-self.scores, kind="stable")[: self.k]
        self.ids, self.scores = self.ids[order], self.scores[order]
        if len(order) == self.k:
            # Later ids are larger, so they must score higher to get in.
            self.low = max(self.low, self.scores[-1] + 1)


def _search(anchors: pd.DataFrame, data: pd.DataFrame, k: int, same_label: bool) -> pd.DataFrame:
    """The ``k`` best of ``data`` in every window of every anchor.

    Candidates have the anchor's label or, unless ``same_label``, another one;
    the anchor itself is none.
    """
    found = [np.zeros((0, 5), np.int64)]
    if not len(anchors) or not len(data):
        return pd.DataFrame(found[0], columns=_COLUMNS)
    data = data.sort_values("vec_id")
    a, x = np.stack(anchors["v"]), np.stack(data["v"])
    ids, labels = data["vec_id"].to_numpy(), data["label"].to_numpy()
    own, own_label = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
    best = [
        [(int(w[0]), int(w[1]), _Best(w[2], w[3], k)) for w in (np.reshape(windows, (-1, 4)) if len(windows) else _OPEN)]
        for windows in anchors["windows"]
    ]
    tree, norms = _tree(a.astype(float)), np.sqrt((x.astype(float) ** 2).sum(1))
    # Doubles hold these sums exactly up to 2**53 and multiply much faster.
    if float(np.abs(a).max()) * float(np.abs(x).max()) * a.shape[1] < 2**53:
        a, x = a.astype(float), x.astype(float)
    for start in range(0, len(x), STEP):
        part = slice(start, start + STEP)
        some, norm = x[part], norms[part]
        # Every score lies within `width` of `middle`; nothing is known before the root is scored.
        middle, width = np.zeros((len(a), len(some))), np.full((len(a), len(some)), np.inf)
        for node, parent, edge in tree:
            middle[node], width[node] = middle[parent], width[parent] + edge * norm * (1 + 1e-9) + 1e-6
            wanted = [b for *_, b in best[node] if b.low <= b.high]
            low, high = min((b.low for b in wanted), default=np.inf), max((b.high for b in wanted), default=-np.inf)
            near = np.flatnonzero((middle[node] + width[node] >= low) & (middle[node] - width[node] <= high))
            scores = some[near] @ a[node]
            middle[node, near], width[node, near] = scores, 0.0
            allowed = ((labels[part][near] == own_label[node]) == same_label) & (ids[part][near] != own[node])
            for b in wanted:
                b.add(ids[part][near[allowed]], scores[allowed].astype(np.int64))
    for anchor, windows in zip(own, best):
        for positive, score, b in windows:
            found.append(np.column_stack([*(np.full(len(b.ids), n) for n in (anchor, positive, score)), b.ids, b.scores]))
    return pd.DataFrame(np.concatenate(found).astype(np.int64), columns=_COLUMNS)


def _best_of(anchors: DataFrame, data: DataFrame, group: str, k: int, same_label: bool) -> DataFrame:
    """``_search`` for each ``group``, whose anchors are cut into parts and whose vectors into splits."""
    key = [F.col(group).alias("group"), "part", "split"]
    asked = anchors.select(*key, "vec_id", "label", "v", "windows").groupBy("group", "part", "split")
    # Both sides stem from the same rows; new column names keep them apart.
    given = data.select(*key, "vec_id", "label", "v").toDF("group", "part", "split", "vec_id", "label", "v").groupBy(
        "group", "part", "split")
    found = asked.cogroup(given).applyInPandas(
        lambda a, x: _search(a, x, k, same_label), ", ".join(f"{c} long" for c in _COLUMNS))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _pieces(n: F.Column, size: int) -> F.Column:
    return F.greatest(F.lit(1), F.ceil(n / F.lit(size))).cast("int")


def _one_of(n: F.Column) -> F.Column:
    return F.pmod(F.xxhash64("vec_id"), n).cast("int")


def _each_of(n: F.Column) -> F.Column:
    return F.explode(F.sequence(F.lit(0), n - 1))


def _positives(rows: DataFrame, is_anchor: F.Column, k: int) -> DataFrame:
    """The ``k`` best other rows of each anchor's label."""
    sizes = rows.groupBy("label").agg(
        _pieces(F.count(F.lit(1)), SPLIT).alias("splits"), _pieces(F.count(F.when(is_anchor, 1)), BLOCK).alias("parts"))
    sized = rows.join(sizes, "label")
    anchors = sized.where(is_anchor).withColumn("part", _one_of(F.col("parts"))).withColumn("split", _each_of(F.col("splits")))
    data = sized.withColumn("split", _one_of(F.col("splits"))).withColumn("part", _each_of(F.col("parts")))
    return _best_of(anchors.withColumn("windows", F.array().cast(_WINDOWS)), data, "label", k, same_label=True)


def mine(
    rows: DataFrame, is_anchor: F.Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95
) -> DataFrame:
    """For each anchor and each of its positives, the closest rows of other labels
    that score between ``least`` and ``most`` percent of the positive's score.

    ``rows`` has ``vec_id``, ``label`` and ``v`` (whole numbers of one length);
    ``is_anchor`` is a condition on ``vec_id``.  The score is the inner product,
    ties go to the smaller id.  Rows with a null id, label or vector take no part,
    nor do vectors of another length than most; a repeated id counts once, with its
    smallest label and vector; other columns are left out.  Positives with a
    negative score have no window.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    spark = rows.sparkSession
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("v").isNotNull()
    known = F.struct(F.col("label").cast("long").alias("label"), "v")
    rows = staged(rows.where(usable).groupBy("vec_id").agg(F.min(known).alias("r")).select("vec_id", "r.*"), "negatives-rows")
    lengths = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    rows = rows.where(F.size("v") == (lengths[0]["n"] if lengths else 0))

    score = F.col("score")
    low, high = F.expr(f"({least} * score + 99) div 100"), F.expr(f"({most} * score) div 100")
    windows = _positives(rows, is_anchor, positives).where(score >= 0).groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.flatten(F.collect_list(F.array("vec_id", score, low, high))).alias("windows"),
        F.min(low).alias("low"), F.max(high).alias("high"))
    anchors = staged(rows.where(is_anchor).join(windows, "vec_id"), "negatives-anchors")
    cells = -(-anchors.count() // BLOCK)
    if not cells:
        return spark.createDataFrame([], _RESULT)
    chosen = anchors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(min(cells, MAX_CELLS)).collect()
    pivots = np.array([r["v"] for r in chosen], float)

    @F.pandas_udf("struct<cell int, far double>")
    def nearest(v: pd.Series) -> pd.DataFrame:
        x = np.stack(v).astype(float)
        squares = (x**2).sum(1)[:, None] - 2 * x @ pivots.T + (pivots**2).sum(1)
        cell = squares.argmin(1)
        return pd.DataFrame({"cell": cell, "far": np.sqrt(((x - pivots[cell]) ** 2).sum(1))})

    anchors = staged(anchors.withColumn("at", nearest("v")).select("*", "at.*").drop("at"), "negatives-cells")
    # One small row per cell, at most MAX_CELLS of them.
    summary = anchors.groupBy("cell").agg(
        F.count(F.lit(1)).alias("n"), F.max("far").alias("radius"),
        F.min("low").alias("low"), F.max("high").alias("high"),
    ).collect()
    used = np.array([r["cell"] for r in summary])
    centre, radius, low, high = pivots[used], *(np.array([r[c] for r in summary], float) for c in ("radius", "low", "high"))

    @F.pandas_udf("array<int>")
    def reached(v: pd.Series) -> pd.Series:
        """Cells with a window that the vector's score could lie in."""
        x = np.stack(v).astype(float)
        middle, width = x @ centre.T, np.sqrt((x**2).sum(1))[:, None] * radius * (1 + 1e-9) + 1e-6
        return pd.Series([used[hit] for hit in (middle + width >= low) & (middle - width <= high)])

    parts = np.ones(len(pivots), int)
    parts[used] = [-(-r["n"] // BLOCK) for r in summary]
    parts_of = F.element_at(F.lit(parts.tolist()), F.col("cell") + 1)
    splits = F.lit(-(-rows.count() // SPLIT))
    anchors = anchors.withColumn("part", _one_of(parts_of)).withColumn("split", _each_of(splits))
    sent = rows.withColumn("cell", F.explode(reached("v"))).withColumn("part", _each_of(parts_of)).withColumn("split", _one_of(splits))
    return _best_of(anchors, sent, "cell", negatives, same_label=False).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


_RESULT = (
    "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
