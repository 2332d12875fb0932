"""Exact nearest vectors by inner product, as a join over Voronoi cells.

Vectors are grouped by their nearest pivot.  For each cell a summary holds its
size and radius; for each block of queries, which are grouped the same way, it
follows how large an inner product the cell could offer at most, and how large
the k-th best must be at least.  A vector is sent only to the query blocks
that it might serve.  Each block then finds its answer from the vectors it
received.

For a query q and a vector x in the cell of pivot p, Cauchy-Schwarz bounds
q.x between q.p - |q||x - p| and q.p + |q||x - p|.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coldvault.llm.tables import read_table, staged

N_PIVOTS = 64
# Queries of one block and data rows compared with it by one task: as many as fit a
# task's memory, since every block gets its own copy of the vectors it needs.
QUERY_BLOCK = 4096
DATA_SPLIT = 50_000
# Queries whose scores are held at a time.
SCORED = 128


def integers(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``v``: each component as floor(scale * x).

    Vectors that are null or hold a null or non-finite component are left out,
    as are rows without an id.
    """
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.coalesce(fine, F.lit(False))).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v"),
    )


def _nearest(v: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest pivot of each row, and the distance to it."""
    squares = (v**2).sum(1)[:, None] - 2 * v @ pivots.T + (pivots**2).sum(1)
    cell = squares.argmin(1)
    return cell, np.sqrt(((v - pivots[cell]) ** 2).sum(1))


def top_k(rows: DataFrame, is_query, k: int) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query, ties to the smaller id.

    ``rows`` has ``vec_id`` and ``v`` (whole numbers, one length); ``is_query``
    is a condition on ``vec_id``.  A query's own id is no candidate; repeated
    ids count as the vector with the smallest components, and vectors of another
    length than most have no inner product and are left out.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.
    """
    spark = rows.sparkSession
    schema = "query_id long, rank int, vec_id long, score long"
    rows = staged(rows.groupBy("vec_id").agg(F.min("v").alias("v")), "nearest-vectors")
    lengths = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    rows = rows.where(F.size("v") == (lengths[0]["n"] if lengths else 0))
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(N_PIVOTS).collect()
    if not chosen:
        return spark.createDataFrame([], schema)
    pivots = np.array([r["v"] for r in chosen], float)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                b["cell"], b["far"] = _nearest(np.stack(b["v"]).astype(float), pivots)
                yield b

    celled = staged(rows.mapInPandas(assign, "vec_id long, v array<long>, cell int, far double"), "nearest-cells")
    # One small row per cell, at most N_PIVOTS of them.
    cells = {r["cell"]: (r["n"], r["radius"]) for r in celled.groupBy("cell").agg(
        F.count(F.lit(1)).alias("n"), F.max("far").alias("radius")).collect()}
    size = np.array([cells.get(c, (0, 0.0))[0] for c in range(len(pivots))])
    radius = np.array([cells.get(c, (0, 0.0))[1] for c in range(len(pivots))])

    queries = celled.where(is_query)
    counts = {r["cell"]: r["n"] for r in queries.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return spark.createDataFrame([], schema)
    group, parts = _query_groups(counts, pivots)
    queries = queries.select(
        F.element_at(F.lit(group), F.col("cell") + 1).alias("group"), "vec_id", "v", "cell"
    ).withColumn("part", F.pmod(F.xxhash64("vec_id"), F.element_at(F.lit(parts), F.col("cell") + 1)).cast("int")).drop("cell")

    def bounds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Per query, the least its k-th best can be; with the block's reach, all that data needs to know of it."""
        for b in batches:
            if not len(b):
                continue
            q = np.stack(b["v"]).astype(float)
            norm = np.sqrt((q**2).sum(1))
            least = q @ pivots.T - norm[:, None] * radius
            order = np.argsort(-least, 1)
            # The query itself may be among those counted, hence one more.
            enough = (np.cumsum(size[order], 1) > k).argmax(1)
            reached = np.take_along_axis(least, order[np.arange(len(q)), enough][:, None], 1)[:, 0]
            reached[size.sum() <= k] = -np.inf
            # A cell is of use up to the distance from its pivot at which it could still offer `reached`.
            need = (reached[:, None] - q @ pivots.T) / np.maximum(norm[:, None], 1e-9)
            need[norm == 0] = -np.inf
            yield pd.DataFrame({"group": b["group"], "part": b["part"], "need": list(need)})

    reach = queries.select("group", "part", "v").mapInPandas(bounds, "group int, part int, need array<double>").groupBy(
        "group", "part").agg(*[F.min(F.col("need")[c]).alias(f"n{c}") for c in range(len(pivots))])
    wanted = reach.select(
        "group", "part", F.posexplode(F.array(*[f"n{c}" for c in range(len(pivots))])).alias("cell", "need"))
    splits = max(1, -(-int(size.sum()) // DATA_SPLIT))
    sent = celled.join(wanted, "cell").where(F.col("far") >= F.col("need") - 1e-6).select(
        "group", "part", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(splits)).cast("int").alias("split"), "vec_id", "v")
    asked = queries.select(
        "group", "part", F.explode(F.sequence(F.lit(0), F.lit(splits - 1))).alias("split"),
        F.col("vec_id").alias("query_id"), F.col("v").alias("q"),
    )
    key = ["group", "part", "split"]
    best = asked.groupBy(*key).cogroup(sent.toDF(*sent.columns).groupBy(*key)).applyInPandas(
        lambda q, x: _best(q, x, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _query_groups(counts: dict[int, int], pivots: np.ndarray) -> tuple[list[int], list[int]]:
    """For every cell the group its queries belong to, and into how many parts they are cut.

    Neighbouring cells with few queries share a group, as each group gets its
    own copy of the vectors it needs.
    """
    spread = pivots - pivots.mean(0)
    along = spread @ np.linalg.svd(spread, full_matrices=False)[2][0]
    group, parts, current, filled = [0] * len(pivots), [1] * len(pivots), 0, 0
    for cell in np.argsort(along).tolist():
        n = counts.get(cell, 0)
        if filled and filled + n > QUERY_BLOCK:
            current, filled = current + 1, 0
        group[cell], parts[cell] = current, max(1, -(-n // QUERY_BLOCK))
        filled += n
    return group, parts


def _best(queries: pd.DataFrame, data: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best of ``data`` for each query; fewer if there are fewer."""
    if not len(queries) or not len(data):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
    data = data.sort_values("vec_id")
    q, x, ids = np.stack(queries["q"]), np.stack(data["v"]), data["vec_id"].to_numpy()
    # Doubles hold these sums exactly up to 2**53 and multiply much faster.
    exact = float(np.abs(q).max()) * float(np.abs(x).max()) * q.shape[1] < 2**53
    if exact:
        q, x = q.astype(float), x.astype(float)
    scores = (row for at in range(0, len(q), SCORED) for row in (q[at : at + SCORED] @ x.T).astype(np.int64))
    found = []
    for query, row in zip(queries["query_id"], scores):
        others = ids != query
        row, near = row[others], ids[others]
        if len(row) > k:
            # Everything at or above the k-th score, so that ties go by id.
            top = np.flatnonzero(row >= np.partition(row, len(row) - k)[len(row) - k])
            row, near = row[top], near[top]
        order = np.argsort(-row, kind="stable")[:k]
        found.append(pd.DataFrame({"query_id": query, "vec_id": near[order], "score": row[order]}))
    return pd.concat(found)


def nearest_embeddings(spark: SparkSession, folder: str, k: int = 5, every: int = 50) -> DataFrame:
    """The ``k`` most similar embeddings for every row whose id is divisible by ``every``."""
    return top_k(integers(read_table(spark, folder, "embeddings")), F.col("vec_id") % every == 0, k)
