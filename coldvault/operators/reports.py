"""Counts and per-table reports.

Every count is aggregated per table *before* the tables are combined, so an
empty table still reports 0.  Counts of child rows by their parent are
pre-aggregated on the link column first: each map task sends one partial
count per parent, which keeps a parent owning millions of children from
landing in one task, and the join then only sees one row per parent.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coldvault.functions.predicates import after_cutoff, at_cutoff, before_cutoff


def union_labelled(frames: Iterable[tuple[str, DataFrame]], label: str = "table_name") -> DataFrame:
    """``UNION ALL`` of per-table results, each tagged with its table name."""
    out = None
    for name, df in frames:
        tagged = df.select(F.lit(name).alias(label), "*")
        out = tagged if out is None else out.unionByName(tagged)
    if out is None:
        raise ValueError("no tables to combine")
    return out


def row_count(df: DataFrame, name: str = "row_count") -> DataFrame:
    """One row holding the number of rows (0 for an empty table)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def census(tables: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """``(table_name, row_count)`` for every given table."""
    return union_labelled((name, row_count(df)) for name, df in tables)


def children_per_parent(child: DataFrame, link_cols: Sequence[str], name: str = "rows") -> DataFrame:
    """Child rows per non-NULL link value, partially aggregated map-side."""
    link_cols = list(link_cols)
    cond = F.lit(True)
    for c in link_cols:
        cond = cond & F.col(c).isNotNull()
    return child.where(cond).groupBy(*link_cols).agg(F.count(F.lit(1)).alias(name))


def count_children_of(child: DataFrame, parent_keys: DataFrame, link_cols, parent_cols, name="row_count") -> DataFrame:
    """Number of child rows whose link matches a key in ``parent_keys``.

    The parent keys must be distinct; each child row is counted once.
    """
    per_parent = children_per_parent(child, link_cols, "__rows")
    renamed = parent_keys.select(*[F.col(p).alias(c) for c, p in zip(link_cols, parent_cols)])
    return per_parent.join(renamed, list(link_cols), "left_semi").agg(
        F.coalesce(F.sum("__rows"), F.lit(0)).cast("bigint").alias(name)
    )


def cutoff_sides(df: DataFrame, time_col: str, cutoff) -> DataFrame:
    """Rows strictly before, exactly at and strictly after the cutoff (NULL in none)."""
    return df.agg(
        F.count(F.when(before_cutoff(df, time_col, cutoff), 1)).alias("before_cutoff"),
        F.count(F.when(at_cutoff(df, time_col, cutoff), 1)).alias("on_cutoff"),
        F.count(F.when(after_cutoff(df, time_col, cutoff), 1)).alias("after_cutoff"),
    )


def child_cutoff_sides(child: DataFrame, parent: DataFrame, link_cols, parent_cols, time_col, cutoff) -> DataFrame:
    """Child rows split by their parent's time against the cutoff.

    Parents are reduced to one time per key (stored copies are identical), and
    children are pre-aggregated per parent before the join.
    """
    per_parent = children_per_parent(child, link_cols, "__rows")
    times = parent.select(*[F.col(p).alias(c) for c, p in zip(link_cols, parent_cols)], F.col(time_col)).dropDuplicates(
        list(link_cols)
    )
    joined = per_parent.join(times, list(link_cols), "inner")
    return joined.agg(
        F.coalesce(F.sum(F.when(before_cutoff(joined, time_col, cutoff), F.col("__rows"))), F.lit(0)).cast("bigint").alias("before_cutoff"),
        F.coalesce(F.sum(F.when(at_cutoff(joined, time_col, cutoff), F.col("__rows"))), F.lit(0)).cast("bigint").alias("on_cutoff"),
        F.coalesce(F.sum(F.when(after_cutoff(joined, time_col, cutoff), F.col("__rows"))), F.lit(0)).cast("bigint").alias("after_cutoff"),
    )


def running_total(
    df: DataFrame, order_col: str, value_col: str, out_col: str, total_col: str | None = None, block: int = 4096
) -> DataFrame:
    """Add ``out_col`` = sum of ``value_col`` over all rows with ``order_col``
    at or below this row's.

    ``order_col`` must be a distinct integer per row.  The prefix sum runs in
    two levels so no single task sees every row: rows are grouped into blocks
    of ``block`` consecutive order values, block totals are prefix-summed
    (one row per block), and each block then sums within itself.  With
    ``total_col`` the grand total is added to every row.
    """
    blk = F.floor(F.col(order_col) / F.lit(block))
    with_block = df.withColumn("__block", blk)
    totals = with_block.groupBy("__block").agg(F.sum(value_col).alias("__block_sum"))
    blocks = Window.orderBy("__block")
    prior = totals.select(
        "__block",
        F.coalesce(F.sum("__block_sum").over(blocks.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "__before"
        ),
        F.sum("__block_sum").over(blocks.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias(
            "__all"
        ),
    )
    inner = Window.partitionBy("__block").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    out = (
        with_block.join(prior, "__block")
        .withColumn(out_col, (F.col("__before") + F.sum(value_col).over(inner)).cast("bigint"))
    )
    if total_col:
        out = out.withColumn(total_col, F.col("__all").cast("bigint"))
    return out.drop("__block", "__before", "__all")


def batch_progress(selected: DataFrame, key_col: str, batch_width: int) -> DataFrame:
    """Cut a selection into key-range batches ``floor(key / width)`` and report
    rows per batch, rows moved up to and including it, and the total."""
    per_batch = (
        selected.where(F.col(key_col).isNotNull())
        .groupBy(F.floor(F.col(key_col) / F.lit(batch_width)).cast("bigint").alias("batch"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    progressed = running_total(per_batch, "batch", "rows", "moved_total", total_col="total")
    return progressed.select("batch", "rows", "moved_total", "total")
