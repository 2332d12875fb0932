"""Audits of a live table against its archive copy, and data-quality checks
that gate a move or purge.

Rows are compared by column name with null-safe equality, arrays and
structs element by element.  Joins are on the table key, which carries no
hot values; counts of child rows per parent are pre-aggregated per link
value before any join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coldvault.functions.rows import changed_columns, comparable, null_safe_equal, shared_columns
from coldvault.operators import merge
from coldvault.operators.reports import children_per_parent

CURRENT = "current"
MISSING = "missing"
STALE = "stale"


def _one_per_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return df.dropDuplicates(list(key))


def archive_state(live: DataFrame, archive: DataFrame, key: Sequence[str], keep_copies: bool = True) -> DataFrame:
    """Live rows (every stored copy, unless ``keep_copies`` is false) with
    ``__state``: ``current`` when the archive holds the key with equal values,
    ``missing`` when it lacks the key and ``stale`` otherwise; plus
    ``__changed``, the names of the differing columns."""
    key = list(key)
    rows = live if keep_copies else _one_per_key(live, key)
    cols = shared_columns(rows, archive)
    l, a = rows.alias("l"), archive.alias("a")
    cond = [F.col(f"l.`{k}`") == F.col(f"a.`{k}`") for k in key]
    joined = l.join(a, cond, "left")
    present = F.col(f"a.`{key[0]}`").isNotNull()
    for k in key[1:]:
        present = present & F.col(f"a.`{k}`").isNotNull()
    equal = null_safe_equal("l", "a", cols, rows.schema)
    state = F.when(~present, F.lit(MISSING)).when(equal, F.lit(CURRENT)).otherwise(F.lit(STALE))
    return joined.select(
        *[F.col(f"l.`{c}`").alias(c) for c in rows.columns],
        state.alias("__state"),
        F.when(present, changed_columns("l", "a", cols, rows.schema)).alias("__changed"),
        *[F.col(f"a.`{c}`").alias(f"__archive_{c}") for c in cols if c in ("updated_at",)],
    )


def reconcile(selected: DataFrame, archive: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row: ``target_total_rows``, ``archived_rows``, ``missing_rows``,
    ``stale_rows`` and ``status`` (``completed`` only when nothing is missing
    or stale, else ``error2``).  Counts come from the stored data."""
    states = archive_state(selected, archive, key)
    counts = states.agg(
        F.count(F.lit(1)).alias("target_total_rows"),
        F.count(F.when(F.col("__state") == CURRENT, 1)).alias("archived_rows"),
        F.count(F.when(F.col("__state") == MISSING, 1)).alias("missing_rows"),
        F.count(F.when(F.col("__state") == STALE, 1)).alias("stale_rows"),
    )
    return counts.withColumn(
        "status",
        F.when((F.col("missing_rows") == 0) & (F.col("stale_rows") == 0), F.lit("completed")).otherwise(F.lit("error2")),
    )


def archived_share(doomed: DataFrame, archive: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row: how many of the ``doomed`` rows the archive holds unchanged, lacks
    or holds stale, and whether it is ``safe`` to delete them.  Rows of a table
    without a key are held as often as the archive stores the same row."""
    if key:
        counts = reconcile(doomed, archive, key)
    else:
        pairs = merge.counted_pairs(doomed, archive).agg(
            F.coalesce(F.sum("__wanted"), F.lit(0)).alias("target_total_rows"),
            F.coalesce(F.sum(F.least("__wanted", "__held")), F.lit(0)).alias("archived_rows"))
        counts = pairs.select(
            "*", (F.col("target_total_rows") - F.col("archived_rows")).alias("missing_rows"), F.lit(0).cast("bigint").alias("stale_rows"))
    return counts.select(
        F.col("target_total_rows").alias("doomed_rows"), "archived_rows", "missing_rows", "stale_rows",
        ((F.col("missing_rows") == 0) & (F.col("stale_rows") == 0)).alias("safe"))


def pending_deletes(live: DataFrame, archive: DataFrame, key: str = "id") -> DataFrame:
    """Keys present in both stores, with ``current``: whether the archived row
    equals the live row (live copies are identical and count once)."""
    states = archive_state(live, archive, [key], keep_copies=False)
    return states.where(F.col("__state") != MISSING).select(
        F.col(key), (F.col("__state") == CURRENT).alias("current")
    )


def stale_rows(live: DataFrame, archive: DataFrame, key: str = "id", version_col: str = "updated_at") -> DataFrame:
    """Keys whose archived row differs from the live row, with the differing
    column names in ascending order and both version values."""
    states = archive_state(live, archive, [key], keep_copies=False)
    return states.where(F.col("__state") == STALE).select(
        F.col(key),
        F.col("__changed").alias("changed_columns"),
        F.col(version_col).alias(f"live_{version_col}"),
        F.col(f"__archive_{version_col}").alias(f"archive_{version_col}"),
    )


def missing_or_stale(selected: DataFrame, archive: DataFrame, key: str = "id") -> DataFrame:
    """Selected keys a restarted run must still write, with ``reason``."""
    states = archive_state(selected, archive, [key], keep_copies=False)
    return states.where(F.col("__state") != CURRENT).select(F.col(key), F.col("__state").alias("reason"))


def deletable_parents(
    parents: DataFrame,
    parent_archive: DataFrame,
    children: DataFrame,
    child_archive: DataFrame,
    parent_key: str = "id",
    child_key: str = "id",
    link: str = "order_id",
) -> DataFrame:
    """Live parents that may be deleted: archived unchanged, and no live child
    of theirs is missing from the child archive.  ``live_items`` counts the
    live children of each such parent (0 allowed)."""
    current = pending_deletes(parents, parent_archive, parent_key).where("current").select(parent_key)
    blocked = (
        children.where(F.col(link).isNotNull())
        .join(child_archive.select(child_key), child_key, "left_anti")
        .select(F.col(link).alias(parent_key))
        .distinct()
    )
    per_parent = children_per_parent(children, [link], "live_items").withColumnRenamed(link, parent_key)
    return (
        current.join(blocked, parent_key, "left_anti")
        .join(per_parent, parent_key, "left")
        .select(parent_key, F.coalesce(F.col("live_items"), F.lit(0)).cast("bigint").alias("live_items"))
    )


def _per_link_with_parent(child: DataFrame, parent: DataFrame, link: str, parent_key: str, time_col: str | None):
    """Child rows per link value (the NULL link included), left-joined with
    one row per parent key carrying whether any of its rows has a time."""
    per_link = child.groupBy(link).agg(F.count(F.lit(1)).alias("__rows"))
    has_time = F.max(F.col(time_col).isNotNull()) if time_col else F.max(F.lit(True))
    parents = (
        parent.where(F.col(parent_key).isNotNull())
        .groupBy(F.col(parent_key).alias(link))
        .agg(has_time.alias("__has_time"))
    )
    return per_link.join(parents, link, "left")


def _sum_rows(cond) -> F.Column:
    return F.coalesce(F.sum(F.when(cond, F.col("__rows"))), F.lit(0)).cast("bigint")


def orphan_counts(child: DataFrame, parent: DataFrame, link: str = "order_id", parent_key: str = "id") -> DataFrame:
    """One row: ``orphan_rows`` (non-NULL link matching no parent) and ``null_link_rows``."""
    joined = _per_link_with_parent(child, parent, link, parent_key, None)
    return joined.agg(
        _sum_rows(F.col(link).isNotNull() & F.col("__has_time").isNull()).alias("orphan_rows"),
        _sum_rows(F.col(link).isNull()).alias("null_link_rows"),
    )


def unreachable_child_rows(
    child: DataFrame, parent: DataFrame, link: str = "order_id", parent_key: str = "id", time_col: str = "created_at"
) -> DataFrame:
    """One row per reason a child row can never be selected by a windowed run:
    ``orphan``, ``null_link`` and ``parent_null_time`` (every matching parent
    has a NULL time), with ``row_count``."""
    joined = _per_link_with_parent(child, parent, link, parent_key, time_col)
    counts = joined.agg(
        _sum_rows(F.col(link).isNotNull() & F.col("__has_time").isNull()).alias("orphan"),
        _sum_rows(F.col(link).isNull()).alias("null_link"),
        _sum_rows(~F.col("__has_time")).alias("parent_null_time"),
    )
    return _reasons(counts, ["orphan", "null_link", "parent_null_time"])


def unreachable_root_rows(root: DataFrame, time_col: str = "created_at", tenant_col: str | None = "shop_id") -> DataFrame:
    """``null_time`` and, for tenant tables, ``null_tenant`` row counts."""
    aggs = [F.count(F.when(F.col(time_col).isNull(), 1)).alias("null_time")]
    names = ["null_time"]
    if tenant_col and tenant_col in root.columns:
        aggs.append(F.count(F.when(F.col(tenant_col).isNull(), 1)).alias("null_tenant"))
        names.append("null_tenant")
    return _reasons(root.agg(*aggs), names)


def _reasons(one_row: DataFrame, names: Sequence[str]) -> DataFrame:
    """Turn a one-row frame of counts into ``(reason, row_count)`` rows."""
    pairs = ", ".join(f"'{n}', CAST(`{n}` AS BIGINT)" for n in names)
    return one_row.selectExpr(f"stack({len(names)}, {pairs}) AS (reason, row_count)")


def duplicate_keys(df: DataFrame, key: str = "id") -> DataFrame:
    """Keys stored more than once: ``copies`` and ``identical`` (every copy
    equal in all columns, NULL equal to NULL).

    Keys stored once are dropped by a partially aggregated count first; the
    remaining rows are compared per key through per-column minimum and
    maximum, so no group is ever collected into a list.
    """
    repeated = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1).select(key)
    rows = df.join(repeated, key, "left_semi")
    aggs = [F.count(F.lit(1)).alias("copies")]
    checks = []
    for f in df.schema:
        if f.name == key:
            continue
        c = comparable(F.col(f"`{f.name}`"), f.dataType)
        i = len(checks)
        aggs += [F.min(c).alias(f"__mn{i}"), F.max(c).alias(f"__mx{i}"), F.count(c).alias(f"__nn{i}")]
        checks.append(i)
    grouped = rows.groupBy(key).agg(*aggs)
    identical = F.lit(True)
    for i in checks:
        same = (F.col(f"__nn{i}") == 0) | (
            (F.col(f"__nn{i}") == F.col("copies")) & F.col(f"__mn{i}").eqNullSafe(F.col(f"__mx{i}"))
        )
        identical = identical & same
    return grouped.select(key, F.col("copies").cast("bigint"), identical.alias("identical"))


def schema_comparison(live_schema: T.StructType, archive_schema: T.StructType) -> list[tuple]:
    """Per column name in either schema: both types, both 1-based positions
    and whether the column is present in both with equal types."""
    live_pos = {f.name: (i + 1, f.dataType.simpleString()) for i, f in enumerate(live_schema)}
    arch_pos = {f.name: (i + 1, f.dataType.simpleString()) for i, f in enumerate(archive_schema)}
    names = list(live_pos) + [n for n in arch_pos if n not in live_pos]
    out = []
    for n in names:
        lp, lt = live_pos.get(n, (None, None))
        ap, at = arch_pos.get(n, (None, None))
        out.append((n, lt, at, lp, ap, lt is not None and at is not None and lt == at))
    return out
