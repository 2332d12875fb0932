"""Applying the cascading purges to a store.

A purge plans every child table against the *unpurged* parent: the doomed
parent keys are computed once from the parent's current version and written
to the run folder, so rewriting the parent cannot change what the children
lose.  Child tables are rewritten before their parent.  ``rows_before`` comes
from file footers and ``rows_after`` from the rewrite job itself, so a purge
reads each table once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from coldvault.operators import retention
from coldvault.operators.selection import children_of
from coldvault.plans import transfer
from coldvault.policy import Catalog
from coldvault.sources.store import TableStore


def _counted_rewrite(source: TableStore, target: TableStore, name: str, purge, doomed) -> dict:
    """Write the rows of ``name`` that ``purge`` keeps to ``target``.  A table
    without ``doomed`` rows is left as it is."""
    rows = source.read(name)
    before = after = rows.count()  # from the files' footers
    if not doomed(rows).isEmpty():
        after = target.write(name, purge(rows))
    return dict(table_name=name, rows_before=before, rows_deleted=before - after, rows_after=after)


def purge_store(
    source: TableStore,
    target: TableStore,
    catalog: Catalog,
    cutoff,
    roots: Sequence[str],
    children: Sequence[str],
    store_side: str,
    keys_folder: str,
    table_names: dict[str, str] | None = None,
    parallelism: int = 8,
) -> list[dict]:
    """Purge ``roots`` and ``children`` of ``source`` into ``target``.

    ``table_names`` maps a policy name to the table's name in this store (the
    archive names ``shop_orders`` ``archived_orders``).  Returns one report
    row per table: ``table_name``, ``rows_before``, ``rows_deleted``,
    ``rows_after``, children first.
    """
    names = table_names or {}
    report = []
    parents = {catalog.policy(c).parent for c in children}
    doomed = {}
    for parent in parents:
        policy = catalog.policy(parent)
        keys = retention.doomed_parent_keys(source.read(names.get(parent, parent)), policy, cutoff, store_side)
        path = f"{keys_folder}/{parent}"
        keys.write.parquet(path)
        doomed[parent] = source.spark.read.parquet(path)

    def purge_child(child: str) -> dict:
        policy = catalog.policy(child)
        return _counted_rewrite(
            source, target, names.get(child, child),
            lambda df: retention.purge_children(df, doomed[policy.parent], policy),
            lambda df: children_of(df, doomed[policy.parent], policy),
        )

    def purge_root(root: str) -> dict:
        policy = catalog.policy(root)
        return _counted_rewrite(
            source, target, names.get(root, root),
            lambda df: retention.purge_roots(df, policy.time_col, cutoff, store_side),
            lambda df: df.where(retention.doomed_roots(df, policy.time_col, cutoff, store_side)),
        )

    # Children and the roots nobody depends on go together; parents go last.
    def purge(name: str) -> dict:
        return purge_child(name) if name in children else purge_root(name)

    for wave in ([*children, *(r for r in roots if r not in parents)], [r for r in roots if r in parents]):
        report += transfer.concurrently(wave, purge, parallelism)
    return report


def preview_store(
    source: TableStore,
    catalog: Catalog,
    cutoff,
    roots: Sequence[str],
    children: Sequence[str],
    store_side: str,
    table_names: dict[str, str] | None = None,
) -> list[tuple[str, DataFrame]]:
    """Per-table ``row_count`` frames of what ``purge_store`` would delete."""
    names = table_names or {}
    frames = []
    doomed = {}
    for child in children:
        policy = catalog.policy(child)
        if policy.parent not in doomed:
            parent_policy = catalog.policy(policy.parent)
            doomed[policy.parent] = retention.doomed_parent_keys(
                source.read(names.get(policy.parent, policy.parent)), parent_policy, cutoff, store_side
            )
        table = names.get(child, child)
        frames.append((table, retention.preview_children(source.read(table), doomed[policy.parent], policy)))
    for root in roots:
        policy = catalog.policy(root)
        table = names.get(root, root)
        frames.append((table, retention.preview_roots(source.read(table), policy.time_col, cutoff, store_side)))
    return frames
