"""Exchanges between the live store and the archive that lose no row.

``rebalance`` splits both stores at a cutoff: what is old goes to the archive and
what the archive should not hold yet returns.  ``rescue_children`` sends live child
rows after parents that were archived without them.  Both are made of single-table
transfers, so a row leaves a store only after it was read back from the other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from coldvault.operators import retention
from coldvault.operators.selection import children_of
from coldvault.plans import transfer
from coldvault.policy import Catalog
from coldvault.sources.store import TableStore


def _rows(store: TableStore, table: str) -> int:
    return store.read(table).count() if store.has(table) else 0


def rebalance(
    live: TableStore, archive: TableStore, catalog: Catalog, cutoff, roots: Sequence[str], children: Sequence[str], folder: str
) -> list[dict]:
    """Move rows that a purge of either store would delete to the other store.

    Live rows before ``cutoff`` (children by their parent) replace archived rows
    with their key; then archived rows after it return unless they are live.
    Returns per ``store`` and table ``rows_before``, ``rows_removed``,
    ``rows_added`` and ``rows_after``.
    """
    parents = {catalog.policy(c).parent for c in children}
    waves = [[*children, *(r for r in roots if r not in parents)], [r for r in roots if r in parents]]
    order = [name for wave in waves for name in wave]
    archived = {name: catalog.policy(name).archive_table for name in order}
    same = {name: name for name in order}
    before = {("live", n): _rows(live, n) for n in order} | {("archive", n): _rows(archive, archived[n]) for n in order}

    def send(side: str, giver: TableStore, given: dict, receiver: TableStore, received: dict) -> dict[str, int]:
        keys: dict[str, DataFrame] = {}
        for parent in parents:
            path = f"{folder}/{side}/keys/{parent}"
            if not transfer.is_written(giver.spark, path):
                old = retention.doomed_parent_keys(giver.read(given[parent]), catalog.policy(parent), cutoff, side)
                old.write.mode("overwrite").parquet(path)
            keys[parent] = giver.spark.read.parquet(path)

        def send_table(name: str) -> int:
            policy = catalog.policy(name)
            rows = giver.read(given[name])
            doomed = None
            if name in children:
                selected = children_of(rows, keys[policy.parent], policy)
            else:
                doomed = retention.doomed_roots(rows, policy.time_col, cutoff, side)
                selected = rows.where(doomed)
            return transfer.move(
                giver, given[name], receiver, received[name], selected, policy, f"{folder}/{side}/{name}",
                replace=side == retention.LIVE, only=doomed)

        # Child rows leave before their parents.
        return {name: n for wave in waves for name, n in zip(wave, transfer.concurrently(wave, send_table))}

    removed = {("live", n): r for n, r in send(retention.LIVE, live, same, archive, archived).items()}
    removed |= {("archive", n): r for n, r in send(retention.ARCHIVE, archive, archived, live, same).items()}
    report = []
    for store, name in before:
        after = _rows(live, name) if store == "live" else _rows(archive, archived[name])
        gone = removed[store, name]
        report.append(dict(
            store=store, table_name=name, rows_before=before[store, name], rows_removed=gone,
            rows_added=after - before[store, name] + gone, rows_after=after))
    return report


def rescue_children(live: TableStore, archive: TableStore, catalog: Catalog, parent: str, folder: str) -> list[dict]:
    """Move live child rows whose parent only the archive holds.

    Rows without a parent in either store stay, as do rows with a NULL link.
    Returns per child table ``moved_rows``, ``live_rows_after`` and
    ``archive_rows_after``.
    """
    policy = catalog.policy(parent)
    report = []
    for child in catalog.children_of(parent):
        if not live.has(child.name):
            continue
        rows = live.read(child.name)
        archived = children_of(rows, archive.read(policy.archive_table), child)
        stranded = children_of(archived, live.read(parent), child, how="left_anti")
        moved = transfer.move(
            live, child.name, archive, child.archive_table, stranded, child, f"{folder}/{child.name}")
        report.append(dict(
            table_name=child.name, moved_rows=moved, live_rows_after=_rows(live, child.name),
            archive_rows_after=_rows(archive, child.archive_table)))
    return report
