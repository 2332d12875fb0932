"""Bringing archived orders back into the live store.

A restored row is one that the live store lacks; rows that are live already are
neither changed nor repeated, and the archive keeps everything.  What is restored is
decided once and written to the run folder.  Child rows are added before their
parents, so a parent that is live has all of its restored children.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldvault.functions.predicates import in_tenants
from coldvault.operators import merge
from coldvault.operators.selection import children_of
from coldvault.plans import transfer
from coldvault.policy import Catalog, TablePolicy
from coldvault.sources.store import TableStore


def _absent(live: DataFrame, archived: DataFrame, policy: TablePolicy) -> DataFrame:
    if policy.keyed:
        return merge.absent_rows(live, archived, policy.key)
    return merge.append_keyless(live, archived, policy.child_cols)


def restore_tenants(
    archive: TableStore, live: TableStore, catalog: Catalog, root: str, tenants: tuple[int, ...], folder: str
) -> DataFrame:
    """Restore the rows of ``root`` that belong to ``tenants``, with their children.

    Returns the restored rows of ``root`` as archived, with ``restored_<child>``,
    the number of rows added for each child table that the archive holds.  A
    stopped run goes on with the same ``folder``.
    """
    spark, policy = live.spark, catalog.policy(root)
    children = [c for c in catalog.children_of(root) if archive.has(c.archive_table) and live.has(c.name)]
    staged = {}

    def stage(part: TablePolicy, select) -> None:
        path = f"{folder}/{part.name}"
        if transfer.is_written(spark, path):
            staged[part.name] = transfer.staged_before(spark, path, part)
        else:
            rows = _absent(live.read(part.name), select(archive.read(part.archive_table)), part)
            staged[part.name] = transfer.stage(spark, path, rows, part)

    stage(policy, lambda rows: rows.where(in_tenants(policy.tenant_col, tenants)))
    parents = staged[root].rows
    for child in children:
        stage(child, lambda rows, child=child: children_of(rows, parents, child))
    for child in children:
        transfer.insert(live, child.name, staged[child.name])
    transfer.insert(live, root, staged[root])

    out = parents.drop(merge.COPIES, merge.CLASH)
    for child in children:
        count = f"restored_{child.name}"
        per_parent = staged[child.name].rows.groupBy(*child.child_cols).agg(F.sum(merge.COPIES).alias(count))
        renamed = per_parent.toDF(*child.parent_cols, count)
        out = out.join(renamed, child.parent_cols, "left").withColumn(count, F.coalesce(count, F.lit(0)).cast("bigint"))
    return out
