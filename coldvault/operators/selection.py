"""Selecting the rows an archive run or a purge acts on.

Roots are filtered by their own time column (and tenant); children follow
their parent through a semi-join, so a child row is returned once however
often its parent row is stored, and orphans and NULL links are never
returned.  Every function returns a lazy DataFrame with only the input
table's columns.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldvault.functions.predicates import after_cutoff, all_of, before_cutoff, in_tenants, in_window
from coldvault.operators.joins import key_join
from coldvault.policy import CHILD, EXCLUDED, ROOT, SNAPSHOT, ArchiveSpec, Catalog, TablePolicy


def filter_window(df: DataFrame, time_col: str, start, end) -> DataFrame:
    return df.where(in_window(df, time_col, start, end))


def filter_tenants(df: DataFrame, tenant_col: str | None, tenants) -> DataFrame:
    cond = in_tenants(tenant_col, tenants)
    return df if cond is None else df.where(cond)


def filter_before_cutoff(df: DataFrame, time_col: str, cutoff) -> DataFrame:
    return df.where(before_cutoff(df, time_col, cutoff))


def filter_after_cutoff(df: DataFrame, time_col: str, cutoff) -> DataFrame:
    return df.where(after_cutoff(df, time_col, cutoff))


def select_root(df: DataFrame, policy: TablePolicy, start, end, tenants=()) -> DataFrame:
    """Root rows with their own time in ``[start, end]`` and, unless the table
    is tenant-exempt, their tenant in ``tenants`` (empty: every tenant)."""
    tenant_col = policy.tenant_col if policy.tenant_col in df.columns else None
    return df.where(all_of([in_window(df, policy.time_col, start, end), in_tenants(tenant_col, tenants)]))


def selected_parent_keys(parent: DataFrame, policy: TablePolicy, start, end, tenants=()) -> DataFrame:
    """Distinct keys of the selected parent rows."""
    return select_root(parent, policy, start, end, tenants).select(*policy.key).distinct()


def children_of(
    child: DataFrame,
    parent_keys: DataFrame,
    policy: TablePolicy,
    how: str = "left_semi",
) -> DataFrame:
    """Child rows whose link matches a parent key (``left_anti``: does not match).

    ``parent_keys`` holds the parent key columns named as in the parent table.
    """
    return key_join(child, parent_keys, policy.child_cols, policy.parent_cols, how=how)


def children_in_window(child, parent, child_policy, parent_policy, start, end):
    keys = selected_parent_keys(parent, parent_policy, start, end)
    return children_of(child, keys, child_policy)


def children_of_tenants(child, parent, child_policy, parent_policy, start, end, tenants):
    keys = selected_parent_keys(parent, parent_policy, start, end, tenants)
    return children_of(child, keys, child_policy)


def parent_keys_by_cutoff(parent: DataFrame, policy: TablePolicy, cutoff, side: str) -> DataFrame:
    """Keys of parent rows strictly ``before`` or strictly ``after`` the cutoff."""
    if side == "before":
        rows = filter_before_cutoff(parent, policy.time_col, cutoff)
    elif side == "after":
        rows = filter_after_cutoff(parent, policy.time_col, cutoff)
    else:
        raise ValueError("side must be 'before' or 'after'")
    return rows.select(*policy.key).distinct()


def children_by_cutoff(child, parent, child_policy, parent_policy, cutoff, side):
    keys = parent_keys_by_cutoff(parent, parent_policy, cutoff, side)
    return children_of(child, keys, child_policy)


def select_rows(
    tables: Mapping[str, DataFrame],
    catalog: Catalog,
    name: str,
    spec: ArchiveSpec,
    parent_keys: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """The rows of table ``name`` that an archive run with ``spec`` selects.

    ``parent_keys`` may carry already materialized parent key sets by parent
    name; otherwise they are derived from ``tables``.
    """
    policy = catalog.policy(name)
    df = tables[name]
    if policy.kind == ROOT:
        return select_root(df, policy, spec.start, spec.end, spec.tenants)
    if policy.kind == CHILD:
        parent_policy = catalog.policy(policy.parent)
        if parent_keys and policy.parent in parent_keys:
            keys = parent_keys[policy.parent]
        else:
            keys = selected_parent_keys(tables[policy.parent], parent_policy, spec.start, spec.end, spec.tenants)
        return children_of(df, keys, policy)
    if policy.kind == SNAPSHOT:
        return df
    if policy.kind == EXCLUDED:
        return df.limit(0)
    raise ValueError(policy.kind)
