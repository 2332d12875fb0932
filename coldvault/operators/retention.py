"""Cascading purges at a cutoff.

The live purge removes roots created strictly before the cutoff and child
rows whose parent was; the archive purge removes archived roots created
strictly after it and their children.  Both are strict, so rows exactly at
the cutoff, NULL times, NULL links and orphans stay on both sides.  Each
function returns the *surviving* rows; the caller writes them as the table's
next version.  Previews count with the same predicates, so a dry run and the
purge cannot drift apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from coldvault.functions.predicates import after_cutoff, before_cutoff, survives
from coldvault.operators import reports
from coldvault.operators.selection import children_of, parent_keys_by_cutoff
from coldvault.policy import TablePolicy

LIVE = "live"
ARCHIVE = "archive"


def _side(store_side: str) -> str:
    if store_side == LIVE:
        return "before"
    if store_side == ARCHIVE:
        return "after"
    raise ValueError("store side must be 'live' or 'archive'")


def doomed_roots(df: DataFrame, time_col: str, cutoff, store_side: str):
    """The delete predicate of a root table on one side of the cutoff."""
    if _side(store_side) == "before":
        return before_cutoff(df, time_col, cutoff)
    return after_cutoff(df, time_col, cutoff)


def purge_roots(df: DataFrame, time_col: str, cutoff, store_side: str = LIVE) -> DataFrame:
    """Root rows that survive the purge (NULL times survive)."""
    return df.where(survives(doomed_roots(df, time_col, cutoff, store_side)))


def doomed_parent_keys(parent: DataFrame, parent_policy: TablePolicy, cutoff, store_side: str = LIVE) -> DataFrame:
    """Distinct keys of the parents the purge removes, judged on the unpurged parent."""
    return parent_keys_by_cutoff(parent, parent_policy, cutoff, _side(store_side))


def purge_children(child: DataFrame, doomed_keys: DataFrame, child_policy: TablePolicy) -> DataFrame:
    """Child rows that survive: those whose link matches no doomed parent key."""
    return children_of(child, doomed_keys, child_policy, how="left_anti")


def preview_roots(df: DataFrame, time_col: str, cutoff, store_side: str = LIVE) -> DataFrame:
    """One row, ``row_count``: root rows the purge would delete."""
    return reports.row_count(df.where(doomed_roots(df, time_col, cutoff, store_side)))


def preview_children(child: DataFrame, doomed_keys: DataFrame, child_policy: TablePolicy) -> DataFrame:
    """One row, ``row_count``: child rows the purge would delete (pre-aggregated per parent)."""
    return reports.count_children_of(child, doomed_keys, child_policy.child_cols, child_policy.parent_cols)
