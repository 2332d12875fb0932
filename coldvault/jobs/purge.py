"""Purge, preview and census jobs on the shop stores.

The live purge removes ``shop_orders``, ``call_histories`` and
``activity_log`` rows created strictly before the cutoff, and the
``order_items``, ``order_logs`` and ``order_metas`` rows of orders created
strictly before it.  The archive purge removes archived orders created
strictly after the cutoff and their archived items.  Purged tables are
written as new versions in a run folder; the inputs are never changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coldvault.jobs.common import (
    ARCHIVE_TABLES,
    CATALOG,
    CONTROL_TABLES,
    CUTOFF,
    LIVE_TABLES,
    PURGE_CHILDREN,
    PURGE_ROOTS,
    archive_store,
    control_store,
    live_store,
    run_folder,
)
from coldvault.operators import reports, retention
from coldvault.plans.purge import preview_store, purge_store
from coldvault.sources.store import TableStore

# The archive store names two tables differently from the live store.
ARCHIVE_NAMES = {"shop_orders": "archived_orders", "order_items": "archived_order_items"}

PURGE_LIVE_ROOTS_SQL = """
SELECT * FROM shop_orders
WHERE NOT coalesce(created_at < TIMESTAMP '2025-07-01 00:00:00', false)
"""

PURGE_LIVE_CHILDREN_SQL = """
SELECT * FROM order_items
WHERE order_id IS NULL
   OR order_id NOT IN (SELECT id FROM shop_orders
                       WHERE created_at < TIMESTAMP '2025-07-01 00:00:00' AND id IS NOT NULL)
"""

PURGE_ARCHIVE_ROOTS_SQL = """
SELECT * FROM archived_orders
WHERE NOT coalesce(created_at > TIMESTAMP '2025-07-01 00:00:00', false)
"""

PURGE_ARCHIVE_CHILDREN_SQL = """
SELECT * FROM archived_order_items
WHERE order_id IS NULL
   OR order_id NOT IN (SELECT id FROM archived_orders
                       WHERE created_at > TIMESTAMP '2025-07-01 00:00:00' AND id IS NOT NULL)
"""

PREVIEW_LIVE_PURGE_SQL = """
WITH doomed AS (SELECT DISTINCT id FROM shop_orders WHERE created_at < TIMESTAMP '2025-07-01 00:00:00')
SELECT 'shop_orders' AS table_name, COUNT(*) AS row_count FROM shop_orders
  WHERE created_at < TIMESTAMP '2025-07-01 00:00:00'
UNION ALL SELECT 'call_histories', COUNT(*) FROM call_histories WHERE created_at < TIMESTAMP '2025-07-01 00:00:00'
UNION ALL SELECT 'activity_log', COUNT(*) FROM activity_log WHERE created_at < TIMESTAMP '2025-07-01 00:00:00'
UNION ALL SELECT 'order_items', COUNT(*) FROM order_items WHERE order_id IN (SELECT id FROM doomed)
UNION ALL SELECT 'order_logs', COUNT(*) FROM order_logs WHERE order_id IN (SELECT id FROM doomed)
UNION ALL SELECT 'order_metas', COUNT(*) FROM order_metas WHERE order_id IN (SELECT id FROM doomed)
"""

PREVIEW_ARCHIVE_PURGE_SQL = """
SELECT 'archived_orders' AS table_name, COUNT(*) AS row_count FROM archived_orders
  WHERE created_at > TIMESTAMP '2025-07-01 00:00:00'
UNION ALL
SELECT 'archived_order_items', COUNT(*) FROM archived_order_items
  WHERE order_id IN (SELECT id FROM archived_orders WHERE created_at > TIMESTAMP '2025-07-01 00:00:00')
"""

LIVE_PURGE_SQL = """
WITH doomed AS (SELECT DISTINCT id FROM shop_orders WHERE created_at < TIMESTAMP '2025-07-01 00:00:00'),
counts AS (
  SELECT 'shop_orders' AS table_name, COUNT(*) AS rows_before,
         COUNT(*) FILTER (WHERE created_at < TIMESTAMP '2025-07-01 00:00:00') AS rows_deleted FROM shop_orders
  UNION ALL SELECT 'call_histories', COUNT(*),
         COUNT(*) FILTER (WHERE created_at < TIMESTAMP '2025-07-01 00:00:00') FROM call_histories
  UNION ALL SELECT 'activity_log', COUNT(*),
         COUNT(*) FILTER (WHERE created_at < TIMESTAMP '2025-07-01 00:00:00') FROM activity_log
  UNION ALL SELECT 'order_items', COUNT(*),
         COUNT(*) FILTER (WHERE order_id IN (SELECT id FROM doomed)) FROM order_items
  UNION ALL SELECT 'order_logs', COUNT(*),
         COUNT(*) FILTER (WHERE order_id IN (SELECT id FROM doomed)) FROM order_logs
  UNION ALL SELECT 'order_metas', COUNT(*),
         COUNT(*) FILTER (WHERE order_id IN (SELECT id FROM doomed)) FROM order_metas)
SELECT table_name, rows_before, rows_deleted, rows_before - rows_deleted AS rows_after FROM counts
"""

ARCHIVE_PURGE_SQL = """
WITH doomed AS (SELECT DISTINCT id FROM archived_orders WHERE created_at > TIMESTAMP '2025-07-01 00:00:00'),
counts AS (
  SELECT 'archived_orders' AS table_name, COUNT(*) AS rows_before,
         COUNT(*) FILTER (WHERE created_at > TIMESTAMP '2025-07-01 00:00:00') AS rows_deleted FROM archived_orders
  UNION ALL SELECT 'archived_order_items', COUNT(*),
         COUNT(*) FILTER (WHERE order_id IN (SELECT id FROM doomed)) FROM archived_order_items)
SELECT table_name, rows_before, rows_deleted, rows_before - rows_deleted AS rows_after FROM counts
"""

SPLIT_AT_CUTOFF_SQL = f"""
SELECT 'live' AS store, * FROM ({LIVE_PURGE_SQL})
UNION ALL
SELECT 'archive' AS store, * FROM ({ARCHIVE_PURGE_SQL})
"""

PURGE_AUDIT_SQL = """
WITH doomed AS (SELECT DISTINCT id FROM shop_orders WHERE created_at < TIMESTAMP '2025-07-01 00:00:00'),
counts AS (
  SELECT 'shop_orders' AS table_name, COUNT(*) AS rows_before,
         COUNT(*) FILTER (WHERE created_at < TIMESTAMP '2025-07-01 00:00:00') AS rows_deleted FROM shop_orders
  UNION ALL SELECT 'call_histories', COUNT(*),
         COUNT(*) FILTER (WHERE created_at < TIMESTAMP '2025-07-01 00:00:00') FROM call_histories
  UNION ALL SELECT 'activity_log', COUNT(*),
         COUNT(*) FILTER (WHERE created_at < TIMESTAMP '2025-07-01 00:00:00') FROM activity_log
  UNION ALL SELECT 'order_items', COUNT(*),
         COUNT(*) FILTER (WHERE order_id IN (SELECT id FROM doomed)) FROM order_items
  UNION ALL SELECT 'order_logs', COUNT(*),
         COUNT(*) FILTER (WHERE order_id IN (SELECT id FROM doomed)) FROM order_logs
  UNION ALL SELECT 'order_metas', COUNT(*),
         COUNT(*) FILTER (WHERE order_id IN (SELECT id FROM doomed)) FROM order_metas)
SELECT table_name, rows_before, rows_before - rows_deleted AS rows_after, rows_deleted,
       rows_deleted AS previewed, true AS agrees
FROM counts
"""

CENSUS_ALL_SQL = """
SELECT 'shops' AS table_name, COUNT(*) AS row_count FROM shops
UNION ALL SELECT 'shop_orders', COUNT(*) FROM shop_orders
UNION ALL SELECT 'order_items', COUNT(*) FROM order_items
UNION ALL SELECT 'order_logs', COUNT(*) FROM order_logs
UNION ALL SELECT 'order_metas', COUNT(*) FROM order_metas
UNION ALL SELECT 'activity_log', COUNT(*) FROM activity_log
UNION ALL SELECT 'call_histories', COUNT(*) FROM call_histories
UNION ALL SELECT 'archived_orders', COUNT(*) FROM archived_orders
UNION ALL SELECT 'archived_order_items', COUNT(*) FROM archived_order_items
UNION ALL SELECT 'archive_schedules', COUNT(*) FROM archive_schedules
UNION ALL SELECT 'run_events', COUNT(*) FROM run_events
"""

CENSUS_TRANSACTIONAL_SQL = """
SELECT 'shop_orders' AS table_name, COUNT(*) AS row_count FROM shop_orders
UNION ALL SELECT 'call_histories', COUNT(*) FROM call_histories
UNION ALL SELECT 'activity_log', COUNT(*) FROM activity_log
UNION ALL SELECT 'order_items', COUNT(*) FROM order_items
UNION ALL SELECT 'order_logs', COUNT(*) FROM order_logs
UNION ALL SELECT 'order_metas', COUNT(*) FROM order_metas
"""

PURGE_REPORT_SCHEMA = "table_name string, rows_before bigint, rows_deleted bigint, rows_after bigint"


def _single_table_purge(spark: SparkSession, job: str, source: TableStore, table: str, purge) -> DataFrame:
    out = TableStore(spark, root=f"{run_folder(spark, job)}/tables", label="purged tables")
    out.write(table, purge(source.read(table)))
    return out.read(table)


def purge_live_roots(spark: SparkSession, base_dir: str) -> DataFrame:
    """shop_orders after the live purge: orders not created strictly before the cutoff."""
    return _single_table_purge(
        spark, "purge-live-roots", live_store(spark, base_dir), "shop_orders",
        lambda df: retention.purge_roots(df, "created_at", CUTOFF, retention.LIVE),
    )


def purge_live_children(spark: SparkSession, base_dir: str) -> DataFrame:
    """order_items after the live purge, judged against the unpurged orders."""
    live = live_store(spark, base_dir)
    doomed = retention.doomed_parent_keys(live.read("shop_orders"), CATALOG.policy("shop_orders"), CUTOFF, retention.LIVE)
    return _single_table_purge(
        spark, "purge-live-children", live, "order_items",
        lambda df: retention.purge_children(df, doomed, CATALOG.policy("order_items")),
    )


def purge_archive_roots(spark: SparkSession, base_dir: str) -> DataFrame:
    """archived_orders after the archive purge: not created strictly after the cutoff."""
    return _single_table_purge(
        spark, "purge-archive-roots", archive_store(spark, base_dir), "archived_orders",
        lambda df: retention.purge_roots(df, "created_at", CUTOFF, retention.ARCHIVE),
    )


def purge_archive_children(spark: SparkSession, base_dir: str) -> DataFrame:
    """archived_order_items after the archive purge, judged against the unpurged archived orders."""
    archive = archive_store(spark, base_dir)
    doomed = retention.doomed_parent_keys(
        archive.read("archived_orders"), CATALOG.policy("shop_orders"), CUTOFF, retention.ARCHIVE
    )
    return _single_table_purge(
        spark, "purge-archive-children", archive, "archived_order_items",
        lambda df: retention.purge_children(df, doomed, CATALOG.policy("order_items")),
    )


def preview_live_purge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dry run of the live purge: rows each table would lose."""
    frames = preview_store(live_store(spark, base_dir), CATALOG, CUTOFF, PURGE_ROOTS, PURGE_CHILDREN, retention.LIVE)
    return reports.union_labelled(frames)


def preview_archive_purge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dry run of the archive purge: rows each archive table would lose."""
    frames = preview_store(
        archive_store(spark, base_dir), CATALOG, CUTOFF, ("shop_orders",), ("order_items",), retention.ARCHIVE,
        table_names=ARCHIVE_NAMES,
    )
    return reports.union_labelled(frames)


def _purge_live(spark: SparkSession, base_dir: str, folder: str) -> list[dict]:
    live = live_store(spark, base_dir)
    target = live.fork(f"{folder}/live", "purged live store")
    return purge_store(
        live, target, CATALOG, CUTOFF, PURGE_ROOTS, PURGE_CHILDREN, retention.LIVE, f"{folder}/keys/live"
    )


def _purge_archive(spark: SparkSession, base_dir: str, folder: str) -> list[dict]:
    archive = archive_store(spark, base_dir)
    target = archive.fork(f"{folder}/archive", "purged archive store")
    return purge_store(
        archive, target, CATALOG, CUTOFF, ("shop_orders",), ("order_items",), retention.ARCHIVE,
        f"{folder}/keys/archive", table_names=ARCHIVE_NAMES,
    )


def live_purge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cascading purge of the live store at the cutoff; one report row per table."""
    rows = _purge_live(spark, base_dir, run_folder(spark, "live-purge"))
    return spark.createDataFrame(rows, PURGE_REPORT_SCHEMA)


def archive_purge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cascading purge of the archive store at the cutoff; one report row per table."""
    rows = _purge_archive(spark, base_dir, run_folder(spark, "archive-purge"))
    return spark.createDataFrame(rows, PURGE_REPORT_SCHEMA)


def split_at_cutoff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both purges at one cutoff: recent rows stay live, old rows stay archived."""
    folder = run_folder(spark, "split-at-cutoff")
    rows = [dict(store="live", **r) for r in _purge_live(spark, base_dir, folder)]
    rows += [dict(store="archive", **r) for r in _purge_archive(spark, base_dir, folder)]
    return spark.createDataFrame(rows, "store string, " + PURGE_REPORT_SCHEMA)


def purge_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Census before and after the live purge, checked against its dry run."""
    previewed = {r["table_name"]: r["row_count"] for r in preview_live_purge(spark, base_dir).collect()}
    rows = []
    for r in _purge_live(spark, base_dir, run_folder(spark, "purge-audit")):
        deleted = r["rows_before"] - r["rows_after"]
        rows.append(
            (r["table_name"], r["rows_before"], r["rows_after"], deleted, previewed[r["table_name"]],
             deleted == previewed[r["table_name"]])
        )
    return spark.createDataFrame(
        rows,
        "table_name string, rows_before bigint, rows_after bigint, rows_deleted bigint, previewed bigint, agrees boolean",
    )


def census_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count of every table of the live, archive and control stores (0 when empty)."""
    frames = []
    for store, names in (
        (live_store(spark, base_dir), LIVE_TABLES),
        (archive_store(spark, base_dir), ARCHIVE_TABLES),
        (control_store(spark, base_dir), CONTROL_TABLES),
    ):
        frames += [(n, store.read(n)) for n in names]
    return reports.census(frames)


def census_transactional(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count of the six purgeable tables: the roots and the order children."""
    live = live_store(spark, base_dir)
    return reports.census((n, live.read(n)) for n in PURGE_ROOTS + PURGE_CHILDREN)
