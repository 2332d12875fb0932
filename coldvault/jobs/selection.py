"""Selection jobs: which live or archived rows an archive run or purge takes.

The window is closed at both ends and a date-only bound means midnight, so a
row on the end day after 00:00:00 is outside.  NULL times and tenants never
match; child rows follow their parent order and are returned once however
often the order is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldvault.jobs.common import (
    CATALOG,
    CUTOFF,
    LIVE_TABLES,
    TENANTS,
    WINDOW_END,
    WINDOW_START,
    archive_store,
    default_spec,
    live_store,
)
from coldvault.operators import reports, selection
from coldvault.policy import CHILD, ROOT

ORDERS_IN_WINDOW_SQL = """
SELECT * FROM shop_orders
WHERE created_at BETWEEN TIMESTAMP '2025-07-01 00:00:00' AND TIMESTAMP '2026-07-01 00:00:00'
"""

ORDERS_OF_TENANTS_SQL = """
SELECT * FROM shop_orders
WHERE created_at BETWEEN TIMESTAMP '2025-07-01 00:00:00' AND TIMESTAMP '2026-07-01 00:00:00'
  AND shop_id IN (2444, 2023, 1789)
"""

ORDERS_BEFORE_CUTOFF_SQL = """
SELECT * FROM shop_orders WHERE created_at < TIMESTAMP '2025-07-01 00:00:00'
"""

ORDERS_AFTER_CUTOFF_SQL = """
SELECT * FROM archived_orders WHERE created_at > TIMESTAMP '2025-07-01 00:00:00'
"""

ITEMS_OF_WINDOW_ORDERS_SQL = """
SELECT * FROM order_items
WHERE order_id IN (
  SELECT id FROM shop_orders
  WHERE created_at BETWEEN TIMESTAMP '2025-07-01 00:00:00' AND TIMESTAMP '2026-07-01 00:00:00')
"""

ITEMS_OF_TENANT_ORDERS_SQL = """
SELECT * FROM order_items
WHERE order_id IN (
  SELECT id FROM shop_orders
  WHERE created_at BETWEEN TIMESTAMP '2025-07-01 00:00:00' AND TIMESTAMP '2026-07-01 00:00:00'
    AND shop_id IN (2444, 2023, 1789))
"""

LOGS_BY_CUTOFF_SQL = """
SELECT * FROM order_logs
WHERE order_id IN (SELECT id FROM shop_orders WHERE created_at < TIMESTAMP '2025-07-01 00:00:00')
"""

EXEMPT_ROOT_SELECTION_SQL = """
SELECT * FROM activity_log
WHERE created_at BETWEEN TIMESTAMP '2025-07-01 00:00:00' AND TIMESTAMP '2026-07-01 00:00:00'
"""

CALLS_OF_TENANTS_SQL = """
SELECT * FROM call_histories
WHERE created_at BETWEEN TIMESTAMP '2025-07-01 00:00:00' AND TIMESTAMP '2026-07-01 00:00:00'
  AND shop_id IN (2444, 2023, 1789)
"""

SCAN_SNAPSHOT_TABLE_SQL = "SELECT * FROM shops"

SELECT_SLICE_SQL = """
WITH sel_orders AS (
  SELECT * FROM shop_orders
  WHERE created_at BETWEEN TIMESTAMP '2025-07-01 00:00:00' AND TIMESTAMP '2026-07-01 00:00:00'
    AND shop_id IN (2444, 2023, 1789))
SELECT 'shops' AS table_name, id, COUNT(*) AS copies FROM shops GROUP BY id
UNION ALL
SELECT 'shop_orders', id, COUNT(*) FROM sel_orders GROUP BY id
UNION ALL
SELECT 'call_histories', id, COUNT(*) FROM call_histories
WHERE created_at BETWEEN TIMESTAMP '2025-07-01 00:00:00' AND TIMESTAMP '2026-07-01 00:00:00'
  AND shop_id IN (2444, 2023, 1789)
GROUP BY id
UNION ALL
SELECT 'activity_log', id, COUNT(*) FROM activity_log
WHERE created_at BETWEEN TIMESTAMP '2025-07-01 00:00:00' AND TIMESTAMP '2026-07-01 00:00:00'
GROUP BY id
UNION ALL
SELECT 'order_items', id, COUNT(*) FROM order_items WHERE order_id IN (SELECT id FROM sel_orders) GROUP BY id
UNION ALL
SELECT 'order_logs', id, COUNT(*) FROM order_logs WHERE order_id IN (SELECT id FROM sel_orders) GROUP BY id
"""

COUNT_SELECTED_SQL = """
WITH sel_orders AS (
  SELECT * FROM shop_orders
  WHERE created_at BETWEEN TIMESTAMP '2025-07-01 00:00:00' AND TIMESTAMP '2026-07-01 00:00:00'
    AND shop_id IN (2444, 2023, 1789))
SELECT 'shops' AS table_name, COUNT(*) AS row_count FROM shops
UNION ALL SELECT 'shop_orders', COUNT(*) FROM sel_orders
UNION ALL SELECT 'order_items', COUNT(*) FROM order_items WHERE order_id IN (SELECT id FROM sel_orders)
UNION ALL SELECT 'order_logs', COUNT(*) FROM order_logs WHERE order_id IN (SELECT id FROM sel_orders)
UNION ALL SELECT 'order_metas', COUNT(*) FROM order_metas WHERE order_id IN (SELECT id FROM sel_orders)
UNION ALL SELECT 'activity_log', COUNT(*) FROM activity_log
  WHERE created_at BETWEEN TIMESTAMP '2025-07-01 00:00:00' AND TIMESTAMP '2026-07-01 00:00:00'
UNION ALL SELECT 'call_histories', COUNT(*) FROM call_histories
  WHERE created_at BETWEEN TIMESTAMP '2025-07-01 00:00:00' AND TIMESTAMP '2026-07-01 00:00:00'
    AND shop_id IN (2444, 2023, 1789)
"""

COUNT_DESTINATION_SQL = """
WITH sel_orders AS (
  SELECT id FROM shop_orders
  WHERE created_at BETWEEN TIMESTAMP '2025-07-01 00:00:00' AND TIMESTAMP '2026-07-01 00:00:00'
    AND shop_id IN (2444, 2023, 1789))
SELECT 'archived_orders' AS table_name, COUNT(DISTINCT id) AS row_count
FROM (SELECT id FROM archived_orders UNION ALL SELECT id FROM sel_orders)
UNION ALL
SELECT 'archived_order_items', COUNT(DISTINCT id)
FROM (SELECT id FROM archived_order_items
      UNION ALL SELECT id FROM order_items WHERE order_id IN (SELECT id FROM sel_orders))
"""

BATCH_PROGRESS_SQL = """
WITH per_batch AS (
  SELECT CAST(FLOOR(id / 10000) AS BIGINT) AS batch, COUNT(*) AS rows
  FROM shop_orders
  WHERE created_at BETWEEN TIMESTAMP '2025-07-01 00:00:00' AND TIMESTAMP '2026-07-01 00:00:00'
    AND shop_id IN (2444, 2023, 1789) AND id IS NOT NULL
  GROUP BY 1)
SELECT batch, rows,
       CAST(SUM(rows) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS moved_total,
       CAST(SUM(rows) OVER () AS BIGINT) AS total
FROM per_batch
"""

LOAD_TABLE_SET_SQL = None


def _live(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return live_store(spark, base_dir).read(name)


def _root(name: str):
    return CATALOG.policy(name)


def orders_in_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live orders created inside the archive window."""
    return selection.filter_window(_live(spark, base_dir, "shop_orders"), "created_at", WINDOW_START, WINDOW_END)


def orders_of_tenants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live orders inside the window that belong to the named shops."""
    return selection.select_root(_live(spark, base_dir, "shop_orders"), _root("shop_orders"), WINDOW_START, WINDOW_END, TENANTS)


def orders_before_cutoff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live orders created strictly before the cutoff: due to leave the live store."""
    return selection.filter_before_cutoff(_live(spark, base_dir, "shop_orders"), "created_at", CUTOFF)


def orders_after_cutoff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archived orders created strictly after the cutoff: too new for the archive."""
    archived = archive_store(spark, base_dir).read("archived_orders")
    return selection.filter_after_cutoff(archived, "created_at", CUTOFF)


def items_of_window_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order items whose order was created in the window, whatever the item's own time."""
    live = live_store(spark, base_dir)
    return selection.children_in_window(
        live.read("order_items"), live.read("shop_orders"), CATALOG.policy("order_items"), _root("shop_orders"),
        WINDOW_START, WINDOW_END,
    )


def items_of_tenant_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order items whose order was created in the window by one of the named shops."""
    live = live_store(spark, base_dir)
    return selection.children_of_tenants(
        live.read("order_items"), live.read("shop_orders"), CATALOG.policy("order_items"), _root("shop_orders"),
        WINDOW_START, WINDOW_END, TENANTS,
    )


def logs_by_cutoff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order log rows whose order was created strictly before the cutoff."""
    live = live_store(spark, base_dir)
    return selection.children_by_cutoff(
        live.read("order_logs"), live.read("shop_orders"), CATALOG.policy("order_logs"), _root("shop_orders"),
        CUTOFF, "before",
    )


def exempt_root_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """activity_log rows in the window; the tenant list does not apply to it."""
    return selection.select_root(_live(spark, base_dir, "activity_log"), _root("activity_log"), WINDOW_START, WINDOW_END, TENANTS)


def calls_of_tenants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Call history rows of the named shops created in the window (every captured version)."""
    return selection.select_root(
        _live(spark, base_dir, "call_histories"), _root("call_histories"), WINDOW_START, WINDOW_END, TENANTS
    )


def scan_snapshot_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The snapshot table ``shops`` whole, as the archiver copies it."""
    return _live(spark, base_dir, "shops")


def _selection_frames(spark: SparkSession, base_dir: str, spec):
    live = live_store(spark, base_dir)
    tables = {n: live.read(n) for n in LIVE_TABLES}
    keys = {
        "shop_orders": selection.selected_parent_keys(
            tables["shop_orders"], _root("shop_orders"), spec.start, spec.end, spec.tenants
        )
    }
    return tables, keys


def select_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per keyed live table, the ids an archive run selects and how many stored rows each has."""
    spec = default_spec()
    tables, keys = _selection_frames(spark, base_dir, spec)
    frames = []
    for name in ("shops", "shop_orders", "call_histories", "activity_log", "order_items", "order_logs"):
        rows = selection.select_rows(tables, CATALOG, name, spec, parent_keys=keys)
        frames.append((name, rows.groupBy("id").agg(F.count(F.lit(1)).alias("copies"))))
    return reports.union_labelled(frames)


def count_selected(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per live table, the number of stored rows an archive run is due to move."""
    spec = default_spec()
    tables, keys = _selection_frames(spark, base_dir, spec)
    frames = []
    for name in LIVE_TABLES:
        policy = CATALOG.policy(name)
        if policy.kind == CHILD:
            counted = reports.count_children_of(
                tables[name], keys[policy.parent], policy.child_cols, policy.parent_cols
            )
        else:
            counted = reports.row_count(selection.select_rows(tables, CATALOG, name, spec, parent_keys=keys))
        frames.append((name, counted))
    return reports.union_labelled(frames)


def count_destination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive table sizes once the selection is upserted: distinct ids in the
    archive table or among the selected ids."""
    spec = default_spec()
    tables, keys = _selection_frames(spark, base_dir, spec)
    archive = archive_store(spark, base_dir)
    frames = []
    for live_name in ("shop_orders", "order_items"):
        policy = CATALOG.policy(live_name)
        incoming = selection.select_rows(tables, CATALOG, live_name, spec, parent_keys=keys).select("id")
        existing = archive.read(policy.archive_table).select("id")
        ids = existing.unionByName(incoming)
        frames.append((policy.archive_table, ids.agg(F.count_distinct("id").alias("row_count"))))
    return reports.union_labelled(frames)


def batch_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Selected orders cut into id batches of 10,000 with running progress."""
    selected = orders_of_tenants(spark, base_dir)
    return reports.batch_progress(selected, "id", 10_000)


def load_table_set(spark: SparkSession, base_dir: str, include=(), exclude=("order_metas",)) -> DataFrame:
    """Open live tables by name (all when none are named) minus the excluded
    ones; an unknown name fails before any data is read."""
    from coldvault.sources.tables import load_tables

    opened = load_tables(live_store(spark, base_dir), CATALOG, include=include, exclude=exclude)
    rows = [(name, len(df.columns)) for name, df in opened.items()]
    return spark.createDataFrame(rows, "table_name string, column_count int")
