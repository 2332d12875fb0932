"""Jobs over the live store and the archive together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldvault.jobs.common import (
    ARCHIVE_TABLES, CATALOG, CUTOFF, PURGE_CHILDREN, PURGE_ROOTS, TENANTS, archive_store, live_store, run_folder,
)
from coldvault.operators.history import across_stores, with_child_totals
from coldvault.plans.erase import Attached, erase_tenants as erase
from coldvault.plans.exchange import rebalance
from coldvault.plans.restore import restore_tenants

# How the activity log names an order it is about.
ORDER_SUBJECT = r"App\Models\Order"

ORDER_HISTORY_SQL = """
WITH o AS (
  SELECT 'live' AS store, id, shop_id, invoice_no, customer_name, customer_phone, status, total_amount, discount, currency,
         created_at, updated_at, deleted_at FROM (SELECT DISTINCT ON (id) * FROM shop_orders)
  UNION ALL
  SELECT 'archive', id, shop_id, invoice_no, customer_name, customer_phone, status, total_amount, discount, currency,
         created_at, updated_at, deleted_at FROM archived_orders WHERE id NOT IN (SELECT id FROM shop_orders)),
i AS (SELECT id, order_id, quantity FROM order_items
      UNION ALL SELECT id, order_id, quantity FROM archived_order_items WHERE id NOT IN (SELECT id FROM order_items)),
n AS (SELECT order_id, COUNT(*) AS items, SUM(quantity) AS units FROM i GROUP BY order_id)
SELECT o.id, o.store, o.* EXCLUDE (id, store), CAST(COALESCE(n.items, 0) AS BIGINT), CAST(COALESCE(n.units, 0) AS BIGINT)
FROM o LEFT JOIN n ON n.order_id = o.id
"""

RESTORE_ORDERS_SQL = """
WITH o AS (SELECT * FROM archived_orders WHERE shop_id IN (2444, 2023, 1789) AND id NOT IN (SELECT id FROM shop_orders)),
i AS (SELECT order_id, COUNT(*) AS n FROM archived_order_items WHERE id NOT IN (SELECT id FROM order_items) GROUP BY order_id)
SELECT o.id, o.shop_id, o.created_at, CAST(COALESCE(i.n, 0) AS BIGINT) AS restored_items FROM o LEFT JOIN i ON i.order_id = o.id
"""

REBALANCE_STORES_SQL = """
WITH cut AS (SELECT TIMESTAMP '2025-07-01 00:00:00' AS t),
-- Live rows that go to the archive.
lo AS (SELECT * FROM shop_orders, cut WHERE created_at < t),
li AS (SELECT * FROM order_items WHERE order_id IN (SELECT id FROM lo)),
-- The archive once they are there, and what it then gives back.
ao AS (SELECT id, created_at FROM archived_orders WHERE id NOT IN (SELECT id FROM lo)
       UNION ALL SELECT DISTINCT id, created_at FROM lo),
ai AS (SELECT id, order_id FROM archived_order_items WHERE id NOT IN (SELECT id FROM li) UNION ALL SELECT id, order_id FROM li),
bo AS (SELECT id FROM ao, cut WHERE created_at > t),
bi AS (SELECT id FROM ai WHERE order_id IN (SELECT id FROM bo)),
r AS (
  SELECT 'live' AS store, 'shop_orders' AS table_name, (SELECT COUNT(*) FROM shop_orders) AS before,
         (SELECT COUNT(*) FROM lo) AS removed,
         (SELECT COUNT(*) FROM bo WHERE id NOT IN (SELECT id FROM shop_orders)) AS added
  UNION ALL SELECT 'live', 'order_items', (SELECT COUNT(*) FROM order_items), (SELECT COUNT(*) FROM li),
         (SELECT COUNT(*) FROM bi WHERE id NOT IN (SELECT id FROM order_items))
  UNION ALL SELECT 'live', 'order_logs', (SELECT COUNT(*) FROM order_logs),
         (SELECT COUNT(*) FROM order_logs WHERE order_id IN (SELECT id FROM lo)), 0
  UNION ALL SELECT 'live', 'order_metas', (SELECT COUNT(*) FROM order_metas),
         (SELECT COUNT(*) FROM order_metas WHERE order_id IN (SELECT id FROM lo)), 0
  UNION ALL SELECT 'live', 'activity_log', (SELECT COUNT(*) FROM activity_log),
         (SELECT COUNT(*) FROM activity_log, cut WHERE created_at < t), 0
  UNION ALL SELECT 'live', 'call_histories', (SELECT COUNT(*) FROM call_histories),
         (SELECT COUNT(*) FROM call_histories, cut WHERE created_at < t), 0
  UNION ALL SELECT 'archive', 'shop_orders', (SELECT COUNT(*) FROM archived_orders), (SELECT COUNT(*) FROM bo),
         (SELECT COUNT(DISTINCT id) FROM lo WHERE id NOT IN (SELECT id FROM archived_orders))
  UNION ALL SELECT 'archive', 'order_items', (SELECT COUNT(*) FROM archived_order_items), (SELECT COUNT(*) FROM bi),
         (SELECT COUNT(DISTINCT id) FROM li WHERE id NOT IN (SELECT id FROM archived_order_items))
  UNION ALL SELECT 'archive', 'order_logs', 0, 0, (SELECT COUNT(DISTINCT id) FROM order_logs WHERE order_id IN (SELECT id FROM lo))
  UNION ALL SELECT 'archive', 'order_metas', 0, 0, (SELECT COUNT(*) FROM order_metas WHERE order_id IN (SELECT id FROM lo))
  UNION ALL SELECT 'archive', 'activity_log', 0, 0, (SELECT COUNT(DISTINCT id) FROM activity_log, cut WHERE created_at < t)
  UNION ALL SELECT 'archive', 'call_histories', 0, 0, (SELECT COUNT(DISTINCT id) FROM call_histories, cut WHERE created_at < t))
SELECT store, table_name, before, removed, added, before - removed + added FROM r
"""

ERASE_TENANTS_SQL = r"""
WITH l AS (SELECT id, MAX(shop_id) AS shop_id FROM shop_orders GROUP BY id),
k AS (SELECT id FROM l FULL JOIN archived_orders a USING (id) WHERE COALESCE(l.shop_id, a.shop_id) IN (2444, 2023, 1789)),
r AS (
  SELECT 'shop_orders' AS t, COUNT(*) AS before, COUNT(*) FILTER (WHERE id IN (SELECT id FROM k)) AS gone FROM shop_orders
  UNION ALL SELECT 'archived_orders', COUNT(*), COUNT(*) FILTER (WHERE id IN (SELECT id FROM k)) FROM archived_orders
  UNION ALL SELECT 'order_items', COUNT(*), COUNT(*) FILTER (WHERE order_id IN (SELECT id FROM k)) FROM order_items
  UNION ALL SELECT 'order_logs', COUNT(*), COUNT(*) FILTER (WHERE order_id IN (SELECT id FROM k)) FROM order_logs
  UNION ALL SELECT 'order_metas', COUNT(*), COUNT(*) FILTER (WHERE order_id IN (SELECT id FROM k)) FROM order_metas
  UNION ALL SELECT 'archived_order_items', COUNT(*), COUNT(*) FILTER (WHERE order_id IN (SELECT id FROM k)) FROM archived_order_items
  UNION ALL SELECT 'call_histories', COUNT(*), COUNT(*) FILTER (WHERE shop_id IN (2444, 2023, 1789)) FROM call_histories
  UNION ALL SELECT 'activity_log', COUNT(*),
         COUNT(*) FILTER (WHERE subject_type = 'App\Models\Order' AND subject_id IN (SELECT id FROM k)) FROM activity_log)
SELECT t, before, gone, before - gone FROM r
"""


def order_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order of both stores once, with the number and units of its items."""
    live, archive = live_store(spark, base_dir), archive_store(spark, base_dir)
    columns = [
        "id", "shop_id", "invoice_no", "customer_name", "customer_phone", "status", "total_amount", "discount", "currency",
        "created_at", "updated_at", "deleted_at",
    ]
    orders = across_stores(live.read("shop_orders").select(columns), archive.read("archived_orders").select(columns), "id")
    item = ["id", "order_id", "quantity"]
    items = across_stores(live.read("order_items").select(item), archive.read("archived_order_items").select(item), "id")
    totals = {"items": F.count(F.lit(1)), "units": F.sum("quantity")}
    return with_child_totals(orders, items, "order_id", "id", totals).select("id", "store", *columns[1:], *totals)


def _stores(spark: SparkSession, base_dir: str, job: str):
    folder = run_folder(spark, job)
    return live_store(spark, base_dir, root=f"{folder}/live"), archive_store(spark, base_dir, root=f"{folder}/archive"), folder


def restore_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bring the tenants' archived orders back into the live store with their items."""
    live, archive, folder = _stores(spark, base_dir, "restore-orders")
    restored = restore_tenants(archive, live, CATALOG, "shop_orders", TENANTS, folder)
    return restored.select("id", "shop_id", "created_at", F.col("restored_order_items").alias("restored_items"))


def rebalance_stores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Old live rows go to the archive; archived orders too new for it return."""
    live, archive, folder = _stores(spark, base_dir, "rebalance-stores")
    return spark.createDataFrame(
        rebalance(live, archive, CATALOG, CUTOFF, PURGE_ROOTS, PURGE_CHILDREN, folder),
        "store string, table_name string, rows_before bigint, rows_removed bigint, rows_added bigint, rows_after bigint")


def erase_tenants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove the tenants' orders, all that is attached to them, and their calls from both stores."""
    live, archive, folder = _stores(spark, base_dir, "erase-tenants")
    attached = [Attached(live, name, "order_id") for name in PURGE_CHILDREN]
    attached += [
        Attached(archive, ARCHIVE_TABLES[1], "order_id"),
        Attached(live, "activity_log", "subject_id", only=F.col("subject_type") == ORDER_SUBJECT),
        Attached(live, "call_histories"),
    ]
    return spark.createDataFrame(
        erase(live, archive, CATALOG.policy("shop_orders"), attached, TENANTS, folder),
        "table_name string, rows_before bigint, rows_deleted bigint, rows_after bigint")
