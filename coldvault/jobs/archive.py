"""Archive runs on the shop stores: copy, move, the README scenarios, and
the single-table upsert, append and delete steps they are made of.

Each job writes into a fresh run folder: the archive store there starts
from the given ``archived_orders`` and ``archived_order_items`` (the other
archive tables start empty), and a move writes the live tables it removes
from as new versions there too.  The given tables are never changed.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldvault.jobs.common import (
    CATALOG,
    LIVE_TABLES,
    TENANTS,
    WINDOW_END,
    WINDOW_START,
    archive_store,
    default_spec,
    live_store,
    run_folder,
)
from coldvault.operators import audit, merge, selection
from coldvault.plans.archive import ArchiveRun, report_frame
from coldvault.plans.ledger import RunLedger
from coldvault.policy import ArchiveSpec
from coldvault.sources.store import TableStore

log = logging.getLogger(__name__)

# The start date of the "all shops" README scenarios.
FULL_SYNC_START = "2024-01-01"

UPSERT_ORDERS_INTO_ARCHIVE_SQL = """
WITH inc AS (SELECT DISTINCT ON (id) * FROM shop_orders
             WHERE created_at BETWEEN TIMESTAMP '2025-07-01 00:00:00' AND TIMESTAMP '2026-07-01 00:00:00'
               AND shop_id IN (2444, 2023, 1789))
SELECT * FROM archived_orders WHERE id NOT IN (SELECT id FROM inc)
UNION ALL
SELECT id, created_at, shop_id, status, invoice_no, total_amount, discount, currency, customer_name,
       customer_phone, shipping, tags, note, deleted_at, updated_at FROM inc
"""

APPEND_KEYLESS_METAS_SQL = """
SELECT * FROM order_metas
WHERE order_id IN (SELECT id FROM shop_orders
                   WHERE created_at BETWEEN TIMESTAMP '2025-07-01 00:00:00' AND TIMESTAMP '2026-07-01 00:00:00'
                     AND shop_id IN (2444, 2023, 1789))
"""

ALIGN_ARCHIVE_COLUMNS_SQL = """
SELECT id, created_at, shop_id, status, invoice_no, total_amount, discount, currency, customer_name,
       customer_phone, shipping, tags, note, deleted_at, updated_at
FROM shop_orders
WHERE created_at BETWEEN TIMESTAMP '2025-07-01 00:00:00' AND TIMESTAMP '2026-07-01 00:00:00'
"""

DELETE_MOVED_ITEMS_SQL = """
SELECT * FROM order_items
WHERE NOT (order_id IN (SELECT id FROM shop_orders
                        WHERE created_at BETWEEN TIMESTAMP '2025-07-01 00:00:00' AND TIMESTAMP '2026-07-01 00:00:00'
                          AND shop_id IN (2444, 2023, 1789))
           AND id IN (SELECT id FROM archived_order_items))
   OR order_id IS NULL
"""


def run_archive(
    spark: SparkSession,
    base_dir: str,
    spec: ArchiveSpec,
    job: str,
    folder: str | None = None,
) -> tuple[ArchiveRun, list]:
    """Run one archive copy or move of the shop stores in a run folder."""
    folder = folder or run_folder(spark, job)
    live = live_store(spark, base_dir, root=f"{folder}/live" if spec.delete_source else None)
    archive = archive_store(spark, base_dir, root=f"{folder}/archive")
    run = ArchiveRun(live, archive, CATALOG, spec, folder, ledger=RunLedger(spark, f"{folder}/ledger"))
    return run, run.run()


def archive_copy_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copy the window and tenant slice of every live table into the archive."""
    _, reports = run_archive(spark, base_dir, default_spec(), "archive-copy")
    return report_frame(spark, reports, moved=False)


def archive_move_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Move the slice: copy, verify, then remove the moved rows from the live
    store, children before their orders."""
    _, reports = run_archive(spark, base_dir, default_spec(delete_source=True), "archive-move")
    return report_frame(spark, reports, moved=True)


def readme_named_tables_named_shops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copy orders and their items for three shops from the window start on."""
    spec = default_spec(tables=("orders", "order_items"))
    _, reports = run_archive(spark, base_dir, spec, "named-tables-named-shops")
    return report_frame(spark, reports, moved=False)


def readme_named_tables_all_shops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copy only the orders table, every shop, from 2024-01-01."""
    spec = default_spec(start=FULL_SYNC_START, tenants=(), tables=("orders",))
    _, reports = run_archive(spark, base_dir, spec, "named-tables-all-shops")
    return report_frame(spark, reports, moved=False)


def readme_full_sync(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full sync: every table, every shop, from 2024-01-01."""
    spec = default_spec(start=FULL_SYNC_START, tenants=())
    _, reports = run_archive(spark, base_dir, spec, "full-sync")
    return report_frame(spark, reports, moved=False)


def _selected_orders(spark: SparkSession, base_dir: str, tenants=TENANTS) -> DataFrame:
    orders = live_store(spark, base_dir).read("shop_orders")
    return selection.select_root(orders, CATALOG.policy("shop_orders"), WINDOW_START, WINDOW_END, tenants)


def upsert_orders_into_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """The archive after upserting the selected live orders: each replaces,
    whole, the archived row with its id."""
    incoming = _selected_orders(spark, base_dir)
    clashes = audit.duplicate_keys(incoming).where(~F.col("identical")).count()
    if clashes:
        raise ValueError(f"{clashes} incoming order ids carry different values")
    archive = archive_store(spark, base_dir, root=f"{run_folder(spark, 'upsert-orders')}/archive")
    archive.write("archived_orders", merge.upsert_rows(archive.read("archived_orders"), incoming, ["id"]))
    return archive.read("archived_orders")


def append_keyless_metas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the metas of the selected orders twice to an empty keyless
    archive table; the second append adds nothing."""
    live = live_store(spark, base_dir)
    keys = selection.selected_parent_keys(
        live.read("shop_orders"), CATALOG.policy("shop_orders"), WINDOW_START, WINDOW_END, TENANTS
    )
    incoming = selection.children_of(live.read("order_metas"), keys, CATALOG.policy("order_metas"))
    archive = TableStore(spark, root=f"{run_folder(spark, 'append-metas')}/archive", label="archive store")
    folder_schema = live.schema("order_metas")
    for _ in range(2):
        dest = archive.read_or_empty("order_metas", folder_schema)
        archive.append("order_metas", merge.append_keyless(dest, incoming, match_cols=["order_id"]))
    return archive.read("order_metas")


def align_archive_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Selected live orders bound by name to the archive table's column order."""
    selected = _selected_orders(spark, base_dir, tenants=())
    return merge.align_columns(selected, archive_store(spark, base_dir).schema("archived_orders"))


def delete_moved_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove from the live order_items the selected rows the archive already holds."""
    live, archive = live_store(spark, base_dir), archive_store(spark, base_dir)
    keys = selection.selected_parent_keys(
        live.read("shop_orders"), CATALOG.policy("shop_orders"), WINDOW_START, WINDOW_END, TENANTS
    )
    items = live.read("order_items")
    selected = selection.children_of(items, keys, CATALOG.policy("order_items"))
    removable = selected.select("id").join(archive.read("archived_order_items").select("id"), "id", "left_semi")
    out = live_store(spark, base_dir, root=f"{run_folder(spark, 'delete-moved-items')}/live")
    kept = out.write("order_items", merge.delete_keys(items, removable, ["id"]))
    log.info("order_items: %d rows removed, %d kept", items.count() - kept, kept)
    return out.read("order_items")


def _copy_report_sql(window: str, tenants: str | None, tables: tuple[str, ...] | None, moved: bool) -> str:
    """Reference SQL for a copy or move report over the given stores."""
    tenant_cond = f" AND shop_id IN ({tenants})" if tenants else ""
    so = f"SELECT * FROM shop_orders WHERE created_at BETWEEN {window}{tenant_cond}"
    sel = {
        "shop_orders": "SELECT * FROM so",
        "shops": "SELECT * FROM shops",
        "order_items": "SELECT * FROM order_items WHERE order_id IN (SELECT id FROM so)",
        "order_logs": "SELECT * FROM order_logs WHERE order_id IN (SELECT id FROM so)",
        "order_metas": "SELECT * FROM order_metas WHERE order_id IN (SELECT id FROM so)",
        "activity_log": f"SELECT * FROM activity_log WHERE created_at BETWEEN {window}",
        "call_histories": f"SELECT * FROM call_histories WHERE created_at BETWEEN {window}{tenant_cond}",
    }
    archived = {"shop_orders": "archived_orders", "order_items": "archived_order_items"}
    parts = []
    for name in tables or LIVE_TABLES:
        if name == "order_metas":
            dest = "(SELECT COUNT(*) FROM s_order_metas)"
        elif name in archived:
            dest = f"(SELECT COUNT(DISTINCT id) FROM (SELECT id FROM {archived[name]} UNION ALL SELECT id FROM s_{name}))"
        else:
            dest = f"(SELECT COUNT(DISTINCT id) FROM s_{name})"
        if not moved or name in ("shops", "order_metas"):
            deleted = "0"
        else:
            deleted = f"(SELECT COUNT(*) FROM {name} WHERE id IN (SELECT id FROM s_{name}))"
        parts.append(
            f"SELECT '{name}' AS table_name, (SELECT COUNT(*) FROM s_{name}) AS target_total_rows, "
            f"{dest} AS dest_total_rows, {deleted} AS deleted_rows"
        )
    ctes = ",\n".join([f"so AS ({so})"] + [f"s_{n} AS ({sel[n]})" for n in tables or LIVE_TABLES])
    body = "\nUNION ALL\n".join(parts)
    cols = "table_name, target_total_rows, target_total_rows AS converted_rows, dest_total_rows, "
    if moved:
        cols += "CASE WHEN deleted_rows = target_total_rows OR table_name IN ('shops', 'order_metas') " \
                "THEN 'completed' ELSE 'error2' END AS status, deleted_rows"
    else:
        cols += "'completed' AS status"
    return f"WITH {ctes},\nr AS ({body})\nSELECT {cols} FROM r"


_WINDOW = "TIMESTAMP '2025-07-01 00:00:00' AND TIMESTAMP '2026-07-01 00:00:00'"
_WIDE_WINDOW = "TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2026-07-01 00:00:00'"
_TENANTS = "2444, 2023, 1789"

ARCHIVE_COPY_RUN_SQL = _copy_report_sql(_WINDOW, _TENANTS, None, moved=False)
ARCHIVE_MOVE_RUN_SQL = _copy_report_sql(_WINDOW, _TENANTS, None, moved=True)
README_NAMED_TABLES_NAMED_SHOPS_SQL = _copy_report_sql(_WINDOW, _TENANTS, ("shop_orders", "order_items"), moved=False)
README_NAMED_TABLES_ALL_SHOPS_SQL = _copy_report_sql(_WIDE_WINDOW, None, ("shop_orders",), moved=False)
README_FULL_SYNC_SQL = _copy_report_sql(_WIDE_WINDOW, None, None, moved=False)


BATCHED_MOVE_LOOP_SQL = """
WITH sel AS (SELECT DISTINCT id FROM shop_orders
             WHERE created_at BETWEEN TIMESTAMP '2025-07-01 00:00:00' AND TIMESTAMP '2026-07-01 00:00:00'
               AND shop_id IN (2444, 2023, 1789)),
r AS (SELECT id, CAST((row_number() OVER (ORDER BY id) - 1) // 10000 + 1 AS INTEGER) AS round FROM sel),
n AS (SELECT r.round, r.id, (SELECT COUNT(*) FROM shop_orders s WHERE s.id = r.id) AS copies FROM r),
g AS (SELECT round, MIN(id) AS first_id, MAX(id) AS last_id, SUM(copies) AS rows FROM n GROUP BY round)
SELECT round, first_id, last_id, CAST(rows AS BIGINT) AS rows,
       CAST(SUM(rows) OVER (ORDER BY round) AS BIGINT) AS moved_total
FROM g
"""


def batched_move_loop(spark: SparkSession, base_dir: str) -> DataFrame:
    """Move the selected orders in rounds of at most 10,000 ids, lowest first."""
    from coldvault.plans.batched import ROUND_SCHEMA, BatchedMove

    folder = run_folder(spark, "batched-move")
    live = live_store(spark, base_dir, root=f"{folder}/live")
    archive = archive_store(spark, base_dir, root=f"{folder}/archive")
    mover = BatchedMove(live, archive, CATALOG.policy("shop_orders"), default_spec(delete_source=True), folder)
    return spark.createDataFrame(mover.run(), ROUND_SCHEMA)


def scheduled_archive_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claim the earliest due valid schedule, run it, and mark it with the
    status derived from its tables."""
    from coldvault.jobs.common import control_store
    from coldvault.jobs.ledger import SCHEDULABLE_TABLES, SCHEDULER_NOW
    from coldvault.plans.scheduled import run_next_schedule, schedule_report

    folder = run_folder(spark, "scheduled-run")
    live = live_store(spark, base_dir, root=f"{folder}/live")
    archive = archive_store(spark, base_dir, root=f"{folder}/archive")
    control = control_store(spark, base_dir, root=f"{folder}/control")
    schedule, reports, status = run_next_schedule(
        spark, live, archive, control, CATALOG, SCHEDULABLE_TABLES, SCHEDULER_NOW, folder
    )
    return schedule_report(spark, schedule, reports, status)
