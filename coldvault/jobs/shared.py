"""The archiver's selections and purges bound to an orders / line items /
events layout: ``orders`` is the root (time ``o_orderdate``, tenant
``o_custkey``), ``lineitem`` follows it through ``l_orderkey`` and ``events``
is a root without a tenant (time ``ts``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldvault.operators import reports, retention, selection
from coldvault.policy import order_lines_catalog
from coldvault.sources.store import TableStore

CATALOG = order_lines_catalog()

# Window, tenants and cutoffs of the orders/line-items jobs.
ORDER_WINDOW = ("1997-07-01 00:00:00", "1998-07-01 00:00:00")
EVENT_WINDOW = ("2024-01-08 00:00:00", "2024-01-15 00:00:00")
ORDER_TENANTS = tuple(range(0, 50))
ORDER_CUTOFF = "1997-07-01 00:00:00"
EVENT_CUTOFF = "2024-01-08 00:00:00"

SHARED_PURGE_PREVIEW_SQL = """
SELECT 'orders' AS table_name, COUNT(*) AS row_count
FROM orders WHERE o_orderdate < TIMESTAMP '1997-07-01 00:00:00'
UNION ALL
SELECT 'lineitem', COUNT(*)
FROM lineitem WHERE l_orderkey IN (SELECT o_orderkey FROM orders WHERE o_orderdate < TIMESTAMP '1997-07-01 00:00:00')
"""

SHARED_WINDOW_SELECTION_COUNTS_SQL = """
WITH w AS (SELECT * FROM orders WHERE o_orderdate BETWEEN TIMESTAMP '1997-07-01 00:00:00' AND TIMESTAMP '1998-07-01 00:00:00'),
wt AS (SELECT * FROM w WHERE o_custkey BETWEEN 0 AND 49)
SELECT 'orders' AS table_name, (SELECT COUNT(*) FROM w) AS in_window, (SELECT COUNT(*) FROM wt) AS in_window_and_tenants
UNION ALL
SELECT 'lineitem',
       (SELECT COUNT(*) FROM lineitem WHERE l_orderkey IN (SELECT o_orderkey FROM w)),
       (SELECT COUNT(*) FROM lineitem WHERE l_orderkey IN (SELECT o_orderkey FROM wt))
UNION ALL
SELECT 'events',
       (SELECT COUNT(*) FROM events WHERE ts BETWEEN TIMESTAMP '2024-01-08 00:00:00' AND TIMESTAMP '2024-01-15 00:00:00'),
       (SELECT COUNT(*) FROM events WHERE ts BETWEEN TIMESTAMP '2024-01-08 00:00:00' AND TIMESTAMP '2024-01-15 00:00:00')
"""

SHARED_CUTOFF_SIDES_SQL = """
SELECT 'orders' AS table_name,
       COUNT(*) FILTER (WHERE o_orderdate < TIMESTAMP '1997-07-01 00:00:00') AS before_cutoff,
       COUNT(*) FILTER (WHERE o_orderdate = TIMESTAMP '1997-07-01 00:00:00') AS on_cutoff,
       COUNT(*) FILTER (WHERE o_orderdate > TIMESTAMP '1997-07-01 00:00:00') AS after_cutoff
FROM orders
UNION ALL
SELECT 'lineitem',
       COUNT(*) FILTER (WHERE o.o_orderdate < TIMESTAMP '1997-07-01 00:00:00'),
       COUNT(*) FILTER (WHERE o.o_orderdate = TIMESTAMP '1997-07-01 00:00:00'),
       COUNT(*) FILTER (WHERE o.o_orderdate > TIMESTAMP '1997-07-01 00:00:00')
FROM lineitem l JOIN (SELECT DISTINCT o_orderkey, o_orderdate FROM orders) o ON l.l_orderkey = o.o_orderkey
UNION ALL
SELECT 'events',
       COUNT(*) FILTER (WHERE ts < TIMESTAMP '2024-01-08 00:00:00'),
       COUNT(*) FILTER (WHERE ts = TIMESTAMP '2024-01-08 00:00:00'),
       COUNT(*) FILTER (WHERE ts > TIMESTAMP '2024-01-08 00:00:00')
FROM events
"""


def store(spark: SparkSession, base_dir: str, root: str | None = None) -> TableStore:
    return TableStore(spark, base=base_dir, root=root, names=("orders", "lineitem", "events"), label="orders store")


def shared_purge_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dry run of the live purge on orders and their line items."""
    s = store(spark, base_dir)
    orders, lineitem = s.read("orders"), s.read("lineitem")
    doomed = retention.doomed_parent_keys(orders, CATALOG.policy("orders"), ORDER_CUTOFF, retention.LIVE)
    return reports.union_labelled(
        [
            ("orders", retention.preview_roots(orders, "o_orderdate", ORDER_CUTOFF, retention.LIVE)),
            ("lineitem", retention.preview_children(lineitem, doomed, CATALOG.policy("lineitem"))),
        ]
    )


def shared_window_selection_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows the archive selection takes by window alone and by window and tenants."""
    s = store(spark, base_dir)
    orders, lineitem, events = s.read("orders"), s.read("lineitem"), s.read("events")
    op, lp, ep = CATALOG.policy("orders"), CATALOG.policy("lineitem"), CATALOG.policy("events")
    tenant = F.col(op.tenant_col).isin(list(ORDER_TENANTS))
    in_window = selection.select_root(orders, op, *ORDER_WINDOW)
    order_counts = in_window.agg(
        F.count(F.lit(1)).alias("in_window"), F.count(F.when(tenant, 1)).alias("in_window_and_tenants")
    )
    # One row per selected order with its tenant flag; line items are counted
    # per order first and then summed under both selections.
    keys = in_window.groupBy(*op.key).agg(F.max(F.coalesce(tenant, F.lit(False))).alias("__tenant"))
    per_order = reports.children_per_parent(lineitem, lp.child_cols, "__rows").withColumnRenamed(
        lp.child_cols[0], op.key[0]
    )
    joined = per_order.join(keys, list(op.key))
    item_counts = joined.agg(
        F.coalesce(F.sum("__rows"), F.lit(0)).cast("bigint").alias("in_window"),
        F.coalesce(F.sum(F.when(F.col("__tenant"), F.col("__rows"))), F.lit(0)).cast("bigint").alias("in_window_and_tenants"),
    )
    event_counts = reports.row_count(selection.select_root(events, ep, *EVENT_WINDOW, ORDER_TENANTS)).select(
        F.col("row_count").alias("in_window"), F.col("row_count").alias("in_window_and_tenants")
    )
    return reports.union_labelled([("orders", order_counts), ("lineitem", item_counts), ("events", event_counts)])


def shared_cutoff_sides(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows before, on and after the cutoff, line items by their order's date."""
    s = store(spark, base_dir)
    orders, lineitem, events = s.read("orders"), s.read("lineitem"), s.read("events")
    lp = CATALOG.policy("lineitem")
    return reports.union_labelled(
        [
            ("orders", reports.cutoff_sides(orders, "o_orderdate", ORDER_CUTOFF)),
            ("lineitem", reports.child_cutoff_sides(lineitem, orders, lp.child_cols, lp.parent_cols, "o_orderdate", ORDER_CUTOFF)),
            ("events", reports.cutoff_sides(events, "ts", EVENT_CUTOFF)),
        ]
    )


SHARED_MOVE_SLICE_SQL = """
WITH so AS (SELECT o_orderkey FROM orders
            WHERE o_orderdate BETWEEN TIMESTAMP '1997-07-01 00:00:00' AND TIMESTAMP '1998-07-01 00:00:00'
              AND o_custkey BETWEEN 0 AND 49),
si AS (SELECT * FROM lineitem WHERE l_orderkey IN (SELECT o_orderkey FROM so))
SELECT 'orders' AS table_name, (SELECT COUNT(*) FROM so) AS target_total_rows, (SELECT COUNT(*) FROM so) AS deleted_rows,
       (SELECT COUNT(*) FROM orders) - (SELECT COUNT(*) FROM so) AS live_rows_after,
       (SELECT COUNT(*) FROM so) AS archive_rows_after
UNION ALL
SELECT 'lineitem', (SELECT COUNT(*) FROM si), (SELECT COUNT(*) FROM si),
       (SELECT COUNT(*) FROM lineitem) - (SELECT COUNT(*) FROM si),
       (SELECT COUNT(*) FROM (SELECT DISTINCT l_orderkey, l_linenumber, l_partkey, l_suppkey, l_shipdate FROM si
                              WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL AND l_partkey IS NOT NULL
                                AND l_suppkey IS NOT NULL AND l_shipdate IS NOT NULL))
       + (SELECT COUNT(*) FROM si WHERE l_orderkey IS NULL OR l_linenumber IS NULL OR l_partkey IS NULL
                                   OR l_suppkey IS NULL OR l_shipdate IS NULL)
"""


def shared_move_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Move a window and tenant slice of orders, with their line items, into
    an empty archive and remove it from the live copy (line items first)."""
    from coldvault.plans.archive import ArchiveRun
    from coldvault.policy import ArchiveSpec
    from coldvault.session import new_run_dir

    folder = new_run_dir(spark, "move-order-lines")
    live = store(spark, base_dir, root=f"{folder}/live")
    archive = TableStore(spark, root=f"{folder}/archive", label="archive store")
    spec = ArchiveSpec(*ORDER_WINDOW, tenants=ORDER_TENANTS, tables=("orders", "lineitem"), delete_source=True)
    run = ArchiveRun(live, archive, CATALOG, spec, folder)
    rows = []
    for rep in run.run():
        live_after = live.read(rep.table_name).count()
        rows.append((rep.table_name, rep.target_total_rows, rep.deleted_rows, live_after, rep.dest_total_rows))
    return spark.createDataFrame(
        rows, "table_name string, target_total_rows bigint, deleted_rows bigint, live_rows_after bigint, archive_rows_after bigint"
    )
