"""Audit and data-quality jobs that run before a move, a purge or a resume.

Each compares live rows with their archive copy by column name (NULL equal
to NULL, arrays and structs element by element) or checks the links and keys
an archive run relies on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldvault.jobs.common import CATALOG, LIVE_TABLES, archive_store, default_spec, live_store
from coldvault.operators import audit, reports, selection
from coldvault.operators.merge import latest_versions

# The live tables paired with their archive tables.
PAIRS = (("shop_orders", "archived_orders"), ("order_items", "archived_order_items"))

_ORDER_EQUAL = """
    l.id IS NOT DISTINCT FROM a.id AND l.shop_id IS NOT DISTINCT FROM a.shop_id
    AND l.invoice_no IS NOT DISTINCT FROM a.invoice_no AND l.customer_name IS NOT DISTINCT FROM a.customer_name
    AND l.customer_phone IS NOT DISTINCT FROM a.customer_phone AND l.status IS NOT DISTINCT FROM a.status
    AND l.total_amount IS NOT DISTINCT FROM a.total_amount AND l.discount IS NOT DISTINCT FROM a.discount
    AND l.currency IS NOT DISTINCT FROM a.currency AND l.shipping IS NOT DISTINCT FROM a.shipping
    AND l.tags IS NOT DISTINCT FROM a.tags AND l.note IS NOT DISTINCT FROM a.note
    AND l.created_at IS NOT DISTINCT FROM a.created_at AND l.updated_at IS NOT DISTINCT FROM a.updated_at
    AND l.deleted_at IS NOT DISTINCT FROM a.deleted_at"""

_ITEM_EQUAL = """
    l.id IS NOT DISTINCT FROM a.id AND l.order_id IS NOT DISTINCT FROM a.order_id
    AND l.product_id IS NOT DISTINCT FROM a.product_id AND l.variant_id IS NOT DISTINCT FROM a.variant_id
    AND l.sku IS NOT DISTINCT FROM a.sku AND l.product_name IS NOT DISTINCT FROM a.product_name
    AND l.quantity IS NOT DISTINCT FROM a.quantity AND l.unit_price IS NOT DISTINCT FROM a.unit_price
    AND l.attributes IS NOT DISTINCT FROM a.attributes AND l.created_at IS NOT DISTINCT FROM a.created_at
    AND l.updated_at IS NOT DISTINCT FROM a.updated_at"""

_SELECTED = """
so AS (SELECT * FROM shop_orders
       WHERE created_at BETWEEN TIMESTAMP '2025-07-01 00:00:00' AND TIMESTAMP '2026-07-01 00:00:00'
         AND shop_id IN (2444, 2023, 1789)),
si AS (SELECT * FROM order_items WHERE order_id IN (SELECT id FROM so))"""

DELETABLE_PARENTS_SQL = f"""
WITH lo AS (SELECT DISTINCT ON (id) * FROM shop_orders),
eq AS (SELECT l.id FROM lo l JOIN archived_orders a ON l.id = a.id WHERE {_ORDER_EQUAL}),
blocked AS (SELECT DISTINCT order_id FROM order_items
            WHERE order_id IS NOT NULL AND id NOT IN (SELECT id FROM archived_order_items)),
per_order AS (SELECT order_id, COUNT(*) AS n FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT eq.id, COALESCE(p.n, 0) AS live_items
FROM eq LEFT JOIN per_order p ON p.order_id = eq.id
WHERE eq.id NOT IN (SELECT order_id FROM blocked)
"""

PENDING_SOURCE_DELETES_SQL = f"""
WITH lo AS (SELECT DISTINCT ON (id) * FROM shop_orders),
li AS (SELECT DISTINCT ON (id) * FROM order_items)
SELECT 'shop_orders' AS table_name, l.id, ({_ORDER_EQUAL}) AS current
FROM lo l JOIN archived_orders a ON l.id = a.id
UNION ALL
SELECT 'order_items', l.id, ({_ITEM_EQUAL}) FROM li l JOIN archived_order_items a ON l.id = a.id
"""

STALE_ARCHIVE_ROWS_SQL = """
WITH lo AS (SELECT DISTINCT ON (id) * FROM shop_orders),
d AS (
  SELECT l.id,
         list_sort(list_filter([
           CASE WHEN l.created_at IS DISTINCT FROM a.created_at THEN 'created_at' END,
           CASE WHEN l.currency IS DISTINCT FROM a.currency THEN 'currency' END,
           CASE WHEN l.customer_name IS DISTINCT FROM a.customer_name THEN 'customer_name' END,
           CASE WHEN l.customer_phone IS DISTINCT FROM a.customer_phone THEN 'customer_phone' END,
           CASE WHEN l.deleted_at IS DISTINCT FROM a.deleted_at THEN 'deleted_at' END,
           CASE WHEN l.discount IS DISTINCT FROM a.discount THEN 'discount' END,
           CASE WHEN l.id IS DISTINCT FROM a.id THEN 'id' END,
           CASE WHEN l.invoice_no IS DISTINCT FROM a.invoice_no THEN 'invoice_no' END,
           CASE WHEN l.note IS DISTINCT FROM a.note THEN 'note' END,
           CASE WHEN l.shipping IS DISTINCT FROM a.shipping THEN 'shipping' END,
           CASE WHEN l.shop_id IS DISTINCT FROM a.shop_id THEN 'shop_id' END,
           CASE WHEN l.status IS DISTINCT FROM a.status THEN 'status' END,
           CASE WHEN l.tags IS DISTINCT FROM a.tags THEN 'tags' END,
           CASE WHEN l.total_amount IS DISTINCT FROM a.total_amount THEN 'total_amount' END,
           CASE WHEN l.updated_at IS DISTINCT FROM a.updated_at THEN 'updated_at' END
         ], lambda x: x IS NOT NULL)) AS changed_columns,
         l.updated_at AS live_updated_at, a.updated_at AS archive_updated_at
  FROM lo l JOIN archived_orders a ON l.id = a.id)
SELECT * FROM d WHERE len(changed_columns) > 0
"""

RECONCILE_TABLES_SQL = f"""
WITH {_SELECTED},
o AS (SELECT CASE WHEN a.id IS NULL THEN 'missing' WHEN {_ORDER_EQUAL} THEN 'current' ELSE 'stale' END AS st
      FROM so l LEFT JOIN archived_orders a ON l.id = a.id),
i AS (SELECT CASE WHEN a.id IS NULL THEN 'missing' WHEN {_ITEM_EQUAL} THEN 'current' ELSE 'stale' END AS st
      FROM si l LEFT JOIN archived_order_items a ON l.id = a.id),
c AS (
  SELECT 'shop_orders' AS table_name, COUNT(*) AS target_total_rows,
         COUNT(*) FILTER (WHERE st = 'current') AS archived_rows,
         COUNT(*) FILTER (WHERE st = 'missing') AS missing_rows,
         COUNT(*) FILTER (WHERE st = 'stale') AS stale_rows FROM o
  UNION ALL
  SELECT 'order_items', COUNT(*), COUNT(*) FILTER (WHERE st = 'current'),
         COUNT(*) FILTER (WHERE st = 'missing'), COUNT(*) FILTER (WHERE st = 'stale') FROM i)
SELECT *, CASE WHEN missing_rows = 0 AND stale_rows = 0 THEN 'completed' ELSE 'error2' END AS status FROM c
"""

MISSING_ARCHIVE_ROWS_SQL = f"""
WITH {_SELECTED},
one AS (SELECT DISTINCT ON (id) * FROM so)
SELECT l.id, CASE WHEN a.id IS NULL THEN 'missing' ELSE 'stale' END AS reason
FROM one l LEFT JOIN archived_orders a ON l.id = a.id
WHERE a.id IS NULL OR NOT ({_ORDER_EQUAL})
"""

ORPHAN_REPORT_SQL = """
SELECT 'order_items' AS table_name,
       COUNT(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM shop_orders WHERE id IS NOT NULL)) AS orphan_rows,
       COUNT(*) FILTER (WHERE order_id IS NULL) AS null_link_rows
FROM order_items
UNION ALL
SELECT 'order_logs',
       COUNT(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM shop_orders WHERE id IS NOT NULL)),
       COUNT(*) FILTER (WHERE order_id IS NULL)
FROM order_logs
UNION ALL
SELECT 'order_metas',
       COUNT(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM shop_orders WHERE id IS NOT NULL)),
       COUNT(*) FILTER (WHERE order_id IS NULL)
FROM order_metas
UNION ALL
SELECT 'archived_order_items',
       COUNT(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM archived_orders WHERE id IS NOT NULL)),
       COUNT(*) FILTER (WHERE order_id IS NULL)
FROM archived_order_items
"""

UNARCHIVABLE_ROWS_SQL = """
WITH p AS (SELECT id, bool_or(created_at IS NOT NULL) AS has_time FROM shop_orders WHERE id IS NOT NULL GROUP BY id),
r AS (
  SELECT 'shop_orders' AS table_name, 'null_time' AS reason, COUNT(*) AS row_count FROM shop_orders WHERE created_at IS NULL
  UNION ALL SELECT 'shop_orders', 'null_tenant', COUNT(*) FROM shop_orders WHERE shop_id IS NULL
  UNION ALL SELECT 'call_histories', 'null_time', COUNT(*) FROM call_histories WHERE created_at IS NULL
  UNION ALL SELECT 'call_histories', 'null_tenant', COUNT(*) FROM call_histories WHERE shop_id IS NULL
  UNION ALL SELECT 'activity_log', 'null_time', COUNT(*) FROM activity_log WHERE created_at IS NULL
  UNION ALL SELECT 'order_items', 'orphan', COUNT(*) FROM order_items WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM p)
  UNION ALL SELECT 'order_items', 'null_link', COUNT(*) FROM order_items WHERE order_id IS NULL
  UNION ALL SELECT 'order_items', 'parent_null_time', COUNT(*) FROM order_items c JOIN p ON c.order_id = p.id WHERE NOT p.has_time
  UNION ALL SELECT 'order_logs', 'orphan', COUNT(*) FROM order_logs WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM p)
  UNION ALL SELECT 'order_logs', 'null_link', COUNT(*) FROM order_logs WHERE order_id IS NULL
  UNION ALL SELECT 'order_logs', 'parent_null_time', COUNT(*) FROM order_logs c JOIN p ON c.order_id = p.id WHERE NOT p.has_time
  UNION ALL SELECT 'order_metas', 'orphan', COUNT(*) FROM order_metas WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM p)
  UNION ALL SELECT 'order_metas', 'null_link', COUNT(*) FROM order_metas WHERE order_id IS NULL
  UNION ALL SELECT 'order_metas', 'parent_null_time', COUNT(*) FROM order_metas c JOIN p ON c.order_id = p.id WHERE NOT p.has_time)
SELECT * FROM r WHERE row_count > 0
"""

DUPLICATE_KEY_CHECK_SQL = """
SELECT 'shops' AS table_name, id, COUNT(*) AS copies, COUNT(DISTINCT t) = 1 AS identical FROM shops t GROUP BY id HAVING COUNT(*) > 1
UNION ALL SELECT 'shop_orders', id, COUNT(*), COUNT(DISTINCT t) = 1 FROM shop_orders t GROUP BY id HAVING COUNT(*) > 1
UNION ALL SELECT 'order_items', id, COUNT(*), COUNT(DISTINCT t) = 1 FROM order_items t GROUP BY id HAVING COUNT(*) > 1
UNION ALL SELECT 'order_logs', id, COUNT(*), COUNT(DISTINCT t) = 1 FROM order_logs t GROUP BY id HAVING COUNT(*) > 1
UNION ALL SELECT 'activity_log', id, COUNT(*), COUNT(DISTINCT t) = 1 FROM activity_log t GROUP BY id HAVING COUNT(*) > 1
UNION ALL SELECT 'call_histories', id, COUNT(*), COUNT(DISTINCT t) = 1 FROM call_histories t GROUP BY id HAVING COUNT(*) > 1
"""

TENANT_CENSUS_SQL = """
WITH o AS (SELECT DISTINCT id, shop_id FROM shop_orders WHERE id IS NOT NULL)
SELECT 'shop_orders' AS table_name, shop_id, COUNT(*) AS row_count FROM shop_orders GROUP BY shop_id
UNION ALL SELECT 'call_histories', shop_id, COUNT(*) FROM call_histories GROUP BY shop_id
UNION ALL SELECT 'order_items', o.shop_id, COUNT(*) FROM order_items c JOIN o ON c.order_id = o.id GROUP BY o.shop_id
UNION ALL SELECT 'order_logs', o.shop_id, COUNT(*) FROM order_logs c JOIN o ON c.order_id = o.id GROUP BY o.shop_id
UNION ALL SELECT 'order_metas', o.shop_id, COUNT(*) FROM order_metas c JOIN o ON c.order_id = o.id GROUP BY o.shop_id
"""

MONTHLY_RETENTION_CENSUS_SQL = """
WITH lo AS (SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, COUNT(*) AS n FROM shop_orders GROUP BY 1),
ao AS (SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, COUNT(*) AS n FROM archived_orders GROUP BY 1),
lm AS (SELECT DISTINCT id, CAST(date_trunc('month', created_at) AS DATE) AS month FROM shop_orders WHERE id IS NOT NULL),
am AS (SELECT DISTINCT id, CAST(date_trunc('month', created_at) AS DATE) AS month FROM archived_orders WHERE id IS NOT NULL),
li AS (SELECT m.month, COUNT(*) AS n FROM order_items c JOIN lm m ON c.order_id = m.id GROUP BY 1),
ai AS (SELECT m.month, COUNT(*) AS n FROM archived_order_items c JOIN am m ON c.order_id = m.id GROUP BY 1)
SELECT 'shop_orders' AS table_name, COALESCE(l.month, a.month) AS month,
       COALESCE(l.n, 0) AS live_rows, COALESCE(a.n, 0) AS archived_rows
FROM lo l FULL OUTER JOIN ao a ON l.month IS NOT DISTINCT FROM a.month
UNION ALL
SELECT 'order_items', COALESCE(l.month, a.month), COALESCE(l.n, 0), COALESCE(a.n, 0)
FROM li l FULL OUTER JOIN ai a ON l.month IS NOT DISTINCT FROM a.month
"""

DEDUPE_INCOMING_VERSIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) AS rn FROM call_histories)
WHERE rn = 1
"""


def _stores(spark: SparkSession, base_dir: str):
    return live_store(spark, base_dir), archive_store(spark, base_dir)


def deletable_parents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live orders that may be deleted now: archived unchanged, every item archived."""
    live, archive = _stores(spark, base_dir)
    return audit.deletable_parents(
        live.read("shop_orders"), archive.read("archived_orders"),
        live.read("order_items"), archive.read("archived_order_items"),
    )


def pending_source_deletes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows copied to the archive but still live, and whether the copy is current."""
    live, archive = _stores(spark, base_dir)
    return reports.union_labelled(
        (name, audit.pending_deletes(live.read(name), archive.read(arch))) for name, arch in PAIRS
    )


def stale_archive_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archived orders whose values differ from the live order with the same id."""
    live, archive = _stores(spark, base_dir)
    return audit.stale_rows(live.read("shop_orders"), archive.read("archived_orders"))


def _selected(spark: SparkSession, base_dir: str):
    live = live_store(spark, base_dir)
    spec = default_spec()
    tables = {n: live.read(n) for n in ("shop_orders", "order_items")}
    keys = {"shop_orders": selection.selected_parent_keys(tables["shop_orders"], CATALOG.policy("shop_orders"), spec.start, spec.end, spec.tenants)}
    return {n: selection.select_rows(tables, CATALOG, n, spec, parent_keys=keys) for n in tables}


def reconcile_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which selected rows the archive holds unchanged, lacks or holds stale."""
    selected = _selected(spark, base_dir)
    archive = archive_store(spark, base_dir)
    return reports.union_labelled(
        (name, audit.reconcile(selected[name], archive.read(arch), ["id"])) for name, arch in PAIRS
    )


def missing_archive_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Selected orders a restarted run must still write: missing or stale in the archive."""
    selected = _selected(spark, base_dir)
    return audit.missing_or_stale(selected["shop_orders"], archive_store(spark, base_dir).read("archived_orders"))


def orphan_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Child rows whose order does not exist, in both stores."""
    live, archive = _stores(spark, base_dir)
    orders = live.read("shop_orders")
    frames = [(n, audit.orphan_counts(live.read(n), orders)) for n in ("order_items", "order_logs", "order_metas")]
    frames.append(("archived_order_items", audit.orphan_counts(archive.read("archived_order_items"), archive.read("archived_orders"))))
    return reports.union_labelled(frames)


def unarchivable_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live rows no windowed, tenant-limited run can ever select, by reason."""
    live = live_store(spark, base_dir)
    orders = live.read("shop_orders")
    frames = []
    for name in ("shop_orders", "call_histories", "activity_log"):
        policy = CATALOG.policy(name)
        frames.append((name, audit.unreachable_root_rows(live.read(name), policy.time_col, policy.tenant_col)))
    for name in ("order_items", "order_logs", "order_metas"):
        frames.append((name, audit.unreachable_child_rows(live.read(name), orders)))
    return reports.union_labelled(frames).where(F.col("row_count") > 0)


def duplicate_key_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids stored more than once in each keyed live table, and whether the copies are identical."""
    live = live_store(spark, base_dir)
    names = ("shops", "shop_orders", "order_items", "order_logs", "activity_log", "call_histories")
    return reports.union_labelled((n, audit.duplicate_keys(live.read(n))) for n in names)


def schema_compatibility_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column names, types and positions of each live table against its archive table."""
    live, archive = _stores(spark, base_dir)
    rows = []
    for name, arch in PAIRS:
        rows += [(name,) + r for r in audit.schema_comparison(live.schema(name), archive.schema(arch))]
    return spark.createDataFrame(
        rows,
        "table_name string, column_name string, live_type string, archive_type string, "
        "live_position int, archive_position int, compatible boolean",
    )


def tenant_census(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per shop in each tenant-scoped live table; children under their order's shop."""
    live = live_store(spark, base_dir)
    orders = live.read("shop_orders")
    shop_of = orders.where(F.col("id").isNotNull()).select(F.col("id").alias("order_id"), "shop_id").dropDuplicates(["order_id"])
    frames = [
        (n, live.read(n).groupBy("shop_id").agg(F.count(F.lit(1)).alias("row_count")))
        for n in ("shop_orders", "call_histories")
    ]
    for n in ("order_items", "order_logs", "order_metas"):
        per_order = reports.children_per_parent(live.read(n), ["order_id"], "__rows")
        counted = per_order.join(shop_of, "order_id").groupBy("shop_id").agg(F.sum("__rows").cast("bigint").alias("row_count"))
        frames.append((n, counted))
    return reports.union_labelled(frames)


def _month(col: str = "created_at"):
    return F.trunc(F.col(col).cast("date"), "month").alias("month")


def _monthly(orders: DataFrame, items: DataFrame):
    per_month = orders.groupBy(_month()).agg(F.count(F.lit(1)).alias("n"))
    order_month = orders.where(F.col("id").isNotNull()).select(F.col("id").alias("order_id"), _month()).dropDuplicates(["order_id"])
    per_order = reports.children_per_parent(items, ["order_id"], "__rows")
    item_month = per_order.join(order_month, "order_id").groupBy("month").agg(F.sum("__rows").alias("n"))
    return per_month, item_month


def monthly_retention_census(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month of order creation, orders and items live and archived."""
    live, archive = _stores(spark, base_dir)
    live_orders, live_items = _monthly(live.read("shop_orders"), live.read("order_items"))
    arch_orders, arch_items = _monthly(archive.read("archived_orders"), archive.read("archived_order_items"))

    def side_by_side(l: DataFrame, a: DataFrame) -> DataFrame:
        l, a = l.alias("l"), a.alias("a")
        joined = l.join(a, F.col("l.month").eqNullSafe(F.col("a.month")), "full_outer")
        return joined.select(
            F.coalesce(F.col("l.month"), F.col("a.month")).alias("month"),
            F.coalesce(F.col("l.n"), F.lit(0)).cast("bigint").alias("live_rows"),
            F.coalesce(F.col("a.n"), F.lit(0)).cast("bigint").alias("archived_rows"),
        )

    return reports.union_labelled(
        [("shop_orders", side_by_side(live_orders, arch_orders)), ("order_items", side_by_side(live_items, arch_items))]
    )


def dedupe_incoming_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """call_histories reduced to one version per id: the one updated last."""
    calls = live_store(spark, base_dir).read("call_histories")
    return latest_versions(calls, ["id"], CATALOG.policy("call_histories").version_col)


SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 20250701
_SAMPLE_BUCKETS = 1_000_000


def key_sample(key: str, fraction: float, seed: int = SAMPLE_SEED):
    """True for about ``fraction`` of the key values, the same ones in every table."""
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    slot = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(_SAMPLE_BUCKETS))
    return slot < F.lit(int(round(fraction * _SAMPLE_BUCKETS)))


def sampled_archive_verify(spark: SparkSession, base_dir: str, fraction: float = SAMPLE_FRACTION) -> DataFrame:
    """Estimate how many selected rows the archive lacks or holds stale by
    comparing a random sample of the selection with the archive.

    The sample is the point of this check: comparing whole rows is the
    expensive part of a reconciliation, so only ``fraction`` of the selected
    rows are joined with the archive, and the counts are scaled back up.
    Keys are sampled by a seeded hash, so the same predicate cuts the archive
    side to the sampled keys before the join and only about ``fraction`` of
    either table is shuffled; every copy of a sampled key is compared.
    """
    selected = _selected(spark, base_dir)
    archive = archive_store(spark, base_dir)
    rows = []
    for name, arch in PAIRS:
        total = selected[name].count()
        sample = selected[name].where(key_sample("id", fraction))
        states = audit.archive_state(sample, archive.read(arch).where(key_sample("id", fraction)), ["id"])
        c = states.agg(
            F.count(F.lit(1)).alias("n"),
            F.count(F.when(F.col("__state") == audit.MISSING, 1)).alias("missing"),
            F.count(F.when(F.col("__state") == audit.STALE, 1)).alias("stale"),
        ).first()
        scale = 1.0 / fraction
        rows.append((name, total, c["n"], c["missing"], c["stale"], round(c["missing"] * scale), round(c["stale"] * scale)))
    return spark.createDataFrame(
        rows,
        "table_name string, selected_rows bigint, sampled_rows bigint, missing_in_sample bigint, "
        "stale_in_sample bigint, estimated_missing bigint, estimated_stale bigint",
    )


PURGE_SAFETY_CHECK_SQL = f"""
WITH doomed_orders AS (SELECT * FROM shop_orders WHERE created_at < TIMESTAMP '2025-07-01 00:00:00'),
doomed_items AS (SELECT * FROM order_items WHERE order_id IN (SELECT id FROM doomed_orders)),
st AS (
  SELECT 'shop_orders' AS table_name, CASE WHEN a.id IS NULL THEN 'missing' WHEN {_ORDER_EQUAL} THEN 'current' ELSE 'stale' END AS st
  FROM doomed_orders l LEFT JOIN archived_orders a ON l.id = a.id
  UNION ALL
  SELECT 'order_items', CASE WHEN a.id IS NULL THEN 'missing' WHEN {_ITEM_EQUAL} THEN 'current' ELSE 'stale' END
  FROM doomed_items l LEFT JOIN archived_order_items a ON l.id = a.id
  UNION ALL SELECT 'order_logs', 'missing' FROM order_logs WHERE order_id IN (SELECT id FROM doomed_orders)
  UNION ALL SELECT 'order_metas', 'missing' FROM order_metas WHERE order_id IN (SELECT id FROM doomed_orders)
  UNION ALL SELECT 'activity_log', 'missing' FROM activity_log WHERE created_at < TIMESTAMP '2025-07-01 00:00:00'
  UNION ALL SELECT 'call_histories', 'missing' FROM call_histories WHERE created_at < TIMESTAMP '2025-07-01 00:00:00'),
t AS (SELECT UNNEST(['shop_orders', 'call_histories', 'activity_log', 'order_items', 'order_logs', 'order_metas']) AS table_name),
c AS (SELECT table_name, COUNT(st) AS doomed_rows, COUNT(*) FILTER (WHERE st = 'current') AS archived_rows,
             COUNT(*) FILTER (WHERE st = 'missing') AS missing_rows, COUNT(*) FILTER (WHERE st = 'stale') AS stale_rows
      FROM t LEFT JOIN st USING (table_name) GROUP BY table_name)
SELECT *, missing_rows = 0 AND stale_rows = 0 AS safe FROM c
"""


def purge_safety_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows the live purge would delete, checked against the archive: a purge
    is safe for a table only when the archive holds every one unchanged."""
    from coldvault.jobs.common import CUTOFF, PURGE_CHILDREN, PURGE_ROOTS
    from coldvault.operators import retention

    live, archive = _stores(spark, base_dir)
    orders = CATALOG.policy("shop_orders")
    keys = retention.doomed_parent_keys(live.read(orders.name), orders, CUTOFF, retention.LIVE)
    frames = []
    for name in PURGE_ROOTS + PURGE_CHILDREN:
        policy, rows = CATALOG.policy(name), live.read(name)
        if name in PURGE_CHILDREN:
            doomed = selection.children_of(rows, keys, policy)
        else:
            doomed = rows.where(retention.doomed_roots(rows, policy.time_col, CUTOFF, retention.LIVE))
        frames.append((name, audit.archived_share(doomed, archive.read_or_empty(policy.archive_table, rows.schema), policy.key)))
    return reports.union_labelled(frames)
