"""Selection by window, tenant and parent on the edge fixture."""

from __future__ import annotations

from fixtures import edge_tables

from coldvault.operators import selection
from coldvault.policy import ArchiveSpec, shop_catalog

CATALOG = shop_catalog()
START, END = "2025-07-01", "2026-07-01 00:00:00"
TENANTS = (2444, 2023, 1789)


def ids(df, col="id"):
    return sorted(r[0] for r in df.select(col).collect())


def test_window_is_closed_and_date_means_midnight(spark):
    orders = edge_tables(spark)["shop_orders"]
    got = selection.filter_window(orders, "created_at", START, END)
    assert ids(got) == [2, 3, 4, 5, 8]


def test_tenants_limit_roots_and_exclude_null_tenants(spark):
    orders = edge_tables(spark)["shop_orders"]
    got = selection.select_root(orders, CATALOG.policy("shop_orders"), START, END, TENANTS)
    assert ids(got) == [2, 3, 5]


def test_empty_tenant_list_means_every_tenant(spark):
    orders = edge_tables(spark)["shop_orders"]
    got = selection.select_root(orders, CATALOG.policy("shop_orders"), START, END, ())
    assert ids(got) == [2, 3, 4, 5, 8]


def test_exempt_root_ignores_tenants(spark):
    orders = edge_tables(spark)["shop_orders"].drop("shop_id")
    got = selection.select_root(orders, CATALOG.policy("activity_log"), START, END, TENANTS)
    assert ids(got) == [2, 3, 4, 5, 8]


def test_children_follow_their_parent_not_their_own_time(spark):
    t = edge_tables(spark)
    spec = ArchiveSpec(START, END)
    assert ids(selection.select_rows(t, CATALOG, "order_items", spec)) == [11, 12, 13, 14, 15]
    spec = ArchiveSpec(START, END, tenants=TENANTS)
    assert ids(selection.select_rows(t, CATALOG, "order_items", spec)) == [11, 12, 13, 15]


def test_child_selected_once_when_parent_stored_twice(spark):
    t = edge_tables(spark)
    t["shop_orders"] = t["shop_orders"].unionByName(t["shop_orders"])
    got = selection.select_rows(t, CATALOG, "order_items", ArchiveSpec(START, END))
    assert ids(got) == [11, 12, 13, 14, 15]


def test_children_by_cutoff_both_sides(spark):
    t = edge_tables(spark)
    p, c = CATALOG.policy("shop_orders"), CATALOG.policy("order_items")
    before = selection.children_by_cutoff(t["order_items"], t["shop_orders"], c, p, "2025-07-01", "before")
    after = selection.children_by_cutoff(t["order_items"], t["shop_orders"], c, p, "2025-07-01", "after")
    assert ids(before) == [10]
    assert ids(after) == [13, 14, 15, 16]


def test_snapshot_is_taken_whole(spark):
    t = edge_tables(spark)
    got = selection.select_rows(t, CATALOG, "shops", ArchiveSpec(START, END, tenants=(1,)))
    assert got.count() == 3


def test_window_filter_reaches_the_parquet_scan(spark, tmp_path):
    path = str(tmp_path / "orders")
    edge_tables(spark)["shop_orders"].write.parquet(path)
    df = spark.read.parquet(path)
    plan = selection.filter_window(df, "created_at", START, END)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "created_at" in plan.split("PushedFilters")[1][:300]
