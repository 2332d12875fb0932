"""Rows that go back and forth between the stores, on the edge fixture: nothing is lost, and a second run changes nothing."""

from __future__ import annotations

import pytest
from fixtures import ITEM_CASES, ORDER_CASES, write_edge_store
from pyspark.sql import functions as F

from coldvault.plans import transfer
from coldvault.plans.erase import Attached, erase_tenants
from coldvault.plans.exchange import rebalance, rescue_children
from coldvault.plans.restore import restore_tenants
from coldvault.policy import shop_catalog
from coldvault.sources.store import TableStore

CATALOG = shop_catalog()
CUTOFF = "2025-07-01 00:00:00"
TENANTS = (2444, 2023, 1789)
ORDERS, ITEMS = {oid for oid, *_ in ORDER_CASES}, {iid for iid, _ in ITEM_CASES}


@pytest.fixture()
def stores(spark, tmp_path):
    """A live store with every edge row, and an archive with made-up order 3 (live, outdated) and 100 (gone from the live store)."""
    base = write_edge_store(spark, str(tmp_path / "base"))
    live = TableStore(spark, base=base, root=str(tmp_path / "live"), names=("shop_orders", "order_items", "order_metas"))
    archive = TableStore(spark, root=str(tmp_path / "archive"))
    third = live.read("shop_orders").where("id = 3").withColumn("status", F.lit("outdated"))
    archive.write("archived_orders", third.unionByName(third.withColumn("id", F.lit(100).cast("long"))))
    item = live.read("order_items").where("id = 13")
    archive.write("archived_order_items", item.unionByName(item.select(
        F.lit(200).cast("long").alias("id"), F.lit(100).cast("long").alias("order_id"), "sku", "quantity", "created_at")))
    return live, archive


def ids(store, table):
    return sorted(r["id"] for r in store.read(table).select("id").collect())


def swap(live, archive, folder):
    report = rebalance(live, archive, CATALOG, CUTOFF, ("shop_orders",), ("order_items", "order_metas"), str(folder))
    return {(r["store"], r["table_name"]): (r["rows_before"], r["rows_removed"], r["rows_added"], r["rows_after"]) for r in report}


def test_rebalance_loses_no_row_and_repeats_nothing(stores, tmp_path):
    live, archive = stores
    got = swap(live, archive, tmp_path / "a")
    assert got["live", "shop_orders"] == (8, 1, 1, 8) and got["archive", "shop_orders"] == (2, 2, 1, 1)
    assert got["live", "order_items"] == (10, 1, 1, 10) and got["archive", "order_items"] == (2, 2, 1, 1)
    assert got["live", "order_metas"] == (4, 1, 0, 3) and got["archive", "order_metas"] == (0, 0, 1, 1)
    assert set(ids(live, "shop_orders")) | set(ids(archive, "archived_orders")) == ORDERS | {100}
    assert set(ids(live, "order_items")) | set(ids(archive, "archived_order_items")) == ITEMS | {200}
    # The live row of order 3 was kept; the outdated copy only left the archive.
    assert live.read("shop_orders").where("status = 'outdated'").select("id").collect()[0]["id"] == 100
    assert all(removed == added == 0 for _, removed, added, _ in swap(live, archive, tmp_path / "b").values())


@pytest.mark.parametrize("step", ["upsert", "remove", "insert"])
def test_a_stopped_rebalance_goes_on(stores, tmp_path, monkeypatch, step):
    live, archive = stores
    done = getattr(transfer, step)

    def stop_after(*args, **kwargs):
        done(*args, **kwargs)
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(transfer, step, stop_after)
        with pytest.raises(KeyboardInterrupt):
            swap(live, archive, tmp_path / "a")
    assert set(ids(live, "shop_orders")) | set(ids(archive, "archived_orders")) == ORDERS | {100}
    swap(live, archive, tmp_path / "a")
    assert ids(live, "shop_orders") == [*range(2, 9), 100] and ids(archive, "archived_orders") == [1]
    assert ids(live, "order_items") == [*range(11, 20), 200] and ids(archive, "archived_order_items") == [10]


def test_restored_orders_come_with_their_items_once(stores, tmp_path):
    live, archive = stores
    kept = archive.current_path("archived_orders")
    rows = restore_tenants(archive, live, CATALOG, "shop_orders", TENANTS, str(tmp_path / "a")).collect()
    assert [(r["id"], r["restored_order_items"]) for r in rows] == [(100, 1)]
    assert ids(live, "shop_orders") == [*range(1, 9), 100] and ids(live, "order_items") == [*range(10, 20), 200]
    assert live.read("shop_orders").where("id = 3 AND status = 'outdated'").isEmpty()
    assert restore_tenants(archive, live, CATALOG, "shop_orders", TENANTS, str(tmp_path / "b")).isEmpty()
    assert archive.current_path("archived_orders") == kept


def test_children_follow_an_order_that_only_the_archive_holds(stores, tmp_path):
    live, archive = stores
    live.write("shop_orders", live.read("shop_orders").where("id <> 3"))
    for folder, moved in (("a", (1, 1)), ("b", (0, 0))):
        report = {r["table_name"]: r for r in rescue_children(live, archive, CATALOG, "shop_orders", str(tmp_path / folder))}
        assert (report["order_items"]["moved_rows"], report["order_metas"]["moved_rows"]) == moved
    # Item 18 has no order anywhere and item 19 names none: both stay.
    assert ids(live, "order_items") == sorted(ITEMS - {13}) and ids(archive, "archived_order_items") == [13, 200]


def test_erased_tenants_leave_no_row_behind(stores, tmp_path):
    live, archive = stores
    attached = [Attached(live, "order_items", "order_id"), Attached(archive, "archived_order_items", "order_id"),
                Attached(live, "order_metas", "order_id", only=F.col("meta_key") != "old")]
    for folder in ("a", "b"):
        report = erase_tenants(live, archive, CATALOG.policy("shop_orders"), attached, (2444, 2023), str(tmp_path / folder))
        deleted = {r["table_name"]: r["rows_deleted"] for r in report}
        first = {"order_items": 5, "archived_order_items": 2, "order_metas": 3, "shop_orders": 4, "archived_orders": 2}
        assert deleted == (first if folder == "a" else dict.fromkeys(first, 0))
    assert ids(live, "shop_orders") == [4, 5, 6, 8] and ids(archive, "archived_orders") == []
    assert ids(live, "order_items") == [14, 15, 16, 18, 19]
