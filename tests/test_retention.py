"""Cascading purges: strict cutoffs, NULL times survive, preview equals purge."""

from __future__ import annotations

import datetime as dt

from fixtures import ITEM_CASES, ORDER_CASES, edge_tables, write_edge_store
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from coldvault.operators import reports, retention
from coldvault.plans.purge import purge_store
from coldvault.policy import shop_catalog
from coldvault.sources.store import TableStore

CATALOG = shop_catalog()
CUTOFF = "2025-07-01"


def ids(df):
    return sorted(r["id"] for r in df.select("id").collect())


def test_live_purge_removes_strictly_before(spark):
    t = edge_tables(spark)
    kept = retention.purge_roots(t["shop_orders"], "created_at", CUTOFF, retention.LIVE)
    assert ids(kept) == [2, 3, 4, 5, 6, 7, 8]
    doomed = retention.doomed_parent_keys(t["shop_orders"], CATALOG.policy("shop_orders"), CUTOFF, retention.LIVE)
    kept_items = retention.purge_children(t["order_items"], doomed, CATALOG.policy("order_items"))
    assert ids(kept_items) == [11, 12, 13, 14, 15, 16, 17, 18, 19]


def test_archive_purge_removes_strictly_after(spark):
    t = edge_tables(spark)
    kept = retention.purge_roots(t["shop_orders"], "created_at", CUTOFF, retention.ARCHIVE)
    assert ids(kept) == [1, 2, 7]
    doomed = retention.doomed_parent_keys(t["shop_orders"], CATALOG.policy("shop_orders"), CUTOFF, retention.ARCHIVE)
    kept_items = retention.purge_children(t["order_items"], doomed, CATALOG.policy("order_items"))
    assert ids(kept_items) == [10, 11, 12, 17, 18, 19]


def test_empty_table_previews_zero(spark):
    t = edge_tables(spark)
    empty = t["order_items"].limit(0)
    doomed = retention.doomed_parent_keys(t["shop_orders"], CATALOG.policy("shop_orders"), CUTOFF, retention.LIVE)
    assert retention.preview_children(empty, doomed, CATALOG.policy("order_items")).first()["row_count"] == 0
    assert reports.census([("order_items", empty)]).first()["row_count"] == 0


moments = st.one_of(st.none(), st.datetimes(min_value=dt.datetime(2025, 6, 30), max_value=dt.datetime(2025, 7, 2)))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    orders=st.lists(st.tuples(st.integers(1, 6), moments), min_size=0, max_size=8),
    links=st.lists(st.one_of(st.none(), st.integers(1, 8)), min_size=0, max_size=12),
)
def test_preview_equals_rows_purged(spark, orders, links):
    o = spark.createDataFrame([(i, t.replace(microsecond=0) if t else None) for i, t in orders], "id bigint, created_at timestamp_ntz")
    c = spark.createDataFrame([(n, k) for n, k in enumerate(links)], "id bigint, order_id bigint")
    side = retention.LIVE
    doomed = retention.doomed_parent_keys(o, CATALOG.policy("shop_orders"), CUTOFF, side)
    previewed_roots = retention.preview_roots(o, "created_at", CUTOFF, side).first()["row_count"]
    previewed_items = retention.preview_children(c, doomed, CATALOG.policy("order_items")).first()["row_count"]
    assert o.count() - retention.purge_roots(o, "created_at", CUTOFF, side).count() == previewed_roots
    assert c.count() - retention.purge_children(c, doomed, CATALOG.policy("order_items")).count() == previewed_items
    cutoff = dt.datetime(2025, 7, 1)
    doomed_ids = {i for i, t in orders if t is not None and t.replace(microsecond=0) < cutoff}
    assert previewed_items == sum(1 for k in links if k in doomed_ids)


def _brute_force_live_purge(cutoff: str, orders: set[int], items: set[int]) -> tuple[set[int], set[int]]:
    """The live purge worked out row by row in Python."""
    limit = dt.datetime.fromisoformat(cutoff)
    created = {oid: (dt.datetime.fromisoformat(t) if t else None) for oid, _, t in ORDER_CASES}
    doomed = {oid for oid in orders if created[oid] is not None and created[oid] < limit}
    links = dict(ITEM_CASES)
    return orders - doomed, {iid for iid in items if links[iid] not in doomed}


def test_repeated_purges_remove_only_doomed_rows(spark, tmp_path):
    base = write_edge_store(spark, str(tmp_path / "base"))
    live = TableStore(spark, base=base, root=str(tmp_path / "live"), names=("shop_orders", "order_items"))
    orders, items = {oid for oid, _, _ in ORDER_CASES}, {iid for iid, _ in ITEM_CASES}

    def purge(cutoff, n):
        report = purge_store(live, live, CATALOG, cutoff, ("shop_orders",), ("order_items",), retention.LIVE, str(tmp_path / f"keys{n}"))
        return {r["table_name"]: (r["rows_before"], r["rows_after"]) for r in report}

    for n, cutoff in enumerate((CUTOFF, "2025-08-01")):
        before = len(orders), len(items)
        orders, items = _brute_force_live_purge(cutoff, orders, items)
        assert purge(cutoff, n) == {
            "shop_orders": (before[0], len(orders)), "order_items": (before[1], len(items))}
        assert set(ids(live.read("shop_orders"))) == orders and set(ids(live.read("order_items"))) == items

    # Nothing is older than the earliest order: no table gets a new version.
    versions = live.current_path("shop_orders"), live.current_path("order_items")
    assert purge("2020-01-01", 3) == {"shop_orders": (len(orders), len(orders)), "order_items": (len(items), len(items))}
    assert (live.current_path("shop_orders"), live.current_path("order_items")) == versions
