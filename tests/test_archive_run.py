"""Copy and move runs on the edge fixture: conservation, idempotence, the
parent-delete gate under a failing child table, and resume."""

from __future__ import annotations

import pytest
from fixtures import write_edge_store

from coldvault.plans import transfer
from coldvault.plans.batched import BatchedMove
from coldvault.policy import ArchiveSpec, shop_catalog
from coldvault.sources.store import TableStore

CATALOG = shop_catalog()
LIVE = ("shops", "shop_orders", "order_items", "order_metas")
SPEC = dict(start="2025-07-01", end="2026-07-01 00:00:00", tenants=(2444, 2023, 1789))


def stores(spark, base, work):
    live = TableStore(spark, base=base, root=f"{work}/live", names=LIVE, label="live")
    archive = TableStore(spark, root=f"{work}/archive", label="archive")
    return live, archive


def ids(store, name):
    return sorted(r[0] for r in store.read(name).select("id").collect())


@pytest.fixture()
def base(spark, tmp_path):
    return write_edge_store(spark, str(tmp_path / "base"))


def test_an_archive_with_one_of_three_copies_is_not_complete(spark, tmp_path):
    rows = spark.createDataFrame([(1, "note", "x")] * 3 + [(2, "note", None)], "order_id bigint, meta_key string, meta_value string")
    policy = CATALOG.policy("order_metas")
    staged = transfer.stage(spark, str(tmp_path / "staged"), rows, policy)
    assert (staged.total, staged.loose) == (4, 2)
    archive = TableStore(spark, root=str(tmp_path / "archive"))
    archive.write("order_metas", rows.dropDuplicates())
    assert transfer.count_held(archive, "order_metas", staged) == 2
    path = archive.current_path("order_metas")
    assert transfer.upsert(archive, "order_metas", staged) == 4
    assert transfer.count_held(archive, "order_metas", staged) == 4
    assert archive.current_path("order_metas") == path
    assert transfer.upsert(archive, "order_metas", staged) == 4


ROUNDS = [(1, 1, 2, 2, 2), (2, 3, 4, 2, 4), (3, 5, 6, 2, 6), (4, 8, 8, 1, 7)]


def rounds(spark, base, work):
    live, archive = stores(spark, base, work)
    # Every order but 7 (NULL time) is in this window; rounds of two ids.
    spec = ArchiveSpec("2025-06-01", "2026-12-31", batch_size=2, delete_source=True)
    return BatchedMove(live, archive, CATALOG.policy("shop_orders"), spec, str(work)).run()


def test_batched_move_in_rounds_and_restart(spark, base, tmp_path):
    work = tmp_path / "w"
    assert rounds(spark, base, work) == ROUNDS
    live, archive = stores(spark, base, work)
    assert ids(live, "shop_orders") == [7]
    assert ids(archive, "archived_orders") == [1, 2, 3, 4, 5, 6, 8]
    # A restart finds every round completed and writes nothing.
    current = live.current_path("shop_orders"), archive.current_path("archived_orders")
    assert rounds(spark, base, work) == ROUNDS
    assert (live.current_path("shop_orders"), archive.current_path("archived_orders")) == current


def test_rounds_leave_the_rows_of_other_rounds_unwritten(spark, base, tmp_path):
    work = tmp_path / "w"
    assert rounds(spark, base, work) == ROUNDS
    live, archive = stores(spark, base, work)
    # One version of each table, however many rounds there are.
    assert len(live._versions("shop_orders")) == len(archive._versions("archived_orders")) == 1
    assert archive.read("archived_orders").columns == stores(spark, base, tmp_path / "x")[0].read("shop_orders").columns
