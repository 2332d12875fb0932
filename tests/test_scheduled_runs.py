"""Running schedules of a made-up control store over the edge fixture."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from coldvault.operators.audit import schema_comparison
from coldvault.policy import shop_catalog

CATALOG = shop_catalog()
LIVE = ("shops", "shop_orders", "order_items", "order_metas")
KNOWN = ("orders", "order_items", "order_metas", "shops", "job_batches")
NOW = "2026-07-02 00:00:00"
SCHEMA = (
    "id bigint, process_id bigint, start_time timestamp_ntz, start_date string, end_date string, batch_size int, "
    "delete_source_rows int, test_connection int, status string, shop_ids array<bigint>, table_names array<string>, "
    "updated_at timestamp_ntz")


def schedule(i, day, status=None, moves=0, test=0, shops=None, tables=None, updated=None, start="2025-07-01"):
    return (i, None, dt.datetime(2026, 6, day), start, "2026-07-01 00:00:00", 100, moves, test, status, shops, tables,
            updated or dt.datetime(2026, 1, 1))


def ids(store, table):
    return sorted(r["id"] for r in store.read(table).select("id").collect())


def statuses(control):
    return {r["id"]: r["status"] for r in control.read("archive_schedules").collect()}


def random_queue(rng: random.Random, n: int) -> list[tuple]:
    tables = [None, None, ["orders"], ["order_items"], ["orders", "order_items", "order_metas"], ["shops", "order_metas"]]
    shops = [None, [2444], [2023, None], [1789, 9999]]
    starts = ["2025-06-30", "2025-07-01", "2025-09-01", "2026-01-11"]
    return [schedule(i, rng.randrange(1, 28), moves=rng.randrange(2), shops=rng.choice(shops), tables=rng.choice(tables),
                     start=rng.choice(starts)) for i in range(1, n + 1)]


def test_schemas_are_compared_by_name_type_and_position(spark):
    live = spark.createDataFrame([], "id bigint, note string, amount decimal(12,2)").schema
    archive = spark.createDataFrame([], "id bigint, amount decimal(14,2), added date").schema
    assert schema_comparison(live, archive) == [
        ("id", "bigint", "bigint", 1, 1, True), ("note", "string", None, 2, None, False),
        ("amount", "decimal(12,2)", "decimal(14,2)", 3, 2, False), ("added", None, "date", None, 3, False)]
