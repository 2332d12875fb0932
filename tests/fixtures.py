"""Small hand-built shop tables with the edge cases archive runs must get right.

Orders sit just before, on and after both window ends, in and out of the
named tenants, with a NULL time and a NULL tenant; items include an orphan and
a NULL link.  The rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

ORDER_SCHEMA = (
    "id bigint, shop_id bigint, status string, total_amount decimal(12,2), tags array<string>, "
    "shipping struct<city:string,postcode:string>, created_at timestamp_ntz, updated_at timestamp_ntz"
)
ITEM_SCHEMA = "id bigint, order_id bigint, sku string, quantity int, created_at timestamp_ntz"
META_SCHEMA = "order_id bigint, meta_key string, meta_value string"


def ts(text: str | None):
    return None if text is None else dt.datetime.fromisoformat(text)


# (id, shop_id, created_at): the edge cases of a window [2025-07-01, 2026-07-01]
# and a cutoff of 2025-07-01 with tenants 2444, 2023 and 1789.
ORDER_CASES = [
    (1, 2444, "2025-06-30 23:59:59"),
    (2, 2444, "2025-07-01 00:00:00"),
    (3, 2023, "2025-12-15 10:00:00"),
    (4, 9999, "2026-01-10 08:00:00"),
    (5, 1789, "2026-07-01 00:00:00"),
    (6, 1789, "2026-07-01 00:00:01"),
    (7, 2444, None),
    (8, None, "2025-09-01 00:00:00"),
]

# (item id, order_id): order 8 has no items, 99 is an orphan, 19 has no order.
ITEM_CASES = [(10, 1), (11, 2), (12, 2), (13, 3), (14, 4), (15, 5), (16, 6), (17, 7), (18, 99), (19, None)]


def orders_rows():
    out = []
    for oid, shop, created in ORDER_CASES:
        out.append((
            oid, shop, " Pending" if oid % 2 else "paid", Decimal("10.50") + oid, ["a", f"t{oid}"],
            {"city": "ঢাকা" if oid == 3 else "Paris", "postcode": None}, ts(created), ts("2026-08-01 00:00:00"),
        ))
    return out


def items_rows():
    return [(iid, oid, f"SKU-{iid} ", 1, ts("2020-01-01 00:00:00")) for iid, oid in ITEM_CASES]


def metas_rows():
    # Two identical rows for order 2, and one for order 3.
    return [(2, "note", "gift 🎁"), (2, "note", "gift 🎁"), (3, "channel", None), (1, "old", "x")]


def edge_tables(spark):
    return {
        "shop_orders": spark.createDataFrame(orders_rows(), ORDER_SCHEMA),
        "order_items": spark.createDataFrame(items_rows(), ITEM_SCHEMA),
        "order_metas": spark.createDataFrame(metas_rows(), META_SCHEMA),
        "shops": spark.createDataFrame([(2444, "a"), (2023, "b"), (1789, "c")], "id bigint, name string"),
    }


def write_edge_store(spark, folder: str) -> str:
    """Write the edge tables as ``<folder>/<table>.parquet`` and return the folder."""
    for name, df in edge_tables(spark).items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder
