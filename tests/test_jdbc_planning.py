"""Planning of JDBC reads and merges (no database is contacted)."""

from __future__ import annotations

import pytest

from coldvault.sources.jdbc import JdbcStore, check_identifier, merge_statement, slice_options


def test_slices_cover_the_bounds():
    opts = slice_options("id", 10, 99, 8)
    assert opts == {"partitionColumn": "id", "lowerBound": "10", "upperBound": "100", "numPartitions": "8"}
    assert slice_options("id", 5, 6, 8)["numPartitions"] == "2"


def test_identifiers_are_checked():
    assert check_identifier("shop_orders") == "shop_orders"
    with pytest.raises(ValueError):
        check_identifier("orders; DROP TABLE x")


def test_ansi_merge_replaces_whole_rows():
    sql = merge_statement(JdbcStore("jdbc:x"), "archived_orders", "stage", ["id", "status", "note"], ["id"])
    assert sql.startswith('MERGE INTO "archived_orders" t USING "stage" s ON t."id" = s."id"')
    assert 'UPDATE SET "status" = s."status", "note" = s."note"' in sql
    assert 'INSERT ("id", "status", "note") VALUES (s."id", s."status", s."note")' in sql


def test_mysql_uses_replace_into():
    store = JdbcStore("jdbc:mysql://h/db", user="u", password="made-up-for-the-test", quote="`", dialect="mysql")
    sql = merge_statement(store, "orders", "stage", ["id", "status"], ["id"])
    assert sql == "REPLACE INTO `orders` (`id`, `status`) SELECT `id`, `status` FROM `stage`"
    assert "made-up" not in repr(store)
