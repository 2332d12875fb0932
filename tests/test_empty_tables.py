"""Purges report zero rows for a child table that is still empty, as a new shop's is."""

from __future__ import annotations

import os

import pytest

from coldvault.jobs import purge


@pytest.fixture(scope="module")
def new_shop(spark, sf_small, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("new-shop")
    for name in os.listdir(sf_small):
        if name in ("order_logs.parquet", "archived_order_items.parquet"):
            spark.read.parquet(os.path.join(sf_small, name)).limit(0).write.parquet(str(folder / name))
        else:
            (folder / name).symlink_to(os.path.join(sf_small, name))
    return str(folder)


@pytest.mark.parametrize("job, table", [(purge.live_purge, "order_logs"), (purge.archive_purge, "archived_order_items")])
def test_empty_child_reports_zero(spark, new_shop, job, table):
    report = {r["table_name"]: r for r in job(spark, new_shop).collect()}
    assert (report[table]["rows_before"], report[table]["rows_after"]) == (0, 0)


def test_split_and_audit_accept_an_empty_child(spark, new_shop):
    assert purge.split_at_cutoff(spark, new_shop).count() > 0
    assert all(r["agrees"] for r in purge.purge_audit(spark, new_shop).collect())
