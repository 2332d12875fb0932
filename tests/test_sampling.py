"""The sampled archive check: with the whole selection sampled it equals the
full reconciliation, and a partial sample is the same key set in every
table and on every run."""

from __future__ import annotations

import os

from tables import data_root
from pyspark.sql import functions as F

from coldvault.jobs import audit


def by_table(df):
    return {r["table_name"]: r.asDict() for r in df.collect()}


def test_full_sample_equals_reconciliation(spark):
    folder = os.path.join(data_root(), "sf0.001")
    sampled = by_table(audit.sampled_archive_verify(spark, folder, fraction=1.0))
    full = by_table(audit.reconcile_tables(spark, folder))
    assert sampled.keys() == full.keys() == {"shop_orders", "order_items"}
    for name, r in sampled.items():
        f = full[name]
        assert r["selected_rows"] == r["sampled_rows"] == f["target_total_rows"]
        assert (r["missing_in_sample"], r["stale_in_sample"]) == (f["missing_rows"], f["stale_rows"])
        assert (r["estimated_missing"], r["estimated_stale"]) == (f["missing_rows"], f["stale_rows"])


def test_partial_sample_is_a_fixed_key_set(spark):
    ids = spark.range(0, 20_000)
    copies = ids.unionByName(ids.where(F.col("id") < 5_000))
    picked = ids.where(audit.key_sample("id", 0.25))
    n = picked.count()
    assert 4_000 < n < 6_000
    assert picked.exceptAll(ids.where(audit.key_sample("id", 0.25))).count() == 0
    # Every copy of a sampled key is in the sample, and nothing else.
    in_copies = copies.where(audit.key_sample("id", 0.25))
    assert in_copies.join(picked, "id", "left_anti").count() == 0
    assert in_copies.count() == n + picked.where(F.col("id") < 5_000).count()
