"""Versioned tables: rewrites, appends and clean-up."""

from __future__ import annotations

import os

from coldvault.sources.store import TableStore


def files(path):
    return {n: os.path.getmtime(os.path.join(path, n)) for n in os.listdir(path) if n.endswith(".parquet")}


def test_an_append_leaves_existing_files_untouched(spark, tmp_path):
    store = TableStore(spark, root=str(tmp_path / "s"))
    assert store.append("t", spark.range(0, 30)) == 30
    path = store.current_path("t")
    before = files(path)
    assert store.append("t", spark.range(30, 35)) == 5
    after = files(path)
    assert store.current_path("t") == path and store.read("t").count() == 35
    assert before.items() <= after.items() and len(after) > len(before)


def test_an_append_never_touches_the_base_folder(spark, tmp_path):
    spark.range(0, 4).write.parquet(str(tmp_path / "base" / "t.parquet"))
    before = files(tmp_path / "base" / "t.parquet")
    store = TableStore(spark, base=str(tmp_path / "base"), root=str(tmp_path / "s"))
    assert store.append("t", spark.range(4, 6)) == 2
    assert store.read("t").count() == 6 and files(tmp_path / "base" / "t.parquet") == before


def test_only_own_replaced_versions_are_discarded(spark, tmp_path):
    root = str(tmp_path / "s")
    TableStore(spark, root=root).write("t", spark.range(1))
    store = TableStore(spark, root=root)
    for n in (2, 3, 4):
        store.write("t", spark.range(n))
    assert store.discard_superseded() == 2
    assert sorted(os.listdir(f"{root}/t")) == ["v000001", "v000004"]
    assert store.read("t").count() == 4


def test_an_empty_write_counts_zero_rows(spark, tmp_path):
    store = TableStore(spark, root=str(tmp_path / "s"))
    spark.range(0, 20).write.parquet(str(tmp_path / "src"))
    source = spark.read.parquet(str(tmp_path / "src"))
    assert store.write("t", source.where("id > 100").join(source, "id")) == 0
    assert store.read("t").count() == 0
