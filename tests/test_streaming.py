"""Streaming archive sinks: replays, arrival order, restart from checkpoint."""

from __future__ import annotations

import datetime as dt

import pytest
from coldvault.sources.store import TableStore
from coldvault.streaming.runner import drain_file_stream
from coldvault.streaming.sink import UpsertSink

CALLS = "id bigint, status string, updated_at timestamp_ntz"


def t(h):
    return dt.datetime(2026, 1, 1, h)


def test_versions_keep_the_latest_whatever_the_arrival_order(spark, tmp_path):
    store = TableStore(spark, root=str(tmp_path / "archive"))
    sink = UpsertSink(store, "calls", ["id"], spark.createDataFrame([], CALLS).schema, version_col="updated_at")
    sink.write_batch(spark.createDataFrame([(1, "ended", t(5)), (2, "ringing", t(1))], CALLS), 0)
    sink.write_batch(spark.createDataFrame([(1, "ringing", t(1)), (2, "ended", t(6))], CALLS), 1)
    sink.write_batch(spark.createDataFrame([(1, "ringing", t(1)), (2, "ended", t(6))], CALLS), 1)
    assert sorted(tuple(r)[:2] for r in store.read("calls").collect()) == [(1, "ended"), (2, "ended")]


def test_replayed_batch_changes_nothing(spark, tmp_path):
    store = TableStore(spark, root=str(tmp_path / "archive"))
    store.write("t", spark.createDataFrame([(1, "old", t(1)), (9, "keep", t(1))], CALLS))
    sink = UpsertSink(store, "t", ["id"], store.schema("t"))
    batch = spark.createDataFrame([(1, "new", t(2)), (1, "new", t(2)), (3, "x", t(2))], CALLS)
    sink.write_batch(batch, 0)
    first = sorted(map(tuple, store.read("t").collect()))
    sink.write_batch(batch, 0)
    assert first == sorted(map(tuple, store.read("t").collect()))
    assert [r[:2] for r in first] == [(1, "new"), (3, "x"), (9, "keep")]


def test_restart_takes_up_only_new_files(spark, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    store = TableStore(spark, root=f"{work}/archive")
    schema = spark.createDataFrame([], CALLS).schema
    sink = UpsertSink(store, "t", ["id"], schema)
    spark.createDataFrame([(i, "a", t(1)) for i in range(6)], CALLS).repartition(3).write.parquet(landing)
    assert drain_file_stream(spark, landing, schema, sink.write_batch, f"{work}/ckpt", 1) == 3
    spark.createDataFrame([(i, "b", t(2)) for i in range(4, 8)], CALLS).repartition(2).write.mode("append").parquet(landing)
    assert drain_file_stream(spark, landing, schema, sink.write_batch, f"{work}/ckpt", 1) == 2
    got = dict((r["id"], r["status"]) for r in store.read("t").collect())
    assert got == {0: "a", 1: "a", 2: "a", 3: "a", 4: "b", 5: "b", 6: "b", 7: "b"}


def test_rows_without_a_key_are_kept_once_however_often_replayed(spark, tmp_path):
    store = TableStore(spark, root=str(tmp_path / "archive"))
    sink = UpsertSink(store, "t", ["id"], spark.createDataFrame([], CALLS).schema)
    batch = spark.createDataFrame([(1, "a", t(1)), (None, "loose", t(2))], CALLS)
    for _ in range(3):
        sink.write_batch(batch, 0)
    assert sorted(r["status"] for r in sink.read().collect()) == ["a", "loose"]
