"""Streaming archivers for the shop tables.

Each job reads a landing folder of Parquet files as a stream (bounded
micro-batches, checkpointed), applies the archive selection to every
micro-batch and upserts it into an archive table through ``UpsertSink``.
Calling a job again with the same ``work_dir`` restarts the query from its
checkpoint and takes up only files that landed since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from coldvault.jobs.common import CATALOG, TENANTS, WINDOW_END, WINDOW_START, archive_store, live_store
from coldvault.operators import selection
from coldvault.sources import fs
from coldvault.sources.store import TableStore
from coldvault.streaming.ledger_sink import LedgerStateSink
from coldvault.streaming.runner import drain_file_stream
from coldvault.streaming.sink import UpsertSink

MAX_FILES_PER_TRIGGER = 2


def _archive(spark: SparkSession, base_dir: str, work_dir: str) -> TableStore:
    return archive_store(spark, base_dir, root=f"{work_dir}/archive")


def orders_sink(spark: SparkSession, base_dir: str, work_dir: str) -> UpsertSink:
    """shop_orders in the window and tenants, upserted on id into the archive
    (which starts as ``archived_orders``), in the live column order."""
    schema = live_store(spark, base_dir).schema("shop_orders")
    policy = CATALOG.policy("shop_orders")
    return UpsertSink(
        _archive(spark, base_dir, work_dir), "archived_orders", ["id"], schema,
        select=lambda df: selection.select_root(df, policy, WINDOW_START, WINDOW_END, TENANTS),
    )


def order_logs_sink(spark: SparkSession, base_dir: str, work_dir: str) -> UpsertSink:
    """order_logs rows of orders in the window and tenants (judged on the
    static shop_orders table), upserted on id into an empty archive table."""
    live = live_store(spark, base_dir)
    keys_path = f"{work_dir}/keys/shop_orders"
    if not fs.exists(spark, f"{keys_path}/_SUCCESS"):
        selection.selected_parent_keys(
            live.read("shop_orders"), CATALOG.policy("shop_orders"), WINDOW_START, WINDOW_END, TENANTS
        ).write.mode("overwrite").parquet(keys_path)
    keys = spark.read.parquet(keys_path)
    policy = CATALOG.policy("order_logs")
    store = TableStore(spark, root=f"{work_dir}/archive", label="archive store")
    return UpsertSink(
        store, "order_logs", ["id"], live.schema("order_logs"),
        select=lambda df: selection.children_of(df, keys, policy),
    )


def activity_sink(spark: SparkSession, base_dir: str, work_dir: str) -> UpsertSink:
    """activity_log by window alone (the table has no tenant), into an empty archive."""
    live = live_store(spark, base_dir)
    policy = CATALOG.policy("activity_log")
    store = TableStore(spark, root=f"{work_dir}/archive", label="archive store")
    return UpsertSink(
        store, "activity_log", ["id"], live.schema("activity_log"),
        select=lambda df: selection.select_root(df, policy, WINDOW_START, WINDOW_END, TENANTS),
    )


def call_versions_sink(spark: SparkSession, base_dir: str, work_dir: str) -> UpsertSink:
    """call_histories in the window and tenants; a version replaces the
    archived one only if its updated_at is not older."""
    live = live_store(spark, base_dir)
    policy = CATALOG.policy("call_histories")
    store = TableStore(spark, root=f"{work_dir}/archive", label="archive store")
    return UpsertSink(
        store, "call_histories", ["id"], live.schema("call_histories"), version_col=policy.version_col,
        select=lambda df: selection.select_root(df, policy, WINDOW_START, WINDOW_END, TENANTS),
    )


def run_upsert_stream(spark: SparkSession, sink: UpsertSink, source: str, work_dir: str) -> int:
    """Start (or restart) the stream from ``source`` into ``sink``; returns batches run."""
    return drain_file_stream(
        spark, source, sink.schema, sink.write_batch, f"{work_dir}/checkpoint", MAX_FILES_PER_TRIGGER
    )


def ledger_sink(spark: SparkSession, work_dir: str, event_schema: T.StructType) -> LedgerStateSink:
    return LedgerStateSink(TableStore(spark, root=f"{work_dir}/state", label="ledger state"), event_schema)


def run_ledger_stream(spark: SparkSession, sink: LedgerStateSink, source: str, work_dir: str) -> int:
    return drain_file_stream(spark, source, sink.event_schema, sink.write_batch, f"{work_dir}/checkpoint", MAX_FILES_PER_TRIGGER)
