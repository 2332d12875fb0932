"""Stores, parameters and helpers shared by the shop-database jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coldvault.policy import ArchiveSpec, shop_catalog
from coldvault.session import new_run_dir
from coldvault.sources.store import TableStore

# The archive window, tenants and cutoff the jobs run with by default.
WINDOW_START = "2025-07-01 00:00:00"
WINDOW_END = "2026-07-01 00:00:00"
TENANTS = (2444, 2023, 1789)
CUTOFF = "2025-07-01 00:00:00"

# Tables of the live store, the archive store and the control store.
LIVE_TABLES = ("shops", "shop_orders", "order_items", "order_logs", "order_metas", "activity_log", "call_histories")
ARCHIVE_TABLES = ("archived_orders", "archived_order_items")
CONTROL_TABLES = ("archive_schedules", "run_events")

# The six tables the cutoff purges act on: roots first, then order children.
PURGE_ROOTS = ("shop_orders", "call_histories", "activity_log")
PURGE_CHILDREN = ("order_items", "order_logs", "order_metas")

CATALOG = shop_catalog()


def default_spec(**changes) -> ArchiveSpec:
    params = dict(start=WINDOW_START, end=WINDOW_END, tenants=TENANTS)
    params.update(changes)
    return ArchiveSpec(**params)


def live_store(spark: SparkSession, base_dir: str, root: str | None = None) -> TableStore:
    return TableStore(spark, base=base_dir, root=root, names=LIVE_TABLES, label="live store")


def archive_store(spark: SparkSession, base_dir: str, root: str | None = None) -> TableStore:
    return TableStore(spark, base=base_dir, root=root, names=ARCHIVE_TABLES, label="archive store")


def control_store(spark: SparkSession, base_dir: str, root: str | None = None) -> TableStore:
    return TableStore(spark, base=base_dir, root=root, names=CONTROL_TABLES, label="control store")


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def run_folder(spark: SparkSession, job: str) -> str:
    return new_run_dir(spark, job)


def sql_window(col: str = "created_at") -> str:
    return f"{col} BETWEEN TIMESTAMP '{WINDOW_START}' AND TIMESTAMP '{WINDOW_END}'"


def sql_tenants(col: str = "shop_id") -> str:
    return f"{col} IN ({', '.join(str(t) for t in TENANTS)})"
