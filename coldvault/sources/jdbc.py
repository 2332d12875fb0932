"""Relational databases as live or archive stores.

Reading: ``read_table`` is Spark's JDBC source split into ``numPartitions``
range slices of a numeric column, so executors read in parallel; filters on
the returned DataFrame (the archive window, the tenants) are pushed into the
database's ``WHERE``.  A slicing only decides which task reads a row, never
whether it is read, so the result does not depend on it.

Writing: Spark's JDBC writer can only append or overwrite, so
``upsert_table`` stages the incoming rows in a fresh table (in batches of
``batch_size`` rows, over at most ``max_connections`` connections) and then
runs one merge statement from the staging table into the target inside a
single transaction.  A failure while staging leaves the target untouched; a
failed merge rolls back; rerunning gives the same table.

Credentials stay in ``JdbcStore`` and are never logged or written to a
ledger; table and column names are validated and quoted, never spliced raw.
"""

from __future__ import annotations

import dataclasses
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def check_identifier(name: str) -> str:
    if not _IDENT.match(name or ""):
        raise ValueError(f"not a plain SQL identifier: {name!r}")
    return name


@dataclasses.dataclass(frozen=True)
class JdbcStore:
    url: str
    user: str | None = None
    password: str | None = dataclasses.field(default=None, repr=False)
    driver: str | None = None
    quote: str = '"'
    dialect: str = "ansi"  # "ansi" (MERGE) or "mysql" (REPLACE INTO)

    def options(self) -> dict[str, str]:
        out = {"url": self.url}
        if self.user is not None:
            out["user"] = self.user
        if self.password is not None:
            out["password"] = self.password
        if self.driver:
            out["driver"] = self.driver
        return out

    def q(self, name: str) -> str:
        return f"{self.quote}{check_identifier(name)}{self.quote}"


def slice_options(column: str, lower: int, upper: int, partitions: int) -> dict[str, str]:
    """Options that split a read into range slices of ``column``.

    Spark uses the bounds only to cut the slices; rows outside them land in
    the first or last slice, so every row is read exactly once."""
    if partitions < 1:
        raise ValueError("partitions must be positive")
    if upper < lower:
        lower, upper = upper, lower
    span = upper - lower + 1
    partitions = max(1, min(partitions, span))
    return {
        "partitionColumn": check_identifier(column),
        "lowerBound": str(lower),
        "upperBound": str(upper + 1),
        "numPartitions": str(partitions),
    }


def read_table(
    spark: SparkSession,
    store: JdbcStore,
    table: str,
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    partitions: int = 8,
    fetch_size: int = 10_000,
) -> DataFrame:
    """A database table as a DataFrame, read in parallel range slices."""
    reader = spark.read.format("jdbc").options(**store.options())
    reader = reader.option("dbtable", store.q(table)).option("fetchsize", str(fetch_size))
    if partition_column:
        if bounds is None:
            bounds = key_bounds(spark, store, table, partition_column)
        if bounds[0] is not None:
            reader = reader.options(**slice_options(partition_column, int(bounds[0]), int(bounds[1]), partitions))
    return reader.load()


def key_bounds(spark: SparkSession, store: JdbcStore, table: str, column: str) -> tuple:
    """``(min, max)`` of a column, computed by the database."""
    c = store.q(column)
    query = f"SELECT MIN({c}) AS lo, MAX({c}) AS hi FROM {store.q(table)}"
    row = spark.read.format("jdbc").options(**store.options()).option("query", query).load().first()
    return row[0], row[1]


def merge_statement(store: JdbcStore, target: str, staging: str, columns: Sequence[str], key: Sequence[str]) -> str:
    """The one statement that moves staged rows into the target, replacing
    whole rows on ``key``."""
    cols = [store.q(c) for c in columns]
    if store.dialect == "mysql":
        return f"REPLACE INTO {store.q(target)} ({', '.join(cols)}) SELECT {', '.join(cols)} FROM {store.q(staging)}"
    on = " AND ".join(f"t.{store.q(k)} = s.{store.q(k)}" for k in key)
    updates = ", ".join(f"{store.q(c)} = s.{store.q(c)}" for c in columns if c not in key)
    values = ", ".join(f"s.{c}" for c in cols)
    return (
        f"MERGE INTO {store.q(target)} t USING {store.q(staging)} s ON {on} "
        f"WHEN MATCHED THEN UPDATE SET {updates} "
        f"WHEN NOT MATCHED THEN INSERT ({', '.join(cols)}) VALUES ({values})"
    )


def _execute_in_transaction(spark: SparkSession, store: JdbcStore, statements: Sequence[str]) -> None:
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in store.options().items():
        if k != "url":
            props.setProperty(k, v)
    if store.driver:
        jvm.java.lang.Class.forName(store.driver)
    conn = jvm.java.sql.DriverManager.getConnection(store.url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        try:
            for sql in statements:
                stmt.executeUpdate(sql)
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            stmt.close()
    finally:
        conn.close()


def upsert_table(
    df: DataFrame,
    store: JdbcStore,
    table: str,
    key: Sequence[str],
    batch_size: int = 10_000,
    max_connections: int = 4,
) -> None:
    """Upsert ``df`` into ``table`` through a staging table and one merge."""
    if len(set(key)) != len(key) or not key:
        raise ValueError("a key of distinct columns is needed")
    for c in df.columns:
        check_identifier(c)
    staging = f"{check_identifier(table)}__stage_{uuid.uuid4().hex[:10]}"
    (
        df.dropDuplicates(list(key))
        .coalesce(max_connections)
        .write.format("jdbc")
        .options(**store.options())
        .option("dbtable", store.q(staging))
        .option("batchsize", str(batch_size))
        .option("numPartitions", str(max_connections))
        .option("isolationLevel", "READ_COMMITTED")
        .mode("overwrite")
        .save()
    )
    try:
        _execute_in_transaction(spark=df.sparkSession, store=store, statements=[merge_statement(store, table, staging, df.columns, key)])
    finally:
        _execute_in_transaction(df.sparkSession, store, [f"DROP TABLE {store.q(staging)}"])
