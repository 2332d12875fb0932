"""Moving staged rows from one store to another.

Archive runs, bounded rounds, the exchange of both stores at a cutoff and the
rescue of stranded rows are made of the same steps:

1. ``stage``: the selection is written to the run folder, one row per key with
   its number of stored copies, so later steps never run it again;
2. ``upsert``: the staged rows are written into the receiving store;
3. ``count_held``: the receiver is read back and the staged rows it holds are
   counted;
4. ``remove``: the giving store loses the staged rows that were read back from
   the receiver, and what it still holds afterwards decides the verdict.

Before a row leaves, ``remove`` writes the keys that go with their stored
copies.  A run that stops at any point can therefore do each step again: the
rows end up in the same place and the counts are the true ones.

Tables without a key, and rows whose key has a NULL part, are told apart by all
of their columns.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from coldvault.operators import merge
from coldvault.policy import CHILD, TablePolicy
from coldvault.sources import fs
from coldvault.sources.store import TableStore, observed, write_counted


@dataclasses.dataclass
class Staged:
    """A selection written to the run folder.

    ``total`` counts its rows with copies, ``clashes`` the keys whose copies
    differ, and ``loose`` the distinct rows that no key identifies.
    """

    rows: DataFrame
    policy: TablePolicy
    total: int
    clashes: int
    loose: int

    @property
    def keyed_rows(self) -> DataFrame:
        whole = merge.not_null(self.policy.key) if self.policy.keyed else F.lit(False)
        return self.rows.where(whole).drop(merge.CLASH)

    @property
    def loose_rows(self) -> DataFrame:
        whole = merge.not_null(self.policy.key) if self.policy.keyed else F.lit(False)
        return self.rows.where(~whole).drop(merge.CLASH)

    @property
    def match_cols(self) -> list[str]:
        return self.policy.child_cols if self.policy.kind == CHILD else []


@dataclasses.dataclass(frozen=True)
class Removal:
    removed: int
    still_there: int


def concurrently(names: Sequence[str], work: Callable[[str], object], parallelism: int = 8) -> list:
    """``work`` for each of several independent tables, as concurrent Spark jobs."""
    if parallelism <= 1 or len(names) <= 1:
        return [work(n) for n in names]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(names))) as pool:
        return list(pool.map(work, names))


def _figures(policy: TablePolicy) -> list:
    loose = F.count(F.when(~merge.not_null(policy.key), 1)) if policy.keyed else F.count(F.lit(1))
    figures = (F.coalesce(F.sum(merge.COPIES), F.lit(0)), F.count(F.when(F.col(merge.CLASH), 1)), loose)
    return [f.cast("bigint").alias(name) for f, name in zip(figures, ("total", "clashes", "loose"))]


def stage(
    spark: SparkSession, path: str, selected: DataFrame, policy: TablePolicy, stored: DataFrame | None = None
) -> Staged:
    """Write ``selected`` to ``path``, a folder of this run.

    ``stored`` is the table that the rows were selected from: its frequent keys
    are cheaper to find than those of the selection, which runs only once then."""
    obs = Observation()
    frequent = merge.frequent_keys(selected if stored is None else stored, policy.key) if policy.keyed else None
    reduced = merge.reduce_to_keys(selected, policy.key, policy.version_col, frequent)
    reduced.observe(obs, *_figures(policy)).write.mode("overwrite").parquet(path)
    return Staged(spark.read.parquet(path), policy, **{k: int(v or 0) for k, v in observed(obs).items()})


def staged_before(spark: SparkSession, path: str, policy: TablePolicy) -> Staged:
    """What an earlier start of the run staged at ``path``."""
    return staged_rows(spark.read.parquet(path), policy)


def staged_rows(rows: DataFrame, policy: TablePolicy) -> Staged:
    """``rows`` of a staged selection as one of their own."""
    return Staged(rows, policy, **rows.agg(*_figures(policy)).first().asDict())


def is_written(spark: SparkSession, path: str) -> bool:
    return fs.exists(spark, f"{path}/_SUCCESS")


def upsert(store: TableStore, table: str, staged: Staged, schema=None) -> int:
    """Write the staged rows into ``table``; returns the rows it then has.

    A staged row replaces, whole, the row with its key; rows without a key are
    appended as often as the table lacks them.  ``schema`` shapes a table that
    does not exist yet (the staged rows' columns by default).
    """
    if staged.clashes:
        raise ValueError(f"{staged.clashes} keys arrive with different values; declare a version column")
    shape = schema or staged.rows.drop(merge.COPIES, merge.CLASH).schema
    dest = store.read_or_empty(table, shape)
    rows_after = None
    if staged.policy.keyed:
        incoming = staged.keyed_rows.drop(merge.COPIES)
        rows_after = store.write(table, merge.upsert_rows(dest, incoming, staged.policy.key, one_per_key=True))
    if staged.loose or not store.has(table):
        dest = store.read_or_empty(table, shape)
        store.append(table, merge.append_keyless(dest, staged.loose_rows, staged.match_cols))
        rows_after = None
    return store.read(table).count() if rows_after is None else rows_after


def insert(store: TableStore, table: str, staged: Staged) -> int:
    """Add the staged rows that ``table`` lacks; returns how many.

    Rows whose key is already there are neither changed nor repeated, and the
    table's existing files stay as they are.
    """
    added = 0
    if staged.policy.keyed:
        added += store.append(
            table, merge.absent_rows(store.read(table), staged.keyed_rows.drop(merge.COPIES), staged.policy.key))
    if staged.loose:
        added += store.append(table, merge.append_keyless(store.read(table), staged.loose_rows, staged.match_cols))
    return added


def count_held(store: TableStore, table: str, staged: Staged) -> int:
    """How many staged rows, copies counted, the stored table holds: by key, or
    as often as the row itself is stored where no key identifies it."""
    stored = store.read(table)
    held = 0
    if staged.policy.keyed:
        key = list(staged.policy.key)
        found = staged.keyed_rows.join(stored.select(*key), key, "left_semi")
        held = int(found.agg(F.coalesce(F.sum(merge.COPIES), F.lit(0))).first()[0])
    if staged.loose:
        held += merge.rows_held(staged.loose_rows, stored, staged.match_cols)
    return held


def remove(
    giver: TableStore, table: str, receiver: TableStore, received: str, staged: Staged, record: str,
    only: Column | None = None,
) -> Removal:
    """Remove from ``giver`` every row with a staged key that ``receiver`` holds.
    With ``only``, rows that do not meet it stay even if they share such a key.

    ``record`` is a folder of this run.  It gets the keys that are to go and
    how often each is stored, before any of them goes.  Returns the rows that
    left, copies counted, and the staged rows that ``giver`` still holds.
    """
    spark = giver.spark
    stored, archived = giver.read(table), receiver.read(received)
    removed = still_there = 0
    if staged.policy.keyed:
        key = list(staged.policy.key)
        keys = staged.keyed_rows.select(*key)
        held = archived.select(*key)
        meets = F.lit(True) if only is None else F.coalesce(only, F.lit(False))
        going = stored.where(meets).select(*key).join(keys, key, "left_semi").join(held, key, "left_semi")
        going = going.groupBy(*key).agg(F.count(F.lit(1)).alias("__stored"))
        if is_written(spark, record):
            # An earlier start's record is completed, and checked against both stores anew.
            write_counted(going.join(spark.read.parquet(record), key, "left_anti"), record, mode="append")
            going = spark.read.parquet(record)
            leaving = going.join(held, key, "left_semi")
            present = stored.where(meets).join(leaving, key, "left_semi").count()
        else:
            present = write_counted(going, record, mode="overwrite")
            going = leaving = spark.read.parquet(record)
        if present:
            survivors = stored.where(meets).join(leaving.select(*key), key, "left_anti").select(*_columns(stored))
            giver.write(table, survivors if only is None else survivors.unionByName(stored.where(~meets)))
            stored = giver.read(table)
        left = stored.where(meets).select(*key).join(keys, key, "left_semi").distinct().withColumn("__left", F.lit(True))
        verdict = keys.join(going, key, "left").join(left, key, "left").agg(
            F.coalesce(F.sum(F.when(F.col("__left").isNull(), F.col("__stored"))), F.lit(0)),
            F.count("__left"),
        ).first()
        removed, still_there = int(verdict[0]), int(verdict[1])
    if staged.loose:
        rows = merge.align_columns(staged.loose_rows.drop(merge.COPIES), stored.schema)
        key = staged.policy.key
        whole = merge.not_null(key) if staged.policy.keyed else F.lit(False)
        kept = merge.rows_held(staged.loose_rows, archived, staged.match_cols)
        before = staged.loose_rows.agg(F.sum(merge.COPIES)).first()[0]
        if kept == before:
            if merge.rows_held(staged.loose_rows, stored, staged.match_cols):
                giver.write(table, stored.where(whole).unionByName(merge.delete_rows(stored.where(~whole), rows)))
            removed += int(before)
        else:
            still_there += int(before)
    return Removal(removed, still_there)


def move(
    giver: TableStore, table: str, receiver: TableStore, received: str, selected: DataFrame, policy: TablePolicy,
    folder: str, replace: bool = True, only: Column | None = None,
) -> int:
    """All steps for one table: the ``selected`` rows of ``giver`` go to
    ``receiver``, where they replace rows with their key or, unless ``replace``,
    give way to them.  ``folder`` belongs to this move; a stopped move starts
    again with the same one.  ``only`` is as for ``remove``.  Returns the rows that
    left, copies counted."""
    staged_at, record = f"{folder}/staged", f"{folder}/removed"
    if has_begun(giver.spark, record):
        staged = staged_before(giver.spark, staged_at, policy)
    else:
        staged = stage(giver.spark, staged_at, selected, policy, giver.read(table))
    if not staged.total:
        if not receiver.has(received):
            upsert(receiver, received, staged, schema=giver.schema(table))
        return 0
    if replace:
        upsert(receiver, received, staged, schema=giver.schema(table))
    else:
        insert(receiver, received, staged)
    gone = remove(giver, table, receiver, received, staged, record, only)
    if gone.still_there:
        raise RuntimeError(f"{table}: {gone.still_there} rows did not arrive and stay where they are")
    return gone.removed


def has_begun(spark: SparkSession, record: str) -> bool:
    """Whether an earlier start of the run began to remove the rows of ``record``."""
    return is_written(spark, record) and not spark.read.parquet(record).isEmpty()


def _columns(df: DataFrame) -> list:
    return [F.col(f"`{c}`") for c in df.columns]
