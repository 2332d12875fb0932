"""Moving a selection in bounded rounds.

Some sinks cap how much one transaction may take (a database merge, an
operator's change window).  ``BatchedMove`` stages the selected keys once,
numbers them in ascending key order with ``ranking.positions`` (no
single-task window), and then moves them ``batch_size`` keys at a time.  A round
is one small transfer: its rows are staged, upserted into the archive, read back
and only then removed from the live store.  Each round is one ledger event.

A restarted move skips the rounds in the ledger.  A round whose event was lost
finds its staged rows and the record of what it removed, so it reports its true
rows and changes nothing twice.

Before the first round both tables are written once in slices, one per round and one
for all other rows.  A round then reads and writes its own slices only, so what a move
writes grows with the tables and not with their size times the rounds.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldvault.operators import ranking, selection
from coldvault.plans import transfer
from coldvault.plans.ledger import ROUND, RunLedger
from coldvault.policy import ArchiveSpec, TablePolicy
from coldvault.sources import fs
from coldvault.sources.store import TableStore

ROUND_SCHEMA = "round int, first_id bigint, last_id bigint, rows bigint, moved_total bigint"


class BatchedMove:
    def __init__(
        self,
        live: TableStore,
        archive: TableStore,
        policy: TablePolicy,
        spec: ArchiveSpec,
        work_dir: str,
        ledger: RunLedger | None = None,
        partitions: int | None = None,
    ):
        if len(policy.key) != 1:
            raise ValueError("a batched move needs a single-column key")
        self.spark = live.spark
        self.live, self.archive, self.policy, self.spec = live, archive, policy, spec.validate()
        self.work_dir = work_dir.rstrip("/")
        self.ledger = ledger or RunLedger(self.spark, f"{self.work_dir}/ledger")
        # Slices are told apart from those of other moves of the same tables.
        self.slices = f"__round_{zlib.crc32(self.work_dir.encode()):08x}"
        self.partitions = partitions or int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def _staged_positions(self) -> DataFrame:
        """Distinct selected keys with their position in ascending order."""
        key = self.policy.key[0]
        path = f"{self.work_dir}/positions"
        if not transfer.is_written(self.spark, path):
            live = self.live.read(self.policy.name)
            selected = selection.select_root(live, self.policy, self.spec.start, self.spec.end, self.spec.tenants)
            keys = selected.select(key).where(F.col(key).isNotNull()).distinct()
            laid = f"{self.work_dir}/laid_out"
            ranking.range_layout(keys, key, self.partitions).write.mode("overwrite").parquet(laid)
            ranking.positions(self.spark.read.parquet(laid), key).write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def _lay_out(self, store: TableStore, table: str, rounds: DataFrame) -> None:
        """Write ``table`` in slices, unless an earlier start of the move did."""
        if fs.exists(self.spark, store.slice_path(table, self.slices, 0)):
            return
        key, schema = self.policy.key[0], self.live.schema(self.policy.name)
        rows = store.read_or_empty(table, schema)
        sliced = rows.join(rounds.withColumnRenamed(key, "__id"), F.col(key) == F.col("__id"), "left").select(
            *[F.col(f"`{c}`") for c in rows.columns], F.coalesce(self.slices, F.lit(0)).alias(self.slices))
        # The rows of no round may be most of the table, so they are spread over all tasks.
        spread = F.when(F.col(self.slices) == 0, F.pmod(F.xxhash64(key), F.lit(self.partitions)))
        store.write(table, sliced.repartition(self.partitions, self.slices, spread), slices=self.slices)
        if not fs.exists(self.spark, store.slice_path(table, self.slices, 0)):
            store.replace_slice(table, self.slices, 0, self.spark.createDataFrame([], rows.schema))

    def _move_round(self, number: int) -> int:
        """Move the live rows of round ``number``; returns how many left."""
        name, archived, folder = self.policy.name, self.policy.archive_table, f"{self.work_dir}/rounds/{number:06d}"
        live = _Slice(self.live, name, self.slices, number, f"{folder}/live")
        archive = _Slice(self.archive, archived, self.slices, number, f"{folder}/archive")
        removed = transfer.move(live, name, archive, archived, live.read(name), self.policy, folder)
        # The archive has the rows before the live store loses them.
        self.archive.replace_slice(archived, self.slices, number, archive.read(archived))
        self.live.replace_slice(name, self.slices, number, live.read(name))
        return removed

    def run(self) -> list[tuple]:
        key = self.policy.key[0]
        staged = self._staged_positions()
        done = self.ledger.completed_rounds(self.spec.run_id, self.policy.name)
        attempt = self.ledger.attempts(self.spec.run_id) + 1
        rounds = staged.select(key, F.ceil(F.col("position") / self.spec.batch_size).cast("int").alias(self.slices))
        ends = rounds.groupBy(self.slices).agg(F.min(key), F.max(key), F.count(key)).orderBy(self.slices).collect()
        if any(number not in done for number, *_ in ends):
            self._lay_out(self.live, self.policy.name, rounds)
            self._lay_out(self.archive, self.policy.archive_table, rounds)
        out, moved = [], 0
        for number, first, last, size in ends:
            if number in done:
                first, last, removed = (done[number][f] for f in ("first_key", "last_key", "deleted_rows"))
            else:
                removed = self._move_round(number)
                self.ledger.append(dict(
                    run_id=self.spec.run_id, attempt=attempt, table_name=self.policy.name, phase=ROUND,
                    status="completed", round=number, first_key=int(first), last_key=int(last),
                    target_total_rows=size, converted_rows=size, deleted_rows=removed,
                ))
            moved += removed
            out.append((number, int(first), int(last), removed, moved))
        return out


class _Slice(TableStore):
    """One slice of a stored table; what is written goes to ``root`` and leaves the slice as it is."""

    def __init__(self, store: TableStore, table: str, slices: str, number: int, root: str):
        super().__init__(store.spark, root=root, names=[table], label=store.label)
        self._path = store.slice_path(table, slices, number)
        if not fs.exists(self.spark, self._path):
            store.replace_slice(table, slices, number, self.spark.createDataFrame([], store.schema(table)))

    def _base_path(self, name: str) -> str:
        return self._path
