"""Keeping the run ledger's current state up to date from a stream of events.

Events may arrive in any batching and order, and the ``error2``-after-
``error1`` rule depends on events of other batches, so the sink keeps a
small mergeable state instead of the events themselves.  Its table holds three
parts:

* ``group``: one row per run, table and attempt with the first ``error1`` event
  id, the latest event that is not an ``error2``, and the least and greatest
  ``logged_at``.  Merging two of these is a min / max / max_by, so a replayed
  batch changes nothing.
* ``error2``: the ``error2`` events themselves (distinct by event id), which are
  the only events whose eligibility can change later.
* ``state``: the current state, the same rows as ``operators.ledger.current_state``
  gives over every event so far.

All parts are committed in one write per micro-batch, so a stop at any point
leaves the state of a whole batch.  The table's size is the number of groups plus
``error2`` events, not the number of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coldvault.operators.ledger import ATTEMPT, EVENT, RUN, STATE_FIELDS, TABLE
from coldvault.sources.store import TableStore

GROUP = [RUN, TABLE, ATTEMPT]
PART = "part"
STATE_TABLE = "ledger_state"


class LedgerStateSink:
    def __init__(self, store: TableStore, event_schema: T.StructType):
        self.store = store
        self.event_schema = event_schema
        self.fields = [EVENT] + [f for f in STATE_FIELDS if f in event_schema.fieldNames()]

    def _parts_of(self, events: DataFrame) -> DataFrame:
        packed = F.struct(*[F.col(f) for f in self.fields])
        is_error2 = F.coalesce(F.col("status") == "error2", F.lit(False))
        groups = events.groupBy(*GROUP).agg(
            F.min(F.when(F.col("status") == "error1", F.col(EVENT))).alias("first_error1"),
            F.max_by(packed, F.when(~is_error2, F.col(EVENT))).alias("event"),
            F.min("logged_at").alias("first_logged_at"),
            F.max("logged_at").alias("last_logged_at"),
        )
        error2 = events.where(is_error2).select(*GROUP, packed.alias("event"))
        return groups.select(F.lit("group").alias(PART), "*").unionByName(
            error2.select(F.lit("error2").alias(PART), "*"), allowMissingColumns=True)

    @staticmethod
    def _merged(parts: DataFrame) -> DataFrame:
        """One row per group and per ``error2`` event."""
        event = F.when(F.col(PART) == "error2", F.col("event.event_id"))
        return parts.groupBy(PART, *GROUP, event.alias("__error2")).agg(
            F.min("first_error1").alias("first_error1"),
            F.max_by("event", F.col("event.event_id")).alias("event"),
            F.min("first_logged_at").alias("first_logged_at"),
            F.max("last_logged_at").alias("last_logged_at"),
        ).drop("__error2")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        parts = self._parts_of(batch)
        if self.store.has(STATE_TABLE):
            parts = parts.unionByName(self.store.read(STATE_TABLE).where(F.col(PART) != "state"))
        merged = self._merged(parts)
        self.store.write(STATE_TABLE, merged.unionByName(self._state(merged), allowMissingColumns=True))
        self.store.discard_superseded()

    @staticmethod
    def _state(parts: DataFrame) -> DataFrame:
        groups = parts.where(F.col(PART) == "group")
        eligible = (
            parts.where(F.col(PART) == "error2").select(*GROUP, "event")
            .join(groups.select(*GROUP, "first_error1"), GROUP)
            .where(F.col("first_error1").isNull() | (F.col("event.event_id") < F.col("first_error1")))
            .select(RUN, TABLE, "event")
        )
        candidates = groups.where(F.col("event").isNotNull()).select(RUN, TABLE, "event").unionByName(eligible)
        latest = candidates.groupBy(RUN, TABLE).agg(F.max_by("event", F.col("event.event_id")).alias("event"))
        spans = groups.groupBy(RUN, TABLE).agg(
            F.max(ATTEMPT).alias(ATTEMPT),
            F.min("first_logged_at").alias("first_logged_at"),
            F.max("last_logged_at").alias("last_logged_at"),
        )
        return spans.join(latest, [RUN, TABLE], "left").select(F.lit("state").alias(PART), "*")

    def current_state(self) -> DataFrame:
        """One row per run and table, as the events written so far leave it."""
        if not self.store.has(STATE_TABLE):
            none = self.store.spark.createDataFrame([], self.event_schema)
            rows = self._state(self._merged(self._parts_of(none)))
        else:
            rows = self.store.read(STATE_TABLE).where(F.col(PART) == "state")
        return rows.select(
            RUN, TABLE, F.col(ATTEMPT).alias("attempts"), *[F.col(f"event.{f}").alias(f) for f in self.fields if f != EVENT],
            "first_logged_at", "last_logged_at",
        )
