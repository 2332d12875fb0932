"""An upsert sink for Structured Streaming over plain Parquet.

``UpsertSink.write_batch`` is a ``foreachBatch`` function.  It selects from the
micro-batch, reduces it to one row per key and writes the archive table's next
version with those rows in place of the ones with their keys.  ``foreachBatch``
is at-least-once; a replayed batch upserts the same rows and changes nothing.

With a version column a row replaces the stored one only when its version is not
older, so versions may arrive in any order.

Every micro-batch writes the table anew: let ``maxFilesPerTrigger`` make batches
as large as the executors' memory allows.  Versions that the sink wrote and
replaced are removed as it goes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coldvault.operators import merge
from coldvault.sources.store import TableStore


class UpsertSink:
    def __init__(
        self,
        store: TableStore,
        table: str,
        key: Sequence[str],
        schema: T.StructType,
        version_col: str | None = None,
        select: Callable[[DataFrame], DataFrame] | None = None,
    ):
        if not store.root:
            raise PermissionError("the sink needs a writable store")
        self.store, self.table, self.key = store, table, list(key)
        self.schema, self.version_col = schema, version_col
        self.select = select or (lambda df: df)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        rows = merge.align_columns(self.select(batch), self.schema)
        incoming = merge.reduce_to_keys(rows, self.key, self.version_col).drop(merge.CLASH)
        dest = self.read()
        whole = merge.not_null(self.key)
        keyed = incoming.where(whole).drop(merge.COPIES)
        if self.version_col:
            keyed = self._not_older(keyed, dest)
        # Rows without a whole key are kept as often as the table or the batch has them.
        loose = merge.append_keyless(dest.where(~whole), incoming.where(~whole))
        self.store.write(self.table, merge.upsert_rows(dest, keyed, self.key, one_per_key=True).unionByName(loose))
        self.store.discard_superseded()

    def _not_older(self, incoming: DataFrame, dest: DataFrame) -> DataFrame:
        """The incoming rows whose key the table lacks or holds in no later version."""
        version = F.col(self.version_col)
        stored = dest.groupBy(*self.key).agg(F.max(version).alias("__stored"))
        newest = F.col("__stored").isNull() | F.coalesce(version >= F.col("__stored"), F.lit(False))
        return incoming.join(stored, self.key, "left").where(newest).select(*[F.col(f"`{c}`") for c in incoming.columns])

    def read(self) -> DataFrame:
        """The archive table as written so far, in the sink's columns."""
        return merge.align_columns(self.store.read_or_empty(self.table, self.schema), self.schema)
