"""A single-table upsert with its before-and-after figures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldvault.operators import merge
from coldvault.sources.store import TableStore

UPSERT_REPORT_SCHEMA = "seeded_rows bigint, replaced_rows bigint, final_rows bigint"


def upsert_with_report(store: TableStore, table: str, incoming: DataFrame, key: Sequence[str]) -> tuple[int, int, int]:
    """Upsert ``incoming`` into ``store``'s ``table`` on ``key`` and return
    ``(seeded_rows, replaced_rows, final_rows)``: the table's rows before, the
    incoming keys it already held, and its rows after."""
    key = list(key)
    dest = store.read(table)
    incoming_keys = incoming.select(*key).distinct()
    flagged = dest.select(*key).join(incoming_keys.withColumn("__incoming", F.lit(1)), key, "left")
    figures = flagged.agg(
        F.count(F.lit(1)).alias("seeded"),
        F.count_distinct(F.when(F.col("__incoming").isNotNull(), F.struct(*key))).alias("replaced"),
    ).first()
    final = store.write(table, merge.upsert_rows(dest, incoming, key))
    return int(figures["seeded"]), int(figures["replaced"]), final
