"""One view over both stores, the same before and after rows are archived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def across_stores(live: DataFrame, archived: DataFrame, key: str) -> DataFrame:
    """One row per key of either table, with ``store``: the live row if there is one
    (identical copies count once), else the archived one."""
    current = live.dropDuplicates([key])
    moved = archived.join(live.select(key), key, "left_anti")
    return current.withColumn("store", F.lit("live")).unionByName(moved.select(live.columns).withColumn("store", F.lit("archive")))


def with_child_totals(parents: DataFrame, children: DataFrame, link: str, key: str, totals: dict[str, F.Column]) -> DataFrame:
    """``parents`` with aggregates over their children, 0 for a parent without any."""
    per_parent = children.where(F.col(link).isNotNull()).groupBy(F.col(link).alias(key)).agg(
        *[value.alias(name) for name, value in totals.items()])
    joined = parents.join(per_parent, key, "left")
    return joined.withColumns({name: F.coalesce(name, F.lit(0)).cast("bigint") for name in totals})
