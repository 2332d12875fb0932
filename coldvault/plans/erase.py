"""Erasing tenants from both stores, with everything attached to their orders."""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldvault.functions.predicates import in_tenants, survives
from coldvault.operators.joins import key_join
from coldvault.plans import transfer
from coldvault.policy import TablePolicy
from coldvault.sources.store import TableStore


@dataclasses.dataclass(frozen=True)
class Attached:
    """A table whose rows go with a tenant: those whose ``link`` is the key of one
    of the tenant's orders (and that meet ``only``), or, without a link, those of
    the tenant itself."""

    store: TableStore
    table: str
    link: str | None = None
    only: Column | None = None
    tenant_col: str = "shop_id"


def orders_of(live: DataFrame, archived: DataFrame, policy: TablePolicy, tenants: Sequence[int]) -> DataFrame:
    """Keys of the tenants' orders.  An order belongs to its live tenant, or to its
    archived one where the live one is NULL or the order is not live."""
    (key,), tenant = policy.key, policy.tenant_col
    owners = [rows.groupBy(key).agg(F.max(tenant).alias(name)) for rows, name in ((live, "__live"), (archived, "__archived"))]
    owner = F.coalesce("__live", "__archived").alias(tenant)
    return owners[0].join(owners[1], key, "full").select(key, owner).where(in_tenants(tenant, tenants)).select(key)


def erase_tenants(
    live: TableStore, archive: TableStore, policy: TablePolicy, attached: Sequence[Attached], tenants: Sequence[int], folder: str
) -> list[dict]:
    """Remove the tenants' rows from every table in ``attached`` and then from both
    stores' order tables, so a stopped run still finds the orders it must finish.

    Returns per table ``rows_before``, ``rows_deleted`` and ``rows_after``.
    """
    path = f"{folder}/orders"
    if not transfer.is_written(live.spark, path):
        keys = orders_of(live.read(policy.name), archive.read(policy.archive_table), policy, tenants)
        keys.write.mode("overwrite").parquet(path)
    keys = live.spark.read.parquet(path)
    orders = [Attached(live, policy.name, policy.key[0]), Attached(archive, policy.archive_table, policy.key[0])]
    report = []
    for part in [*attached, *orders]:
        rows = part.store.read(part.table)
        before = after = rows.count()
        if part.link is None:
            doomed = in_tenants(part.tenant_col, tenants)
            gone, kept = rows.where(doomed), rows.where(survives(doomed))
        else:
            link = F.col(part.link) if part.only is None else F.when(part.only, F.col(part.link))
            linked = rows.withColumn("__order", link)
            gone = key_join(linked, keys, ["__order"], policy.key)
            kept = key_join(linked, keys, ["__order"], policy.key, how="left_anti").drop("__order")
        if not gone.isEmpty():
            after = part.store.write(part.table, kept)
        report.append(dict(table_name=part.table, rows_before=before, rows_deleted=before - after, rows_after=after))
    return report
