"""Table policies and archive run parameters.

A ``TablePolicy`` says how the archiver treats one table:

* ``root``: rows are selected by their own time column in the window and, when
  the table has a tenant column and a tenant list is given, by tenant.
* ``child``: rows follow their parent; a row is selected when its link column
  equals the key of a selected parent row.  The child's own time is ignored.
* ``snapshot``: the whole table is copied, every tenant; never deleted.
* ``excluded``: never read.

Policies are data, so a caller can declare any schema.  ``shop_catalog()``
declares the multi-tenant shop database this package was built for and
``order_lines_catalog()`` an orders/line-items/events layout.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterable, Mapping, Sequence

from coldvault.functions.predicates import parse_bound

ROOT = "root"
CHILD = "child"
SNAPSHOT = "snapshot"
EXCLUDED = "excluded"
KINDS = (ROOT, CHILD, SNAPSHOT, EXCLUDED)


@dataclasses.dataclass(frozen=True)
class TablePolicy:
    name: str
    kind: str = SNAPSHOT
    key: tuple[str, ...] = ("id",)
    time_col: str | None = "created_at"
    tenant_col: str | None = "shop_id"
    parent: str | None = None
    link: tuple[tuple[str, str], ...] = ()
    archive_name: str | None = None
    version_col: str | None = None
    aliases: tuple[str, ...] = ()

    def __post_init__(self):
        if self.kind not in KINDS:
            raise ValueError(f"{self.name}: unknown table kind {self.kind!r}")
        if self.kind == CHILD and (not self.parent or not self.link):
            raise ValueError(f"{self.name}: a child table needs a parent and a link")
        if self.kind == ROOT and not self.time_col:
            raise ValueError(f"{self.name}: a root table needs a time column")

    @property
    def archive_table(self) -> str:
        return self.archive_name or self.name

    @property
    def keyed(self) -> bool:
        return bool(self.key)

    @property
    def child_cols(self) -> list[str]:
        return [c for c, _ in self.link]

    @property
    def parent_cols(self) -> list[str]:
        return [p for _, p in self.link]

    @property
    def deletable(self) -> bool:
        """Moved rows are removed from the live store only for keyed roots and children."""
        return self.kind in (ROOT, CHILD) and self.keyed


@dataclasses.dataclass(frozen=True)
class ArchiveSpec:
    """Parameters of one archive run.

    ``start`` and ``end`` bound a closed window on the time column (a date
    alone means midnight).  An empty ``tenants`` means every tenant and an
    empty ``tables`` every table; a None tenant matches no row.  With
    ``delete_source`` the run moves rather than copies.
    """

    start: str
    end: str
    tenants: tuple[int, ...] = ()
    tables: tuple[str, ...] = ()
    delete_source: bool = False
    run_id: int = 1
    batch_size: int = 10_000

    def __post_init__(self):
        object.__setattr__(self, "tenants", tuple(None if t is None else int(t) for t in (self.tenants or ())))
        object.__setattr__(self, "tables", tuple(self.tables or ()))

    def validate(self) -> "ArchiveSpec":
        lo, hi = parse_bound(self.start), parse_bound(self.end)
        if lo > hi:
            raise ValueError(f"inverted window: {self.start} is after {self.end}")
        if self.batch_size <= 0:
            raise ValueError("batch_size must be positive")
        return self


class Catalog:
    """The policies of one database layout, looked up by table name or alias."""

    def __init__(self, policies: Iterable[TablePolicy], child_names: Sequence[str] = ()):
        self._by_name: dict[str, TablePolicy] = {}
        self._alias: dict[str, str] = {}
        for p in policies:
            self._by_name[p.name] = p
            for a in p.aliases:
                self._alias[a] = p.name
        for p in self._by_name.values():
            if p.kind == CHILD and p.parent not in self._by_name:
                raise ValueError(f"{p.name}: parent {p.parent} is not declared")
        self.declared_children = tuple(child_names) or tuple(
            p.name for p in self._by_name.values() if p.kind == CHILD
        )

    def canonical(self, name: str) -> str:
        return self._alias.get(name, name)

    def aliases(self) -> dict[str, str]:
        return dict(self._alias)

    def knows(self, name: str) -> bool:
        return self.canonical(name) in self._by_name

    def policy(self, name: str) -> TablePolicy:
        """The declared policy, or a snapshot policy for an undeclared table."""
        name = self.canonical(name)
        if name in self._by_name:
            return self._by_name[name]
        return TablePolicy(name=name, kind=SNAPSHOT, key=(), time_col=None, tenant_col=None)

    def policies(self) -> list[TablePolicy]:
        return list(self._by_name.values())

    def children_of(self, parent: str) -> list[TablePolicy]:
        return [p for p in self._by_name.values() if p.kind == CHILD and p.parent == parent]

    def excluded(self) -> set[str]:
        return {p.name for p in self._by_name.values() if p.kind == EXCLUDED}

    def with_overrides(self, **changes: Mapping) -> "Catalog":
        out = []
        for p in self._by_name.values():
            out.append(dataclasses.replace(p, **changes[p.name]) if p.name in changes else p)
        return Catalog(out, self.declared_children)


# The shop database's order-child tables: rows that follow their order.
SHOP_ORDER_CHILDREN = (
    "comments",
    "applied_coupons",
    "agent_assign_logs",
    "call_initiation_logs",
    "call_automation_logs",
    "order_items",
    "order_logs",
    "order_metas",
)

# Root tables selected by their own created_at (and shop_id, unless exempt).
SHOP_ROOTS = ("activity_log", "sales_target_histories", "call_histories", "shop_orders")

# Tables whose rows are never limited by a tenant list: they have no shop_id.
SHOP_TENANT_EXEMPT = ("activity_log", "sales")

# Roots that only the purge removes from, besides SHOP_ROOTS.
SHOP_PURGE_ONLY_ROOTS = ("fake_order_settings", "sales", "sales_targets")


def shop_catalog() -> Catalog:
    """Policies of the multi-tenant shop database."""
    policies = [
        TablePolicy("shop_orders", ROOT, archive_name="archived_orders", aliases=("orders",)),
        TablePolicy("shops", SNAPSHOT, time_col=None, tenant_col=None),
        TablePolicy("job_batches", EXCLUDED, key=(), time_col=None, tenant_col=None),
    ]
    for name in SHOP_ROOTS:
        if name == "shop_orders":
            continue
        policies.append(
            TablePolicy(
                name,
                ROOT,
                tenant_col=None if name in SHOP_TENANT_EXEMPT else "shop_id",
                version_col="updated_at" if name == "call_histories" else None,
            )
        )
    for name in SHOP_ORDER_CHILDREN:
        policies.append(
            TablePolicy(
                name,
                CHILD,
                key=() if name == "order_metas" else ("id",),
                time_col=None,
                tenant_col=None,
                parent="shop_orders",
                link=(("order_id", "id"),),
                archive_name="archived_order_items" if name == "order_items" else None,
            )
        )
    return Catalog(policies, SHOP_ORDER_CHILDREN)


def purge_catalog() -> Catalog:
    """The shop policies as the cutoff purges see them: ``sales`` and the other
    purge-only tables are roots there, while the archiver copies them whole."""
    base = shop_catalog()
    extra = [
        TablePolicy(n, ROOT, tenant_col=None if n in SHOP_TENANT_EXEMPT else "shop_id")
        for n in SHOP_PURGE_ONLY_ROOTS
    ]
    return Catalog(base.policies() + extra, SHOP_ORDER_CHILDREN)


def order_lines_catalog() -> Catalog:
    """Orders with line items and a tenant-exempt event stream."""
    return Catalog(
        [
            TablePolicy("orders", ROOT, key=("o_orderkey",), time_col="o_orderdate", tenant_col="o_custkey"),
            TablePolicy(
                "lineitem",
                CHILD,
                key=("l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", "l_shipdate"),
                time_col=None,
                tenant_col=None,
                parent="orders",
                link=(("l_orderkey", "o_orderkey"),),
            ),
            TablePolicy("events", ROOT, key=("event_id",), time_col="ts", tenant_col=None),
            TablePolicy("benchmark", EXCLUDED, key=(), time_col=None, tenant_col=None),
        ]
    )
