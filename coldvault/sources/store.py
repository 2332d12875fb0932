"""Stores of named Parquet tables.

A store has an optional read-only *base* folder, laid out one table per
``<name>.parquet`` (or ``<name>/``) entry, and an optional writable *root*.
Parquet files cannot be updated in place, so a rewrite lands as a new version
folder ``<root>/<name>/v000001, v000002, ...``; the newest version whose
``_SUCCESS`` marker exists is the table's current state.  A job that dies
mid-write therefore leaves the previous version current, and a plan never
overwrites a path it is still reading.  Rows that are only added are appended
to the current version's folder and leave its files as they are.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coldvault.sources import fs


def observed(obs: Observation) -> dict:
    """The metrics of a finished job's observation.

    Observed plans feed the write directly, with no shuffle between the
    observation and the write: adaptive execution may drop a query stage
    whose input it finds empty, and an observation below such a stage would
    then report nothing although rows passed.  Missing metrics therefore
    fail loudly rather than count as zero.
    """
    try:
        return dict(obs.get)
    except Py4JJavaError as exc:
        raise RuntimeError("the observed plan reported no metrics") from exc


def write_counted(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: str | None = None) -> int:
    """Write ``df`` as Parquet and return the number of rows written, counted
    by the write job itself rather than by a second pass."""
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode)
    writer.parquet(path, partitionBy=partition_by)
    return int(observed(obs).get("rows", 0))


class TableStore:
    def __init__(
        self,
        spark: SparkSession,
        base: str | None = None,
        root: str | None = None,
        names: Iterable[str] | None = None,
        label: str = "store",
    ):
        self.spark = spark
        self.base = base.rstrip("/") if base else None
        self.root = root.rstrip("/") if root else None
        self.label = label
        self._names = list(names) if names is not None else None
        self._schemas: dict[str, T.StructType] = {}
        self._written: dict[str, list[str]] = {}

    # -- discovery ---------------------------------------------------------
    def _base_path(self, name: str) -> str | None:
        if not self.base:
            return None
        for candidate in (f"{self.base}/{name}.parquet", f"{self.base}/{name}"):
            if fs.exists(self.spark, candidate):
                return candidate
        return None

    def _versions(self, name: str) -> list[str]:
        if not self.root:
            return []
        folder = f"{self.root}/{name}"
        done = []
        for v in sorted(fs.list_dirs(self.spark, folder)):
            if v.startswith("v") and fs.exists(self.spark, f"{folder}/{v}/_SUCCESS"):
                done.append(v)
        return done

    def current_path(self, name: str) -> str | None:
        versions = self._versions(name)
        if versions:
            return f"{self.root}/{name}/{versions[-1]}"
        if self._names is not None and name not in self._names:
            return None
        return self._base_path(name)

    def names(self) -> list[str]:
        """Tables this store holds."""
        if self._names is not None:
            return [n for n in self._names if self.has(n)]
        found = set()
        if self.base:
            for entry in fs.list_names(self.spark, self.base):
                found.add(entry[: -len(".parquet")] if entry.endswith(".parquet") else entry)
        if self.root:
            found.update(n for n in fs.list_dirs(self.spark, self.root) if self._versions(n))
        return sorted(n for n in found if not n.startswith(("_", ".")))

    def has(self, name: str) -> bool:
        return self.current_path(name) is not None

    # -- reading -----------------------------------------------------------
    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise KeyError(f"{self.label} has no table {name!r}")
        # Rows that were written in slices are read without the slices' names.
        version = re.search(r"/v\d{6,}$", path) is not None
        df = self.spark.read.parquet(path, recursiveFileLookup=version)
        self._schemas.setdefault(name, df.schema)
        return df

    def read_or_empty(self, name: str, schema: T.StructType) -> DataFrame:
        """The table, or an empty table of ``schema`` when the store lacks it
        (an archive table that no run has written yet)."""
        if self.has(name):
            return self.read(name)
        return self.spark.createDataFrame([], schema)

    def schema(self, name: str) -> T.StructType:
        if name not in self._schemas:
            self._schemas[name] = self.read(name).schema
        return self._schemas[name]

    # -- writing -----------------------------------------------------------
    def write(self, name: str, df: DataFrame, slices: str | None = None) -> int:
        """Commit ``df`` as the next version of ``name``; returns rows written.

        ``slices`` is a column of ``df`` that is not stored: rows that share it
        get a folder of their own, which ``replace_slice`` can write anew.
        """
        self._check_writable()
        versions = self._versions(name)
        taken = set(fs.list_dirs(self.spark, f"{self.root}/{name}"))
        n = int(versions[-1][1:]) + 1 if versions else 1
        while f"v{n:06d}" in taken:
            n += 1
        path = f"{self.root}/{name}/v{n:06d}"
        rows = write_counted(df, path, partition_by=slices)
        self._written.setdefault(name, []).append(path)
        self._note(name)
        return rows

    def slice_path(self, name: str, slices: str, value: int) -> str:
        return f"{self.current_path(name)}/{slices}={value}"

    def replace_slice(self, name: str, slices: str, value: int, df: DataFrame) -> None:
        """Write the rows of one slice anew; ``df`` must not read from it."""
        self._check_writable()
        df.write.mode("overwrite").parquet(self.slice_path(name, slices, value))

    def append(self, name: str, df: DataFrame) -> int:
        """Add ``df``'s rows to ``name``; returns the rows added.

        The files of a version under this store's root stay untouched.  A
        table that so far lies in the read-only base is written once in full.
        """
        self._check_writable()
        path = self.current_path(name)
        if path is None:
            return self.write(name, df)
        if path.startswith(f"{self.root}/"):
            rows = write_counted(df, path, mode="append")
            self._note(name)
            return rows
        stored = self.read(name)
        return self.write(name, stored.unionByName(df)) - stored.count()

    def discard_superseded(self, keep: int = 1) -> int:
        """Remove the versions that this object wrote and later replaced, all
        but the newest ``keep`` of each table; returns how many.  Frames that
        still read a removed version can no longer be evaluated."""
        removed = 0
        for paths in self._written.values():
            while len(paths) > keep:
                fs.remove_folder(self.spark, paths.pop(0))
                removed += 1
        return removed

    def _check_writable(self) -> None:
        if not self.root:
            raise PermissionError(f"{self.label} is read-only")

    def _note(self, name: str) -> None:
        if self._names is not None and name not in self._names:
            self._names.append(name)
        self._schemas.pop(name, None)

    def fork(self, root: str, label: str | None = None) -> "TableStore":
        """A store that reads this store's current tables and writes to ``root``.

        The current version of every table becomes the new store's base, so
        the original store is never written.
        """
        return _ForkedStore(self, root, label or self.label)


class _ForkedStore(TableStore):
    def __init__(self, parent: TableStore, root: str, label: str):
        super().__init__(parent.spark, base=None, root=root, names=None, label=label)
        self._parent = parent
        self._names = parent.names()

    def _base_path(self, name: str) -> str | None:
        return self._parent.current_path(name)
