"""Whole-row comparisons, matched by column name.

Rows of a live table and of its archive copy are compared column by column
with null-safe equality (``<=>``), which Spark evaluates element by element
for arrays and structs.  Map columns are not comparable in Spark, so they are
compared as their entries sorted by key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def comparable(column: Column, data_type: T.DataType) -> Column:
    """An expression equal for equal values that Spark can compare or group on."""
    if isinstance(data_type, T.MapType):
        return F.array_sort(F.map_entries(column))
    return column


def with_entries(df: DataFrame) -> DataFrame:
    """``df`` with map columns as sorted entries, which Spark can group, join and compare."""
    return df.select(*[comparable(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in df.schema])


def with_maps(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` with the columns that are maps in ``schema`` turned back from entries."""
    maps = {f.name for f in schema if isinstance(f.dataType, T.MapType)}
    return df.select(*[
        F.map_from_entries(F.col(f"`{c}`")).alias(c) if c in maps else F.col(f"`{c}`") for c in df.columns])


def shared_columns(left: DataFrame, right: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Columns present in both frames, in the left frame's order."""
    right_names = set(right.columns)
    return [c for c in left.columns if c in right_names and c not in exclude]


def null_safe_equal(left_alias: str, right_alias: str, columns: Sequence[str], schema: T.StructType) -> Column:
    """True when every listed column is equal on both sides, NULL equal to NULL."""
    out = F.lit(True)
    for name in columns:
        dtype = schema[name].dataType
        lhs = comparable(F.col(f"{left_alias}.`{name}`"), dtype)
        rhs = comparable(F.col(f"{right_alias}.`{name}`"), dtype)
        out = out & lhs.eqNullSafe(rhs)
    return out


def changed_columns(left_alias: str, right_alias: str, columns: Sequence[str], schema: T.StructType) -> Column:
    """Names of the columns whose values differ, in ascending name order."""
    flags = []
    for name in sorted(columns):
        dtype = schema[name].dataType
        lhs = comparable(F.col(f"{left_alias}.`{name}`"), dtype)
        rhs = comparable(F.col(f"{right_alias}.`{name}`"), dtype)
        flags.append(F.when(~lhs.eqNullSafe(rhs), F.lit(name)))
    if not flags:
        return F.array().cast(T.ArrayType(T.StringType()))
    return F.array_compact(F.array(*flags))


def row_struct(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """All (or the listed) columns packed into one comparable struct."""
    names = list(columns) if columns is not None else df.columns
    return F.struct(*[comparable(F.col(f"`{c}`"), df.schema[c].dataType).alias(c) for c in names])
