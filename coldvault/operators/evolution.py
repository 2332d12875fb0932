"""Upserts into a table whose source has changed its columns.

The archive takes on new columns and wider types, and keeps what it holds of columns
that the source has dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coldvault.operators import merge

_WHOLE = [T.ByteType(), T.ShortType(), T.IntegerType(), T.LongType()]
_DIGITS = {T.ByteType(): 3, T.ShortType(): 5, T.IntegerType(): 10, T.LongType(): 19}


def wider(stored: T.DataType, incoming: T.DataType) -> T.DataType:
    """The type that holds every value of both, or ``SchemaMismatch`` if none is sure to."""
    if stored == incoming:
        return stored
    if stored in _WHOLE and incoming in _WHOLE:
        return max(stored, incoming, key=_WHOLE.index)
    if isinstance(stored, T.DecimalType) or isinstance(incoming, T.DecimalType):
        sides = [T.DecimalType(_DIGITS[t], 0) if t in _DIGITS else t for t in (stored, incoming)]
        if all(isinstance(t, T.DecimalType) for t in sides):
            scale = max(t.scale for t in sides)
            digits = max(t.precision - t.scale for t in sides) + scale
            if digits <= 38:
                return T.DecimalType(digits, scale)
    if {stored, incoming} == {T.FloatType(), T.DoubleType()}:
        return T.DoubleType()
    if isinstance(stored, T.StructType) and isinstance(incoming, T.StructType):
        return evolved(stored, incoming)
    if isinstance(stored, T.ArrayType) and isinstance(incoming, T.ArrayType):
        return T.ArrayType(wider(stored.elementType, incoming.elementType))
    raise merge.SchemaMismatch(f"{incoming.simpleString()} values may not fit {stored.simpleString()}, nor the other way round")


def evolved(stored: T.StructType, incoming: T.StructType) -> T.StructType:
    """``stored`` with the wider type of each shared column and the incoming table's new columns at the end."""
    new = {f.name: f.dataType for f in incoming}
    fields = [T.StructField(f.name, wider(f.dataType, new[f.name]) if f.name in new else f.dataType) for f in stored]
    return T.StructType(fields + [T.StructField(f.name, f.dataType) for f in incoming if f.name not in stored.fieldNames()])


def _shaped(column: F.Column, have: T.DataType, want: T.DataType) -> F.Column:
    """``column`` with the fields and types of ``want``; struct fields are matched by name."""
    if have == want:
        return column
    if isinstance(want, T.StructType):
        held = {f.name: f.dataType for f in have}
        fields = [
            (_shaped(column[f.name], held[f.name], f.dataType) if f.name in held else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in want
        ]
        return F.when(column.isNotNull(), F.struct(*fields))
    if isinstance(want, T.ArrayType):
        return F.transform(column, lambda x: _shaped(x, have.elementType, want.elementType))
    return column.cast(want)


def _in_schema(rows: DataFrame, schema: T.StructType) -> DataFrame:
    held = {f.name: f.dataType for f in rows.schema}
    return rows.select(*[
        (_shaped(F.col(f"`{f.name}`"), held[f.name], f.dataType) if f.name in held else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema
    ])


def upsert_evolving(dest: DataFrame, incoming: DataFrame, key: Sequence[str], version_col: str | None = None) -> DataFrame:
    """``merge.upsert_rows`` for an incoming table whose columns have changed.

    A replaced row takes the incoming values and keeps its stored ones in columns
    that the incoming table no longer has.  Raises ``SchemaMismatch`` before any
    row is read when a type changed so that values could be lost.
    """
    key = list(key)
    schema = evolved(dest.schema, incoming.schema)
    rows = _in_schema(merge.latest_versions(incoming, key, version_col), schema)
    stored = _in_schema(dest, schema)
    dropped = [c for c in dest.columns if c not in incoming.columns]
    if dropped:
        kept = stored.where(merge.not_null(key)).select(*key, F.struct(*[F.col(f"`{c}`") for c in dropped]).alias("__kept"))
        joined = rows.join(kept, key, "left")
        rows = joined.select(*[F.col("__kept")[c].alias(c) if c in dropped else F.col(f"`{c}`") for c in schema.fieldNames()])
    return merge.upsert_rows(stored, rows, key, one_per_key=True)
