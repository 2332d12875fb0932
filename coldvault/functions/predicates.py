"""Column predicates for windows, tenants and cutoffs.

Bounds are turned into literals of the time column's own type, so the column
is never cast and Catalyst can push the comparison into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_DATE_ONLY = re.compile(r"^\d{4}-\d{2}-\d{2}\Z")
_DATE_TIME = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\Z")


def parse_bound(value: str | dt.date | dt.datetime) -> dt.datetime:
    """Parse a window bound or cutoff.

    ``YYYY-MM-DD`` means midnight of that day, ``YYYY-MM-DD HH:MM:SS`` is taken
    as written; surrounding spaces are ignored.  Anything else raises
    ``ValueError``.
    """
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    text = str(value).strip()
    if _DATE_ONLY.match(text):
        return dt.datetime.strptime(text, "%Y-%m-%d")
    if _DATE_TIME.match(text):
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    raise ValueError(f"unparseable time bound: {value!r}")


def time_literal(value, data_type: T.DataType | None = None) -> Column:
    """A literal for ``value`` typed like the column it is compared with."""
    moment = parse_bound(value)
    text = moment.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(data_type, T.TimestampType):
        return F.lit(text).cast(T.TimestampType())
    if isinstance(data_type, T.DateType):
        return F.lit(moment.date().isoformat()).cast(T.DateType())
    return F.lit(text).cast(T.TimestampNTZType())


def column_type(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def in_window(df: DataFrame, time_col: str, start, end) -> Column:
    """``time_col BETWEEN start AND end``: both ends included, NULL never."""
    dtype = column_type(df, time_col)
    return F.col(time_col).between(time_literal(start, dtype), time_literal(end, dtype))


def before_cutoff(df: DataFrame, time_col: str, cutoff) -> Column:
    """``time_col < cutoff``; NULL times are not before."""
    return F.col(time_col) < time_literal(cutoff, column_type(df, time_col))


def after_cutoff(df: DataFrame, time_col: str, cutoff) -> Column:
    """``time_col > cutoff``; NULL times are not after."""
    return F.col(time_col) > time_literal(cutoff, column_type(df, time_col))


def at_cutoff(df: DataFrame, time_col: str, cutoff) -> Column:
    return F.col(time_col) == time_literal(cutoff, column_type(df, time_col))


def in_tenants(tenant_col: str | None, tenants: Sequence[int] | None) -> Column | None:
    """``tenant_col IN (...)``, or ``None`` when no tenant filter applies.

    An empty or missing tenant list means every tenant, and so does a table
    without a tenant column (an exempt table).  NULL tenants never match a
    non-empty list.
    """
    if tenant_col is None or not tenants:
        return None
    return F.col(tenant_col).isin([int(t) for t in tenants if t is not None])


def all_of(conditions: Iterable[Column | None]) -> Column:
    parts = [c for c in conditions if c is not None]
    if not parts:
        return F.lit(True)
    out = parts[0]
    for c in parts[1:]:
        out = out & c
    return out


def survives(condition: Column) -> Column:
    """Negate a delete predicate the way SQL ``DELETE ... WHERE`` does.

    A row whose predicate is NULL (for example a NULL time) is not deleted,
    so it survives; a plain ``~condition`` would drop it.
    """
    return ~F.coalesce(condition, F.lit(False))
