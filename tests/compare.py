"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

from pyspark.sql import Row


def canon(value):
    if isinstance(value, Row):
        return tuple(("s", k, canon(v)) for k, v in value.asDict(recursive=False).items())
    if isinstance(value, dict):
        return tuple(("s", k, canon(v)) for k, v in value.items())
    if isinstance(value, (list, tuple)):
        return ("l",) + tuple(canon(v) for v in value)
    if isinstance(value, float):
        return round(value, 6) if not math.isnan(value) else "nan"
    if isinstance(value, decimal.Decimal):
        return ("d", str(value.normalize()) if value == value else "nan")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def canon_rows(rows) -> list:
    out = []
    for r in rows:
        values = list(r) if not isinstance(r, Row) else [r[i] for i in range(len(r))]
        out.append(tuple(canon(v) for v in values))
    return sorted(out, key=repr)


def same_rows(spark_rows, duck_rows) -> bool:
    return canon_rows(spark_rows) == canon_rows(duck_rows)


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = canon_rows(spark_rows), canon_rows(duck_rows)
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"{len(a)} spark rows vs {len(b)} sql rows; only in spark: {only_a}; only in sql: {only_b}"
