"""Semi- and anti-joins on link columns.

Child tables follow their parent through an equi-join on one link column, and
one parent may own a large share of all child rows.  The join is left plain:
adaptive execution broadcasts the parent keys when they turn out small, so the
child is not shuffled, and otherwise splits the partition of a hot key over
several tasks, whatever its rows hold.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_join(
    left: DataFrame, right: DataFrame, left_cols: Sequence[str], right_cols: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """``left`` semi- or anti-joined with ``right`` on ``left_cols == right_cols``.

    Returns only ``left``'s columns.  NULL keys never match, so a semi-join
    drops them and an anti-join keeps them.
    """
    if how not in ("left_semi", "left_anti"):
        raise ValueError("key_join supports left_semi and left_anti")
    keys = right.select(*[F.col(r).alias(f"__rk{i}") for i, r in enumerate(right_cols)])
    matches = [left[c] == keys[f"__rk{i}"] for i, c in enumerate(left_cols)]
    return left.join(keys, reduce(Column.__and__, matches), how)
