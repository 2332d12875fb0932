"""Global positions without a single-partition window.

``Window.orderBy(...)`` without ``partitionBy`` moves every row into one
task.  ``positions`` instead range-partitions the rows, counts each
partition (one small row per partition), turns the counts into offsets and
numbers the rows within their partition.  The input must be materialized
(read from storage) so that partition membership is stable between the
two passes.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_PART = "__part"


def range_layout(df: DataFrame, key: str, partitions: int) -> DataFrame:
    """Rows range-partitioned and sorted by ``key``, tagged with their partition."""
    return df.repartitionByRange(partitions, key).sortWithinPartitions(key).withColumn(_PART, F.spark_partition_id())


def positions(laid_out: DataFrame, key: str, out_col: str = "position") -> DataFrame:
    """1-based position of each row in ascending ``key`` order.

    ``laid_out`` is the materialized output of ``range_layout``.
    """
    counts = laid_out.groupBy(_PART).agg(F.count(F.lit(1)).alias("n")).orderBy(_PART).collect()
    offsets, running = [], 0
    for row in counts:
        offsets.append((int(row[_PART]), running))
        running += int(row["n"])
    spark = laid_out.sparkSession
    offset_df = spark.createDataFrame(offsets or [(0, 0)], f"{_PART} int, __offset bigint")
    within = Window.partitionBy(_PART).orderBy(key)
    return (
        laid_out.join(F.broadcast(offset_df), _PART)
        .withColumn(out_col, F.col("__offset") + F.row_number().over(within))
        .drop("__offset", _PART)
    )


def batches(n_items: int, size: int):
    """``(batch_number, first_position, last_position)`` for ``n_items`` positions."""
    for number, start in zip(itertools.count(1), range(1, n_items + 1, size)):
        yield number, start, min(start + size - 1, n_items)
