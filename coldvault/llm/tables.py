"""Reading, staging and labelling shared by the corpus operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coldvault.session import new_run_dir

# Rows and bytes handed to a Python worker at once.  Texts can be very long, so
# the byte bound is what keeps a worker's memory flat.
BATCH_ROWS = 2000
BATCH_BYTES = 16 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def small_batches(spark: SparkSession) -> None:
    """Bound what one Arrow batch holds before texts go to Python workers."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def staged(frame: DataFrame, job: str) -> DataFrame:
    """``frame`` written once to the shared work folder and read back.

    Later stages read files instead of recomputing, and a lost executor costs
    only its running tasks.
    """
    path = new_run_dir(frame.sparkSession, job)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to ``fold`` of ``folds``, by the CRC-32 of its id as text (null id: empty text)."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds == fold


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int, max_rows: int
) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of at most ``max_rows`` labelled documents outside the held-out fold.

    Rows are taken by a hash of their id, so the choice is random with respect
    to content and the same on every run.  Documents without a label or an id
    take no part; of conflicting labels the larger counts.
    """
    chosen = (
        labels.select(F.col("doc_id"), F.col(label).cast("int").alias("label"))
        .where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1) & ~in_fold(F.col("doc_id"), folds, held_out))
        .groupBy("doc_id").agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    # At most max_rows pairs of numbers, so the broadcast has a fixed bound.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column, end to end, and where each row starts, with the end of the last; null: empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = column.cast(pa.large_string())
    _, offsets, data = wide.buffers()
    starts = np.frombuffer(offsets, np.int64, len(wide) + 1, wide.offset * 8) if offsets else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[starts[0] : starts[-1]], starts - starts[0]


def dealt(frame: DataFrame, *keys: str) -> DataFrame:
    """``frame`` with equal ``keys`` in one partition; the partitions are never merged, as rows may take long to handle."""
    return frame.repartition(int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
