"""Running a file-fed Structured Streaming archiver to completion.

The source is a folder of Parquet files read with ``maxFilesPerTrigger``, so
each micro-batch is bounded; ``trigger(availableNow=True)`` processes what
has landed in bounded batches and stops.  The checkpoint records which files
were processed, so a restart (after a stop, or when new files land) takes up
only the files not yet seen.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def drain_file_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    max_files_per_trigger: int = 1,
    name: str | None = None,
) -> int:
    """Process every file available under ``source`` and return the number of
    micro-batches this start of the query ran."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
    batches = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        on_batch(batch, batch_id)
        batches.append(batch_id)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {name or source} failed: {query.exception()}")
    return len(batches)
