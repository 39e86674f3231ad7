"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch to ``path/batch=<id>``, replacing a replayed one.

    A batch is replayed after a failure with the same id and the same input
    files, so overwriting its folder keeps the sink exactly-once.
    """
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch_id}")


def start(stream: DataFrame, handler, checkpoint_dir: str, available_now: bool = True,
          processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start ``stream`` with a ``foreachBatch`` handler and a checkpoint."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_sink(spark, path: str) -> DataFrame:
    """All rows written by a streaming job, without the batch column."""
    return spark.read.parquet(path).drop("batch")
