"""Incremental decoding of capture lines as capture files arrive.

Input files are capture rows landed as Parquet (``line_id, file_name,
line_no, line``), each file holding whole capture files.  Every line is
decoded once: jam lines are dropped, undecodable lines go to the rejects
folder, and duplicated lines stay.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from wayline.operators import alerts as A
from wayline.streaming.common import start, write_batch

CAPTURE_ROW_SCHEMA = "line_id bigint, file_name string, line_no int, line string"


def start_capture_decode(spark: SparkSession, landing_dir: str, sink_dir: str, rejects_dir: str,
                         checkpoint_dir: str, max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Start the stream; returns the running query (``awaitTermination`` it)."""
    reader = spark.readStream.schema(CAPTURE_ROW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.parquet(landing_dir)
    decoded = A.decode_alerts(A.drop_jam_lines(lines))

    def handle(batch, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(A.decoded_alerts(batch).select("line_id", *A.STUDY_COLUMNS), sink_dir, batch_id)
        write_batch(A.alert_rejects(batch), rejects_dir, batch_id)
        batch.unpersist()

    return start(decoded, handle, checkpoint_dir, available_now, name=None)
