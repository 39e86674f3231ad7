"""The latest state of every alert, kept up to date while capture files arrive.

Each micro-batch is reduced to one row per alert and written to ``changes``.
From time to time all changes so far are merged into one table in ``merged``.
The current table is the last merged one with the changes after it, so a batch
costs what it brings and reading stays cheap.  Counts add up and the last row in
capture order wins, whatever the order of arrival; no alert is ever closed.

Input files are capture rows landed as Parquet (``line_id, file_name, line_no,
line``), and all lines of a capture file arrive together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wayline.operators import alerts as A
from wayline.streaming.captures import CAPTURE_ROW_SCHEMA
from wayline.streaming.common import start, write_batch


def _merged(parts: DataFrame) -> DataFrame:
    """Combine rows of the same alert from different batches."""
    state = [c for c in parts.columns if c not in ("uuid", "reports", "files", "first_file", "last_file", "last_report", "batch")]
    return parts.groupBy("uuid").agg(
        F.sum("reports").alias("reports"), F.sum("files").alias("files"), F.min("first_file").alias("first_file"),
        F.max("last_file").alias("last_file"), F.max_by(F.struct(*state), "last_report").alias("state"),
        F.max("last_report").alias("last_report")).select(
        "uuid", "reports", "files", "first_file", "last_file", "state.*", "last_report")


def _batches(spark: SparkSession, path: str) -> DataFrame | None:
    """All batches under ``path``, or None before the first."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return None
    return spark.read.parquet(path)


def _current(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame:
    """The table with its merge columns; ``before`` leaves out merged tables from that batch on."""
    changes, merged = _batches(spark, f"{table_dir}/changes"), _batches(spark, f"{table_dir}/merged")
    if merged is not None:
        if before is not None:
            merged = merged.where(F.col("batch") < before)
        last = merged.agg(F.max("batch")).first()[0]
        if last is not None:
            changes = merged.where(F.col("batch") == last).unionByName(changes.where(F.col("batch") > last))
    return _merged(changes)


def latest_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table as of the last finished batch: one row per alert, as ``collapse_alerts`` gives it."""
    return _current(spark, table_dir).drop("last_report")


def start_latest_alerts(spark: SparkSession, landing_dir: str, table_dir: str, rejects_dir: str, checkpoint_dir: str,
                        max_files_per_trigger: int | None = None, merge_every: int = 16,
                        available_now: bool = True) -> StreamingQuery:
    """Start the stream; read its table with ``latest_alerts``.

    A batch repeated after a failure overwrites its own output.
    """
    reader = spark.readStream.schema(CAPTURE_ROW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    decoded = A.decode_alerts(A.drop_jam_lines(reader.parquet(landing_dir)))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(A.collapse_alerts(A.decoded_alerts(batch), last_report=True), f"{table_dir}/changes", batch_id)
        write_batch(A.alert_rejects(batch), rejects_dir, batch_id)
        batch.unpersist()
        if (batch_id + 1) % merge_every == 0:
            write_batch(_current(spark, table_dir, before=batch_id), f"{table_dir}/merged", batch_id)

    return start(decoded, handle, checkpoint_dir, available_now)
