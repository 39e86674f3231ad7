"""Incremental flattening and enrichment of newly archived snapshots.

Two input layouts are supported: archived documents as files under
``ST/YYYY-MM-DD/`` (``documents``), or snapshot rows landed as Parquet with
``object_key`` and ``body`` (``rows``).  Each document is processed once;
documents stored hours or days after their poll are picked up when their
file arrives, since the file source tracks files, not poll times.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wayline.functions.timefuncs import DEFAULT_LOCAL_ZONE
from wayline.operators import snapshots as S
from wayline.sources.snapshots import object_key_of_path
from wayline.streaming.common import start, write_batch

SNAPSHOT_ROW_SCHEMA = "snapshot_id bigint, object_key string, stored_at timestamp, body string"


def start_snapshot_ingest(spark: SparkSession, source_dir: str, sink_dir: str, rejects_dir: str,
                          checkpoint_dir: str, layout: str = "rows",
                          zone: str = DEFAULT_LOCAL_ZONE, max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Start the stream; returns the running query."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if layout == "rows":
        docs = reader.schema(SNAPSHOT_ROW_SCHEMA).parquet(source_dir).select("object_key", "body")
    elif layout == "documents":
        raw = reader.text(f"{source_dir.rstrip('/')}/*/*/*", wholetext=True)
        docs = raw.select(object_key_of_path(F.col("_metadata.file_path")).alias("object_key"),
                          F.col("value").alias("body"))
    else:
        raise ValueError("layout is 'rows' or 'documents'")
    parsed = S.parse_documents(docs)

    def handle(batch, batch_id: int) -> None:
        batch = batch.persist()
        enriched = S.enrich(S.flatten_snapshots(batch), zone).select(*S.ENRICHED_COLUMNS)
        write_batch(enriched, sink_dir, batch_id)
        write_batch(S.document_rejects(batch), rejects_dir, batch_id)
        batch.unpersist()

    return start(parsed, handle, checkpoint_dir, available_now)
