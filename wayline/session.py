"""Spark session defaults and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every wayline job relies on or benefits from.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "wayline", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required, since every executor must reach the
    folder.  In local mode an unset value is replaced by a new folder made for
    this session.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster "
            "(for example on HDFS or an object store)"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wayline-checkpoint-"))
    return spark.sparkContext.getCheckpointDir()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A path that is new in the checkpoint folder, for one run's output.

    Nothing is created here: whoever writes to it first makes the folder, on
    the file system that the checkpoint folder names.
    """
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
