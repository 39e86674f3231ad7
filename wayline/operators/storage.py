"""Intermediate results in the shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wayline.session import new_work_dir

_scratch: ContextVar[list[str] | None] = ContextVar("scratch", default=None)


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and read it back from the shared checkpoint folder.

    Later uses neither repeat the work nor depend on the executors that did
    it, so a lost executor costs only its running tasks.
    """
    path = new_work_dir(df.sparkSession, "stored")
    if (made := _scratch.get()) is not None:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Remove what ``stored`` writes inside the block once the block ends.

    Results that leave the block must be written elsewhere within it.
    """
    made: list[str] = []
    token = _scratch.set(made)
    try:
        yield
    finally:
        _scratch.reset(token)
        for path in made:
            remove_folder(spark, path)


class Rounds:
    """The states of a repeated computation; storing one removes the state before it."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._last: str | None = None

    def keep(self, df: DataFrame) -> DataFrame:
        path = new_work_dir(self._spark, "round")
        df.write.parquet(path)
        if self._last:
            remove_folder(self._spark, self._last)
        self._last = path
        return self._spark.read.schema(df.schema).parquet(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run made with ``new_work_dir``."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
