"""Prepare a document corpus for training, stage by stage.

``run`` reads the tables ``documents`` and ``benchmark`` of a folder and
returns the token ids of every document that is fit for training.  Each stage
takes (spark, docs, data_dir) and works on all that the stage before it kept.
Filtering stages return whole rows of documents, other columns included.

Defined results: every row is judged on its own text, also where ids are
missing or shared; NULL and empty texts fail the quality rules; of repeated
rows one stays; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.llm import bpe, decontamination, host_rules, near_duplicates, secret_scan
from wayline.llm.queries import WORD_VOCABULARY
from wayline.operators.storage import Rounds, scratch, stored
from wayline.tables import read_table


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_row``, which tells rows apart where ids are missing or shared.

    It is the row's place in its Parquet file, so nothing needs to be copied.
    Rows that come from elsewhere are stored first.
    """
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("no"))
    try:
        return docs.select("*", place.alias("_row"))
    except AnalysisException:
        return stored(docs).select("*", place.alias("_row"))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of numbered ``docs`` that are not among the rejected ones."""
    return docs.join(rejected.select("_row"), "_row", "left_anti").drop("_row")


def drop_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop what the quality rules reject."""
    docs = _numbered(docs)
    return _without(docs, host_rules.judge_documents(docs, "_row").where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near copies keep one document: the one with the smallest id, or any if none has an id."""
    docs = _numbered(docs)
    groups = near_duplicates.link_near_duplicates(docs, "_row").select("_row", "component_id")
    named = groups.join(docs.select("_row", "doc_id"), "_row").select(
        "component_id", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row").alias("place"))
    first = named.groupBy("component_id").agg(F.min("place").alias("place")).select("place._row")
    return docs.join(first, "_row", "left_semi").drop("_row")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    docs = _numbered(docs)
    found = decontamination.find_contamination(docs, read_table(spark, data_dir, "benchmark"), "_row")
    return _without(docs, found.where("n_hit > 0"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts, and count their characters anew."""
    masked = secret_scan.mask_secrets(_numbered(docs), "_row")
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, as little-endian 32-bit integers."""
    encoded = bpe.encode_documents(docs, bpe.vocabulary_path(WORD_VOCABULARY))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near-duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scans", mask_secrets),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is stored for the next stage.

    Stored copies are removed once the next stage is done; only the texts that
    the last stage reads remain.
    """
    docs = read_table(spark, data_dir, "documents")
    kept = Rounds(spark)
    for _, stage in STAGES[:-1]:
        with scratch(spark):
            docs = kept.keep(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
