"""Corpus queries over the tables ``documents``, ``benchmark``, ``labels`` and ``pages``.

Each takes (spark, data_dir), applies one operator with its production
settings to the whole table, and returns a digest of the operator's results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.llm import (bpe, decontamination, host_rules, near_duplicates, personal_data,
                         quality_ranking, repeats, secret_scan, shards, token_records, url_filter)
from wayline.session import new_work_dir
from wayline.tables import read_table

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
SEQUENCE_END = 2
URL_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/"))


def _joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def _kind_counts(spans: Column, kinds: tuple[str, ...]) -> list[Column]:
    found = F.transform(spans, lambda s: s.kind)
    return [(F.size(found) - F.size(F.array_remove(found, kind))).cast("long").alias(f"n_{kind}") for kind in kinds]


def ranked_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from preferences between labelled ones.

    Documents whose CRC-32 leaves remainder 2 are held out of learning.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = read_table(spark, data_dir, "labels").where(~held_out).select("doc_id", "quality")
    scored = quality_ranking.score_quality(read_table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    return near_duplicates.link_near_duplicates(read_table(spark, data_dir, "documents"))


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document and whether its host's record lets it stay."""
    return host_rules.judge_documents(read_table(spark, data_dir, "documents")).drop("failed")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds e-mail and IP addresses, card and phone numbers."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", *_kind_counts(F.col("base"), personal_data.KINDS),
                        F.sha2(_joined(F.col("base")), 256).alias("base_sha256"),
                        _joined(F.col("spans")).alias("spans"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its address."""
    judged = url_filter.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    found = decontamination.find_contamination(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def word_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded with the word vocabulary and decoded again."""
    encoded = bpe.encode_documents(read_table(spark, data_dir, "documents"), bpe.vocabulary_path(WORD_VOCABULARY))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the long passages that an earlier document holds."""
    kept = repeats.remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def token_record_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids, written to record files and read back."""
    files = token_records.write_records(
        read_table(spark, data_dir, "documents"), bpe.vocabulary_path(BYTE_VOCABULARY),
        new_work_dir(spark, "token-records"), SEQUENCE_END)
    return token_records.read_records(files).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds passwords, keys and other secrets."""
    found = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s.kind != "random")
    return found.select("doc_id", *_kind_counts(base, secret_scan.KINDS[:3]),
                        F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in a uniform shuffle into eight shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shards.shuffle_into_shards(rows, 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
