"""Benchmark passages inside training documents, found by winnowing.

Both sides keep the smallest hash of every ``GRAM`` words in each stretch of
``WINDOW`` words.  Two texts that share such a stretch keep the same hash for
it, so joining the kept hashes finds every shared window, at a third of the
hashes.  Each pair found is then extended to the exact windows it shares.
Items shorter than a window count as one window and are looked up whole.

Defined results: a NULL or empty text has no words and no hits; an item
without words is never found; repeated documents are judged each, repeated
items count once; an empty benchmark leaves every document clean; extra
columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.llm.corpus import lower_ascii
from wayline.operators.common import bind

WINDOW, GRAM = 10, 8
# ASCII characters other than digits and letters separate words.
GAP_CHARS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    """Runs of digits, letters and characters beyond ASCII."""
    trimmed = F.btrim(text, F.lit(GAP_CHARS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, GAPS, -1))


def _winnowed(df: DataFrame, keep: list[str]) -> DataFrame:
    """The smallest gram hash of every window over the word hashes ``h``, as ``key``.

    Neighbouring windows mostly agree; a repeat of the last window's hash is dropped.
    """
    at = df.where(F.size("h") >= WINDOW).select(
        *keep, "h", F.explode(F.expr(f"sequence(0, size(h) - {WINDOW})")).alias("i"))
    word = {k: F.expr(f"get(h, i + {k})") for k in range(-1, WINDOW)}
    grams = {k: F.xxhash64(*[word[k + j] for j in range(GRAM)]) for k in range(-1, WINDOW - GRAM + 1)}
    key = F.least(*[grams[k] for k in range(WINDOW - GRAM + 1)])
    last = F.least(*[grams[k] for k in range(-1, WINDOW - GRAM)])
    return at.select(*keep, key.alias("key"), (F.col("i").eqNullSafe(0) | (key != last)).alias("new")).where("new").drop("new")


def _hashed(df: DataFrame, words: Column, keep: list[str]) -> DataFrame:
    return bind(bind(df, "w", words, keep=keep), "h", F.transform("w", lambda w: F.xxhash64(w)), keep=keep)


def benchmark_windows(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Per item with words: ``item_id`` (text), its ``text``, ``n`` words a window, and its ``windows``."""
    items = benchmark.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("item_id"),
                             F.coalesce(F.col(text_col), F.lit("")).alias("item_text"))
    items = bind(items, "item_words", _words(lower_ascii(F.col("item_text"))))
    items = items.where(F.size("item_words") > 0).withColumn("n", F.least(F.lit(WINDOW), F.size("item_words")))
    return items.withColumn("windows", F.expr("""
        array_distinct(transform(sequence(1, size(item_words) - n + 1),
                                 i -> array_join(slice(item_words, i, n), ' ')))""")).drop("item_words")


def _lower_all(text: Column) -> Column:
    """Lower-case text beyond ASCII too, each letter alike wherever it stands.

    The capital sigma alone has two small forms, chosen by what follows it.
    """
    return F.replace(F.lower(text), F.lit("ς"), F.lit("σ"))


def _candidates(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of a document id and an item that share a kept hash.

    Here words are lower-cased beyond ASCII too, which is faster and can only
    add pairs; the exact comparison follows.
    """
    item_cols = ["item_id", "n", "windows"]
    item_hashes = _hashed(items, _words(_lower_all(F.col("item_text"))), item_cols)
    long_keys = _winnowed(item_hashes.where(F.col("n") == WINDOW), item_cols)
    short_keys = item_hashes.where(F.col("n") < WINDOW).select(*item_cols, F.xxhash64("h").alias("key"))
    lengths = items.where(F.col("n") < WINDOW).agg(F.collect_set("n").alias("n")).scalar()

    words = _words(_lower_all(F.col("doc_text")))
    long_docs = _winnowed(_hashed(documents, words, ["doc"]), ["doc"])
    short_docs = (_hashed(documents.where(F.size(lengths) > 0), words, ["doc"])
                  .select("doc", "h", F.explode(lengths).alias("n")).where("size(h) >= n")
                  .select("doc", F.explode(F.expr(
                      "transform(sequence(1, size(h) - n + 1), i -> xxhash64(slice(h, i, n)))")).alias("key")))
    return (long_docs.join(long_keys, "key").unionByName(short_docs.join(short_keys, "key"))
            .select("doc", *item_cols).distinct())


def find_contamination(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text", item_id_col: str = "item_id",
                       item_text_col: str = "text") -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` (words in a shared window) and ``items`` (their ids)."""
    rows = documents.select(F.col(id_col).alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("doc_text"))
    pairs = _candidates(rows, benchmark_windows(benchmark, item_id_col, item_text_col))
    found = pairs.groupBy(F.col("doc").alias("hit_doc")).agg(
        F.collect_list(F.struct("item_id", "n", "windows")).alias("candidates"))
    joined = rows.join(found, F.col("doc").eqNullSafe(F.col("hit_doc")), "left")
    # Only documents with candidates need the exact lower-casing.
    exact = F.when(F.col("candidates").isNull(), F.col("doc_text")).otherwise(lower_ascii(F.col("doc_text")))
    joined = bind(joined, "doc_words", _words(exact), keep=["doc", "candidates"])
    hits = F.expr("""
        if(candidates is null, array(), filter(transform(candidates, c -> struct(
             c.item_id as item_id,
             c.n as n,
             filter(if(size(doc_words) < c.n, array(), sequence(1, size(doc_words) - c.n + 1)),
                    i -> array_contains(c.windows, array_join(slice(doc_words, i, c.n), ' '))) as starts)),
           c -> size(c.starts) > 0))""")
    judged = bind(joined.withColumn("n_words", F.size("doc_words")), "hits", hits, keep=["doc", "n_words"])
    return judged.select(
        F.col("doc").alias(id_col), F.col("n_words").cast("long").alias("n_words"),
        F.expr("""size(array_distinct(flatten(transform(hits, h ->
            flatten(transform(h.starts, s -> sequence(s, s + h.n - 1)))))))""").cast("long").alias("n_hit"),
        F.expr("array_sort(array_distinct(transform(hits, h -> h.item_id)))").alias("items"))
