"""Quality rules judged per host: failure rates, shrunk towards the corpus.

Every document is measured once.  The failures of each host (the site or
feed that a document came from) are summed, and the failure rate is shrunk
with a beta prior fitted to all hosts, so that a host with three documents is
not condemned by one of them.  A host whose odds of failure are well above
those of the whole corpus is distrusted.  The verdict is then joined back to its
documents: on a distrusted host a document must pass every rule, elsewhere
only the base limits.

Defined results: a NULL or empty text has no words and fails the base limits;
a NULL host is a host of its own; repeated rows are judged each; an empty
table gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.llm.corpus import split_words, stored
from wayline.operators.common import bind

SYMBOLS = "[#*$%&|<>]"


def _repeated_word_count(windows: str, ranked: str) -> Column:
    """Words inside three-word windows whose hash occurs twice or more.

    ``ranked`` holds (hash, position) in order, so equal windows are neighbours.
    """
    return F.expr(f"""
        size(array_distinct(flatten(transform(
            filter({ranked}, (x, i) -> coalesce(x.h = get({ranked}, i - 1).h, false)
                                    or coalesce(x.h = get({ranked}, i + 1).h, false)),
            x -> array(x.p, x.p + 1, x.p + 2)))))""")


def measure_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      host_col: str = "source") -> DataFrame:
    """Per row: id, host and the counts that the rules read."""
    rows = documents.select(
        F.col(id_col).alias("id"), F.col(host_col).cast("string").alias("host"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = bind(rows, "words", split_words(F.col("text")))
    lines = F.filter(F.split("text", "\n", -1), lambda x: x.rlike("[^ \\t-\\r]"))
    rows = bind(rows, "lines", lines)
    rows = rows.select(
        "id", "host", "words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"))
    windows = F.expr("""
        transform(if(n_words < 3, array(), sequence(0, int(n_words) - 3)),
                  i -> xxhash64(get(words, i), get(words, i + 1), get(words, i + 2)))""")
    counts = [c for c in rows.columns if c != "words"]
    rows = bind(rows, "windows", windows, keep=counts)
    ranked = F.expr("""
        if(size(array_distinct(windows)) = size(windows), array(),
           sort_array(transform(windows, (h, p) -> struct(h as h, p as p))))""")
    rows = bind(rows, "ranked", ranked, keep=counts)
    return rows.select(
        *counts, _repeated_word_count("windows", "ranked").cast("long").alias("n_repeat_words"))


def host_rates(measured: DataFrame) -> DataFrame:
    """Per host: documents, failures, the failure rate shrunk to the fleet, and ``odds``.

    ``odds`` compares the host's odds of failure with those of the whole corpus.

    The prior's mean is the corpus failure rate; its weight comes from how
    much the hosts' rates spread beyond what their document counts explain.
    """
    hosts = measured.groupBy("host").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.sum(F.col("failed").cast("long")).alias("n_failed"))
    fleet = hosts.agg(
        F.sum("n_docs").alias("n"), F.count(F.lit(1)).alias("k"),
        (F.sum("n_failed") / F.sum("n_docs")).alias("mean"),
        F.sum(F.col("n_failed") * F.col("n_failed") / F.col("n_docs")).alias("sq"),
        F.sum(F.col("n_docs") * F.col("n_docs")).alias("n2"))
    spread = F.expr("mean * (1 - mean)")
    between = F.greatest(
        F.lit(1e-9),
        (F.expr("sq - n * mean * mean") - (F.col("k") - 1) * spread)
        / F.greatest(F.lit(1.0), F.expr("n - n2 / n")))
    prior = fleet.select(F.struct(
        "mean",
        F.least(F.lit(1e6), F.greatest(F.lit(1.0), spread / between - 1)).alias("weight")).alias("p"))
    return (hosts.withColumn("prior", prior.scalar())
            .withColumn("rate", F.expr("(n_failed + prior.mean * prior.weight) / (n_docs + prior.weight)"))
            .withColumn("odds", F.expr("""
                case when rate <= prior.mean then 1D when rate >= 1 then double('Infinity')
                     else rate / (1 - rate) * (1 - prior.mean) / prior.mean end"""))
            .select("host", "n_docs", "n_failed", "rate", "odds"))


def judge_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    host_col: str = "source", min_words: int = 50, max_repeat_pct: int = 50,
                    max_symbol_pct: int = 10, max_dup_line_pct: int = 30,
                    max_host_odds: float = 2.0) -> DataFrame:
    """Measure every document, judge its host, and decide whether to keep it.

    Returns ``id_col``, the counts, ``base_failed``, ``failed`` (any rule),
    ``host_rate`` and ``kept``.
    """
    base_failed = ((F.col("n_words") < min_words)
                   | (100 * F.col("n_repeat_words") > max_repeat_pct * F.col("n_words")))
    soft_failed = ((100 * F.col("n_symbols") > max_symbol_pct * F.col("word_chars"))
                   | (100 * F.col("n_dup_lines") > max_dup_line_pct * F.col("n_lines")))
    measured = stored(
        measure_documents(documents, id_col, text_col, host_col)
        .withColumn("base_failed", base_failed)
        .withColumn("failed", base_failed | soft_failed))
    rates = host_rates(measured).select(F.col("host").alias("rated_host"), F.col("rate").alias("host_rate"), "odds")
    judged = measured.join(rates, F.col("host").eqNullSafe(F.col("rated_host")), "left")
    distrusted = F.coalesce(F.col("odds") > max_host_odds, F.lit(False))
    return judged.select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", "base_failed", "failed", "host_rate",
        (~F.col("base_failed") & ~(distrusted & F.col("failed"))).alias("kept"))
