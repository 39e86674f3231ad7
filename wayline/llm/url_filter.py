"""Accept or reject pages by their address, with rules and a language model.

URLs that a rule decides teach two character models, one of accepted and one
of rejected addresses.  Each model mixes contexts of zero to ``ORDER``
characters, longer ones counting for more the more often they were seen.  The
other URLs go by the difference of the two log-likelihoods per character,
against a threshold set on decided URLs that the models have not seen.

The models read whole URLs, the query string and fragment included.

Defined results: a URL that is NULL or has no ``://`` has an empty host and
path, which no rule fits; NULL and empty URLs score 0; repeated rows are judged each;
without decided URLs of both kinds, undecided ones are accepted; an empty
table gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.llm.corpus import lower_ascii

ORDER = 4
# Each context counts as this many characters predicted by the next shorter one.
PRIOR_WEIGHT = 2.0
ALPHABET_SIZE = 128.0
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path of ``url``."""
    text = F.coalesce(url, F.lit(""))
    return lower_ascii(F.regexp_extract(text, PARTS, 1)), F.regexp_extract(text, PARTS, 2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest fitting rule as (rule, verdict), or NULL.

    A rule ``("block", "example.org/es/")`` fits its host and all subdomains
    where the path starts with the rule's.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        rule_host, slash, rule_path = rule.partition("/")
        fits = (((host == rule_host) | host.endswith("." + rule_host))
                & path.startswith(slash + rule_path))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _grams(df: DataFrame, keep: list[str]) -> DataFrame:
    """One row per character of ``url``: ``gram``, it and the characters before it."""
    padded = F.concat(F.lit("\x02" * ORDER), F.col("url"), F.lit("\x03"))
    return (df.select(*keep, padded.alias("padded"))
            .select(*keep, F.explode(F.expr(
                f"transform(sequence(1, length(padded) - {ORDER}), i -> substr(padded, i, {ORDER + 1}))")).alias("gram")))


def gram_scores(grams: DataFrame, decided: DataFrame) -> DataFrame:
    """For each distinct ``gram``: the log-likelihood ratio of its last character.

    ``decided`` has ``url`` and ``accepted`` (0 or 1).  Grams are counted once
    over all URLs; every count needed later is a sum of those.  The empty context
    belongs to every character, so its totals are one value and take no part in a join.
    """
    seen = _grams(decided, ["accepted"]).groupBy("gram").agg(
        F.sum("accepted").alias("good"), F.sum(1 - F.col("accepted")).alias("bad"))
    totals = seen.agg(F.struct(F.sum("good").alias("good"), F.sum("bad").alias("bad"))).scalar()
    levels = F.explode(F.expr(f"sequence(0, {ORDER})")).alias("k")
    suffixes = seen.select("good", "bad", "gram", levels).select(
        "k", F.expr("right(gram, k + 1)").alias("tail"), "good", "bad")
    counts = suffixes.groupBy("k", "tail").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    contexts = (counts.where("k > 0").groupBy("k", F.expr("left(tail, k)").alias("context"))
                .agg(F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad")))
    wanted = grams.select("gram").distinct().select("gram", levels).select(
        "gram", "k", F.expr("right(gram, k + 1)").alias("tail"), F.expr("left(right(gram, k + 1), k)").alias("context"))
    in_context = wanted.where("k > 0").join(contexts, ["k", "context"], "left").unionByName(
        wanted.where("k = 0").withColumns({"all_good": totals["good"], "all_bad": totals["bad"]}))
    known = (in_context.join(counts, ["k", "tail"], "left")
             .na.fill(0, ["good", "bad", "all_good", "all_bad"]))
    by_gram = known.groupBy("gram").agg(F.sort_array(F.collect_list(
        F.struct("k", "good", "bad", "all_good", "all_bad"))).alias("levels"))

    def log_likelihood(kind: str) -> Column:
        return F.log(F.expr(f"""
            aggregate(levels, {1 / ALPHABET_SIZE}D,
                      (p, x) -> (x.{kind} + {PRIOR_WEIGHT}D * p) / (x.all_{kind} + {PRIOR_WEIGHT}D))"""))

    return by_gram.select("gram", (log_likelihood("good") - log_likelihood("bad")).alias("ratio"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], id_col: str = "page_id",
               url_col: str = "url", held_out_share: float = 0.2) -> DataFrame:
    """Per row of ``pages``: host, path, rule, ``score`` and verdict.

    Each URL is judged once, however many pages carry it, and known by its
    digest between the steps.  A share of the decided ones, chosen by hash, sets
    the threshold: it lies as many standard deviations below the accepted mean
    as above the rejected one.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.coalesce(url_col, F.lit("")).alias("url"))
    key = F.unhex(F.md5("url"))
    host, path = split_url(F.col("url"))
    urls = rows.where("url != ''").select("url").distinct()
    decided = (urls.select("url", host.alias("host"), path.alias("path"))
               .select("url", matching_rule(F.col("host"), F.col("path"), rules)["verdict"].alias("verdict"))
               .where("verdict is not null")
               .select("url", key.alias("key"), (F.col("verdict") == "allow").cast("int").alias("accepted"),
                       (F.pmod(F.xxhash64("url"), F.lit(1000)) < int(1000 * held_out_share)).alias("held_out")))
    grams = _grams(urls.withColumn("key", key), ["key"])
    scores = gram_scores(grams, decided.where("not held_out"))
    scored = grams.join(scores, "gram").groupBy("key").agg(F.avg("ratio").alias("score"))
    tuning = decided.where("held_out").join(scored, "key").agg(*[
        F.coalesce(f(F.when(F.col("accepted") == kind, F.col("score"))), F.lit(0.0)).alias(name)
        for name, f, kind in (("good", F.avg, 1), ("good_sd", F.stddev_pop, 1),
                              ("bad", F.avg, 0), ("bad_sd", F.stddev_pop, 0))])
    threshold = tuning.select(F.when(
        F.col("good") > F.col("bad"),
        (F.col("good") * (F.col("bad_sd") + 1e-6) + F.col("bad") * (F.col("good_sd") + 1e-6))
        / (F.col("good_sd") + F.col("bad_sd") + 2e-6)).otherwise(F.lit(float("-inf")))).scalar()
    judged = (rows.select("id", key.alias("key"), host.alias("host"), path.alias("path")).join(scored, "key", "left")
              .withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)))
    score = F.coalesce("score", F.lit(0.0))
    return judged.select(
        F.col("id").alias(id_col), "host", "path", F.col("found.rule").alias("rule"), score.alias("score"),
        F.coalesce("found.verdict", F.when(score >= threshold, "allow").otherwise("block")).alias("verdict"))
