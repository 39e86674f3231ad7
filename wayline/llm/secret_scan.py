"""Secrets in texts: known forms, and strings that pass for random characters.

Known forms are found by pattern.  Any other long run of code characters is
tested against the assumption that somebody wrote it: how evenly it uses the
alphabet of its encoding (chi-squared), how often it changes between kinds of
character (runs), and how little one character tells about the next (serial
test of neighbouring pairs).  The three tests together give one chance that the
string was written, and the share of wrong finds is held down by the
Benjamini-Hochberg rule within each class of length, since short strings give
the tests less to go by.

Defined results: a NULL or empty text has no secrets; repeated rows are
scanned each; an empty table gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayline.llm.corpus import stored

ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"""([A-Za-z0-9+/_.=-]+)""")
ACCESS = "AKIA[A-Z0-9]+"
# A whole run of hex digits matches, so asking for 32 here equals dropping shorter runs later.
HEX = "[0-9a-f]{32,}"
CODE_RUN = "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "random")

ENCODINGS = {
    "hex": "0123456789abcdef",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
# How written words differ from random characters: excess of squared letter
# shares, and rate of changes between kinds.
TEXT_EXCESS, TEXT_CHANGES = 3.0, 0.1
# Neighbours usual in writing, whatever their case: the commonest letter pairs of
# European languages, numbers and repeated letters.  Hex digits spell no words,
# so there a letter is expected beside a letter and a digit beside a digit.
WORD_PAIRS = ("(?=(?i:a[cilmnrstu]|b[el]|c[ehot]|d[aeio]|e[acdefilnrstx]|fo|ge|h[aeiot]|i[cemnost]|l[aefily]|m[aep]"
              "|n[acdegiost]|o[mnru]|p[aeo]|qu|r[aeinorst]|s[cehist]|t[aehiorty]|u[enrtx]|ve|wh)"
              r"|[0-9]{2}|([A-Za-z])\1)")
HEX_PAIRS = "(?=[0-9]{2}|[a-f]{2})"
TEXT_PAIRS, TEXT_HEX_PAIRS = 0.6, 0.9
# Spread of the sum of the three z values in writing, where any two correlate by about 0.3.
SUM_SPREAD = (3 + 6 * 0.3) ** 0.5


def _literal(pattern: str) -> str:
    return "r\"" + pattern.replace('"', r"\x22") + "\""


def match_spans(text: str, pattern: str) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` in the column ``text``.

    An array of (start, end, value) in code points, end exclusive.  The text
    between the matches gives their positions.
    """
    p = _literal(pattern)
    return F.expr(f"""
        if({text} rlike {p},
           aggregate(
             arrays_zip(split({text}, {p}, -1), regexp_extract_all({text}, {p}, 0)),
             struct(0 as at, cast(array() as array<struct<start:int,end:int,value:string>>) as spans),
             (a, x) -> struct(
               a.at + length(x.`0`) + coalesce(length(x.`1`), 0) as at,
               if(x.`1` is null, a.spans, array_append(a.spans, named_struct(
                  'start', a.at + length(x.`0`), 'end', a.at + length(x.`0`) + length(x.`1`),
                  'value', x.`1`))) as spans),
             a -> a.spans),
           cast(array() as array<struct<start:int,end:int,value:string>>))""")


def _upper_tail(z: Column) -> Column:
    """P(Z > z) of the normal distribution, by the Abramowitz-Stegun polynomial."""
    size = F.abs(z)
    t = 1 / (1 + 0.2316419 * size)
    poly = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    tail = F.exp(-size * size / 2) * 0.3989422804 * poly
    return F.when(z >= 0, tail).otherwise(1 - tail)


def randomness_tests(runs: DataFrame) -> DataFrame:
    """Add ``encoding``, the three z values and ``p_value`` to rows with a ``value``.

    Each z value grows as the string looks less like writing; ``p_value`` is
    the chance that their sum gets as large in writing.  A typical key of 20
    characters is thus told from writing even where keys are very rare.
    """
    body = F.translate(F.regexp_replace("value", "(?<=[^=])=+$", ""), "-_", "+/")
    encoding = (F.when(F.col("body").rlike("^[+]*([0-9a-f][0-9a-f+]*|[0-9A-F][0-9A-F+]*)$"), "hex")
                .when(F.col("body").rlike("^[A-Z2-7]+$"), "base32").otherwise("base64"))
    alphabet = F.create_map(*[F.lit(x) for pair in ENCODINGS.items() for x in pair])[F.col("encoding")]
    runs = (runs.withColumn("body", body).withColumn("encoding", encoding)
            .withColumn("body", F.when(F.col("encoding") == "hex",
                                       F.lower(F.replace("body", F.lit("+"), F.lit("")))).otherwise(F.col("body")))
            .withColumn("alphabet", alphabet)
            .withColumn("n", F.greatest(F.length("body"), F.lit(2)).cast("double"))
            .withColumn("size", F.length("alphabet").cast("double")))
    squares = F.expr("""
        aggregate(split(concat(alphabet, '='), ''), 0D,
                  (s, c) -> s + pow(length(body) - length(replace(body, c, '')), 2))""")
    excess = F.col("n") * TEXT_EXCESS
    uniform = ((F.col("size") - 1 + excess - (F.col("size") / F.col("n") * squares - F.col("n")))
               / F.sqrt(2 * (F.col("size") - 1) + 4 * excess))
    # Kinds: lower-case letter, capital, digit.  Signs part words, and a capital may begin one.
    signless = F.regexp_replace(F.translate("body", "+/=", ""), "[A-Z](?=[a-z]{2})", "a")
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(
        signless, "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
    steps = F.greatest(F.length(signless) - 1, F.lit(1))
    changes = ((F.length(kinds) - 1 - steps * TEXT_CHANGES)
               / F.sqrt(steps * TEXT_CHANGES * (1 - TEXT_CHANGES)))
    is_hex = F.col("encoding") == "hex"
    pairs = F.greatest(F.regexp_count("body", F.lit("(?=[A-Za-z0-9]{2})")), F.lit(1))
    usual = F.when(is_hex, F.regexp_count("body", F.lit(HEX_PAIRS))).otherwise(
        F.regexp_count("body", F.lit(WORD_PAIRS)))
    expected = F.when(is_hex, TEXT_HEX_PAIRS).otherwise(TEXT_PAIRS)
    serial = (expected - usual / pairs) * F.sqrt(pairs / (expected * (1 - expected)))
    return (runs.withColumn("z_uniform", uniform).withColumn("z_changes", changes)
            .withColumn("z_serial", serial)
            .withColumn("p_value", _upper_tail(
                (F.col("z_uniform") + F.col("z_changes") + F.col("z_serial")) / SUM_SPREAD))
            .drop("body", "alphabet", "n", "size"))


def control_false_finds(tested: DataFrame, rate: float) -> DataFrame:
    """Keep the rows whose ``p_value`` passes Benjamini-Hochberg in its length class.

    The p values are counted in tenths of a decade, so the ranking is a sum
    over a few hundred counts however many strings there are.
    """
    classed = (tested.withColumn("length_class", F.floor(F.log2(F.length("value"))))
               .withColumn("level", F.floor(-10 * F.log10(F.greatest("p_value", F.lit(1e-60)))).cast("int")))
    levels = classed.groupBy("length_class", "level").agg(F.count(F.lit(1)).alias("n"))
    by_class = Window.partitionBy("length_class")
    ranked = (levels.withColumn("total", F.sum("n").over(by_class))
              .withColumn("rank", F.sum("n").over(by_class.orderBy(F.desc("level")))))
    passing = (ranked.where(F.pow(F.lit(10.0), -F.col("level") / 10) <= rate * F.col("rank") / F.col("total"))
               .groupBy("length_class").agg(F.min("level").alias("least_level")))
    return (classed.join(passing, "length_class").where("level >= least_level")
            .drop("length_class", "level", "least_level"))


def find_secrets(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 false_find_rate: float = 0.01) -> DataFrame:
    """Per row of ``documents``: its id and ``spans``, ordered by start, then kind.

    A span is (start, rank, kind, end) in code points, ``rank`` being the
    position of ``kind`` in ``KINDS``.  Strings inside a known form are not
    reported a second time as random.
    """
    def known(rank: int, pattern: str, keep: str = "true") -> Column:
        return F.transform(
            F.filter(match_spans("text", pattern), lambda s: F.expr("true") if keep == "true" else _long_enough(s, keep)),
            lambda s: F.struct(s.start.alias("start"), F.lit(rank).alias("rank"),
                               F.lit(KINDS[rank]).alias("kind"), s.end.alias("end")))

    def _long_enough(span: Column, rule: str) -> Column:
        if rule == "access":
            return F.length(span.value) >= 16
        return F.length(F.regexp_extract(span.value, ASSIGN, 1)) >= 8

    rows = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    scanned = stored(rows.select(
        F.monotonically_increasing_id().alias("row"), "id",
        F.concat(known(0, ASSIGN, "assign"), known(1, ACCESS, "access"), known(2, HEX)).alias("known"),
        match_spans("text", CODE_RUN).alias("runs")))
    apart = F.filter("runs", lambda r: ~F.exists(
        "known", lambda k: (k.start < r.end) & (r.start < k.end)))
    tested = randomness_tests(scanned.select("row", F.explode(apart).alias("run")).select("row", "run.*"))
    random = control_false_finds(tested, false_find_rate).groupBy("row").agg(
        F.collect_list(F.struct("start", F.lit(3).alias("rank"), F.lit(KINDS[3]).alias("kind"), "end")).alias("random"))
    none = F.expr("cast(array() as array<struct<start:int,rank:int,kind:string,end:int>>)")
    return (scanned.join(random, "row", "left")
            .select(F.col("id").alias(id_col),
                    F.sort_array(F.concat("known", F.coalesce("random", none))).alias("spans")))


def mask_secrets(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 mask: str = "[SECRET]", false_find_rate: float = 0.01) -> DataFrame:
    """Replace every secret in ``documents`` by ``mask``; other columns stay.

    ``id_col`` must tell the rows apart; rows that share an id are each masked
    by the spans found in any of them.  Overlapping spans give one mask.
    """
    found = (find_secrets(documents, id_col, text_col, false_find_rate)
             .where(F.size("spans") > 0)
             .groupBy(F.col(id_col).alias("_secret_id"))
             .agg(F.sort_array(F.flatten(F.collect_list("spans"))).alias("_secret_spans")))
    masked = F.expr(f"""
        aggregate(_secret_spans, struct('' as done, 0 as at),
          (a, s) -> if(s.end <= a.at, a, struct(
             concat(a.done, if(s.start >= a.at,
                               concat(substr(`{text_col}`, a.at + 1, s.start - a.at), '{mask}'), '')) as done,
             s.end as at)),
          a -> concat(a.done, substr(`{text_col}`, a.at + 1)))""")
    return (documents.join(found, F.col(id_col).eqNullSafe(F.col("_secret_id")), "left")
            .withColumn(text_col, F.when(F.col("_secret_spans").isNull(), F.col(text_col)).otherwise(masked))
            .drop("_secret_id", "_secret_spans"))
