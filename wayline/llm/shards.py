"""Uniform shuffles into shards of exact size, by a hypergeometric exchange plan.

Sending every row to a random shard gives shards of uneven size.  Here the
number of rows that each input partition sends to each shard is drawn first,
as a matrix whose rows sum to the partitions' sizes and whose columns sum to
the shards' sizes.  Dealing the rows of one great random order into shards
would give such counts with the same chances.  Every partition then orders its
rows at random and deals them out by its line of the matrix, and every shard
orders what it received at random once more.

The matrix is drawn by halving: the partitions are split in two again and
again, and each time the left half's share of every shard is drawn from what
both halves send there.  All random numbers are hashes of the seed and of a
stored row number, so a repeated task draws the same.

Defined results: columns of any content, NULLs included, are carried along;
repeated rows are placed each on their own; with fewer rows than shards some
shards stay empty; an empty table gives an empty result; columns of the input
named ``shard`` or ``slot`` are replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayline.llm.corpus import stored

RUN_ROWS = 50_000


def _let(name: str, value: str, body: str) -> str:
    """SQL for ``body`` with ``value`` computed once under ``name``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def hypergeometric(total: str, marked: str, taken: str, chance: str) -> str:
    """SQL for how many of ``taken`` rows are marked, if ``marked`` of ``total`` are.

    ``chance`` is a uniform random number from 0 to 1.  Outcomes are weighed
    against the likeliest one, by the ratio of neighbours, up to nine standard
    deviations and 20 rows away from it; what lies beyond has a chance below 1e-17.
    """
    rest = "(d.total - d.marked - d.taken)"
    up = f"(d.marked - d.mode - i + 1) * (d.taken - d.mode - i + 1) / ((d.mode + i) * ({rest} + d.mode + i))"
    down = f"(d.mode - i + 1) * ({rest} + d.mode - i + 1) / ((d.marked - d.mode + i) * (d.taken - d.mode + i))"
    steps = """sequence(1, 20 + int(9 * sqrt(
        d.taken * (d.marked / d.total) * (1 - d.marked / d.total) * (d.total - d.taken) / d.total)))"""
    weight = f"""aggregate({steps}, struct(1D as up, 1D as down, -1D as sum),
        (a, i) -> struct(a.up * {up} as up, a.down * {down} as down, a.sum + a.up + a.down as sum),
        a -> a.sum + a.up + a.down)"""
    step = _let("w", f"struct(a.up * {up} as up, a.down * {down} as down)", """
        struct(w.up as up, w.down as down, a.rest - w.up - w.down as rest,
               case when a.found is not null then a.found
                    when a.rest < w.up then d.mode + i
                    when a.rest < w.up + w.down then d.mode - i end as found)""")
    pick = f"""aggregate({steps},
        struct(1D as up, 1D as down, p - 1 as rest, if(p < 1, d.mode, cast(null as double)) as found),
        (a, i) -> {step}, a -> coalesce(a.found, d.mode))"""
    given = f"struct(double({total}) as total, double({marked}) as marked, double({taken}) as taken)"
    mode = "double(floor((g.taken + 1) * (g.marked + 1) / (g.total + 2)))"
    outcome = _let("g", given, f"""case
        when g.marked = 0 or g.taken = 0 then 0D when g.taken = g.total then g.marked when g.marked = g.total then g.taken
        else {_let("d", f"struct(g.total as total, g.marked as marked, g.taken as taken, {mode} as mode)",
                   _let("p", f"{chance} * {weight}", pick))} end""")
    return f"bigint({outcome})"


def exchange_counts(sizes: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """How many rows each partition sends to each shard.

    ``sizes`` has ``part`` and ``n``, one row per partition of the input.
    Returns ``part`` and ``counts``, an array with one number per shard.
    Shard sizes differ by one row at most.
    """
    n_parts = sizes.count()
    nodes = sizes.agg(F.array_sort(F.collect_list(F.struct("part", "n"))).alias("parts"), F.sum("n").alias("n"))
    nodes = nodes.where("n > 0").select("parts", F.expr(
        f"transform(sequence(0, {n_shards - 1}), s -> n div {n_shards} + int(s < n % {n_shards}))").alias("counts"))
    chance = f"""(shiftrightunsigned(xxhash64({seed}L, parts[0].part, size(parts), size(a.sent)), 11)
                  / 9007199254740992D)"""
    sent = f"""aggregate(counts,
        struct(aggregate(counts, 0L, (x, y) -> x + y) as total,
               aggregate(slice(parts, 1, size(parts) div 2), 0L, (x, y) -> x + y.n) as taken,
               cast(array() as array<bigint>) as sent),
        (a, c) -> {_let("x", hypergeometric("a.total", "c", "a.taken", chance),
                        "struct(a.total - c as total, a.taken - x as taken, array_append(a.sent, x) as sent)")},
        a -> a.sent)"""
    for level in range((n_parts - 1).bit_length() if n_parts else 0):
        if level == 8:
            nodes = nodes.repartition(F.col("parts")[0]["part"])
        halves = nodes.select("parts", "counts", F.explode(F.expr(f"array(if(size(parts) = 1, null, {sent}))")).alias("left"))
        nodes = halves.select(F.explode(F.expr("""
            if(left is null, array(struct(parts, counts)), array(
                struct(slice(parts, 1, size(parts) div 2) as parts, left as counts),
                struct(slice(parts, size(parts) div 2 + 1, size(parts)) as parts,
                       zip_with(counts, left, (c, x) -> c - x) as counts)))""")).alias("node")).select("node.*")
    return nodes.select(F.col("parts")[0]["part"].alias("part"), "counts")


def shuffle_into_shards(rows: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, the place in the shard (from 0, without gaps)."""
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    held = stored(rows.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"))
                  .withColumn("part", F.spark_partition_id())
                  .withColumn("no", F.monotonically_increasing_id()))
    sizes = stored(held.groupBy("part").agg(F.count(F.lit(1)).alias("n")))
    dealt = held.withColumn("place", F.row_number().over(
        Window.partitionBy("part").orderBy(F.xxhash64(F.lit(seed), F.lit("deal"), "no"), "no")))
    ends = exchange_counts(sizes, n_shards, seed).select("part", F.expr("""
        transform(sequence(1, size(counts)), k -> aggregate(slice(counts, 1, k), 0L, (x, y) -> x + y))""").alias("ends"))
    # A shard is ordered in runs, each small enough for one task; a run's first slot follows from the runs before it.
    n_runs = int(sizes.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]) // (n_shards * RUN_ROWS) + 1
    order = F.xxhash64(F.lit(seed), F.lit("order"), "no")
    sent = stored(dealt.join(ends, "part").select(
        "row", "no", F.expr("size(filter(ends, e -> e < place))").alias("shard"),
        F.pmod(F.xxhash64(F.lit(seed), F.lit("run"), "no"), F.lit(n_runs)).alias("run")))
    starts = sent.groupBy("shard", "run").agg(F.count(F.lit(1)).alias("n")).select(
        "shard", "run", (F.sum("n").over(Window.partitionBy("shard").orderBy("run")) - F.col("n")).alias("start"))
    placed = sent.withColumn("at", F.row_number().over(Window.partitionBy("shard", "run").orderBy(order, "no")))
    return placed.join(starts, ["shard", "run"]).select(
        *[F.col("row")[c].alias(c) for c in kept], "shard", (F.col("start") + F.col("at") - 1).alias("slot"))


def write_shards(rows: DataFrame, path: str, n_shards: int, seed: int = 0) -> None:
    """Write ``rows`` under ``path`` as one folder per shard, its files in the order of the slots."""
    placed = shuffle_into_shards(rows, n_shards, seed)
    (placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
