"""Uniform shuffles: exact sizes, and draws with the right chances."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from wayline.llm import shards


def test_draws_follow_the_hypergeometric_law(spark):
    draw = shards.hypergeometric("30", "12", "9", "(shiftrightunsigned(xxhash64(id), 11) / 9007199254740992D)")
    n = 40_000
    found = {r.x: r["count"] for r in spark.range(n).groupBy(F.expr(draw).alias("x")).count().collect()}
    expected = [n * math.comb(12, x) * math.comb(18, 9 - x) / math.comb(30, 9) for x in range(10)]
    assert set(found) <= set(range(10))
    # Nine degrees of freedom: chance of more than 33 is below 0.0002.
    assert sum((found.get(x, 0) - e) ** 2 / e for x, e in enumerate(expected)) < 33


def test_large_draws_stay_near_their_mean(spark):
    draw = shards.hypergeometric("4000000000", "500000000", "1000000000", "((id + 0.5D) / 20)")
    found = [r.x for r in spark.range(20).select(F.expr(draw).alias("x")).collect()]
    sigma = math.sqrt(1e9 * 0.125 * 0.875 * 0.75)
    assert found != sorted(set(found))[:1] * 20
    assert all(abs(x - 125_000_000) < 3 * sigma for x in found)
    assert max(found) - min(found) > sigma


def test_counts_match_partitions_and_shards(spark):
    sizes = [5, 0, 1, 300, 17, 64, 1000, 2]
    counts = shards.exchange_counts(spark.createDataFrame(list(enumerate(sizes)), "part int, n long"), 3).collect()
    assert {r.part: sum(r.counts) for r in counts} == dict(enumerate(sizes))
    assert sorted(sum(column) for column in zip(*(r.counts for r in counts))) == [463, 463, 463]


def test_slots_are_gapless_and_rows_whole(spark, monkeypatch):
    monkeypatch.setattr(shards, "RUN_ROWS", 30)
    rows = spark.range(0, 1000, numPartitions=7).select(
        (F.col("id") % 400).alias("doc_id"), F.when(F.col("id") % 3 > 0, "x").alias("text"), F.lit(9).alias("slot"))
    placed = shards.shuffle_into_shards(rows, 8).collect()
    assert sorted(r.doc_id for r in placed) == sorted(i % 400 for i in range(1000))
    for shard in range(8):
        assert sorted(r.slot for r in placed if r.shard == shard) == list(range(125))
    assert placed[0].__fields__ == ["doc_id", "text", "shard", "slot"]


def test_few_rows_and_none(spark):
    few = shards.shuffle_into_shards(spark.range(3), 8).collect()
    assert len({r.shard for r in few}) == 3 and {r.slot for r in few} == {0}
    assert shards.shuffle_into_shards(spark.range(0), 8).count() == 0


def test_written_shards_read_back_in_order(spark, tmp_path):
    rows = spark.range(0, 500, numPartitions=3)
    shards.write_shards(rows, str(tmp_path / "out"), 4, seed=1)
    back = spark.read.parquet(str(tmp_path / "out"))
    assert back.groupBy("shard").count().where("count = 125").count() == 4
    assert back.select("id", "shard", "slot").exceptAll(shards.shuffle_into_shards(rows, 4, seed=1)).count() == 0
