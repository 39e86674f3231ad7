"""What each stage of the corpus pipeline drops, also where ids are missing or shared."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int = 120) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 8))) for _ in range(words))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([("b1", prose(1000, 30))], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def kept(spark, data_dir, stage: str, rows) -> list[tuple]:
    out = dict(corpus_pipeline.STAGES)[stage](spark, frame(spark, rows), data_dir)
    return sorted(((r.doc_id, r.text) for r in out.collect()), key=str)


# Good rows share their ids with rows that a stage rejects, or have none.
GOOD = [(1, prose(1)), (2, prose(2)), (None, prose(3)), (4, prose(4))]


def test_poor_documents_go_alone(spark, data_dir):
    poor = [(1, "too short"), (None, None), (2, ""), (4, "same words again " * 60)]
    assert kept(spark, data_dir, "quality rules", GOOD + poor) == sorted(GOOD, key=str)


def test_one_of_each_group_of_copies_stays(spark, data_dir):
    copies = [(1, prose(1)), (1, prose(1)), (7, prose(2)), (None, prose(2)), (None, prose(3)), (4, prose(5))]
    assert kept(spark, data_dir, "near-duplicates", copies + GOOD) == sorted([*GOOD, (4, prose(5))], key=str)


def test_documents_with_benchmark_passages_go_alone(spark, data_dir):
    leaks = [(i, f"{prose(50)} {prose(1000, 30)} {prose(51)}") for i in (1, None, 9)]
    assert kept(spark, data_dir, "benchmark decontamination", GOOD + leaks) == sorted(GOOD, key=str)


def test_secrets_are_masked_in_their_own_row(spark, data_dir):
    # The password is made up for this test.
    rows = [(1, "password = hunter2hunter2 and more"), (1, "an ordinary sentence about trains"), (None, None)]
    assert kept(spark, data_dir, "secret scans", rows) == sorted(
        [(1, "[SECRET] and more"), (1, "an ordinary sentence about trains"), (None, None)], key=str)


def test_whole_run(spark, data_dir):
    rows = [*GOOD, *GOOD, (1, "too short"), (5, f"{prose(6)} {prose(1000, 30)}")]
    frame(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    assert sorted((r.doc_id for r in corpus_pipeline.run(spark, data_dir).collect()), key=str) == [1, 2, 4, None]


def test_empty_table(spark, data_dir):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, frame(spark, []), data_dir).count() == 0, name
