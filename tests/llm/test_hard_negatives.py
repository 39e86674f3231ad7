"""Hard negatives against a search of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from wayline.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, copy string"


def all_pairs(rows: list[tuple]) -> list[tuple]:
    clean = [(i, label, [math.floor(256 * x) for x in vector]) for i, vector, label, _ in rows
             if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)]
    found = []
    for k, (anchor, own, vector) in enumerate(clean):
        if anchor % 10:
            continue
        scores = [(-sum(a * b for a, b in zip(vector, other)), i, label, n) for n, (i, label, other) in enumerate(clean)]
        for positive, i, *_ in sorted(s for s in scores if s[2] == own and s[3] != k)[:5]:
            near = sorted(s for s in scores if s[2] != own and 50 * -positive <= 100 * -s[0] <= -95 * positive)[:3]
            found += [(anchor, i, rank + 1, s[1], -positive, -s[0]) for rank, s in enumerate(near)]
    return sorted(found)


@pytest.mark.parametrize("block", [hard_negatives.BLOCK_ROWS, 70])
def test_equals_a_search_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(4, 6))
    rows = []
    for i in range(300):
        label = int(draw.integers(4))
        vector = (centres[label] + draw.normal(size=6)).astype(np.float32).tolist()
        rows.append((i, vector, label, "x"))
    # Ties, zeros, very large and short vectors, and rows that take no part.
    rows += [(i, rows[0][1], 1 + i % 2, "x") for i in range(300, 340)]
    rows += [(340, [0.0] * 6, 1, "x"), (350, [2.6e5] * 6, 2, "x"), (351, [2e5] * 6, 1, "x"),
             (352, [2.5e5] * 6, 2, "x"), (353, [1.0], 3, "x"), (354, [], 1, "x"),
             (360, None, 1, "x"), (361, [1.0, None], 1, "x"), (362, [math.nan] * 6, 1, "x"),
             (363, [math.inf] * 6, 1, "x"), (364, [1.0] * 6, None, "x")]
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == all_pairs(rows)


def test_bounds_hold_and_exclude():
    draw = np.random.default_rng(1)
    rows = draw.normal(size=(64, 8)) * 10 + 300 * np.eye(8)[0]
    anchors = np.concatenate([draw.normal(size=(50, 8)) * 100, -rows[:3], rows[:3]])
    directions = hard_negatives.pick_directions(np.concatenate([rows[:20], anchors]), 16)
    angles, norms = hard_negatives.angles(rows, directions), np.linalg.norm(rows, axis=1)
    low, high = hard_negatives.score_bounds(
        hard_negatives.angles(anchors, directions), np.linalg.norm(anchors, axis=1), angles.min(0)[None],
        angles.max(0)[None], norms.min(keepdims=True), norms.max(keepdims=True))
    scores = anchors @ rows.T
    assert (low[:, 0] <= scores.min(1)).all() and (high[:, 0] >= scores.max(1)).all()
    assert high[50:53].max() < 0 < low[53:].min()


def test_no_rows(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
