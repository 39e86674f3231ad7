"""Text quality learned from preferences, by the Bradley-Terry model.

Each document has a worth, a weighted sum of measures of its text.  Of a good
and a poor document the good one should be preferred; the chance of that is
the logistic function of the difference of their worths, and the weights are
fitted to many such pairs.  The quantile of worth that best parts good from
poor becomes the score 0.7, from which documents count as good.

Defined results: a NULL or empty text is measured as having no words; repeated
rows are scored each; without labels of both kinds every score is 0.7; an
empty table gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.llm.corpus import hashed_sample, stored
from wayline.llm.pieces import Words, groups

GOOD_SCORE = 0.7
SIGNS = "#*$%&@^~<>{}[]\\=_"


def measures(texts: list[str]) -> np.ndarray:
    """One row per text: shares of signs, capitals, repeats and the like, and their bends."""
    words = Words(texts)
    codes = np.frombuffer(words.joined.encode("utf-32-le"), np.uint32)
    bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
    n_words = np.maximum(np.diff(words.first), 1)

    def per_text(found: np.ndarray) -> np.ndarray:
        return np.add.reduceat(found, bounds[:-1], dtype=np.int64)

    ascii_letter = ((codes | 32) >= 97) & ((codes | 32) <= 122)
    capitals = per_text((codes >= 65) & (codes <= 90))
    signs = per_text(np.isin(codes, [ord(c) for c in SIGNS]))
    bars, calls = per_text(codes == ord("|")), per_text(codes == ord("!"))

    def repeats(gap: int) -> np.ndarray:
        same = (words.keys[gap:] == words.keys[:-gap]) & (words.text_no[gap:] == words.text_no[:-gap])
        return np.bincount(words.text_no[gap:][same], minlength=len(texts))

    shares = np.stack([
        signs / n_words, bars / n_words, calls / n_words,
        capitals / np.maximum(per_text(ascii_letter), 1),
        repeats(1) / n_words, (repeats(2) + repeats(3) + repeats(4)) / n_words,
        per_text((codes >= 48) & (codes <= 57)) / np.diff(bounds)], axis=1)
    length = np.stack([np.log1p(np.diff(words.first)) / 10,
                       np.minimum(np.diff(bounds) / n_words / 10, 3)], axis=1)
    # A text is poor once some measure passes a few percent; more of it adds little.
    return np.concatenate([np.minimum(shares, 3), shares / (shares + 0.05), length], axis=1)


def fit_preferences(features: np.ndarray, good: np.ndarray, n_pairs: int = 50_000,
                    penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights of the measures, and the worth that best parts good from poor."""
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    if not len(better) or not len(worse):
        return np.zeros(features.shape[1]), 0.0
    draw = np.random.default_rng(0)
    gap = features[draw.choice(better, n_pairs)] - features[draw.choice(worse, n_pairs)]
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        miss = 1 / (1 + np.exp(np.clip(gap @ weights, -30, 30)))
        slope = gap.T @ miss / n_pairs - penalty * weights
        curve = (gap * (miss * (1 - miss))[:, None]).T @ gap / n_pairs
        weights += np.linalg.solve(curve + penalty * np.eye(len(weights)), slope)
    worth = features @ weights
    order = np.argsort(worth, kind="stable")
    # Accuracy if the k documents of least worth are called poor.
    right = np.concatenate([[0], np.cumsum(np.where(good[order], -1, 1))])
    ranked = worth[order]
    cuts = np.flatnonzero(np.concatenate([[True], ranked[1:] > ranked[:-1], [True]]))
    best = cuts[np.flatnonzero(right[cuts] == right[cuts].max())]
    k = int(best[len(best) // 2])
    return weights, float((ranked[max(k - 1, 0)] + ranked[min(k, len(ranked) - 1)]) / 2)


def score_quality(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", max_labelled: int = 20_000) -> DataFrame:
    """Per row of ``documents``: its id, ``score`` (0 to 1) and ``predicted`` (0 or 1).

    ``labels`` has ``id_col`` and ``label_col`` (1 is good).  At most
    ``max_labelled`` labelled rows, chosen by hash, are learned from.
    """
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            found = [measures(texts[part]) for part in groups(texts)]
            if found:
                values = np.concatenate(found)
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.FixedSizeListArray.from_arrays(
                    values.ravel(), values.shape[1]).cast(pa.list_(pa.float64()))], names=["id", "measures"])

    kind = rows.schema["id"].dataType.simpleString()
    measured = stored(rows.mapInArrow(measure, f"id {kind}, measures array<double>"))
    known = (labels.where(F.col(label_col).isNotNull())
             .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")))
    learned = hashed_sample(measured.join(known, "id"), max_labelled, "id", "label", "measures").toPandas()
    if len(learned):
        weights, threshold = fit_preferences(np.stack(learned["measures"]), learned["label"].to_numpy() == 1)
    else:
        weights, threshold = np.zeros(0), 0.0
    worth: Column = F.lit(0.0)
    for i, weight in enumerate(weights):
        worth = worth + F.col("measures")[i] * float(weight)
    score = 1 / (1 + F.exp(-(worth - threshold)) * ((1 - GOOD_SCORE) / GOOD_SCORE))
    return (measured.select(F.col("id").alias(id_col), (worth - threshold).alias("_worth"), score.alias("score"))
            .select(id_col, F.when(F.col("_worth") >= 0, F.greatest("score", F.lit(GOOD_SCORE)))
                    .otherwise(F.least("score", F.lit(np.nextafter(GOOD_SCORE, 0).item()))).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int")))
