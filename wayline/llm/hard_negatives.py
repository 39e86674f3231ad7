"""Hard negatives for contrastive training, by exact search behind angle bounds.

An anchor's positives are the rows of its label that score highest with it.
Its hard negatives are rows of other labels that come close to a positive's
score without passing it.  Scores are inner products of whole numbers, so
ties and limits are exact.

Every row stores its angles to some reference directions.  Rows are sorted by
their nearest direction and the angle to it, and cut into blocks, and blocks
into short windows.  An anchor at angle a from a direction and a window whose
rows lie between angles b and c from it enclose an angle between
max(a - c, b - a) and a + c, by the triangle inequality.  The cosines, times
the norms, bound every score in the window.  Only windows whose bounds reach
what the anchor still looks for are scored.

Anchors and rows meet block by block, each pair of blocks in a task of its
own, and the best of all blocks are merged.

Defined results: rows with a NULL label, vector or component, or one that is
not finite, take no part; shorter vectors count as if filled up with zeros;
components are limited to +-2**26 after scaling, so that scores fit 64 bits;
rows that repeat an id each take part; an empty table gives an empty result;
extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayline.llm.corpus import hashed_sample, stored

SCALE, LIMIT = 256, 1 << 26
BLOCK_ROWS, BLOCK_ANCHORS, WINDOW_ROWS = 8192, 4096, 64
N_DIRECTIONS, SAMPLE_ROWS = 16, 2048
NO_SCORE = -np.iinfo(np.int64).max


def matrix(column: pa.ChunkedArray | pa.Array | pd.Series, width: int) -> np.ndarray:
    """Lists of numbers as the lines of a matrix, filled up with zeros."""
    lists = [np.asarray(v) for v in column]
    out = np.zeros((len(lists), width))
    for i, values in enumerate(lists):
        out[i, :len(values)] = values
    return out


def angles(vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Angle of every vector to every direction; a vector of zeros gets 0."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.arccos(np.clip(vectors @ directions.T / np.where(norms == 0, 1, norms), -1, 1)) * (norms > 0)


def pick_directions(sample: np.ndarray, count: int) -> np.ndarray:
    """Unit vectors from the sample, each as far as possible from those before it."""
    norms = np.linalg.norm(sample, axis=1, keepdims=True)
    units = (sample / np.where(norms == 0, 1, norms))[norms[:, 0] > 0]
    if not len(units):
        return np.eye(1, max(1, sample.shape[1]))
    chosen = [0]
    nearest = units @ units[0]
    while len(chosen) < min(count, len(units)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, units @ units[chosen[-1]])
    return units[chosen]


def score_bounds(anchor_angles: np.ndarray, anchor_norms: np.ndarray, low: np.ndarray, high: np.ndarray,
                 least_norm: np.ndarray, most_norm: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score of every anchor with every window of rows.

    ``low`` and ``high`` are each window's extreme angles to every direction.
    Angles are widened and scores rounded outwards, so that no rounding error
    can exclude a row.
    """
    near = np.zeros((len(anchor_angles), len(low)))
    far = np.full_like(near, np.pi)
    for k in range(anchor_angles.shape[1]):
        a, b, c = anchor_angles[:, k, None], low[:, k], high[:, k]
        np.maximum(near, np.maximum(a - c, b - a), out=near)
        np.minimum(far, np.minimum(a + c, 2 * np.pi - a - b), out=far)
    best, worst = np.cos(np.maximum(near - 1e-6, 0)), np.cos(np.minimum(far + 1e-6, np.pi))
    most, least = anchor_norms[:, None] * most_norm, anchor_norms[:, None] * least_norm
    slack = 1 + 1e-9 * most
    return (np.where(worst > 0, worst * least, worst * most) - slack,
            np.where(best > 0, best * most, best * least) + slack)


class Best:
    """The highest scores found for each of many searches, ties by smaller id."""

    def __init__(self, searches: int, count: int) -> None:
        self.scores = np.full((searches, count), NO_SCORE)
        self.ids = np.full((searches, count), np.iinfo(np.int64).max)

    def add(self, searches: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offer a line of ``scores`` to each search; NO_SCORE marks rows that don't count."""
        better = ((scores >= self.scores[searches, -1:]) & (scores > NO_SCORE)).any(axis=1)
        at, scores = searches[better], scores[better]
        if not len(at):
            return
        scores = np.concatenate([self.scores[at], scores], axis=1)
        ids = np.concatenate([self.ids[at], np.broadcast_to(ids, (len(at), len(ids)))], axis=1)
        order = np.lexsort((ids, -scores), axis=1)[:, :self.scores.shape[1]]
        self.scores[at] = np.take_along_axis(scores, order, axis=1)
        self.ids[at] = np.take_along_axis(ids, order, axis=1)


class Rows:
    """A block of rows or anchors as arrays."""

    def __init__(self, table: pa.Table, directions: np.ndarray) -> None:
        self.ids, self.labels = table["id"].to_numpy(), table["label"].to_numpy()
        self.copies = table["copy"].to_numpy()
        flat = table["vector"].combine_chunks()
        if isinstance(flat, pa.ChunkedArray):
            flat = pa.concat_arrays(flat.chunks)
        width = directions.shape[1]
        values = flat.flatten().to_numpy()
        self.vectors = values.reshape(-1, width) if len(values) == len(flat) * width else matrix(flat.to_pylist(), width)
        self.vectors = self.vectors.astype(np.float64)
        self.norms = np.linalg.norm(self.vectors, axis=1)
        self.angles = angles(self.vectors, directions)

    def scores(self, some: np.ndarray, others: Rows, window: slice) -> np.ndarray:
        """Exact inner products, in floating point where that holds them."""
        left, right = self.vectors[some], others.vectors[window]
        if self.norms[some].max() * others.norms[window].max() < 2 ** 52:
            return np.rint(left @ right.T).astype(np.int64)
        return left.astype(np.int64) @ right.astype(np.int64).T


def search(anchors: Rows, rows: Rows, least: np.ndarray, most: np.ndarray, same_label: bool, count: int) -> Best:
    """Best rows of one block for every anchor and every score range it looks in.

    ``least`` and ``most`` have a line for each anchor and a column for each of its ranges.
    """
    nearest = rows.angles.argmin(axis=1)
    order = np.lexsort((rows.angles[np.arange(len(nearest)), nearest], nearest))
    for name in ("ids", "labels", "copies", "vectors", "norms", "angles"):
        setattr(rows, name, getattr(rows, name)[order])
    starts = np.arange(0, len(order), WINDOW_ROWS)
    low, high = score_bounds(anchors.angles, anchors.norms, np.minimum.reduceat(rows.angles, starts),
                             np.maximum.reduceat(rows.angles, starts), np.minimum.reduceat(rows.norms, starts),
                             np.maximum.reduceat(rows.norms, starts))
    n_ranges = least.shape[1]
    best = Best(least.size, count)
    # Likely windows first, so that the others can be passed over.
    for w in np.argsort(-high.sum(axis=0), kind="stable"):
        window = slice(starts[w], starts[w] + WINDOW_ROWS)
        floor = np.maximum(least, best.scores[:, -1].reshape(least.shape))
        open_ranges = (high[:, w, None] >= floor) & (low[:, w, None] <= most)
        some = np.flatnonzero(open_ranges.any(axis=1))
        if not len(some):
            continue
        scores = anchors.scores(some, rows, window)
        fits = (anchors.labels[some, None] == rows.labels[window]) == same_label
        if same_label:
            fits &= anchors.copies[some, None] != rows.copies[window]
        for r in range(n_ranges):
            found = fits & (scores >= least[some, r, None]) & (scores <= most[some, r, None])
            best.add(some * n_ranges + r, np.where(found, scores, NO_SCORE), rows.ids[window])
    return best


def _meet(anchors: DataFrame, rows: DataFrame, task: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Run ``task`` on every pair of a block of anchors and a block of rows."""
    n_anchors, n_rows = (int(df.agg(F.coalesce(F.max("block"), F.lit(-1))).first()[0]) + 1 for df in (anchors, rows))

    def spread(df: DataFrame, own: str, other: str, count: int) -> DataFrame:
        numbers = F.expr(f"if({count} = 0, array(), sequence(0, {max(count, 1) - 1}))")
        return df.withColumnRenamed("block", own).withColumn(other, F.explode(numbers)).groupBy("_anchors", "_rows")

    return (spread(anchors, "_anchors", "_rows", n_rows)
            .cogroup(spread(rows, "_rows", "_anchors", n_anchors)).applyInArrow(task, schema))


def _in_blocks(df: DataFrame, size: int, *order: Column | str) -> DataFrame:
    """``df`` in ranges of about ``size`` rows, numbered by ``block``."""
    return stored(df.repartitionByRange(df.count() // size + 1, *order).withColumn("block", F.spark_partition_id()))


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", n_positives: int = 5, n_negatives: int = 3,
                        least_share: int = 50, most_share: int = 95) -> DataFrame:
    """Per anchor and positive its negatives, by ``rank``.

    Anchors are the rows where ``is_anchor`` holds.  A negative scores from
    ``least_share`` to ``most_share`` percent of the positive's score.
    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.greatest(F.lit(-float(LIMIT)), F.least(
        F.lit(float(LIMIT)), F.floor(F.greatest(F.lit(-1e15), F.least(F.lit(1e15), x.cast("double") * SCALE))))).cast("int"))
    clean = stored(rows.where(F.col(label_col).isNotNull() & vector.isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), whole.alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"), F.monotonically_increasing_id().alias("copy")))
    width = int(clean.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0]) or 1
    sample = hashed_sample(clean.select("id", "copy", "vector"), SAMPLE_ROWS, "id", "copy").toPandas()
    directions = pick_directions(matrix(sample["vector"], width), N_DIRECTIONS)

    def place(parts):
        for part in parts:
            found = angles(matrix(part["vector"], width), directions)
            nearest = found.argmin(axis=1)
            yield part.assign(cell=nearest.astype(np.int32), angle=found[np.arange(len(part)), nearest])

    placed = clean.mapInPandas(place, "id long, label long, vector array<int>, anchor boolean, copy long, cell int, angle double")
    blocks = _in_blocks(placed, BLOCK_ROWS, "cell", "angle", "copy").select("id", "label", "vector", "copy", "block")
    anchors = _in_blocks(clean.where("anchor").drop("anchor"), BLOCK_ANCHORS, "copy")

    def find_positives(left: pa.Table, right: pa.Table) -> pa.Table:
        mine, others = Rows(left, directions), Rows(right, directions)
        every = np.zeros((len(mine.ids), 1), np.int64)
        best = search(mine, others, every + NO_SCORE, every + np.iinfo(np.int64).max, True, n_positives)
        at, k = np.nonzero(best.scores > NO_SCORE)
        return pa.table({"copy": mine.copies[at], "positive_id": best.ids[at, k], "positive_score": best.scores[at, k]})

    positives = _meet(anchors, blocks, find_positives, "copy long, positive_id long, positive_score long")
    first = Window.partitionBy("copy").orderBy(F.desc("positive_score"), "positive_id")
    wanted = (positives.withColumn("place", F.row_number().over(first)).where(F.col("place") <= n_positives)
              .groupBy("copy").agg(F.array_sort(F.collect_list(F.struct("place", "positive_id", "positive_score"))).alias("wanted")))
    seekers = stored(anchors.join(wanted, "copy"))

    def find_negatives(left: pa.Table, right: pa.Table) -> pa.Table:
        mine, others = Rows(left, directions), Rows(right, directions)
        aims = [[w["positive_score"] for w in ws] for ws in left["wanted"].to_pylist()]
        least = np.full((len(aims), n_positives), 1, np.int64)
        most = np.zeros_like(least)
        for i, scores in enumerate(aims):
            # Rounded inwards to whole scores; plain integers, as the products may pass 64 bits.
            least[i, :len(scores)] = [-(-least_share * s // 100) for s in scores]
            most[i, :len(scores)] = [most_share * s // 100 for s in scores]
        best = search(mine, others, least, most, False, n_negatives)
        at, k = np.nonzero(best.scores > NO_SCORE)
        return pa.table({"copy": mine.copies[at // n_positives], "place": (at % n_positives + 1).astype(np.int32),
                         "negative_id": best.ids[at, k], "negative_score": best.scores[at, k]})

    negatives = _meet(seekers, blocks, find_negatives, "copy long, place int, negative_id long, negative_score long")
    ranked = negatives.withColumn("rank", F.row_number().over(
        Window.partitionBy("copy", "place").orderBy(F.desc("negative_score"), "negative_id"))).where(F.col("rank") <= n_negatives)
    pairs = seekers.select("copy", F.col("id").alias("anchor_id"), F.explode("wanted").alias("p")).select(
        "copy", "anchor_id", "p.*")
    return ranked.join(pairs, ["copy", "place"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
