"""Near copies of texts: SimHash fingerprints compared through vantage-point trees.

A text's fingerprint has 64 bits; near copies differ in few of them.  Two
fingerprints that differ in at most 3 bits differ in at most 1 bit of their
upper or their lower half, so each half has a tree of its own.  A tree node
holds a vantage point and a radius and splits the fingerprints by their
distance from the point.  By the triangle inequality, near ones end up on
different sides only if one lies exactly on the radius; those go to both sides.
So every near pair meets in some leaf, and leaves are compared in full.

The trees are grown on a bounded sample; every fingerprint is then sent down
them.  Leaves of a very large corpus are crowded.  Those split once more by
parts of the half: near ones differ in so few of its bits that they agree in
at least one part.  So a fingerprint goes to about as many places in a large
corpus as in a small one.  Where many still share a place, they are dealt out
in blocks, each pair of blocks to one task.  A task returns links that connect
the near ones, not all pairs.

Defined results: a NULL or text without words has fingerprint zero and is
linked like any other; equal texts share a component; an empty table gives an
empty result; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.llm.components import component_roots
from wayline.llm.corpus import stored

SEED = 42
HALVES = (0, 32)
SAMPLE_SIZE = 1 << 17
LEAF_SIZE = 2048


def fingerprint(text: str, shingle_words: int) -> int:
    """Bit i is set where over half of the shingles' hashes have it set."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle_words, len(words))
    spans = zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(documents: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    """Per row: ``id`` and ``print``, the fingerprint as a signed 64-bit integer."""
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t or "", shingle_words) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.array(found, np.uint64).view(np.int64))], names=["id", "print"])

    return rows.mapInArrow(compute, f"id {rows.schema['id'].dataType.simpleString()}, print bigint")


class Node(NamedTuple):
    """An inner node; a leaf is its number."""
    point: int
    radius: int
    near: "Node | int"
    far: "Node | int"


def _half(prints: np.ndarray, shift: int) -> np.ndarray:
    return (prints.view(np.uint64) >> np.uint64(shift)).astype(np.uint32)


def grow_tree(points: np.ndarray, least: int, slack: int, leaves: Iterator[int]) -> Node | int:
    """Split ``points`` until fewer than ``least`` are left or no split helps.

    Of a few vantage points and all radii, the split with the smallest halves
    is taken, counting the points that go both ways.
    """
    best = None
    if len(points) >= least:
        for point in points[::max(1, len(points) // 8)][:8]:
            counts = np.bincount(np.bitwise_count(points ^ point), minlength=34)
            inside = np.cumsum(counts)
            edge = inside - np.concatenate([np.zeros(slack, np.int64), inside[:len(inside) - slack]])
            cost = np.maximum(inside, len(points) - inside + edge)
            radius = int(np.argmin(cost))
            if best is None or cost[radius] < best[0]:
                best = (cost[radius], point, radius)
    if best is None or best[0] > 0.9 * len(points):
        return next(leaves)
    _, point, radius = best
    distance = np.bitwise_count(points ^ point)
    return Node(point, radius, grow_tree(points[distance <= radius], least, slack, leaves),
                grow_tree(points[distance > radius - slack], least, slack, leaves))


def _descend(node: Node | int, points: np.ndarray, rows: np.ndarray, slack: int,
             out: list[tuple[int, np.ndarray]]) -> None:
    if not len(rows):
        return
    if not isinstance(node, Node):
        out.append((node, rows))
        return
    distance = np.bitwise_count(points[rows] ^ node.point)
    _descend(node.near, points, rows[distance <= node.radius], slack, out)
    _descend(node.far, points, rows[distance > node.radius - slack], slack, out)


def near_links(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all near ones of ``prints``: each to its group's smallest."""
    prints = np.unique(prints)
    # The signed view would count the bits of absolute values.
    bits = prints.view(np.uint64)
    near = np.zeros((len(bits), len(bits)), bool)
    for at in range(0, len(bits), 256):
        near[at:at + 256] = np.bitwise_count(bits[at:at + 256, None] ^ bits[None, :]) <= max_bits
    waiting = near.sum(axis=1) > 1
    members, roots = [], []
    for root in np.flatnonzero(waiting):
        if not waiting[root]:
            continue
        edge, group = np.array([root]), [np.array([root])]
        waiting[root] = False
        while len(edge):
            edge = np.flatnonzero(near[edge].any(axis=0) & waiting)
            waiting[edge] = False
            group.append(edge)
        found = np.concatenate(group[1:])
        members.append(prints[found])
        roots.append(np.full(len(found), prints[root]))
    none = [np.zeros(0, np.int64)]
    return np.concatenate(members or none), np.concatenate(roots or none)


def _parts(halves: np.ndarray, number: int) -> list[np.ndarray]:
    """The bits of each half in ``number`` parts; each value also tells its part."""
    edges = [32 * i // number for i in range(number + 1)]
    wide = halves.astype(np.int64)
    return [(wide >> low & (1 << high - low) - 1) | (part + 1) << 32
            for part, (low, high) in enumerate(zip(edges, edges[1:]))]


def place_prints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Every place (``leaf``, ``part``) of each distinct ``print``; near ones share at least one."""
    total = prints.count()
    sample = prints.where(F.pmod(F.xxhash64("print"), F.lit(8)) == 0).limit(SAMPLE_SIZE).toPandas()["print"].to_numpy()
    least = max(16, LEAF_SIZE * len(sample) // max(1, total))
    slack = max_bits // len(HALVES)
    leaves = iter(range(1 << 62))
    trees = [grow_tree(_half(sample, shift), least, slack, leaves) for shift in HALVES]
    # The trees hold less than the sample, whose size is bounded; so do the crowded leaves.
    context = prints.sparkSession.sparkContext
    shared = context.broadcast(trees)

    def placed(crowded: Broadcast) -> DataFrame:
        def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = batch.column("print").to_numpy()
                places = [(np.zeros(0, np.int64),) * 3]
                for shift, tree in zip(HALVES, shared.value):
                    halves = _half(values, shift)
                    found: list[tuple[int, np.ndarray]] = []
                    _descend(tree, halves, np.arange(len(values)), slack, found)
                    for leaf, rows in found:
                        parts = _parts(halves[rows], slack + 1) if leaf in crowded.value else [np.zeros(len(rows), np.int64)]
                        places += [(np.full(len(rows), leaf), part, values[rows]) for part in parts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(column)) for column in zip(*places)], names=["leaf", "part", "print"])

        return prints.mapInArrow(descend, "leaf bigint, part bigint, print bigint")

    # Splitting a leaf copies its fingerprints slack + 1 times; dealing it out copies them once less than it has blocks.
    counts = placed(context.broadcast(frozenset())).groupBy("leaf").count()
    crowded = counts.where(F.col("count") > (slack + 2) * LEAF_SIZE).toPandas()["leaf"]
    return placed(context.broadcast(frozenset(crowded.tolist())))


def comparison_cells(placed: DataFrame) -> DataFrame:
    """Deal out full places in blocks: one row per print and pair of blocks (``i``, ``j``) to compare."""
    blocks = placed.groupBy("leaf", "part").agg(F.ceil(F.count(F.lit(1)) / LEAF_SIZE).cast("int").alias("n_blocks"))
    own = F.pmod(F.xxhash64("print"), F.col("n_blocks")).cast("int")
    others = F.expr("if(n_blocks = 1, array(0), array_remove(sequence(0, n_blocks - 1), own))")
    return (placed.join(blocks, ["leaf", "part"]).withColumn("own", own)
            .select("leaf", "part", "print", "own", F.explode(others).alias("other"))
            .select("leaf", "part", "print", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))


def link_prints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links between the distinct ``print`` values that differ in ``max_bits`` or fewer."""
    def compare(table: pa.Table) -> pa.Table:
        a, b = near_links(table.column("print").to_numpy(), max_bits)
        return pa.table({"a": a, "b": b})

    cells = comparison_cells(place_prints(prints, max_bits))
    return cells.groupBy("leaf", "part", "i", "j").applyInArrow(compare, "a bigint, b bigint")


def link_near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Per row: its id, ``fingerprint`` (hex) and ``component_id``.

    ``component_id`` is the smallest id that can be reached over near links.
    """
    if not 1 <= max_bits <= 7:
        raise ValueError("max_bits must be 1 to 7")
    rows = stored(fingerprints(documents, shingle_words, id_col, text_col))
    prints = stored(rows.groupBy("print").agg(F.min("id").alias("first_id")))
    roots = component_roots(link_prints(prints.select("print"), max_bits))
    members = (prints.join(roots, prints["print"] == roots["node"], "left")
               .select("print", "first_id", F.coalesce("root", "print").alias("root")))
    smallest = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = members.join(smallest, "root").select("print", "component_id")
    return rows.join(labels, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
