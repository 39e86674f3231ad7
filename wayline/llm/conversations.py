"""Repair of chat transcripts whose turns were lost, repeated, cut or mislabelled.

A sound conversation is an optional system turn followed by pairs of a user
and an assistant turn.  Every turn has a symbol, made of its role and its
fault, and four states say what the turns so far end with.  A symbol is then a
small matrix of edit costs from state to state; costs add up along a
conversation and the least sum wins (min-plus algebra).  Equal neighbouring
symbols form a run, and a run is crossed by squared matrices that are computed
once.  From the costs at the ends of the runs, the cheapest edits are then read
off turn by turn.

Turns are stored in order, in blocks of bounded size, so a conversation of any
length is spread over many tasks.  Each block yields one matrix for its part
of a conversation.  Only conversations that cross a border of blocks need their
parts combined, and there are at most two such parts a block.

Edits: keep (K), give a turn the role user or assistant (R, costs 2), delete
(D, costs 3), insert an empty turn (I, costs 2).  Blank turns, and turns whose
role and text came before, must go; a turn that breaks off costs 1 if it stays.
Among equally cheap repairs, the one whose letters sort first is taken.

Defined results: NULL roles and texts count as empty; a NULL conversation is a
conversation of its own; NULL turns come first; turns of equal number are
ordered by role and text; an empty table gives empty results; extra columns
are ignored.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayline.llm.corpus import WHITESPACE, stored

BLOCK_TURNS = 20_000
KEPT, CUT, UNFIT = 0, 1, 2
# States: nothing yet, after a system, a user, an assistant turn.  NEXT is where an inserted or renamed turn leads.
NEXT = (2, 2, 3, 2)
FAR = 1 << 50
Costs = tuple[int, ...]
Matrix = tuple[Costs, ...]


def _follow(matrix: Matrix, costs: Costs) -> Costs:
    """Least cost from every state, if ``matrix`` comes before ``costs``."""
    return tuple(min(a + b for a, b in zip(line, costs)) for line in matrix)


def _product(first: Matrix, then: Matrix) -> Matrix:
    return tuple(zip(*(_follow(first, column) for column in zip(*then))))


UNCHANGED = tuple(tuple(0 if p == q else FAR for p in range(4)) for q in range(4))
ONE_INSERT = tuple(tuple(min(UNCHANGED[q][p], 2 if NEXT[q] == p else FAR) for p in range(4)) for q in range(4))
INSERTS = _product(ONE_INSERT, ONE_INSERT)
CLOSING = _follow(INSERTS, (0, FAR, FAR, 0))


def keeps(role: int, state: int) -> bool:
    """Whether a turn may stay as it is after ``state``."""
    return (state == 0, state != 2, state == 2, False)[role]


@functools.cache
def power(symbol: int, k: int) -> Matrix:
    """Costs of 2**k turns with the same symbol."""
    if k:
        return _product(power(symbol, k - 1), power(symbol, k - 1))
    fault, role = divmod(symbol, 4)
    turn = [[3 if p == q else FAR for p in range(4)] for q in range(4)]
    for q in range(4):
        if fault != UNFIT:
            turn[q][NEXT[q]] = min(turn[q][NEXT[q]], 2 + fault)
            if keeps(role, q):
                turn[q][role + 1] = min(turn[q][role + 1], fault)
    return _product(INSERTS, tuple(map(tuple, turn)))


@functools.lru_cache(1 << 16)
def cross(symbol: int, length: int, costs: Costs) -> Costs:
    """Costs before a run, from those after it."""
    k = 0
    while length:
        if length & 1:
            costs = _follow(power(symbol, k), costs)
        length, k = length >> 1, k + 1
    return costs


def runs_of(symbols: np.ndarray) -> tuple[tuple[int, int], ...]:
    """(symbol, length) of each run of equal symbols."""
    starts = np.flatnonzero(np.concatenate([[True], symbols[1:] != symbols[:-1]])[:len(symbols)])
    return tuple(zip(symbols[starts].tolist(), np.diff([*starts, len(symbols)]).tolist()))


@functools.lru_cache(1 << 14)
def runs_matrix(runs: tuple[tuple[int, int], ...]) -> Matrix:
    columns = []
    for costs in zip(*UNCHANGED):
        for symbol, length in reversed(runs):
            costs = cross(symbol, length, costs)
        columns.append(costs)
    return tuple(zip(*columns))


class Walk(NamedTuple):
    """Edits of a stretch of turns: a letter and the resulting role each, their cost and the last state."""
    letters: str
    roles: str
    cost: int
    state: int


@functools.lru_cache(1 << 14)
def walk(runs: tuple[tuple[int, int], ...], after: Costs | None, state: int) -> Walk:
    """The cheapest edits from ``state`` on; ``after`` holds the costs of what follows, None at the end."""
    ends = [CLOSING if after is None else after]
    for symbol, length in reversed(runs):
        ends.append(cross(symbol, length, ends[-1]))
    total, letters, roles = ends.pop()[state], [], []

    def put(letter: str, to: int) -> int:
        letters.append(letter)
        roles.append("-sua"[to] if letter != "D" else "-")
        return to

    for symbol, length in runs:
        inside = [ends.pop()]
        for _ in range(length):
            inside.append(cross(symbol, 1, inside[-1]))
        fault, role = divmod(symbol, 4)
        here = inside.pop()
        while inside:
            then, left = inside[-1], here[state]
            if 3 + then[state] == left:
                state = put("D", state)
            elif 2 + here[NEXT[state]] == left:
                state = put("I", NEXT[state])
                continue
            elif keeps(role, state) and fault + then[role + 1] == left:
                state = put("K", role + 1)
            else:
                state = put("R", NEXT[state])
            here = inside.pop()
    while after is None and CLOSING[state]:
        state = put("I", NEXT[state])
    return Walk("".join(letters), "".join(roles), total - (0 if after is None else after[state]), state)


class Repair(NamedTuple):
    """``reports`` has a row per conversation, ``turns`` one per repaired turn, ordered by ``place`` and ``step``."""
    reports: DataFrame
    turns: DataFrame


def _in_order(turns: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """Turns with ``at``, which numbers them in order; its upper bits number the block."""
    rows = turns.select(F.col(conv).alias("conv"), F.col(turn).cast("long").alias("turn"),
                        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    # Range limits hold only the start of the text; a row number parts masses of equal turns.
    dealt = rows.withColumn("no", F.monotonically_increasing_id()).repartitionByRange(
        turns.count() // BLOCK_TURNS + 1, "conv", "turn", "role", F.substring("text", 1, 50), "no")
    return stored(dealt.sortWithinPartitions("conv", "turn", "role", "text", "no").drop("no")
                  .withColumn("at", F.monotonically_increasing_id()))


def _with_faults(rows: DataFrame) -> DataFrame:
    """``conv``, ``at``, ``turn``, ``role`` as a number, and the first fault: blank 1, duplicate 2, truncated 3, none 0."""
    last = F.substring(F.rtrim(F.col("text"), F.lit(WHITESPACE)), -1, 1)
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    first = rows.groupBy("conv", "role", F.md5("text")).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    return rows.select("conv", "at", "turn", last.alias("last"),
                       role.alias("role")).join(
        first, "at", "left").select("conv", "at", "turn", "role", F.expr("""
            case when last = '' then 1 when first is null then 2 when last not in ('.', '!', '?') then 3 else 0 end""").alias("fault"))


def _parts_of_block(block: pa.Table) -> pa.Table:
    """One row per conversation in a block: runs of symbols, their matrix, and counts."""
    block = block.sort_by("at")
    conv = block["conv"].combine_chunks()
    codes = conv.dictionary_encode(null_encoding="encode").indices.to_numpy()
    starts = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
    role, fault, turn = (block[c].to_numpy() for c in ("role", "fault", "turn"))
    own = np.isin(np.arange(len(codes)), starts)
    known = ~np.isnan(turn) if turn.dtype.kind == "f" else np.ones(len(turn), bool)
    turns = block["turn"].fill_null(0).to_numpy()
    before = np.roll(role, 1)
    clash = ~own & ~(((role == 1) & ((before == 0) | (before == 2))) | ((role == 2) & (before == 1)))
    fresh = known & (own | (turns != np.roll(turns, 1)) | ~np.roll(known, 1))
    ends = np.append(starts[1:], len(codes)) - 1
    runs = [runs_of(s) for s in np.split(np.array([KEPT, UNFIT, UNFIT, CUT])[fault] * 4 + role, starts[1:])]

    def total(flags: np.ndarray) -> np.ndarray:
        return np.add.reduceat(flags.astype(np.int64), starts)

    return pa.table({
        "conv": conv.take(starts), "at": block["at"].to_numpy()[starts],
        "symbols": pa.array([[s for s, _ in r] for r in runs], pa.list_(pa.int32())),
        "lengths": pa.array([[n for _, n in r] for r in runs], pa.list_(pa.int32())),
        "matrix": pa.array([[c for line in runs_matrix(r) for c in line] for r in runs], pa.list_(pa.int64())),
        "blank": total(fault == 1), "duplicate": total(fault == 2), "truncated": total(fault == 3),
        "illegal": total(clash), "turns": total(fresh), "first_role": role[starts], "last_role": role[ends],
        "first_turn": block["turn"].take(starts), "last_turn": block["turn"].take(ends),
        # Turns ascend from the NULLs on, so the first known one is the least.
        "least_turn": pa.array([int(turns[a:b + 1][known[a:b + 1]][0]) if known[b] else None
                                for a, b in zip(starts, ends)], pa.int64())})


PART = """at long, symbols array<int>, lengths array<int>, matrix array<long>, blank long, duplicate long, truncated long,
          illegal long, turns long, first_role int, last_role int, first_turn long, last_turn long, least_turn long"""
WALK = "array<struct<letters:string,roles:string,cost:long,state:int>>"


def _costs_after(parts: DataFrame) -> dict[int, Costs]:
    """For parts that another part follows: the costs of what follows, by ``at``.

    A block has at most two parts that cross its borders, so these are few.
    """
    known: dict[int, Costs] = {}
    later: dict[int, Costs] = {}
    for row in parts.where("pieces > 1").select("start", "at", "matrix").orderBy(F.desc("at")).toLocalIterator():
        costs = later.get(row.start)
        if costs is not None:
            known[row.at] = costs
        matrix = tuple(tuple(row.matrix[q * 4:q * 4 + 4]) for q in range(4))
        later[row.start] = _follow(matrix, CLOSING if costs is None else costs)
    return known


def _first_states(walked: DataFrame) -> list[tuple[int, int]]:
    """For every part that follows another: ``at`` and the state it begins with."""
    begins, state = [], {}
    for row in walked.where("pieces > 1").select(
            "start", "at", F.transform("walks", lambda w: w.state).alias("ends")).orderBy("at").toLocalIterator():
        begins.append((row.at, state.get(row.start, 0)))
        state[row.start] = row.ends[begins[-1][1]]
    return begins


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> Repair:
    """Find the faults of every conversation and repair it at the least cost.

    Reports have ``conv_col``, ``gaps`` (missing turn numbers), ``blank``,
    ``duplicate``, ``truncated``, ``illegal`` (neighbours whose roles don't
    follow each other), ``cost`` and ``audit`` (the letters of the edits).
    """
    spark = turns.sparkSession
    rows = _in_order(turns, conv_col, turn_col, role_col, text_col)
    conv_type = rows.schema["conv"].dataType.simpleString()
    parts = stored(_with_faults(rows).groupBy(F.shiftright("at", 33)).applyInArrow(_parts_of_block, f"conv {conv_type}, {PART}"))
    whole = Window.partitionBy("conv")
    before = whole.orderBy("at")
    parts = parts.withColumns({
        "start": F.min("at").over(whole), "pieces": F.count(F.lit(1)).over(whole),
        "illegal": F.col("illegal") + F.coalesce(
            F.concat(F.lag("last_role").over(before), "first_role").isin("01", "12", "21").cast("long") * -1 + 1, F.lit(0)),
        "turns": F.col("turns") - F.coalesce((F.lag("last_turn").over(before) == F.col("first_turn")).cast("long"), F.lit(0))})
    after = _costs_after(parts)

    def walk_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for at, start, symbols, lengths in zip(*(batch.column(c).to_pylist() for c in ("at", "start", "symbols", "lengths"))):
                runs = tuple(zip(symbols, lengths))
                found.append([walk(runs, after.get(at), state)._asdict() for state in range(1 if at == start else 4)])
            kind = pa.list_(pa.struct([("letters", pa.string()), ("roles", pa.string()), ("cost", pa.int64()), ("state", pa.int32())]))
            kept = batch.drop_columns(["symbols", "lengths"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(found, kind)], names=[*kept.schema.names, "walks"])

    parts = parts.drop("matrix", "first_role", "last_role", "first_turn")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in parts.drop("symbols", "lengths").schema)
    walked = stored(parts.mapInArrow(walk_parts, f"{schema}, walks {WALK}"))
    begins = spark.createDataFrame(_first_states(walked), "at long, begin int")
    chosen = walked.join(begins, "at", "left").withColumn("walk", F.expr("walks[coalesce(begin, 0)]")).drop("walks")
    reports = chosen.groupBy("conv").agg(
        (F.coalesce(F.max("last_turn") - F.min("least_turn") + 1, F.lit(0)) - F.sum("turns")).alias("gaps"),
        *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal")], F.sum("walk.cost").alias("cost"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "walk.letters"))), lambda p: p.letters), "").alias("audit"))
    return Repair(reports.withColumnRenamed("conv", conv_col), _apply(rows, chosen, conv_type, conv_col, role_col, text_col))


def _apply(rows: DataFrame, chosen: DataFrame, conv_type: str, conv_col: str, role_col: str, text_col: str) -> DataFrame:
    """The repaired turns."""
    def list_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (at, letters, roles) in enumerate(zip(*(c.to_pylist() for c in batch.columns[1:]))):
                letter = np.frombuffer(letters.encode(), np.uint8)
                used = np.cumsum(letter != ord("I"))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.full(len(letter), i))), pa.array(at + used - (letter != ord("I"))),
                     pa.array(np.arange(len(letter))), pa.array(list(letters), pa.string()), pa.array(list(roles), pa.string())],
                    names=["conv", "place", "step", "letter", "new_role"])

    edits = chosen.select("conv", "at", "walk.letters", "walk.roles").mapInArrow(
        list_edits, f"conv {conv_type}, place long, step long, letter string, new_role string")
    name = F.when(F.col("new_role") == "u", "user").otherwise("assistant")
    kept = edits.where("letter in ('K', 'R')").join(rows.select(F.col("at").alias("place"), "role", "text"), "place").select(
        "conv", "place", "step", F.when(F.col("letter") == "K", F.col("role")).otherwise(name).alias("role"), "text")
    added = edits.where("letter = 'I'").select("conv", "place", "step", name.alias("role"), F.lit("").alias("text"))
    return kept.unionByName(added).select(F.col("conv").alias(conv_col), "place", "step",
                                          F.col("role").alias(role_col), F.col("text").alias(text_col))


def conversation_digests(turns: DataFrame, conv_col: str = "conv_id", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, as ``digest``.

    Turns are read in order as a stream, so long conversations need no more memory.
    """
    lines = (turns.select(F.col(conv_col).alias("conv"), "place", "step", F.concat_ws(":", role_col, text_col).alias("line"))
             .repartition("conv").sortWithinPartitions("conv", "place", "step").select("conv", "line"))
    kind = lines.schema["conv"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            names = ["conv", "digest"]
            done: list[tuple] = []
            for conv, line in zip(batch.column("conv").to_pylist(), batch.column("line").to_pylist()):
                if digest is None or conv != current:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv, hashlib.sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
            column_type = batch.schema.field("conv").type
            if done:
                yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], column_type), pa.array([d for _, d in done])], names=names)
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], column_type), pa.array([digest.hexdigest()])], names=names)

    return lines.mapInArrow(read, f"conv {kind}, digest string").withColumnRenamed("conv", conv_col)
