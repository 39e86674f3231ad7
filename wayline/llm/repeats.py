"""Long passages that repeat across documents, found by recompression.

Words are replaced, round by round, by names of runs and pairs.  A name is a
hash of what it stands for, and whether two neighbours pair up depends on
those two alone, so a passage gets the same names wherever it stands, but for
a few at its ends.  A name may cover at most ``CAPS[r]`` words after round r;
so the ends lose at most ``EDGE`` words each, and between them every window of
50 words has the same names everywhere.  One of those is chosen by a rule that
looks no further.  Texts that share a chosen name together with the words
around it are then compared window by window.

A window is removed from a document if a document with a smaller id has the
same words in sequence.  Exact copies of a text take part once, as the first.

Defined results: a NULL or empty text has no words; documents of fewer words
than a window stay whole; rows that share an id do not remove each other; an
empty table gives an empty result; extra columns are ignored.  Ids are integers;
a NULL id counts as the largest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.llm.corpus import stored
from wayline.llm.pieces import Words, groups, mix, span_keys

WINDOW = 50
CAPS = (2, 4)
# Two words for a run cut off by the end, and one less than the longest name for each round.
EDGE = 2 + sum(cap - 1 for cap in CAPS)
# Neighbouring words among which one name begins and is chosen: those whose names lie between the edges.
CHOICE = WINDOW - 2 * EDGE - CAPS[-1] + 1
# Words from EDGE before the chosen one that lie in every window for which it is chosen.
CONTEXT = WINDOW - CHOICE + 1


NO_ID = (1 << 63) - 1


def _merge(names: np.ndarray, spans: np.ndarray, owner: np.ndarray, at: np.ndarray,
           new: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join the symbols ``at`` with their right neighbours under ``new`` names."""
    names, spans = names.copy(), spans.copy()
    names[at] = new
    spans[at] += spans[at + 1]
    keep = np.ones(len(names), bool)
    keep[at + 1] = False
    return names[keep], spans[keep], owner[keep]


def recompress(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names after all rounds, and how many words each covers.

    ``owner`` numbers the text of each word; names do not cross texts.
    """
    names, spans = keys, np.ones(len(keys), np.int64)
    # Runs: a word that stands exactly twice in a row becomes one name.
    same = (names[1:] == names[:-1]) & (owner[1:] == owner[:-1])
    alone = same & ~np.concatenate([[False], same[:-1]]) & ~np.concatenate([same[1:], [False]])
    at = np.flatnonzero(alone)
    names, spans, owner = _merge(names, spans, owner, at, mix(names[at] + np.uint64(2)))
    for number, cap in enumerate(CAPS):
        # Pairs: each name is a left or a right part this round; left and right join.
        left = (mix(names ^ np.uint64(number + 1)) & np.uint64(1)).astype(bool)
        at = np.flatnonzero(left[:-1] & ~left[1:] & (owner[1:] == owner[:-1]) & (spans[1:] + spans[:-1] <= cap))
        new = mix(names[at] * np.uint64(3) + mix(names[at + 1]))
        names, spans, owner = _merge(names, spans, owner, at, new)
    return names, spans


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbours."""
    size = 1
    while size * 2 <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[:len(values) - (width - size)], values[width - size:]) if width > size else values


def chosen_names(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the names chosen in every window, long names first, and keys of their surroundings."""
    if len(words.keys) < CHOICE:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    names, spans = recompress(words.keys, words.text_no)
    starts = np.cumsum(spans) - spans
    score = np.full(len(words.keys), np.iinfo(np.uint64).max)
    score[starts] = ((CAPS[-1] - spans).astype(np.uint64) << np.uint64(60)) | (names >> np.uint64(4))
    lowest = _sliding(score, CHOICE, np.minimum)
    padded = np.concatenate([np.zeros(CHOICE - 1, np.uint64), lowest, np.zeros(CHOICE - 1, np.uint64)])
    taken = _sliding(padded, CHOICE, np.maximum)[starts] == score[starts]
    text_no = words.text_no[starts]
    taken &= (starts - EDGE >= words.first[text_no]) & (starts - EDGE + CONTEXT <= words.first[text_no + 1])
    at = starts[taken]
    return at, names[taken] ^ span_keys(words.keys, at - EDGE, at - EDGE + CONTEXT)


def window_keys(words: Words, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes, of 64 and 32 bits, of the windows that begin at ``first``."""
    check = span_keys(words.keys ^ np.uint64(0x5DEECE66D), first, first + WINDOW) >> np.uint64(32)
    return span_keys(words.keys, first, first + WINDOW).view(np.int64), check.astype(np.int64)


def _texts(batch: pa.RecordBatch) -> list[str]:
    return [t or "" for t in batch.column("text").to_pylist()]


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, origins = _texts(batch), batch.column("origin").to_numpy()
        for part in groups(texts):
            words = Words(texts[part])
            at, names = chosen_names(words)
            text_no = words.text_no[at]
            yield pa.RecordBatch.from_pydict({
                "name": names.view(np.int64), "origin": origins[part][text_no],
                "at": (at - words.first[text_no]).astype(np.int32)})


def _windows_near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows for which a shared name may have been chosen."""
    for batch in batches:
        texts = _texts(batch)
        ids, origins, regions = (batch.column(c).to_pylist() for c in ("id", "origin", "regions"))
        for part in groups(texts):
            words = Words(texts[part])
            firsts = []
            for i, (origin, found) in enumerate(zip(origins[part], regions[part])):
                begin, end = words.first[i], words.first[i + 1]
                near = np.zeros(end - begin + 1, np.int64)
                for region in found:
                    if region["origin"] == origin:
                        at = np.array(region["at"], np.int64)
                        np.add.at(near, np.maximum(at - EDGE - CHOICE + 1, 0), 1)
                        np.add.at(near, at - EDGE + 1, -1)
                firsts.append(begin + np.flatnonzero(np.cumsum(near)[:max(0, end - begin - WINDOW + 1)]))
            first = np.concatenate(firsts)
            key, check = window_keys(words, first)
            yield pa.RecordBatch.from_pydict({
                "key": key, "check": check, "id": np.array(ids[part], np.int64)[words.text_no[first]]})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop every word of a repeated window, and all of a later copy."""
    for batch in batches:
        texts = _texts(batch)
        ids, origins = batch.column("id"), batch.column("origin").to_pylist()
        windows, copies = batch.column("windows").to_pylist(), batch.column("copies").to_pylist()
        for part in groups(texts):
            words = Words(texts[part])
            kept, totals, removed = [], [], []
            for i, (origin, keys, later) in enumerate(zip(origins[part], windows[part], copies[part])):
                begin, end = int(words.first[i]), int(words.first[i + 1])
                drop = np.zeros(end - begin, bool)
                if end - begin >= WINDOW:
                    if later and origin in later:
                        drop[:] = True
                    elif keys:
                        first = np.arange(begin, end - WINDOW + 1)
                        hit = np.flatnonzero(np.isin(window_keys(words, first)[0], np.array(keys, np.int64)))
                        edge = np.zeros(end - begin + 1, np.int64)
                        np.add.at(edge, hit, 1)
                        np.add.at(edge, hit + WINDOW, -1)
                        drop = np.cumsum(edge)[:-1] > 0
                rest = texts[part][i].encode().split() if not drop.any() else [
                    words[begin + k].encode() for k in np.flatnonzero(~drop)]
                kept.append(b" ".join(rest).decode())
                totals.append(end - begin)
                removed.append(int(drop.sum()))
            yield pa.RecordBatch.from_arrays(
                [ids.slice(part.start, part.stop - part.start), pa.array(totals, pa.int64()),
                 pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                names=["id", "n_words", "n_removed", "kept"])


def remove_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its id, ``n_words``, ``n_removed`` and the ``kept`` words, joined by blanks."""
    # Both joins below take the same columns by the same key, so that texts are shuffled once.
    docs = documents.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
                            F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    docs = docs.withColumn("origin", F.xxhash64("text"))
    chosen = stored(docs.select("text", "origin").mapInArrow(_choose, "name bigint, origin bigint, at int"))
    # Stored, so that the join below can split the rows of a very common name.
    shared = stored(chosen.groupBy("name").agg(F.min("origin").alias("a"), F.max("origin").alias("b"))
                    .where("a != b").select("name"))

    # Exact copies: all but the first id of a text go whole.
    texts = stored(docs.select("id", "origin", F.unhex(F.md5("text")).alias("digest")))
    firsts = texts.groupBy("origin", "digest").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    copies = (texts.join(firsts.where("n > 1"), ["origin", "digest"]).where("id > first_id")
              .groupBy("id").agg(F.collect_set("origin").alias("copies")))

    regions = (chosen.join(shared, "name").groupBy("origin").agg(F.collect_set("at").alias("at"))
               .join(firsts.select("origin", "first_id"), "origin")
               .groupBy(F.col("first_id").alias("id"))
               .agg(F.collect_list(F.struct("origin", "at")).alias("regions")))
    windows = (docs.join(regions, "id").select("id", "text", "origin", "regions")
               .mapInArrow(_windows_near, "key bigint, check bigint, id bigint"))
    # Stored, so that the join below can split the rows of a passage found in very many documents.
    earliest = stored(windows.groupBy("key", "check").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
                      .where("first_id < last_id").drop("last_id"))
    repeated = (windows.join(earliest, ["key", "check"]).where("id > first_id")
                .groupBy("id").agg(F.collect_set("key").alias("windows")))
    marked = repeated.join(copies, "id", "full")
    return (docs.join(marked, "id", "left").select("id", "text", "origin", "windows", "copies")
            .mapInArrow(_cut, "id bigint, n_words bigint, n_removed bigint, kept string")
            .select(F.nullif("id", F.lit(NO_ID)).alias(id_col), "n_words", "n_removed", "kept"))
