"""Personal data in texts: strict patterns, completed by a skip-chain random field.

Strict patterns find e-mail and IP addresses, card and phone numbers.  People
also repeat such data in looser forms, which no pattern can tell from other
numbers.  So all address-like and number-like strings of a document become
nodes of a conditional random field.  Neighbours are linked in a chain, and
strings that share their last digits or their address are linked over any
distance.  Strings found by a pattern have their label fixed; passing messages
along the links labels the others alike, or leaves them alone.

The weights are learned piece by piece from a bounded sample of documents, with the
patterns' finds as labels.

Defined results: a NULL or empty text has no personal data; repeated rows are
searched each; an empty table gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.llm.corpus import hashed_sample, stored

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Numbers are tried where their first digit stands, which finds the same and takes linear time.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOOSE_DOMAIN = re.compile("@[A-Za-z0-9-]+")
LOOSE_NUMBER = re.compile(r"(?<![0-9A-Za-z])\+?\(?[0-9](?:[ ().-]{0,2}[0-9]){6,}(?![0-9A-Za-z])")
DIGITS = re.compile("[0-9]+")
# The patterns label the training strings, so every looser form looks like nothing there.  Its looks may
# therefore lower the odds of a kind by this many nats only, which a link to a labelled look-alike outweighs.
LOOKS_LIMIT = 4.0
SPAN = "array<struct<kind:string,start:int,end:int>>"


class Find(NamedTuple):
    kind: int
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(v if i % 2 == 0 else v * 2 - 9 * (v > 4) for i, v in enumerate(values)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(DIGITS.findall(text))


def addresses(text: str, domain: re.Pattern) -> list[tuple[int, int]]:
    """Spans of each match of ``domain`` with the name before it, however long."""
    found, last = [], 0
    for match in domain.finditer(text):
        start = match.start()
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        if start < match.start():
            found.append((start, match.end()))
            last = match.end()
    return found


def strict_finds(text: str) -> list[Find]:
    """Matches of the strict patterns, by kind and start."""
    found = [Find(0, *span) for span in addresses(text, DOMAIN)] if "@" in text else []
    if not DIGITS.search(text):
        return found
    found += [Find(1, *m.span()) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    found += [Find(2, *m.span()) for m in CARD.finditer(text)
              if 13 <= m.end() - m.start() and 13 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)]
    found += [Find(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def loose_finds(text: str, strict: list[Find]) -> list[Find]:
    """Address-like and number-like strings apart from the strict finds."""
    if not ("@" in text or DIGITS.search(text)):
        return []
    taken = sorted((f.start, f.end) for f in strict)
    for spans in (addresses(text, LOOSE_DOMAIN) if "@" in text else [], [m.span() for m in LOOSE_NUMBER.finditer(text)]):
        free, k = [], 0
        for start, end in spans:
            while k < len(taken) and taken[k][1] <= start:
                k += 1
            if k == len(taken) or taken[k][0] >= end:
                free.append((start, end))
        taken = sorted(taken + free)
    return [Find(NONE, *span) for span in sorted(set(taken) - {(f.start, f.end) for f in strict})]


def describe(value: str) -> list[float]:
    """What a node's own string says about its kind."""
    n, groups = len(_digits(value)), value.split(".")
    dotted = len(groups) == 4 and all(g.isdigit() for g in groups)
    card = 13 <= n <= 19 and not dotted
    return [1.0, "@" in value, "@" in value and "." in value.partition("@")[2], value.startswith("+"), dotted,
            dotted and all(int(g[:9]) <= 255 for g in groups), card, card and passes_luhn(_digits(value)),
            9 <= n <= 15, "(" in value, n < 9]


def same_data_key(value: str) -> str:
    """Equal for strings that may name the same address or number."""
    return value.lower() if "@" in value else _digits(value)[-7:]


class Field(NamedTuple):
    """Learned weights: of a node's description by label, and of label pairs by link (chain, skip)."""
    nodes: np.ndarray
    links: np.ndarray


def links_of(keys: list[str]) -> list[tuple[int, int, int]]:
    """(node, later node, link): neighbours, and each string with its last look-alike."""
    last: dict[str, int] = {}
    links = []
    for i, key in enumerate(keys):
        if i:
            links.append((i - 1, i, 0))
        if key in last:
            links.append((last[key], i, 1))
        last[key] = i
    return links


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)


def label_chances(field: Field, nodes: np.ndarray, fixed: np.ndarray, links: np.ndarray,
                  max_rounds: int = 50) -> np.ndarray:
    """Chance of every label for every node, by loopy message passing.

    ``fixed`` holds a node's known label, or NONE where it is open.
    """
    own = nodes @ field.nodes
    own[:, :NONE] = np.maximum(own[:, :NONE], own[:, NONE:] - LOOKS_LIMIT)
    known = fixed != NONE
    own[known] = -50.0
    own[known, fixed[known]] = 0.0
    if len(links):
        a, b = np.concatenate([links[:, 0], links[:, 1]]), np.concatenate([links[:, 1], links[:, 0]])
        pair = np.concatenate([field.links[links[:, 2]], field.links[links[:, 2]].transpose(0, 2, 1)])
        back = np.roll(np.arange(len(a)), len(links))
        messages = np.zeros((len(a), NONE + 1))
        for _ in range(max_rounds):
            total = own.copy()
            np.add.at(total, b, messages)
            new = _log_sum((total[a] - messages[back])[:, :, None] + pair, axis=1)
            new = 0.5 * (new - _log_sum(new, axis=1)[:, None]) + 0.5 * messages
            change = np.abs(new - messages).max()
            messages = new
            if change < 1e-4:
                break
        own = own.copy()
        np.add.at(own, b, messages)
    return np.exp(own - _log_sum(own, axis=1)[:, None])


def fit_field(nodes: np.ndarray, labels: np.ndarray, chains: np.ndarray, penalty: float = 0.05) -> Field:
    """Node weights by logistic regression, link weights by counting label pairs.

    A string that names the same data as another has its label; the patterns
    cannot show this for loose forms, so the skip weights are set: a look-alike
    of labelled data is something else in one of a thousand cases.
    """
    size = NONE + 1
    weights = np.zeros((nodes.shape[1], size))
    target = np.eye(size)[labels]
    for _ in range(300):
        score = nodes @ weights
        chance = np.exp(score - _log_sum(score, axis=1)[:, None]) if len(nodes) else score
        weights += 0.5 * (nodes.T @ (target - chance) / max(1, len(nodes)) - penalty * 0.05 * weights)
    share = (np.bincount(labels, minlength=size) + 1.0) / (len(labels) + size)
    together = np.ones((size, size)) * share[:, None] * share[None, :] * size
    np.add.at(together, (chains[:, 0], chains[:, 1]), 1.0)
    together /= together.sum()
    chain = np.log(together / (together.sum(1)[:, None] * together.sum(0)[None, :]))
    # Less than the looks can count against a kind, so that open look-alikes never talk each other into one.
    skip = np.where(np.eye(size, dtype=bool), 0.95 * LOOKS_LIMIT, np.log(0.001))
    # An open look-alike says nothing against a label; only a labelled one argues for it.
    skip[NONE, :] = skip[:, NONE] = 0.0
    skip[range(NONE), NONE] = skip[NONE, range(NONE)] = np.log(0.001)
    return Field(weights, np.stack([np.clip(chain, -1, 1), np.clip(skip, -8, 8)]))


def _nodes(text: str) -> tuple[list[Find], list[Find]]:
    strict = strict_finds(text)
    return strict, sorted([*strict, *loose_finds(text, strict)], key=lambda f: (f.start, f.kind))


def learn_field(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                max_nodes: int = 20_000) -> Field:
    """Fit the field to at most ``max_nodes`` strings of a sixteenth of the texts, chosen by hash.

    The hash is of a string's place, not of what it looks like, so that each
    kind keeps its share in the sample.
    """
    texts = (documents.select(F.xxhash64(id_col, text_col).alias("row"), F.col(text_col).alias("text"))
             .where(F.pmod(F.xxhash64("text"), F.lit(16)) == 0))

    def describe_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, text in zip(batch.column("row").to_pylist(), batch.column("text").to_pylist()):
                last = -1
                for at, find in enumerate(_nodes(text or "")[1]):
                    rows.append((row, at, find.kind, last, [float(x) for x in describe(text[find.start:find.end])]))
                    last = find.kind
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.list_(pa.float64())]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                                             names=["row", "at", "label", "last", "node"])

    found = stored(texts.mapInArrow(describe_nodes, "row long, at int, label int, last int, node array<double>"))
    sample = hashed_sample(found, max_nodes, "row", "at").toPandas()
    width = len(describe("0"))
    nodes = np.stack(sample["node"]) if len(sample) else np.zeros((0, width))
    labels, last = sample["label"].to_numpy(np.int64), sample["last"].to_numpy(np.int64)
    return fit_field(nodes, labels, np.stack([last, labels], axis=1)[last >= 0])


def find_in_texts(texts: list[str], field: Field, least_chance: float) -> tuple[list[list[Find]], list[list[Find]]]:
    """Per text: the strict finds, and all finds by kind and start."""
    strict_all, nodes_all, links, values, owner = [], [], [], [], []
    for i, text in enumerate(texts):
        strict, nodes = _nodes(text)
        strict_all.append(strict)
        # A text whose strings are all settled needs no inference.
        if len(nodes) > len(strict):
            found = [text[f.start:f.end] for f in nodes]
            links += [(a + len(nodes_all), b + len(nodes_all), k) for a, b, k in links_of([same_data_key(v) for v in found])]
            nodes_all += nodes
            values += found
            owner += [i] * len(nodes)
    every = [list(s) for s in strict_all]
    if nodes_all:
        fixed = np.array([f.kind for f in nodes_all])
        chance = label_chances(field, np.array([describe(v) for v in values], float), fixed,
                               np.array(links, np.int64).reshape(-1, 3))
        label = chance[:, :NONE].argmax(axis=1)
        for k in np.flatnonzero((fixed == NONE) & (chance[np.arange(len(label)), label] >= least_chance)):
            every[owner[k]].append(Find(int(label[k]), nodes_all[k].start, nodes_all[k].end))
    return strict_all, [sorted(e) for e in every]


def find_personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       least_chance: float = 0.9) -> DataFrame:
    """Per row: its id, ``base`` (strict finds) and ``spans`` (all finds).

    A span is (kind, start, end) in code points, end exclusive; both lists are
    in the order of ``KINDS``, then start.
    """
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    field = learn_field(documents, id_col, text_col)
    item = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            found = find_in_texts(texts, field, least_chance)
            yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(
                [[{"kind": KINDS[f.kind], "start": f.start, "end": f.end} for f in finds] for finds in lists], item)
                for lists in found)], names=["id", "base", "spans"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(search, f"id {kind}, base {SPAN}, spans {SPAN}").withColumnRenamed("id", id_col)
