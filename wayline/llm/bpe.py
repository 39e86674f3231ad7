"""Byte-pair encoding of whole corpora, in batched merge rounds.

The different words of a batch lie in one flat array of symbols.  In each
round every word merges its pair of lowest rank, wherever it occurs in the
word; ranks are found by binary search over the sorted keys of all pairs.  The
result equals that of the ``tokenizers`` library for lower-casing vocabularies
with word ends, whose file is read.

Defined results: a NULL or empty text has no ids and decodes to an empty text;
repeated rows are encoded each; an empty table gives an empty result; extra
columns are ignored.
"""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.llm.pieces import WHITE_SPACE, PieceMemory, Pieces, groups, ragged

WORD_END = "</w>"
NO_RANK = np.iinfo(np.int32).max


def byte_signs() -> list[str]:
    """The printable sign that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    signs = {b: chr(b) for b in plain}
    for b in range(256):
        signs.setdefault(b, chr(256 + b - sum(p < b for p in plain)))
    return [signs[b] for b in range(256)]


class WordEncoder:
    """A lower-casing byte-pair vocabulary with word ends, read from its JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab = spec["model"]["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([(vocab[a] << 32) | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.inner = np.array([vocab[s] for s in byte_signs()], np.int64)
        self.final = np.array([vocab[s + WORD_END] for s in byte_signs()], np.int64)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in {**vocab, **self.special}.items()}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.memory = PieceMemory(self.encode_words)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO_RANK)

    def encode_words(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``words`` in order, and the number of ids of each."""
        raw = [w.encode() for w in words]
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        data = np.frombuffer(b"".join(raw), np.uint8)
        ends = np.cumsum(lengths) - 1
        symbols = self.inner[data]
        symbols[ends] = self.final[data[ends]]
        word = np.repeat(np.arange(len(raw)), lengths)
        ranks = np.full(len(symbols), NO_RANK, np.int32)
        ranks[:-1] = self.ranks(symbols[:-1], symbols[1:])
        ranks[ends] = NO_RANK
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            sizes = np.diff(starts, append=len(word))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            finished = lowest == NO_RANK
            done.append((word[finished], symbols[finished]))
            word, symbols, ranks, lowest = (x[~finished] for x in (word, symbols, ranks, lowest))
            if not len(symbols):
                break
            merge = ranks == lowest
            # Of overlapping pairs (a a a), every second one merges, from the left.
            begin = merge & ~np.concatenate([[False], merge[:-1]])
            index = np.arange(len(merge))
            merge &= (index - np.maximum.accumulate(np.where(begin, index, 0))) % 2 == 0
            at = np.flatnonzero(merge)
            symbols[at] = self.merged[ranks[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            place = np.cumsum(keep) - 1
            word, symbols, ranks = word[keep], symbols[keep], ranks[keep]
            changed = np.unique(np.concatenate([place[at], np.maximum(place[at] - 1, 0)]))
            after = np.minimum(changed + 1, len(word) - 1)
            ranks[changed] = np.where((after > changed) & (word[after] == word[changed]),
                                      self.ranks(symbols[changed], symbols[after]), NO_RANK)
        all_words = np.concatenate([w for w, _ in done])
        order = np.argsort(all_words, kind="stable")
        ids = np.concatenate([s for _, s in done])[order].astype(np.uint32)
        return ids, np.bincount(all_words, minlength=len(raw)).astype(np.int64)

    @staticmethod
    def normalize(text: str) -> str:
        """Composed form and lower case, character by character."""
        if text.isascii():
            return text.lower()
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """The ids of each text; the names of special tokens become their ids."""
        parts = [self.split_special.split(t) if "<|" in t else [t] for t in texts]
        ids, counts = self.memory(Pieces([self.normalize(p) for ps in parts for p in ps[::2]], spaces=False))
        found = iter(np.split(ids, np.cumsum(counts)[:-1]))
        return [next(found) if len(ps) == 1 else np.concatenate(
            [np.array([self.special[p]], np.uint32) if i % 2 else next(found) for i, p in enumerate(ps)])
            for ps in parts]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of ``ids``, word ends included, joined by blanks."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


@functools.lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_documents(documents: DataFrame, vocabulary: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Per row: its id, ``ids`` (little-endian 32-bit integers) and their ``decoded`` text.

    ``vocabulary`` is a file that every executor can open.
    """
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, ids binary, decoded string"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for part in groups(texts):
                ids = encoder.encode(texts[part])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(part.start, part.stop - part.start),
                     pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()),
                     pa.array([encoder.decode(x) for x in ids], pa.string())],
                    names=["id", "ids", "decoded"])

    return rows.mapInArrow(encode, schema).withColumnRenamed("id", id_col)
