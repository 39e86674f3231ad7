"""Cut many texts into pieces at once, with NumPy.

The texts of a batch are laid end to end as one array of code points.  Pieces
are found by comparing the kinds of neighbouring characters, and each gets a
64-bit key of its content, so that equal pieces need be worked on only once.
"""

from __future__ import annotations

import functools
import hashlib
import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np

SPACE, LETTER, NUMBER, OTHER, EDGE = range(5)
# Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
               0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15 | 5)
INVERSE = np.uint64(pow(int(MULTIPLIER), -1, 1 << 64))
# Longer pieces are keyed by a cryptographic hash.
LONG_PIECE = 64


@functools.cache
def kind_table() -> np.ndarray:
    """Kind of every code point."""
    table = np.full(0x110000, OTHER, np.uint8)
    kinds = {"L": LETTER, "N": NUMBER}
    for code in range(0x110000):
        kind = kinds.get(unicodedata.category(chr(code))[0])
        if kind:
            table[code] = kind
    table[WHITE_SPACE] = SPACE
    return table


@functools.lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    ones = np.ones(size, np.uint64)
    up, down = ones * MULTIPLIER, ones * INVERSE
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    z = values.astype(np.uint64)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def span_keys(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A key for each span of ``values`` that depends on its content alone."""
    up, down = _powers(1 << max(16, int(len(values)).bit_length()))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(mix(values + np.uint64(1)) * up[:len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def groups(texts: Sequence[str], max_chars: int = 1_000_000) -> Iterator[slice]:
    """Slices of ``texts`` of about ``max_chars`` characters; a longer text is alone."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > max_chars:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all spans, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class Words:
    """The runs of characters other than ASCII white space in ``texts``."""

    def __init__(self, texts: Sequence[str]):
        self.joined = "\0".join(texts) + "\0"
        codes = np.frombuffer(self.joined.encode("utf-32-le"), np.uint32)
        gap = (codes == 32) | ((codes >= 9) & (codes <= 13))
        edges = np.cumsum(np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))) - 1
        gap[edges] = True
        bounds = np.flatnonzero(np.diff(gap, prepend=True))
        self.starts, self.ends = bounds[::2], bounds[1::2]
        self.keys = span_keys(codes, self.starts, self.ends)
        self.first = np.concatenate([[0], np.searchsorted(self.starts, edges)])
        self.text_no = np.repeat(np.arange(len(texts)), np.diff(self.first))

    def __getitem__(self, i: int) -> str:
        return self.joined[self.starts[i]:self.ends[i]]


class Pieces:
    """The pieces of ``texts`` under a tokenizer's splitting pattern.

    Letters, other signs and numbers form pieces of their own, as do English
    contractions.  With ``spaces``, white space is kept and a blank belongs to
    the piece after it; without, it is dropped and each number sign stands alone.
    """

    def __init__(self, texts: Sequence[str], spaces: bool):
        self.joined = "\0".join(texts) + "\0"
        codes = np.frombuffer(self.joined.encode("utf-32-le"), np.uint32)
        kinds = kind_table()[codes]
        edges = np.cumsum(np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))) - 1
        kinds[edges] = EDGE
        start = np.ones(len(codes) + 1, bool)
        np.not_equal(kinds[1:], kinds[:-1], out=start[1:-1])
        start[edges] = True
        if spaces:
            last = np.flatnonzero((kinds[:-1] == SPACE) & (kinds[1:] != SPACE) & (kinds[1:] != EDGE))
            start[last] = True
            start[last[codes[last] == 32] + 1] = False
        else:
            start[:-1] |= kinds == NUMBER
        self._join_contractions(codes, kinds, start)
        bounds = np.flatnonzero(start)
        kept = kinds[bounds[:-1]] != EDGE
        if not spaces:
            kept &= kinds[bounds[:-1]] != SPACE
        self.starts, self.ends = bounds[:-1][kept], bounds[1:][kept]
        self.per_text = np.diff(np.searchsorted(self.starts, edges), prepend=0)
        self.keys = span_keys(codes, self.starts, self.ends)
        for i in np.flatnonzero(self.ends - self.starts > LONG_PIECE):
            digest = hashlib.blake2b(self[i].encode(), digest_size=8).digest()
            self.keys[i] = int.from_bytes(digest, "little")

    def __getitem__(self, i: int) -> str:
        return self.joined[self.starts[i]:self.ends[i]]

    @staticmethod
    def _join_contractions(codes: np.ndarray, kinds: np.ndarray, start: np.ndarray) -> None:
        """'s 't 'm 'd 're 've 'll are one piece where the apostrophe begins one."""
        at = np.flatnonzero(codes == ord("'"))
        at = at[start[at] & (kinds[at + 1] == LETTER)]
        one = codes[at + 1]
        two = codes[np.minimum(at + 2, len(codes) - 1)]
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = np.zeros(len(at), bool)
        for a, b in ("re", "ve", "ll"):
            long |= (one == ord(a)) & (two == ord(b))
        for found, size in ((at[short], 2), (at[long & ~short], 3)):
            start[found + 1] = False
            start[found + size] = True


class PieceMemory:
    """Token ids of pieces already encoded, found by binary search over their keys."""

    def __init__(self, encode, max_pieces: int = 1_000_000):
        self.encode, self.max_pieces = encode, max_pieces
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.starts = self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def __call__(self, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the pieces in order, and the number of ids of each text."""
        keys, first, which = np.unique(pieces.keys, return_index=True, return_inverse=True)
        if len(self.keys) > self.max_pieces:
            self._clear()
        at = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == keys[inside]
        if not known.all():
            ids, lengths = self.encode([pieces[i] for i in first[~known]])
            order = np.argsort(merged := np.concatenate([self.keys, keys[~known]]), kind="stable")
            starts = len(self.ids) + np.cumsum(lengths) - lengths
            self.keys = merged[order]
            self.starts = np.concatenate([self.starts, starts])[order]
            self.lengths = np.concatenate([self.lengths, lengths])[order]
            self.ids = np.concatenate([self.ids, ids])
            at = np.searchsorted(self.keys, keys)
        at = at[which]
        lengths = self.lengths[at]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        bounds = ends[np.concatenate([[0], np.cumsum(pieces.per_text)])]
        return self.ids[ragged(self.starts[at], lengths)], np.diff(bounds)
