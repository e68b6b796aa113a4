"""Document fingerprints from prefix polynomial hashes.

With ``P[i]`` the modular hash of the first ``i`` characters, the hash of any
span follows from two entries, so spans are compared without their characters
and the longest common extension of two positions is found by binary search.
A document's fingerprint holds its whole-text hash, hashes of prefixes of fixed
lengths, by which two fingerprints find how far their texts agree, and a sketch
of all spans, which also sees what agrees further on.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from pushboard.llm.arrow_text import by_slices

#: The modulus is a Mersenne prime, so products of two residues fit 64 bits and reduce by shifts.
PRIME = (1 << 31) - 1
BASES = (1_103_515_245, 1_664_525_013)
#: Characters in a sketched span, spans kept per sketch, and text worked on at once.
SPAN, BINS, CHUNK_BYTES = 16, 64, 1 << 20
#: Lengths of the prefixes whose hashes a fingerprint holds, four for each doubling, and how many of them every fingerprint has; longer texts have more.
MARKS, COMMON = np.array(sorted({int(2 ** (step / 4)) for step in range(124)})), 64
CLASS_SHIFT, NONE = np.uint64(40 - 6), np.uint64(1 << 63)
CLASS_STARTS = np.arange(BINS, dtype=np.uint64) << CLASS_SHIFT
WHOLE, LENGTH, SPANS = slice(0, 8), slice(8, 12), slice(12 + 2 * COMMON, 12 + 2 * COMMON + BINS)


def _fold(x: np.ndarray) -> np.ndarray:
    """A smaller number of the same residue: under 2**32 for products of two residues."""
    return (x & PRIME) + (x >> 31)


def _reduce(x: np.ndarray) -> np.ndarray:
    x = _fold(_fold(x))
    x[x >= PRIME] -= PRIME
    return x


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.ones(size, np.uint64)
    have = 1
    while have < size:
        more = min(have, size - have)
        powers[have : have + more] = _reduce(powers[:more] * np.uint64(pow(base, have, PRIME)))
        have += more
    return powers


class PrefixHashes:
    """Prefix hashes of a run of characters (code points)."""

    def __init__(self, characters: np.ndarray, base: int = BASES[0]):
        size = 1 << max(10, int(len(characters)).bit_length())
        terms = _fold(_powers(base, size)[: len(characters)] * (characters + np.uint64(1)))
        self.prefix = np.zeros(len(characters) + 1, np.uint64)
        self.prefix[1:] = _fold(_fold(np.cumsum(terms)))
        self.unshift = _powers(pow(base, -1, PRIME), size)

    def span(self, start, end):
        """The hash of the characters from ``start`` to ``end``, the same wherever they stand."""
        return self._shifted(self.prefix[end], self.prefix[start], self.unshift[start])

    def spans(self, size: int) -> np.ndarray:
        """The hashes of all spans of one size, by their starts."""
        n = len(self.prefix) - size
        return self._shifted(self.prefix[size:], self.prefix[:n], self.unshift[:n])

    @staticmethod
    def _shifted(end: np.ndarray, start: np.ndarray, unshift: np.ndarray) -> np.ndarray:
        return _reduce(_fold(end + np.uint64(2 * PRIME) - start) * unshift)


def common_extension(a: PrefixHashes, i: int, b: PrefixHashes, j: int) -> int:
    """How many characters from position ``i`` of ``a`` equal those from ``j`` of ``b``, by binary search."""
    low, high = 0, min(len(a.prefix) - i, len(b.prefix) - j) - 1
    while low < high:
        middle = (low + high + 1) // 2
        if a.span(np.array([i]), np.array([i + middle]))[0] == b.span(np.array([j]), np.array([j + middle]))[0]:
            low = middle
        else:
            high = middle - 1
    return low


def _spread(residues: np.ndarray) -> np.ndarray:
    """The residues scattered over 40 bits, so that their order says nothing about them."""
    return (residues * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(24)


def _fingerprints(texts: pa.Array) -> pa.Array:
    values = [text or "" for text in texts.to_pylist()]
    characters = np.frombuffer("".join(values).encode("utf-32-le"), np.uint32)
    bounds = np.cumsum([0, *map(len, values)])
    whole = [PrefixHashes(characters, base) for base in BASES]
    starts, ends = bounds[:-1], bounds[1:]
    hashes = [hashed.span(starts, ends) for hashed in whole]

    n = ends - starts
    marks = whole[0].span(starts[:, None], np.minimum(starts[:, None] + MARKS[:COMMON], ends[:, None])).astype(">u2")

    # Every span of SPAN characters; a shorter text is one span. In each of BINS classes of spans the smallest stands for the class.
    spans = _spread(whole[0].spans(SPAN)) if len(characters) >= SPAN else np.zeros(0, np.uint64)
    sketch = np.full((len(n), BINS), NONE, np.uint64)
    for i, (start, end) in enumerate(zip(starts.tolist(), ends.tolist())):
        own = spans[start : end - SPAN + 1] if end - start >= SPAN else _spread(whole[0].span(starts[i : i + 1], ends[i : i + 1]))[: end - start]
        own = np.sort(own)  # classes are ranges of hashes, so each one's smallest comes first in it
        first = np.searchsorted(own, CLASS_STARTS)
        found = first < len(own)
        sketch[i, found] = own[first[found]]
        sketch[i, sketch[i] >> CLASS_SHIFT != np.arange(BINS)] = NONE
    least = (sketch % np.uint64(255)).astype(np.uint8)
    least[sketch == NONE] = 255

    parts = [hashes[0].astype(">u4"), hashes[1].astype(">u4"), n.astype(">u4"), marks, least]
    table = np.hstack([np.ascontiguousarray(part).view(np.uint8).reshape(len(n), -1) for part in parts])
    prints = [row.tobytes().hex() for row in table]
    for i in np.flatnonzero(n >= MARKS[COMMON]):
        further = MARKS[COMMON : np.searchsorted(MARKS, n[i], "right")]
        prints[i] += whole[0].span(starts[i], starts[i] + further).astype(">u2").tobytes().hex()
    return pa.array(prints, pa.string())


def fingerprint(text: Column | str) -> Column:
    """A text column's fingerprints, in hex digits: 16 of whole-text hash, 8 of length, 4 for each prefix, 2 for each class of spans.

    Texts of over 180,000 characters have 4 more for each longer prefix.
    Equal texts have equal fingerprints. Null counts as the empty text. Whole
    texts are hashed; a class in which a text has no span is marked ``ff``.
    """

    @F.arrow_udf("string")
    def prints(texts: pa.Array) -> pa.Array:
        return by_slices(_fingerprints, texts, pa.string(), CHUNK_BYTES)

    return prints.asNondeterministic()(text)


def _likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    empty = _fingerprints(pa.array([""]))[0]
    width = SPANS.stop + 2 * (len(MARKS) - COMMON)

    def table(column: pa.Array) -> np.ndarray:
        return np.frombuffer(bytes.fromhex("".join(text.ljust(2 * width, "0") for text in column.fill_null(empty).to_pylist())), np.uint8).reshape(-1, width)

    x, y = table(a), table(b)
    n = [np.ascontiguousarray(t[:, LENGTH]).view(">u4").ravel().astype(np.int64) for t in (x, y)]
    x_marks, y_marks = (np.hstack([t[:, LENGTH.stop : SPANS.start], t[:, SPANS.stop :]]).view(">u2") for t in (x, y))
    # The longest equal prefix, by binary search over the marks that lie within both texts.
    low, high, rows = np.zeros(len(x), np.int64), np.searchsorted(MARKS, np.minimum(*n), "right"), np.arange(len(x))
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = x_marks[rows, middle - 1] == y_marks[rows, middle - 1]
        low, high = np.where((low < high) & same, middle, low), np.where((low < high) & ~same, middle - 1, high)
    agreed = np.where(low > 0, MARKS[low - 1], 0) / np.maximum(np.maximum(*n), 1)

    x_spans, y_spans = x[:, SPANS], y[:, SPANS]
    filled = ((x_spans != 255) | (y_spans != 255)).sum(1)
    shared = ((x_spans == y_spans) & (x_spans != 255)).sum(1) / np.maximum(filled, 1)
    return pa.array(np.where((x[:, WHOLE] == y[:, WHOLE]).all(1), 1.0, np.maximum(agreed, shared)))


def likeness(a: Column | str, b: Column | str) -> Column:
    """How alike two fingerprints are, 0 to 1; 1 for equal texts.

    The larger of two estimates: the share of the longer text up to which both
    agree from the start, and the share of spans in both among those in either.
    A null fingerprint counts as that of the empty text.
    """

    @F.arrow_udf("double")
    def share(left: pa.Array, right: pa.Array) -> pa.Array:
        return _likeness(left, right)

    return share(a, b)
