"""Words and characters of many texts at once, as numpy arrays over their UTF-8 bytes.

An Arrow column already stores its texts as one run of bytes with offsets.
The functions here find and hash the words of that run without a Python
object for any of them. They run inside Spark tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from capledger.llm.common import byte_slices

#: Arrays over a slice take some 200 times as much memory in all.
SLICE_BYTES = 1 << 20

_IS_GAP = np.zeros(256, bool)
_IS_GAP[[0x20, *range(0x09, 0x0E)]] = True
#: Gaps and the other ASCII characters that are neither letters nor digits.
_IS_PUNCTUATION = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
_LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)
_BYTE_CODE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


@dataclass
class Texts:
    """Neighbouring texts: their bytes end to end, and where each begins (one more offset closes the last)."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def texts_of(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """``(first row, end row, Texts)`` for slices of an Arrow text column; a null counts as an empty text."""
    whole = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(whole.buffers()[1], np.int64)[whole.offset:whole.offset + len(whole) + 1]
    data = np.frombuffer(whole.buffers()[2] or b"", np.uint8)
    for a, b in byte_slices(np.diff(offsets).tolist(), limit):
        yield a, b, Texts(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Spans:
    """Hashes of any byte ranges of a run of bytes, from running sums of a polynomial in the position."""

    _powers = _inverse = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        if len(Spans._powers) < n:
            Spans._powers, Spans._inverse = (
                np.cumprod(np.r_[np.uint64(1), np.full(n, b, np.uint64)]) for b in (_BASE, _BASE_INVERSE))
        self._sums = np.zeros(n, np.uint64)
        np.cumsum(_BYTE_CODE[data] * Spans._powers[:n - 1], out=self._sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * Spans._inverse[starts])


def runs(texts: Texts, is_gap: np.ndarray = _IS_GAP) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs between gaps, and the index of each text's first run (one more closes the last)."""
    inside = ~is_gap[texts.data]
    borders = texts.offsets[texts.offsets < len(inside)]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    first[borders] = inside[borders]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    ends = borders[borders > 0] - 1
    last[ends] = inside[ends]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, texts.offsets)


def bare_words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in lower case without punctuation, and the index of each text's first word."""
    starts, ends, bounds = runs(texts, _IS_PUNCTUATION)
    return Spans(_LOWER[texts.data]).hashes(starts, ends), bounds


def lower_words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Like :func:`bare_words`, with the words' bytes: ``(hashes, starts, ends, bounds, bytes in lower case)``."""
    starts, ends, bounds = runs(texts, _IS_PUNCTUATION)
    data = _LOWER[texts.data]
    return Spans(data).hashes(starts, ends), starts, ends, bounds, data


def shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and the index of the first word of each."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    codes = words[:n]
    for k in range(1, size):
        codes = mixed(codes * _BASE + words[k:k + n])
    whole = np.ones(len(words) + 1, bool)
    for k in range(1, size):
        last = bounds[1:] - k
        whole[last[last >= 0]] = False
    at = np.flatnonzero(whole[:n])
    return codes[at], at


def sums_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values of each text, for texts that begin at ``bounds``."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64 if values.dtype.kind in "biu" else np.float64)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def repeated(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether its owner has it more than once, and whether it came before in the same owner."""
    both = mixed(keys + owner.astype(np.uint64) * _BASE)
    order = np.argsort(both, kind="stable")
    same = both[order][1:] == both[order][:-1]
    again, more = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:]] = same
    more[order[1:]] = same
    more[order[:-1]] |= same
    return more, again
