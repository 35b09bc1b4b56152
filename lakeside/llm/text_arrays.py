"""Words and hashes of whole Arrow text columns, computed with numpy instead of per-word Python.

Words are runs of bytes other than space and 0x09-0x0D, which is the same on UTF-8 bytes as on
characters. All hashes are 64-bit and depend only on the text, so every executor computes the
same ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15 | 5  # odd, so that its powers have inverses modulo 2**64
_INVERSE = pow(_BASE, -1, 2**64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a one-to-one mapping)."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


BYTE_SYMBOLS = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_tables: dict[str, np.ndarray] = {}


def power_tables(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least ``count`` of each, kept per process."""
    if not _tables or len(_tables["up"]) < count:
        size = 1 << max(16, int(count - 1).bit_length())
        _tables["up"], _tables["down"] = _powers(_BASE, size), _powers(_INVERSE, size)
    return _tables["up"], _tables["down"]


class SpanHashes:
    """Hashes of any span of a symbol sequence in constant time, from one running sum."""

    def __init__(self, symbols: np.ndarray):
        up, self._down = power_tables(len(symbols) + 1)
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * up[:len(symbols)], out=self._sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def windows(self, length: int) -> np.ndarray:
        """The hash of every span of ``length`` symbols, by its start."""
        if len(self._sums) <= length:
            return np.zeros(0, np.uint64)
        return mix((self._sums[length:] - self._sums[:-length]) * self._down[:len(self._sums) - length])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins (and the last ends).

    A null text is an empty one.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.cast(pa.large_binary()).combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, places, content = column.buffers()
    if len(column) == 0 or content is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(places, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(content, np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def find_words(data: np.ndarray, offsets: np.ndarray,
               spaces: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of words before each text (and in all)."""
    inside = ~spaces[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]  # a word ends with its text
    tails = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    first[heads], last[tails] = inside[heads], inside[tails]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


#: For comparing wording only: A-Z as a-z, and ASCII punctuation parts words like a space.
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[[b for b in range(128) if not chr(b).isalnum()]] = 32
FOLDED[65:91] += 32
_FOLDED_SYMBOLS = BYTE_SYMBOLS[FOLDED]


class Wording:
    """The words of some texts without case and punctuation: places, a hash each, and bounds."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.starts, self.ends, self.bounds = find_words(data, offsets, FOLDED == 32)
        self.words = SpanHashes(_FOLDED_SYMBOLS[data]).spans(self.starts, self.ends)
        self.text = np.repeat(np.arange(len(offsets) - 1), np.diff(self.bounds))


def expand(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """All whole numbers of the given half-open ranges, range after range."""
    lengths = stops - starts
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    return np.arange(total) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)


def among(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Whether each value is one of ``wanted``, which is sorted.

    A bitmap of a hash of the values rejects most of them before the binary search.
    """
    found = np.zeros(len(values), bool)
    if len(wanted) and len(values):
        shift = np.uint64(64 - min(24, max(12, len(wanted).bit_length() + 4)))
        spread = np.uint64(0x9E3779B97F4A7C15)
        marked = np.zeros(1 << (64 - int(shift)), bool)
        marked[(wanted * spread) >> shift] = True
        near = np.flatnonzero(marked[(values * spread) >> shift])
        places = np.minimum(np.searchsorted(wanted, values[near]), len(wanted) - 1)
        found[near] = wanted[places] == values[near]
    return found


def matches(values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (place in ``values``, place in ``wanted``) of equal hashes; ``wanted`` is sorted."""
    hits = np.flatnonzero(among(values, wanted))
    low, high = (np.searchsorted(wanted, values[hits], side) for side in ("left", "right"))
    return np.repeat(hits, high - low), expand(low, high)


def blocks(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Runs of texts of about ``size`` bytes together; a longer text is a run of its own."""
    start, count = 0, len(offsets) - 1
    while start < count:
        stop = int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1
        stop = min(max(stop, start + 1), count)
        yield start, stop
        start = stop
