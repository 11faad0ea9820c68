"""Words of many texts at once, as positions in one byte array.

Words are runs of anything but ASCII white space; A-Z count as a-z.  Working on
the bytes of a whole block keeps the cost of a word at a few nanoseconds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# Text taken up at once; arrays of up to ten times this size are made from it.
BLOCK_BYTES = 4_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly over all 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0x5851F42D4C957F2D


@dataclass
class Block:
    """Lower-cased bytes of some texts, with one blank after each; text i holds ``first[i]`` to ``first[i + 1]`` of the words."""

    data: np.ndarray
    begin: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts), dtype=np.int64), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        longest = int((self.ends - self.starts).max(initial=0))
        out = np.zeros(len(self.starts), np.uint64)
        if longest <= 64:  # letter by letter over all words that are long enough
            at, own = self.starts, np.arange(len(self.starts))
            for _ in range(longest):
                out[own] = out[own] * np.uint64(_BASE) + _BYTE_VALUES[self.data[at]]
                more = at + 1 < self.ends[own]
                at, own = at[more] + 1, own[more]
            return mix(out)
        short = np.flatnonzero(self.ends - self.starts <= 64)
        out[short] = Block(self.data, self.begin, self.starts[short], self.ends[short], self.first).hashes()
        for i in np.flatnonzero(self.ends - self.starts > 64):
            values = _BYTE_VALUES[self.data[self.starts[i]:self.ends[i]]]
            powers = np.cumprod(np.r_[np.uint64(1), np.full(len(values) - 1, _BASE, np.uint64)], dtype=np.uint64)[::-1]
            out[i] = mix((values * powers).sum(dtype=np.uint64, keepdims=True))[0]
        return out


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES, borders: bytes = b"") -> Iterator[tuple[int, int, Block]]:
    """Ranges of a text column (null: empty) with their words, which end at the ASCII characters ``borders`` too."""
    space = _SPACE.copy()
    space[list(borders)] = True
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    buffers = column.buffers()
    edges = np.frombuffer(buffers[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] else np.zeros(0, np.uint8)
    a = 0
    while a < len(column):
        b = max(a + 1, int(np.searchsorted(edges, edges[a] + block_bytes, "right")) - 1)
        own = edges[a:b + 1] - edges[a]
        text = np.full(own[-1] + b - a, 0x20, np.uint8)
        begin = own + np.arange(b - a + 1)
        keep = np.ones(len(text), bool)
        keep[begin[1:] - 1] = False  # the blank after each text
        text[keep] = _LOWER[data[edges[a]:edges[b]]]
        inside = np.r_[False, ~space[text], False]
        starts = np.flatnonzero(inside[1:-1] & ~inside[:-2])
        ends = np.flatnonzero(inside[1:-1] & ~inside[2:]) + 1
        yield a, b, Block(text, begin, starts, ends, np.searchsorted(starts, begin))
        a = b
