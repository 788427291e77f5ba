"""Words, lines and their hashes for whole Arrow text columns.

Everything works on the UTF-8 bytes of many texts at once. White space is the
six ASCII characters space, tab, line feed, vertical tab, form feed and
carriage return, so no word boundary can fall inside a multi-byte character.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BLOCK = 1 << 19  # bytes hashed at once; the arrays for them take a multiple of this in every worker


@lru_cache(maxsize=4)
def powers(base: int, size: int) -> np.ndarray:
    table = np.full(size, base, dtype=np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def slices(texts: pa.Array, max_bytes: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges holding at most ``max_bytes`` of text each, or one longer text."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + max_bytes, side="right")))
        yield start, end
        start = end


class TextBlock:
    """The bytes of some texts and where each begins; a null text is empty."""

    def __init__(self, texts: pa.Array):
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        _, offsets, data = texts.buffers()
        self.offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
        self.data = data[self.offsets[0] : self.offsets[-1]]
        self.offsets = self.offsets - self.offsets[0]
        self.size = len(texts)

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """The number of the text that each byte position lies in."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """First byte of each word and the byte after it."""
        solid = ~SPACE[self.data]
        cut = np.zeros(len(solid) + 1, dtype=bool)
        cut[self.offsets] = True
        begins, ends = solid.copy(), solid.copy()
        begins[1:] &= ~solid[:-1] | cut[1:-1]
        ends[:-1] &= ~solid[1:] | cut[1:-1]
        return np.flatnonzero(begins), np.flatnonzero(ends) + 1

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """First byte of each line and the byte after it, without the line feed; texts are never joined."""
        feeds = np.flatnonzero(self.data == 10)
        begins = np.sort(np.concatenate([self.offsets[:-1], feeds + 1]))
        ends = np.sort(np.concatenate([self.offsets[1:], feeds]))
        return begins, ends

    def hashes(self, begins: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """64-bit hashes of ascending, non-overlapping byte ranges; equal bytes give equal hashes.

        A range's hash is its polynomial in powers of an odd base, taken from a running
        sum over a block of bytes and shifted back by the inverse power of its start.
        """
        out = np.empty(len(begins), dtype=np.uint64)
        at = 0
        while at < len(begins):
            base = int(begins[at])
            upto = max(at + 1, int(np.searchsorted(ends, base + _BLOCK, side="right")))
            size = int(ends[upto - 1]) - base
            room = _BLOCK if size <= _BLOCK else size + 1
            part = self.data[base : base + size]
            values = (LOWER[part] if lower else part).astype(np.uint64) + np.uint64(1)
            sums = np.zeros(size + 1, dtype=np.uint64)
            np.cumsum(values * powers(_BASE, room)[:size], out=sums[1:])
            first, last = begins[at:upto] - base, ends[at:upto] - base
            back = powers(pow(_BASE, -1, 1 << 64), room)
            out[at:upto] = (sums[last] - sums[first]) * back[np.minimum(first, room - 1)]
            at = upto
        return mix(out)


def windows(hashes: np.ndarray, owners: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` consecutive words of one text, and the index of each run's first word."""
    count = max(0, len(hashes) - width + 1)
    first = np.flatnonzero(owners[:count] == owners[width - 1 :][:count]) if count else np.zeros(0, dtype=np.int64)
    total = np.zeros(len(first), dtype=np.uint64)
    for i in range(width):
        total = mix(total * np.uint64(3) + hashes[first + i])
    return total, first


def within(hashes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Hashes that also tell apart the texts they are from.

    Text numbers are spread in another way than ``mix`` spreads short texts, so the two can't cancel out.
    """
    return hashes + owners.astype(np.uint64) * np.uint64(0xA24BAED4963EE407)


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur at least twice."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), dtype=bool)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[at] == keys
