"""Whole texts as numpy arrays: words, their positions and 64-bit hashes.

A word is a longest run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. These six are single bytes in
UTF-8 that occur in no other character, so words can be found on the bytes.
Texts are handled in blocks of bounded size; a longer text is a block of its
own. A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
STEP = np.uint64(0xD6E8FEB86659FD93)


def powers(n: int) -> np.ndarray:
    """STEP to the powers 0 to n - 1, modulo 2**64."""
    out = np.full(max(n, 1), STEP, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@dataclass
class Block:
    """Some consecutive texts: their bytes, and where each text begins (with the end)."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of at most ``block_bytes``, one text at least."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + block_bytes, "right")) - 1)
        yield Block(at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


@dataclass
class Words:
    """The words of a block: first byte, byte after the last, and number of the text."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray

    def __len__(self) -> int:
        return len(self.start)


def find_words(block: Block) -> Words:
    """All words of a block in order; none crosses from one text to the next."""
    inside = ~IS_SPACE[block.data]
    before = np.zeros(len(inside) + 1, bool)
    before[1:] = inside
    cuts = block.offsets[:-1]
    starts = inside & ~before[:-1]
    cut_starts = cuts[cuts < len(inside)]
    starts[cut_starts] |= inside[cut_starts]
    ends = np.zeros(len(inside) + 1, bool)
    ends[:-1] = before[:-1] & ~inside
    ends[-1] = before[-1]
    ends[cuts] |= before[cuts]
    ends[0] = False
    start, end = np.flatnonzero(starts), np.flatnonzero(ends)
    return Words(start, end, np.searchsorted(block.offsets, start, "right") - 1)


def hash_runs(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte runs [start, end), which are in order, apart and not empty."""
    if not len(start):
        return np.zeros(0, np.uint64)
    length = end - start
    first = np.cumsum(length) - length
    place = np.arange(int(length.sum())) - np.repeat(first, length)
    terms = BYTE_CODES[data[place + np.repeat(start, length)]] * powers(int(length.max()))[place]
    return mix64(np.add.reduceat(terms, first) + length.astype(np.uint64))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Rolling hashes of every ``width`` consecutive items."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k, factor in enumerate(powers(width)):
        total += hashes[k : k + n] * factor
    return mix64(total)


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key occurs more than once, and whether it occurred before."""
    if not len(keys):
        return np.zeros(0, bool), np.zeros(0, bool)
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    again = np.bincount(codes)[codes] > 1
    first = np.full(int(codes.max()) + 1, len(codes))
    np.minimum.at(first, codes[again], np.flatnonzero(again))
    return again, again & (first[codes] < np.arange(len(codes)))
