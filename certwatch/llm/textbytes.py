"""Words, lines and their hashes for whole batches of texts, computed on UTF-8 bytes.

A batch of texts is one byte array plus the offsets of each text. Words are
runs of bytes other than ASCII white space (space, tab to carriage return), so
they can be found without decoding. Hashes come from a running polynomial sum,
which gives the hash of any byte range from two array reads.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1_000_000

_rng = np.random.Generator(np.random.PCG64(20240201))
#: One random 64-bit value for each byte.
BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64)
#: The same, with A-Z valued as a-z.
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]

IS_WORD = np.ones(256, bool)
IS_WORD[[32, 9, 10, 11, 12, 13]] = False

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@lru_cache(2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    both = []
    for base in (_BASE, _INVERSE):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    return both[0], both[1]


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least ``size`` of each."""
    return _powers(max(PIECE_BYTES + 1, 1 << int(size).bit_length() if size > PIECE_BYTES else 0))


def pieces(batch: pa.RecordBatch, column: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices of at most ``limit`` text bytes, or one row if that is longer."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    row = 0
    while row < len(sizes):
        before = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(row, stop - row)
        row = stop


def whole_groups(batches: Iterable[pa.RecordBatch], key: str, least: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """Batches ordered by ``key``, put together to about ``least`` bytes so that no key is split."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if sum(part.nbytes for part in waiting) > least:
            other = np.flatnonzero(batch.column(key).to_numpy() != waiting[-1].column(key)[-1].as_py())
            if len(other):
                yield pa.concat_batches([*waiting, batch.slice(0, other[0])])
                waiting, batch = [], batch.slice(other[0])
        waiting.append(batch)
    if waiting:
        yield pa.concat_batches(waiting)


class Texts:
    """A column of texts as bytes; a null text counts as empty."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_binary())
        if column.null_count:
            column = pc.fill_null(column, b"")
        _, offsets, data = column.buffers()
        count = len(column)
        offsets = np.frombuffer(offsets, np.int64, count + 1, column.offset * 8) if count else np.zeros(1, np.int64)
        first, last = int(offsets[0]), int(offsets[-1])
        self.data = np.frombuffer(data, np.uint8, last - first, first) if last > first else np.zeros(0, np.uint8)
        self.offsets = offsets - first

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        return per_group(flags, self.offsets)

    def running_hash(self, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
        size = len(self.data)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(values[self.data] * powers(size + 1)[0][:size], out=sums[1:])
        return sums

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of each word, and for each text the number of words before it."""
        inside = IS_WORD[self.data]
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = self.offsets[(self.offsets > 0) & (self.offsets < len(inside))]
        starts[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        first = np.flatnonzero(starts)
        return first, np.flatnonzero(ends) + 1, np.searchsorted(first, self.offsets)

    def units(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Cuts the texts before white space; returns starts, ends, and the number of units before each text.

        A unit is a run of white space and the word after it. A split into tokens that never
        lets one reach from a word into the white space behind it gives the same tokens for each unit alone.
        There is no cut after control characters or code points that may be white space beyond ASCII.
        """
        data = self.data
        inside = IS_WORD[data]
        cuts = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
        cuts = cuts[ends_plainly(data, cuts)]
        begins = np.zeros(len(data), bool)
        begins[cuts] = True
        begins[self.offsets[:-1][np.diff(self.offsets) > 0]] = True
        starts = np.flatnonzero(begins)
        return starts, np.append(starts[1:], len(data)) if len(starts) else starts, np.searchsorted(starts, self.offsets)


def ends_plainly(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether the byte before each end closes a word that white space may be cut from."""
    last, second, third = data[ends - 1], data[np.maximum(ends - 2, 0)], data[np.maximum(ends - 3, 0)]
    wide = (third >= 0xE1) & (third <= 0xE3) & ((second == 0x9A) | (second == 0x80) | (second == 0x81) | (second == 0xA0))
    return IS_WORD[last] & (last >= 0x20) & (second != 0xC2) & ~wide


def per_group(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def range_hash(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes of each range; equal bytes give equal hashes wherever they stand."""
    return mix((running[ends] - running[starts]) * powers(len(running))[1][starts] + (ends - starts).astype(np.uint64))


def window_hash(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` word hashes."""
    count = max(0, len(words) - size + 1)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words[k : k + count]
    return mix(total)


def whole_windows(word_offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word of each run of ``size`` words within one text, and that text's row."""
    counts = np.maximum(np.diff(word_offsets) - size + 1, 0)
    rows = np.repeat(np.arange(len(counts)), counts)
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) - before[rows] + word_offsets[:-1][rows], rows


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes start, start + 1, ... of each range, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - before, lengths)
