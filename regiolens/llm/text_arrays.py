"""Whole texts as numpy arrays, for operators that work on Arrow batches.

Texts of a batch are handled together, half a megabyte at a time, as one byte
array plus the offsets of each text in it.  A longer text forms a piece of its
own and is never cut.  Null texts are empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 19

_BYTES = np.arange(256, dtype=np.uint8)
#: A-Z become a-z; every other byte stays.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Not one of space, tab, line feed, vertical tab, form feed and carriage return.
NOT_SPACE = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
#: Digits, ASCII letters and all characters outside ASCII.
WORD = ((_BYTES >= 48) & (_BYTES <= 57)) | ((LOWER >= 97) & (LOWER <= 122)) | (_BYTES >= 128)

_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def pieces(column: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for consecutive rows of about ``size`` bytes."""
    if len(column) == 0:
        return
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


def runs(kinds: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of one kind, and the offsets of the texts' runs.

    Kind 0 (or False) belongs to no run; a run never goes on in the next text.
    """
    n = len(kinds)
    if n == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    edge[1:-1] |= kinds[1:] != kinds[:-1]
    inside = kinds.astype(bool)
    starts = np.flatnonzero(inside & edge[:-1])
    return starts, np.flatnonzero(inside & edge[1:]) + 1, np.searchsorted(starts, offsets)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; a bijection."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each run; equal runs have equal hashes wherever they stand."""
    n = len(data) + 1
    if len(_powers[0]) < n:
        inverse = pow(_BASE, -1, 1 << 64)
        for i, base in enumerate((_BASE, inverse)):
            steps = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps, dtype=np.uint64)
    sums = np.zeros(n, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers[0][:n - 1], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _powers[1][starts])


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive values."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + hashes[k:k + count]
    return mixed(total)


def sums_between(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sum of values[start:end] for each pair; 0 where end is not after start."""
    total = np.zeros(len(values) + 1)
    np.cumsum(values, out=total[1:])
    return total[np.maximum(starts, ends)] - total[starts]


def code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The characters of UTF-8 bytes and the position of each one's first byte."""
    first = np.flatnonzero((data & 0xC0) != 0x80)
    padded = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.uint32)
    lead = padded[first]
    codes = lead.copy()
    for least, bits, length in ((0xC0, 0x1F, 2), (0xE0, 0x0F, 3), (0xF0, 0x07, 4)):
        at = np.flatnonzero(lead >= least)
        value = lead[at] & bits
        for k in range(1, length):
            value = (value << 6) | (padded[first[at] + k] & 0x3F)
        codes[at] = value
    return np.minimum(codes, 0x10FFFF), first
