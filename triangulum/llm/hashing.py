"""Vectorised hashing of words and windows in Arrow string columns.

A column is read as one byte array. With an odd base ``B`` the running sum
``S[i] = sum(code[byte[k]] * B**k for k < i)`` (modulo 2**64) gives the hash of any stretch
``[s, e)`` as ``(S[e] - S[s]) * B**-s``: equal stretches have equal hashes wherever they lie,
and no Python code runs per byte or per word.

Such sums are safe for windows of some hundred bytes only: long self-similar texts (over ``a`` and ``b``,
say) have equal sums modulo 2**64 for every odd base. Words may have any length, so :func:`spans_hash`
mixes each byte with its place in the word before it adds them up.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(2)
def byte_codes(lower: bool) -> np.ndarray:
    """A random-looking 64-bit code per byte; with ``lower`` A-Z share the codes of a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
    if lower:
        codes[65:91] = codes[97:123]
    return codes


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``B**k`` and ``B**-k`` for ``k < n``, kept between calls."""
    if len(_powers[0]) < n:
        size = max(n, 1 << 20)
        for i, base in enumerate((BASE, INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def running_sum(codes: np.ndarray) -> np.ndarray:
    """``S`` for one code per position; one entry longer than ``codes``."""
    out = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(len(codes))[0], out=out[1:])
    return out


def spans_hash(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each of the spans ``[start, end)``, which ascend and do not overlap.

    Every pair of a code and a place gives a number of its own, so only chance makes two spans alike.
    """
    begun = np.zeros(len(codes), np.int64)
    begun[starts] = starts
    place = np.arange(len(codes)) - np.maximum.accumulate(begun)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(mix(codes + place.astype(np.uint64) * np.uint64(INVERSE)), out=sums[1:])
    return mix(sums[ends] - sums[starts] + (ends - starts).astype(np.uint64))


def utf8_slices(column: pa.Array, max_bytes: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole rows of about ``max_bytes``.

    Yields ``(first row, end row, bytes, offsets)``; ``offsets`` has one entry more than the
    run has rows and starts at 0. Null counts as the empty text.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + n + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    i = 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + max_bytes, "right")) - 1)
        yield i, j, data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
        i = j


def word_bounds(data: np.ndarray, offsets: np.ndarray, space: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words (runs without the bytes in ``space``): starts, ends, and first word of each row.

    The third array has one entry per row and one more, so row ``r`` holds the words from
    ``first[r]`` up to ``first[r + 1]``.
    """
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~space[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside & (~before | cut))
    ends = np.flatnonzero(before & (~inside | cut))
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """One hash per word, and the first word of each row (see :func:`word_bounds`)."""
    starts, ends, first = word_bounds(data, offsets)
    return spans_hash(byte_codes(lower)[data], starts, ends), first
