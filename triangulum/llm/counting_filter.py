"""Exact counters for short word-id sequences in little space: counting quotient filters.

A sequence of two to four ids is packed into a left and a right half. A few rounds that change one half by a
hash of the other spread the sequences evenly and can be undone, so nothing is lost. The upper bits of the left half
are the *quotient*: entries are sorted by it, and only the number of entries per quotient is stored. What is
left of both halves, the *remainder*, is stored in full, with one byte per counter unless it is large.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from triangulum.llm.hashing import mix

SCHEMA = "length int, part int, quotient_bits int, runs binary, left binary, right binary, counts binary, large array<bigint>"
ROUNDS = (0x243F6A88, 0x85A308D3, 0x13198A2E, 0x03707344)  # any four different numbers
BIG = 255

Entries = tuple[np.ndarray, np.ndarray, np.ndarray]  # left halves, right halves, counts


class Packing:
    """How sequences of ``length`` ids below ``2**id_bits`` (32 at most) become two halves and back."""

    def __init__(self, length: int, id_bits: int):
        self.length, self._bits = length, id_bits
        self._split = (length + 1) // 2
        self.left_bits, self.right_bits = self._split * id_bits, (length - self._split) * id_bits

    def _turn(self, left: np.ndarray, right: np.ndarray, rounds) -> tuple[np.ndarray, np.ndarray]:
        for n in rounds:
            seed = np.uint64(ROUNDS[n] << 32)
            if n % 2:
                left = left ^ (mix(right + seed) >> np.uint64(64 - self.left_bits))
            else:
                right = right ^ (mix(left + seed) >> np.uint64(64 - self.right_bits))
        return left, right

    def pack(self, ids: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        halves = []
        for part in (ids[:self._split], ids[self._split:]):
            half = np.zeros(len(ids[0]), np.uint64)
            for x in part:
                half = half << np.uint64(self._bits) | x.astype(np.uint64)
            halves.append(half)
        return self._turn(*halves, range(len(ROUNDS)))

    def unpack(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ids, one row per sequence."""
        left, right = self._turn(left, right, reversed(range(len(ROUNDS))))
        mask, shift = np.uint64((1 << self._bits) - 1), lambda n: np.uint64(n * self._bits)
        return np.stack([left >> shift(n) & mask for n in reversed(range(self._split))]
                        + [right >> shift(n) & mask for n in reversed(range(self.length - self._split))], 1).astype(np.int64)


def add_up(left: np.ndarray, right: np.ndarray, counts: np.ndarray) -> Entries:
    """The entries in order, equal ones as one with their sum."""
    if not len(left):
        return left, right, counts
    order = np.lexsort((right, left))
    left, right = left[order], right[order]
    first = np.flatnonzero(np.concatenate([[True], (left[1:] != left[:-1]) | (right[1:] != right[:-1])]))
    return left[first], right[first], np.add.reduceat(counts[order], first)


def _small(values: np.ndarray) -> tuple[bytes, list[int]]:
    return np.minimum(values, BIG).astype(np.uint8).tobytes(), values[values >= BIG].tolist()


def _low_bytes(values: np.ndarray, bits: int) -> bytes:
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :-(-bits // 8)].tobytes()


def _from_low_bytes(data: bytes, bits: int, n: int) -> np.ndarray:
    wide = np.zeros((n, 8), np.uint8)
    width = -(-bits // 8)
    wide[:, :width] = np.frombuffer(data, np.uint8).reshape(n, width)
    return wide.reshape(-1).view("<u8").astype(np.uint64)


def write_filters(packing: Packing, entries: Entries, part_bits: int) -> pa.Table:
    """One filter per part; the parts are the upper ``part_bits`` of the left halves. ``entries`` come from :func:`add_up`."""
    left, right, counts = entries
    rows = []
    part_of = left >> np.uint64(packing.left_bits - part_bits)
    parts, starts = np.unique(part_of, return_index=True)
    for part, a, b in zip(parts.tolist(), starts.tolist(), [*starts[1:].tolist(), len(left)]):
        free = packing.left_bits - part_bits
        quotient_bits = min(free, max(0, (b - a).bit_length() - 1))
        rest = left[a:b] & np.uint64((1 << free) - 1)
        quotients = (rest >> np.uint64(free - quotient_bits)).astype(np.int64)
        runs = np.bincount(quotients, minlength=1 << quotient_bits)
        width = next(w for w in (1, 2, 4) if runs.max() < 1 << 8 * w)
        counters, large = _small(counts[a:b])
        rows.append({"length": packing.length, "part": part, "quotient_bits": quotient_bits,
                     "runs": runs.astype(f"<u{width}").tobytes(),
                     "left": _low_bytes(rest & np.uint64((1 << (free - quotient_bits)) - 1), free - quotient_bits),
                     "right": _low_bytes(right[a:b], packing.right_bits), "counts": counters, "large": large})
    return pa.Table.from_pylist(rows, pa.schema([
        ("length", pa.int32()), ("part", pa.int32()), ("quotient_bits", pa.int32()), ("runs", pa.binary()),
        ("left", pa.binary()), ("right", pa.binary()), ("counts", pa.binary()), ("large", pa.list_(pa.int64()))]))


def read_filter(packing: Packing, row: dict, part_bits: int) -> Entries:
    counts = np.frombuffer(row["counts"], np.uint8).astype(np.int64)
    counts[counts == BIG] = row["large"]
    free = packing.left_bits - part_bits
    runs = np.frombuffer(row["runs"], f"<u{len(row['runs']) >> row['quotient_bits']}")
    quotients = np.repeat(np.arange(len(runs), dtype=np.uint64), runs)
    rest = _from_low_bytes(row["left"], free - row["quotient_bits"], len(counts))
    left = (np.uint64(row["part"]) << np.uint64(free)) | (quotients << np.uint64(free - row["quotient_bits"])) | rest
    return left, _from_low_bytes(row["right"], packing.right_bits, len(counts)), counts
