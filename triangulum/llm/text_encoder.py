"""Token ids of whole text columns, with every distinct piece encoded once per worker."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from triangulum.llm.hashing import utf8_slices
from triangulum.llm.memo import Memo
from triangulum.llm.pretokens import PieceCutter

POOL_LIMIT = 1 << 24  # ids kept per worker process before the table starts afresh
LENGTH_BITS = 31


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``starts[i] .. starts[i] + lengths[i]`` of every ``i``, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


class TextEncoder:
    """``encode_pieces`` turns a list of distinct pieces into ``(ids, ids per piece)``."""

    def __init__(self, cutter: PieceCutter, encode_pieces: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self._cutter, self._encode = cutter, encode_pieces
        self._known, self._pool, self._used = Memo(), np.zeros(1 << 16, np.uint32), 0

    def encode(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each slice of rows: all ids, and the number of ids of each row."""
        for _, _, data, offsets in utf8_slices(column):
            pieces = self._cutter.cut(data, offsets)
            if self._used > POOL_LIMIT:
                self._known.clear()
                self._used = 0

            def add(where: np.ndarray) -> np.ndarray:
                ids, lengths = self._encode(
                    [pieces.text[a:b] for a, b in zip(pieces.starts[where].tolist(), pieces.ends[where].tolist())])
                at = self._used + np.cumsum(lengths) - lengths
                if self._used + len(ids) > len(self._pool):
                    self._pool = np.concatenate([self._pool, np.zeros(len(self._pool) + len(ids), np.uint32)])
                self._pool[self._used:self._used + len(ids)] = ids
                self._used += len(ids)
                return at << LENGTH_BITS | lengths

            found = self._known.get(pieces.hashes, add)
            lengths = found & ((1 << LENGTH_BITS) - 1)
            before = np.zeros(len(lengths) + 1, np.int64)
            np.cumsum(lengths, out=before[1:])
            yield self._pool[ragged(found >> LENGTH_BITS, lengths)], np.diff(before[pieces.first])


def binary_rows(values: np.ndarray, lengths: np.ndarray, kind: pa.DataType = pa.large_binary()) -> pa.Array:
    """One binary value per row from values laid end to end; ``lengths`` counts values."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths * values.itemsize, out=offsets[1:])
    return pa.Array.from_buffers(kind, len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])
