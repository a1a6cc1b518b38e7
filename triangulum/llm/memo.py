"""A bounded table from 64-bit hashes to numbers, filled on first use."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


class Memo:
    """Keeps one entry per slot: a new key takes the slot of the older one.

    Memory is fixed at ``2**bits`` entries whatever the number of distinct keys; a key that
    lost its slot is simply made again.
    """

    def __init__(self, bits: int = 21):
        self._mask = np.uint64((1 << bits) - 1)
        # No key equals the complement of its own slot number, so every slot starts empty.
        self._keys = ~np.arange(1 << bits, dtype=np.uint64)
        self._values = np.zeros(1 << bits, np.int64)

    def clear(self) -> None:
        self._keys = ~np.arange(len(self._keys), dtype=np.uint64)

    def get(self, keys: np.ndarray, make: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The value of every key; ``make(where)`` gives those of the new keys at ``where``."""
        slots = (keys & self._mask).astype(np.int64)
        out = self._values[slots]
        missed = np.flatnonzero(self._keys[slots] != keys)
        if len(missed):
            new, where, back = np.unique(keys[missed], return_index=True, return_inverse=True)
            made = make(missed[where])
            out[missed] = made[back]
            slots = (new & self._mask).astype(np.int64)
            _, last = np.unique(slots[::-1], return_index=True)
            last = len(slots) - 1 - last
            self._keys[slots[last]] = new[last]
            self._values[slots[last]] = made[last]
        return out
