"""Sets of word shingles, as 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from triangulum.llm.hashing import mix, utf8_slices, word_hashes


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each row: every ``words`` neighboring words.

    A-Z are lower-cased. A text with fewer words is one shingle of all its words; a text
    without words (or a null) has an empty set.
    """
    for _, _, data, offsets in utf8_slices(column):
        hashes, first = word_hashes(data, offsets)
        n = len(hashes)
        rolled = np.zeros(n, np.uint64)
        for k in range(words):
            rolled[:max(0, n - k)] = mix(rolled[:max(0, n - k)] + hashes[k:])
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= words:
                yield np.unique(rolled[a:b - words + 1])
            elif b > a:
                whole = np.zeros(1, np.uint64)
                for k in range(a, b):
                    whole = mix(whole + hashes[k:k + 1])
                yield mix(whole + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)
