"""Cutting texts into the pieces that a byte-level BPE tokenizer encodes one by one.

The pieces are those of the published pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

found for a whole column slice at once from the class of each character (letter, number,
white space, other). The classes are asked of the tokenizer itself, so they follow its
Unicode version. Strings of added tokens, such as ``<|endoftext|>``, are pieces of their own.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from triangulum.llm.hashing import BASE, mix, spans_hash

LETTER, NUMBER, WHITE, OTHER, UNKNOWN = range(5)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class Pieces(NamedTuple):
    text: str            # the characters of all rows, one after the other
    starts: np.ndarray   # first character of each piece
    ends: np.ndarray
    first: np.ndarray    # first piece of each row, and the end of the last
    hashes: np.ndarray


class PieceCutter:
    def __init__(self, tokenizer):
        self._pre = tokenizer.pre_tokenizer
        self._added = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self._classes = np.full(0x110000, UNKNOWN, np.uint8)
        self._codes = mix(np.arange(1, 0x110001, dtype=np.uint64) * np.uint64(BASE))

    def _class_of(self, char: str) -> int:
        if char in " '":
            return WHITE if char == " " else OTHER
        # Runs of one class stay together: count the pieces of the character between probes.
        joined = lambda probe: len(self._pre.pre_tokenize_str(probe + char)) == 1
        return LETTER if joined("a") else NUMBER if joined("1") else OTHER if joined("!") else WHITE

    def classes(self, chars: np.ndarray) -> np.ndarray:
        found = self._classes[chars]
        if (found == UNKNOWN).any():
            for c in np.unique(chars[found == UNKNOWN]).tolist():
                self._classes[c] = self._class_of(chr(c))
            found = self._classes[chars]
        return found

    def cut(self, data: np.ndarray, offsets: np.ndarray) -> Pieces:
        """``data`` and ``offsets``: the UTF-8 bytes of some rows and where each row starts."""
        text = data.tobytes().decode()
        chars = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        n = len(chars)
        begins = np.zeros(len(data) + 1, np.int64)
        np.cumsum((data & 0xC0) != 0x80, out=begins[1:])
        rows = begins[offsets]
        # Added tokens split the text before anything else, so they act as ends of text.
        edge = np.zeros(n + 1, bool)
        edge[rows] = True
        inside = None
        for token in self._added:
            at = text.find(token)
            while at >= 0:
                if not edge[at + 1:at + len(token)].any():  # not across two rows
                    inside = np.zeros(n + 1, bool) if inside is None else inside
                    inside[at + 1:at + len(token)] = True
                    edge[[at, at + len(token)]] = True
                    at += len(token)
                else:
                    at += 1
                at = text.find(token, at)
        kind = self.classes(chars)
        cut = edge.copy()
        cut[1:n] |= kind[1:] != kind[:-1]
        # The last white-space character before another class: a space joins what follows,
        # any other stands alone. At the end of a text the whole run is one piece.
        last = np.flatnonzero((kind[:-1] == WHITE) & (kind[1:] != WHITE) & ~edge[1:n]) if n > 1 else np.zeros(0, int)
        cut[last] = True
        cut[last[chars[last] == 32] + 1] = False
        # 's and the like: an apostrophe that starts a piece takes the letters after it.
        quotes = np.flatnonzero((chars == 39) & cut[:n])
        for q in quotes[kind[np.minimum(quotes + 1, n - 1)] == LETTER].tolist():
            for tail in CONTRACTIONS:
                end = q + 1 + len(tail)
                if end <= n and text.startswith(tail, q + 1) and not edge[q + 1:end].any():
                    cut[q + 1:end] = False
                    cut[end] = True
                    break
        if inside is not None:
            cut &= ~inside
        starts = np.flatnonzero(cut[:n])
        ends = np.append(starts[1:], n)
        hashes = spans_hash(self._codes[chars], starts, ends)
        return Pieces(text, starts, ends, np.searchsorted(starts, rows), hashes)
