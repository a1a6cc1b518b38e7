"""Byte-level BPE encoding and decoding of whole texts.

Encoding keeps an occurrence index: for each mergeable pair, the list of all its positions in
the distinct pieces of a partition's slice. Active ranks are applied in ascending order; each
merge is done at all its positions from left to right, and only the lists of the pairs next
to them are updated. A merge can only create pairs of higher rank than its own, so every rank
is visited once.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triangulum.llm.pretokens import PieceCutter
from triangulum.llm.text_encoder import TextEncoder, binary_rows, ragged


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabulary files.

    Printable Latin-1 bytes stand for themselves, the others for the characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class PairMerger:
    """Vocabulary and merge ranks of a byte-level BPE tokenizer file."""

    def __init__(self, file: str):
        from tokenizers import Tokenizer

        with open(file, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, alphabet = spec["model"]["vocab"], byte_alphabet()
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = 1 + max([*vocab.values(), *added.values()])
        self.added = added
        self.byte_ids = np.zeros(256, np.int64)
        for char, byte in alphabet.items():
            self.byte_ids[byte] = vocab[char]
        self.merges, self.ranks = [], {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            a, b = vocab[left], vocab[right]
            self.merges.append((a, b, vocab[left + right]))
            self.ranks[a * self.size + b] = rank
        words = [b""] * self.size
        for token, i in vocab.items():
            words[i] = bytes(alphabet[c] for c in token)
        for token, i in added.items():
            words[i] = token.encode()
        self.lengths = np.array([len(w) for w in words])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(words), np.uint8)
        self.encoder = TextEncoder(PieceCutter(Tokenizer.from_file(file)), self.encode_pieces)

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces laid end to end, and the number of ids of each."""
        raw = [p.encode() for p in pieces]
        sizes = np.array([len(r) for r in raw])
        ends = np.cumsum(sizes)
        start_ids = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        for i, piece in enumerate(pieces):
            if piece in self.added:  # stays one id: its other bytes are marked as merged
                start_ids[ends[i] - sizes[i]:ends[i]] = -1
                start_ids[ends[i] - sizes[i]] = self.added[piece]
        n = len(start_ids)
        token, ranks, merges, size = start_ids.tolist(), self.ranks, self.merges, self.size
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        after[ends - 1] = n          # pieces do not merge with each other
        before[ends - sizes] = -1
        after, before = after.tolist(), before.tolist()
        # The index: rank of a pair -> positions of its left half.
        places: dict[int, list[int]] = {}
        pairs = start_ids[:-1] * size + start_ids[1:]
        pairs[(ends - 1)[:-1]] = -1
        for i, pair in enumerate(pairs.tolist()):
            rank = ranks.get(pair)
            if rank is not None:
                places.setdefault(rank, []).append(i)
        active = list(places)
        heapq.heapify(active)
        while active:
            rank = heapq.heappop(active)
            left, right, merged = merges[rank]
            for i in sorted(places.pop(rank)):
                j = after[i]
                if token[i] != left or j == n or token[j] != right:
                    continue  # a merge of lower rank took one of the halves
                token[i], token[j] = merged, -1
                after[i] = k = after[j]
                if k != n:
                    before[k] = i
                    new = ranks.get(merged * size + token[k])
                    if new is not None:
                        if new in places:
                            places[new].append(i)
                        else:
                            places[new] = [i]
                            heapq.heappush(active, new)
                k = before[i]
                if k >= 0:
                    new = ranks.get(token[k] * size + merged)
                    if new is not None:
                        if new in places:
                            places[new].append(k)
                        else:
                            places[new] = [k]
                            heapq.heappush(active, new)
        ids = np.array(token, np.int64)
        kept = np.zeros(n + 1, np.int64)
        np.cumsum(ids >= 0, out=kept[1:])
        return ids[ids >= 0], kept[ends] - kept[ends - sizes]

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> list[str]:
        """The text of each row; bytes that are no UTF-8 become the replacement character."""
        sizes = self.lengths[ids]
        data = self.bytes[ragged(self.starts[ids], sizes)].tobytes()
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(lengths)])].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]


@lru_cache(2)
def merger(file: str) -> PairMerger:
    """One loaded tokenizer per worker process, kept for its next tasks."""
    return PairMerger(file)


def encode_texts(docs: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the column ``ids``: the text's token ids as little-endian 32-bit integers.

    ``numpy.frombuffer(value, "<u4")`` reads a value. No special tokens are put around a
    text; strings of special tokens inside it become their ids. Null and empty texts have no
    ids (an empty value). A column that already has the name ``ids`` is replaced.
    ``tokenizer_file`` must be readable on every executor.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for found, lengths in merger(tokenizer_file).encoder.encode(batch.column(at)):
                rows = batch.slice(done, len(lengths))
                done += len(lengths)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, binary_rows(found.astype("<u4"), lengths).cast(pa.binary())], names)

    kept = docs.drop(ids)
    at = kept.columns.index(text)
    names = [*(f"c{i}" for i in range(len(kept.columns))), "ids"]
    kinds = ", ".join(f"c{i} {f.dataType.simpleString()}" for i, f in enumerate(kept.schema.fields))
    return kept.toDF(*names[:-1]).mapInArrow(run, f"{kinds}, ids binary").toDF(*kept.columns, ids)


def decode_texts(encoded: DataFrame, tokenizer_file: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``encoded`` with the column ``text`` decoded from its token ids; null ids give an empty text.

    Special tokens are written out as their strings.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 256):
                rows = batch.slice(first, 256)
                values = [v or b"" for v in rows.column(at).to_pylist()]
                texts = merger(tokenizer_file).decode(
                    np.frombuffer(b"".join(values), "<u4"), np.array([len(v) // 4 for v in values]))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], names)

    kept = encoded.drop(text)
    at = kept.columns.index(ids)
    names = [*(f"c{i}" for i in range(len(kept.columns))), "text"]
    kinds = ", ".join(f"c{i} {f.dataType.simpleString()}" for i, f in enumerate(kept.schema.fields))
    return kept.toDF(*names[:-1]).mapInArrow(run, f"{kinds}, text string").toDF(*kept.columns, text)


def document_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Every document encoded and decoded again, with digests of its ids and decoded text."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    decoded = decode_texts(encode_texts(docs, file).drop("text"), file)
    return decoded.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
