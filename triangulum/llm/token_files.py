"""Token ids in Arrow files of equal-length sequences.

Each file is an Arrow IPC file with two columns: ``ids``, a fixed-size list of ``length``
unsigned integers, and ``mask``, a fixed-size list of as many booleans that are false on the
padding of the file's last sequence. Every record batch holds the same number of sequences, so
the place of any token follows from its position by division, and a reader maps a file into
memory and takes slices of it without copying or decoding.

Documents are written in ascending key order, end to end across sequences. An index table
says in which file each document lies and where. A task that is run again writes a file of a
new name; the index names only the files of the attempts that counted.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triangulum.llm.bpe import byte_alphabet
from triangulum.llm.pretokens import PieceCutter
from triangulum.llm.text_encoder import TextEncoder, binary_rows
from triangulum.session import new_work_path

SEQUENCE_LENGTH = 2048
BATCH_SEQUENCES = 256


@lru_cache(2)
def library_encoder(file: str) -> TextEncoder:
    """Encodes with the tokenizers library; each distinct piece goes through its model once."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(file)
    model = tokenizer.model
    added = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
    shown = {byte: char for char, byte in byte_alphabet().items()}

    def encode_pieces(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [[added[p]] if p in added else
                 [t.id for t in model.tokenize("".join([shown[b] for b in p.encode()]))] for p in pieces]
        return np.array([i for ids in found for i in ids], np.int64), np.array([len(ids) for ids in found])

    return TextEncoder(PieceCutter(tokenizer), encode_pieces)


class SequenceWriter:
    """Cuts a stream of ids into sequences and writes them to one file."""

    def __init__(self, path: str, length: int, kind: np.dtype):
        from pyarrow import fs

        store, inner = fs.FileSystem.from_uri(path)
        self._length, self._kind = length, kind
        schema = pa.schema({"ids": pa.list_(pa.from_numpy_dtype(kind), length), "mask": pa.list_(pa.bool_(), length)})
        self._schema, self._sink = schema, store.open_output_stream(inner)
        self._file = pa.ipc.new_file(self._sink, schema)
        self._waiting: list[np.ndarray] = []
        self._held = self.written = 0

    def add(self, ids: np.ndarray) -> None:
        self._waiting.append(ids.astype(self._kind))
        self._held += len(ids)
        self.written += len(ids)
        full = BATCH_SEQUENCES * self._length
        if self._held >= full:
            ids = np.concatenate(self._waiting)
            for at in range(0, len(ids) - full + 1, full):
                self._write(ids[at:at + full])
            rest = ids[len(ids) // full * full:]
            self._waiting, self._held = [rest], len(rest)

    def _write(self, ids: np.ndarray) -> None:
        mask = np.ones(-(-len(ids) // self._length) * self._length, bool)
        mask[len(ids):] = False
        ids = np.concatenate([ids, np.zeros(len(mask) - len(ids), self._kind)])
        self._file.write_batch(pa.RecordBatch.from_arrays(
            [pa.FixedSizeListArray.from_arrays(pa.array(x), self._length) for x in (ids, mask)], schema=self._schema))

    def close(self) -> None:
        if self._held:
            self._write(np.concatenate(self._waiting))
        self._file.close()
        self._sink.close()


def write_sequences(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, text: str = "text",
                    key: str = "doc_id", length: int = SEQUENCE_LENGTH, kind: str = "uint16") -> DataFrame:
    """Encode ``docs`` into sequence files under ``folder``; returns their index.

    The index has one row per row of ``docs``: ``key``, ``file``, ``first`` (the position of
    its first id in the file), ``n_tokens`` (with the end id) and ``start`` (ids of all
    documents before it). Null and empty texts hold only the end id. Rows of one key lie next
    to each other; rows without a key come first. ``folder`` must be new and, on a cluster,
    shared; ``kind`` must hold every id of the vocabulary.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, writer = f"{folder}/{uuid.uuid4().hex}.arrow", None
        encoder = library_encoder(tokenizer_file)
        for batch in batches:
            done = 0
            for ids, lengths in encoder.encode(batch.column(1)):
                writer = writer or SequenceWriter(path, length, np.dtype(kind))
                first = writer.written + np.cumsum(lengths + 1) - lengths - 1
                writer.add(np.insert(ids, np.cumsum(lengths), end_id))
                n = len(lengths)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, n), pa.array([path] * n), pa.array(first), pa.array(lengths + 1)],
                    ["key", "file", "first", "n_tokens"])
                done += n
        if writer:
            writer.close()

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    index = f"{folder}/index"
    (rows.repartitionByRange("key").sortWithinPartitions("key")
     .mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, file string, first bigint, n_tokens bigint")
     .write.parquet(index))
    written = docs.sparkSession.read.parquet(index)
    # One row per file; a file holds a whole range of keys.
    files = written.groupBy("file").agg(F.min("key").alias("least"), F.sum("n_tokens").alias("held"))
    ordered = Window.orderBy(F.col("least").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("held").over(ordered), F.lit(0)).alias("before"))
    return (written.join(files, "file")
            .select(F.col("key").alias(key), "file", "first", "n_tokens", (F.col("before") + F.col("first")).alias("start")))


class SequenceReader:
    """Reads stretches of ids from one file, mapped into memory where the store allows it."""

    def __init__(self, path: str):
        from pyarrow import fs

        store, inner = fs.FileSystem.from_uri(path)
        source = pa.memory_map(inner) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(inner)
        self._file = pa.ipc.open_file(source)
        self._size = BATCH_SEQUENCES * self._file.schema.field("ids").type.list_size

    def read(self, start: int, end: int) -> np.ndarray:
        parts = []
        for b in range(start // self._size, -(-end // self._size)):
            ids = self._file.get_batch(b).column("ids").flatten().to_numpy()
            parts.append(ids[max(0, start - b * self._size):end - b * self._size])
        return np.concatenate(parts) if len(parts) != 1 else parts[0]


def read_sequences(index: DataFrame, ids: str = "token_ids") -> DataFrame:
    """The index with the column ``ids``: each document's ids, read from the files.

    The ids are little-endian 32-bit integers, end id included.
    """
    at = [index.columns.index(c) for c in ("file", "first", "n_tokens")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = reader = None
        for batch in batches:
            for low in range(0, len(batch), 256):
                rows = batch.slice(low, 256)
                found = []
                for file, first, n in zip(*(rows.column(i).to_pylist() for i in at)):
                    if file != path:
                        path, reader = file, SequenceReader(file)
                    found.append(reader.read(first, first + n))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, binary_rows(np.concatenate(found).astype("<u4"),
                                                np.array([len(x) for x in found])).cast(pa.binary())], names)

    names = [*(f"c{i}" for i in range(len(index.columns))), "ids"]
    kinds = ", ".join(f"c{i} {f.dataType.simpleString()}" for i, f in enumerate(index.schema.fields))
    return index.toDF(*names[:-1]).mapInArrow(run, f"{kinds}, ids binary").toDF(*index.columns, ids)


def document_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Write every document to sequence files, read them back and report each one's place and checksum."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    index = write_sequences(docs, new_work_path(spark, "token-files"), file, end_id=2)
    return read_sequences(index).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))
