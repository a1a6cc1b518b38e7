"""Bringing rows that share a key together without any unbounded group.

A key with many rows is dealt into parts, and every pair of its parts meets in one block, so
any two rows of a key still meet and no block holds more than about ``2 * limit`` rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triangulum.session import materialize

BLOCK_ROWS = 512


def shared_keys(rows: DataFrame, key: str, limit: int = BLOCK_ROWS) -> DataFrame:
    """``(key, parts)`` for the keys that more than one row has."""
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return materialize(counts.select(key, F.ceil(F.col("n") / limit).cast("int").alias("parts")), "shared-keys")


def deal_into_blocks(rows: DataFrame, key: str, member: str) -> DataFrame:
    """Replace ``key`` and ``parts`` by ``block`` and ``part``, sorted by block in each partition.

    ``member`` identifies a row within its key and decides its part.
    """
    part = F.pmod(F.xxhash64(member, F.lit(7)), F.col("parts")).cast("int")
    rows = rows.withColumn("part", part).withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
    block = F.xxhash64(key, F.least("part", "other"), F.greatest("part", "other"))
    return (rows.withColumn("block", block).drop(key, "parts", "other")
            .repartition("block").sortWithinPartitions("block"))


def whole_blocks(batches: Iterator[pa.RecordBatch], column: str = "block") -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold whole blocks only, and where each block starts (and the last ends)."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column(column).to_numpy(zero_copy_only=False)
        begins = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if waiting and waiting[-1].column(column)[-1].as_py() != keys[0]:
            begins = np.concatenate([[0], begins])
        if len(begins):
            if waiting or begins[-1]:
                yield _cut([*waiting, batch.slice(0, begins[-1])], column)
            waiting = [batch.slice(begins[-1])]
        else:
            waiting.append(batch)
    if waiting:
        yield _cut(waiting, column)


def _cut(batches: list[pa.RecordBatch], column: str) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches([b for b in batches if len(b)]).combine_chunks()
    keys = table.column(column).to_numpy()
    return table, np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def spanning_links(members: np.ndarray, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that join all connected ``members``, one less than each connected set has.

    ``linked(i, others)`` tells which of ``others`` link with ``i``. Members that are reached
    drop out of all later comparisons, so a set of near copies takes about one pass.
    """
    links, rest = [], members
    while len(rest):
        reached, rest = [int(rest[0])], rest[1:]
        while reached and len(rest):
            i = reached.pop()
            hit = linked(i, rest)
            if hit.any():
                new = rest[hit].tolist()
                rest = rest[~hit]
                links += [(i, j) for j in new]
                reached += new
    return links


def binary_matrix(column: pa.ChunkedArray | pa.Array, kind: str) -> np.ndarray:
    """A binary column whose values have one length, as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data.view(kind).reshape(len(column), -1)
