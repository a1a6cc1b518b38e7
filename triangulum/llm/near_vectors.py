"""Near-duplicate vectors by cross-polytope hashing with multiprobe buckets.

A vector is rotated by three rounds of random signs and a fast Hadamard transform; its
hash is the axis, with sign, that lies nearest. Two such hashes name a bucket of one
of ``TABLES`` tables. Each vector also goes to the buckets of its second-nearest axes (one change at
a time), so near vectors that fall on different sides of a border still meet. Every pair that meets
is verified by its exact cosine.

Equal vectors are one class and take part once. Large buckets are dealt into blocks. A pair is
counted in the first bucket that both share only, so links are added up without writing pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triangulum.llm.blocks import binary_matrix, deal_into_blocks, shared_keys, whole_blocks
from triangulum.llm.text_encoder import binary_rows
from triangulum.llm.vectors import as_matrix, usable_vectors
from triangulum.operators.components import component_labels
from triangulum.session import materialize

TABLES, HASHES = 10, 2


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Hadamard transform of every row, whose length is a power of two, in n log n steps."""
    n, half = x.shape[1], 1
    while half < n:
        pairs = x.reshape(len(x), -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), n)
        half *= 2
    return x / np.sqrt(n)


def buckets_of(vectors: np.ndarray) -> np.ndarray:
    """Bucket numbers per row: for each table its own bucket, then one probe per hash."""
    width = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), width))
    padded[:, :vectors.shape[1]] = vectors
    signs = np.random.default_rng(width).choice([-1.0, 1.0], (TABLES, HASHES, 3, width))
    out = np.zeros((len(vectors), TABLES, 1 + HASHES), np.int64)
    rows = np.arange(len(vectors))
    for t in range(TABLES):
        nearest, second = np.zeros((2, HASHES, len(vectors)), np.int64)
        for h in range(HASHES):
            x = padded
            for s in signs[t, h]:
                x = hadamard(x * s)
            for axes in (nearest, second):
                at = np.abs(x).argmax(1)
                axes[h] = 2 * at + (x[rows, at] < 0)
                x[rows, at] = 0
        name = lambda axes: sum(a * (2 * width) ** h for h, a in enumerate(axes)) * TABLES + t
        out[:, t, 0] = name(nearest)
        for h in range(HASHES):
            out[:, t, 1 + h] = name([second[i] if i == h else nearest[i] for i in range(HASHES)])
    return out.reshape(len(vectors), -1)


def spanning(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Links that connect what the links ``a``-``b`` connect, at most one per vector."""
    label: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := label.get(x, x)) != x:
            label[x] = x = label.get(up, up)
        return x

    kept = []
    for x, y in zip(a.tolist(), b.tolist()):
        p, q = root(x), root(y)
        if p != q:
            label[max(p, q)] = min(p, q)
            kept.append((x, y))
    return np.array(kept, np.int64).reshape(-1, 2)


def near_vectors(table: DataFrame, cosine: float = 0.95, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(key, n_links, component_id, kept)``, one row per row of ``table``.

    ``n_links`` counts the other vectors found with at least this cosine (in double
    precision), ``component_id`` is the smallest key that links reach, and ``kept`` marks the
    vector that has it. Null, empty, zero and non-finite vectors link with nothing, and
    neither do vectors of different lengths. Equal vectors always link. ``key`` must be an integer
    and not null; rows that repeat a key with the same vector count as further vectors.
    """
    vectors = usable_vectors(table, key, vector).where(F.exists("vector", lambda x: x != 0))
    # -0.0 and 0.0 are one value.
    plain = vectors.select("key", F.transform("vector", lambda x: x + F.lit(0.0)).alias("vector"))
    named = materialize(plain.withColumn("name", F.sha2(F.array_join(F.transform(
        "vector", lambda x: x.cast("string")), " ").cast("binary"), 256)), "vectors")
    classes = materialize(named.groupBy("name").agg(F.min("key").alias("least"), F.count(F.lit(1)).alias("copies"),
                                                    F.first("vector").alias("vector")), "vector-classes")

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(3).to_numpy()
            for size in np.unique(sizes).tolist():
                rows = batch.filter(pa.array(sizes == size))
                x = as_matrix(rows.column(2))
                x = x / np.abs(x).max(1, keepdims=True)
                x /= np.sqrt((x ** 2).sum(1, keepdims=True))
                found = buckets_of(x)
                n, width = found.shape
                yield pa.RecordBatch.from_arrays([
                    rows.column(0), rows.column(1), rows.column(3),
                    pa.ListArray.from_arrays(pa.array(np.arange(0, n * width + 1, width), pa.int32()), pa.array(found.ravel())),
                    binary_rows(found, np.full(n, width)).cast(pa.binary()),
                    binary_rows(x, np.full(n, size)).cast(pa.binary())],
                    ["least", "copies", "size", "buckets", "places", "unit"])

    posted = materialize(
        classes.select("least", "copies", "vector", F.size("vector").cast("bigint").alias("size")).mapInArrow(
            post, "least bigint, copies bigint, size bigint, buckets array<bigint>, places binary, unit binary"), "vector-buckets")
    rows = posted.select(F.explode(F.array_distinct("buckets")).alias("b"), "*").drop("buckets")
    rows = rows.withColumn("bucket", F.xxhash64("b", "size"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found, starts in whole_blocks(batches):
            keys, copies, here, part = (found.column(c).to_numpy() for c in ("least", "copies", "b", "part"))
            links, counts = [], np.zeros(len(keys), np.int64)
            for s, e in zip(starts[:-1].tolist(), starts[1:].tolist()):
                unit = binary_matrix(found.column("unit").slice(s, e - s), "<f8")
                i, j = np.nonzero(np.triu(unit @ unit.T >= cosine, 1))
                parts = part[s:e]
                # Blocks of two parts hold the pairs between them, blocks of one those inside.
                if parts.min() != parts.max():
                    i, j = (x[parts[i] != parts[j]] for x in (i, j))
                if not len(i):
                    continue
                places = binary_matrix(found.column("places").slice(s, e - s), "<i8")
                for low in range(0, len(i), 1 << 14):
                    a, b = i[low:low + (1 << 14)], j[low:low + (1 << 14)]
                    shared = (places[a][:, :, None] == places[b][:, None, :]).any(2)
                    first = np.where(shared, places[a], np.iinfo(np.int64).max).min(1)
                    a, b = (x[first == here[s]] for x in (a, b))
                    np.add.at(counts, s + a, copies[s + b])
                    np.add.at(counts, s + b, copies[s + a])
                    links.append(spanning(s + a, s + b))
            ends = keys[np.concatenate(links)] if links else np.zeros((0, 2), np.int64)
            linked = counts > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([keys[linked], ends[:, 0]])), pa.array(np.concatenate([counts[linked], ends[:, 1]])),
                 pa.array(np.arange(linked.sum() + len(ends)) >= linked.sum())], ["a", "b", "is_link"])

    dealt = deal_into_blocks(rows.join(shared_keys(rows, "bucket"), "bucket"), "bucket", "least")
    found = materialize(dealt.mapInArrow(compare, "a bigint, b bigint, is_link boolean"), "vector-links")
    labels = component_labels(found.where("is_link").select("a", "b"))
    counted = found.where("not is_link").groupBy("a").agg(F.sum("b").alias("others"))
    result = materialize(
        classes.join(counted, F.col("least") == F.col("a"), "left").join(labels, F.col("least") == F.col("vertex"), "left")
        .select("name", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "least").alias("component")), "vector-labels")
    component = F.coalesce("component", "key")
    found = named.select("key", "name").join(result, "name").select(
        F.col("key").alias(key), "n_links", component.alias("component_id"), (component == F.col("key")).alias("kept"))
    left_out = table.select(F.col(key).cast("bigint").alias("key")).join(named.select("key"), "key", "left_anti")
    return found.union(left_out.select("key", F.lit(0).cast("bigint"), "key", F.lit(True)))


def embedding_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of all embeddings with a cosine of 0.95 or more."""
    return near_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
