"""Near-duplicate documents by an inverted join on MinHash signature coordinates.

1. Each document's set of word shingles gives a signature of ``COORDINATES`` minima. Documents
   with equal sets form one class, represented by its smallest key.
2. Representatives are posted under each (coordinate, value) pair. Two sets as similar as
   asked agree on at least ``needed`` coordinates (all but about one pair in 100,000 exactly at
   the bound, fewer above it). So, with the values of every document ordered from rare to frequent,
   they share one of the first ``COORDINATES - needed + 1``; only that prefix is joined, and
   values that a single document has are skipped.
3. Where postings meet, equal coordinates are counted. Pairs at or above the threshold
   join clusters of candidates; only the links that span a cluster are written.
4. The full sets of each cluster's documents are compared exactly, again keeping only links
   that span what is connected.

Frequent values are dealt into blocks, so no list of postings or cluster lands whole in one task,
and pairs are never written out one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triangulum.llm.blocks import binary_matrix, deal_into_blocks, shared_keys, spanning_links, whole_blocks
from triangulum.llm.hashing import mix
from triangulum.llm.shingles import shingle_sets
from triangulum.llm.text_encoder import binary_rows
from triangulum.operators.components import component_labels
from triangulum.session import materialize

COORDINATES = 24
MISSED = 1e-5


def matches_needed(similarity: float, coordinates: int = COORDINATES) -> int:
    """Equal coordinates that all but a share ``MISSED`` of pairs of this similarity have."""
    below, needed = 0.0, 0
    while True:
        below += comb(coordinates, needed) * similarity ** needed * (1 - similarity) ** (coordinates - needed)
        if below > MISSED:
            return max(1, needed)
        needed += 1


def signatures(docs: DataFrame, text: str, key: str, words: int) -> DataFrame:
    """``(key, n_shingles, sum, xor, keys, signature)`` per row of ``docs``.

    ``sum`` and ``xor`` together stand for the whole set; ``keys`` holds one hash per
    coordinate and value, ``signature`` the last 16 bits of each.
    """
    salts = mix(np.arange(1, 2 * COORDINATES + 1, dtype=np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column(1), words)
            for low in range(0, len(batch), 500):
                part = list(islice(sets, 500))
                sizes = np.array([len(s) for s in part])
                filled = sizes > 0
                flat = np.concatenate(part)
                starts = (np.cumsum(sizes) - sizes)[filled]
                total, parity = np.zeros((2, len(part)), np.uint64)
                keys = np.zeros((len(part), COORDINATES), np.uint64)
                if len(flat):
                    total[filled] = np.add.reduceat(mix(flat), starts)
                    parity[filled] = np.bitwise_xor.reduceat(flat, starts)
                    for k in range(COORDINATES):
                        least = np.minimum.reduceat((flat ^ salts[k]) * (salts[k + COORDINATES] | np.uint64(1)), starts)
                        keys[filled, k] = mix(least + np.uint64(k))
                per_row = np.where(filled, COORDINATES, 0)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(low, len(part)), pa.array(sizes), pa.array(total.view(np.int64)),
                    pa.array(parity.view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(per_row)]), pa.int32()),
                                             pa.array(keys[filled].ravel().view(np.int64))),
                    binary_rows(keys.astype(np.uint16), np.full(len(part), COORDINATES)).cast(pa.binary())],
                    ["key", "n_shingles", "sum", "xor", "keys", "signature"])

    return docs.select(F.col(key).cast("bigint").alias("key"), text).mapInArrow(
        run, "key bigint, n_shingles bigint, sum bigint, xor bigint, keys array<bigint>, signature binary")


def prefix_postings(classes: DataFrame, needed: int) -> DataFrame:
    """``(key, n_shingles, signature, posting)``: each document under its rarest shared values."""
    posted = classes.select("key", F.explode("keys").alias("posting"))
    common = materialize(posted.groupBy("posting").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "postings")
    ordered = (posted.join(common, "posting").groupBy("key")
               .agg(F.sort_array(F.collect_list(F.struct("n", "posting"))).alias("shared")))
    # Values of one document only come first in the order and take up places of the prefix.
    length = F.size("shared") - (needed - 1)
    kept = ordered.where(length > 0).select("key", F.explode(F.slice("shared", F.lit(1), length)).alias("p"))
    return kept.select("key", "p.posting").join(classes.select("key", "n_shingles", "signature"), "key")


def candidate_links(postings: DataFrame, needed: int, percent: int) -> DataFrame:
    """``(a, b)``: links that span the documents whose signatures agree often enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_blocks(batches):
            keys, sizes = (table.column(c).to_numpy() for c in ("key", "n_shingles"))
            values = binary_matrix(table.column("signature"), "<u2")

            def linked(i: int, others: np.ndarray) -> np.ndarray:
                alike = (values[others] == values[i]).sum(1) >= needed
                return alike & (100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i]))

            lengths = np.diff(starts)
            first = starts[:-1][lengths == 2]
            pairs = first[((values[first] == values[first + 1]).sum(1) >= needed)
                          & (100 * np.minimum(sizes[first], sizes[first + 1]) >= percent * np.maximum(sizes[first], sizes[first + 1]))]
            links = [(int(i), int(i) + 1) for i in pairs]
            for s, n in zip(starts[:-1][lengths > 2].tolist(), lengths[lengths > 2].tolist()):
                links += spanning_links(np.arange(s, s + n), linked)
            yield link_batch(keys, links)

    dealt = deal_into_blocks(postings.join(shared_keys(postings, "posting"), "posting"), "posting", "key")
    return dealt.mapInArrow(run, "a bigint, b bigint").distinct()


def link_batch(keys: np.ndarray, links: list[tuple[int, int]]) -> pa.RecordBatch:
    ends = keys[np.array(links, np.int64).reshape(-1, 2)]
    return pa.RecordBatch.from_arrays([pa.array(ends.min(1)), pa.array(ends.max(1))], ["a", "b"])


def confirmed_links(docs: DataFrame, clusters: DataFrame, text: str, key: str, words: int, percent: int) -> DataFrame:
    """``(a, b)``: links that span the documents whose full sets are similar enough.

    ``clusters`` has ``vertex`` and ``component``.
    """
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = shingle_sets(batch.column(3), words)
            for low in range(0, len(batch), 500):
                part = list(islice(found, 500))
                rows = batch.slice(low, len(part)).columns[:3]
                yield pa.RecordBatch.from_arrays(
                    [*rows, binary_rows(np.concatenate(part), np.array([len(s) for s in part])).cast(pa.binary())],
                    ["key", "component", "parts", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_blocks(batches):
            keys = table.column("key").to_numpy()
            links = []
            for s, e in zip(starts[:-1].tolist(), starts[1:].tolist()):
                members = [np.frombuffer(v.as_py(), "<u8") for v in table.column("shingles").slice(s, e - s)]
                links += [(s + i, s + j) for i, j in similar_sets(members, percent)]
            yield link_batch(keys, links)

    shared = shared_keys(clusters, "component")
    members = clusters.join(shared, "component").select(F.col("vertex").alias("key"), "component", "parts")
    rows = members.join(docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text")), "key")
    rows = rows.select("key", "component", "parts", "text").mapInArrow(
        sets, "key bigint, component bigint, parts int, shingles binary")
    return deal_into_blocks(rows, "component", "key").mapInArrow(compare, "a bigint, b bigint").distinct()


def similar_sets(members: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Spanning links of the sets with ``100 * intersection >= percent * union``."""
    sizes = np.array([len(m) for m in members])
    names, flat = np.unique(np.concatenate(members), return_inverse=True)
    offsets = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(sizes)), sizes)
    marked = np.zeros(len(names), bool)

    def linked(i: int, others: np.ndarray) -> np.ndarray:
        own = flat[offsets[i]:offsets[i] + sizes[i]]
        marked[own] = True
        near = others[100 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i])]
        if len(near) > 50:  # one pass over all sets beats many small ones
            common = np.bincount(owner[marked[flat]], minlength=len(sizes))[near]
        else:
            common = np.array([np.count_nonzero(marked[flat[offsets[j]:offsets[j] + sizes[j]]]) for j in near.tolist()], np.int64)
        marked[own] = False
        hit = near[100 * common >= percent * (sizes[near] + sizes[i] - common)]
        return np.isin(others, hit)

    return spanning_links(np.flatnonzero(sizes), linked)


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = 5,
                    percent: int = 80) -> DataFrame:
    """``(key, n_shingles, component_id, kept)``, one row per row of ``docs``.

    Documents link when ``100 * intersection >= percent * union`` of their shingle sets
    (``words`` neighboring words, A-Z lower-cased; the whole text as one shingle if it has
    fewer words). ``component_id`` is the smallest key that links reach, and ``kept`` marks the document that
    has it. Null texts and texts without words have ``n_shingles`` 0 and link with nothing.
    ``key`` must be an integer and not null; rows that repeat a key count as one document.
    Other columns are ignored.
    """
    needed = matches_needed(percent / 100)
    every = materialize(signatures(docs, text, key, words), "signatures")
    same = ["n_shingles", "sum", "xor"]
    least = materialize(every.where("n_shingles > 0").groupBy(*same).agg(F.min("key").alias("least")), "set-classes")
    classes = materialize(
        every.join(least.select(F.col("least").alias("key"), *[F.col(c).alias(f"own_{c}") for c in same]), "key")
        .where(" and ".join(f"own_{c} = {c}" for c in same)).select("key", "n_shingles", "keys", "signature")
        .dropDuplicates(["key"]), "set-representatives")
    clusters = materialize(component_labels(candidate_links(prefix_postings(classes, needed), needed, percent)), "clusters")
    linked = component_labels(confirmed_links(docs, clusters, text, key, words, percent))
    labels = materialize(least.join(linked, F.col("least") == F.col("vertex"), "left")
                         .select(*same, F.coalesce("component", "least").alias("component")), "set-labels")
    component = F.coalesce("component", "key")
    return every.select("key", *same).join(labels, same, "left").select(
        F.col("key").alias(key), "n_shingles", component.alias("component_id"), (component == F.col("key")).alias("kept"))


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, 85% alike."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), words=3, percent=85)
