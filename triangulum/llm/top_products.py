"""Exact top-k search by inner product over integer vectors, with norm buckets.

Queries and candidates are dealt into blocks and every pair of blocks meets in one task, so work
spreads evenly and memory stays bounded. Inside a task, candidates are ordered by length
and cut into buckets of similar length. A bucket's length bound and the query's k-th best score
so far give the cosine that a candidate must reach at least:

* above 1, the bucket and all shorter ones are skipped (length pruning);
* above ``FOCUS_FROM``, the products over the leading coordinates plus a bound on the rest
  choose the candidates to verify (coordinate pruning);
* else all products of the bucket are computed at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triangulum.llm.vectors import as_matrix, usable_vectors
from triangulum.session import materialize

QUERY_BLOCK, CANDIDATE_BLOCK, BUCKET = 1024, 16384, 1024
FOCUS_FROM = 0.6


def best_products(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query row, candidate id, score)`` of each query's ``k`` best, ties to smaller ids."""
    length = np.sqrt((vectors ** 2).sum(1))
    order = np.argsort(-length, kind="stable")
    ids, vectors, length = ids[order], vectors[order], length[order]
    focus = np.argsort(-(vectors ** 2).sum(0))[:max(1, vectors.shape[1] // 4)]
    rest = np.setdiff1d(np.arange(vectors.shape[1]), focus)
    query_length, query_rest = (np.sqrt((q ** 2).sum(1)) for q in (queries, queries[:, rest]))
    least = np.full(len(queries), -np.inf)  # a score that k candidates reach already
    rows, found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    for low in range(0, len(ids), BUCKET):
        bucket, own = vectors[low:low + BUCKET], ids[low:low + BUCKET]
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = least / (query_length * length[low])
        open_rows = np.flatnonzero(~(cosine > 1 + 1e-9))
        if not len(open_rows):
            # Later buckets are shorter still; only queries of negative scores stay open.
            continue
        narrow = cosine[open_rows] > FOCUS_FROM
        new = []
        wide = open_rows[~narrow]
        if len(wide):
            product = queries[wide] @ bucket.T
            product[query_ids[wide][:, None] == own[None, :]] = -np.inf
            if product.shape[1] > k:
                least[wide] = np.maximum(least[wide], np.partition(product, -k, axis=1)[:, -k])
            q, c = np.nonzero((product >= least[wide][:, None]) & (product > -np.inf))
            new.append((wide[q], own[c], product[q, c]))
        near = open_rows[narrow]
        if len(near):
            bound = queries[near][:, focus] @ bucket[:, focus].T
            bound += query_rest[near][:, None] * np.sqrt((bucket[:, rest] ** 2).sum(1))[None, :]
            q, c = np.nonzero((bound >= least[near][:, None] - 1e-6) & (query_ids[near][:, None] != own[None, :]))
            for at in range(0, len(q), 1 << 18):
                i, j = near[q[at:at + (1 << 18)]], c[at:at + (1 << 18)]
                product = np.einsum("ij,ij->i", queries[i], bucket[j])
                good = product >= least[i]
                new.append((i[good], own[j[good]], product[good]))
        if not new:
            continue
        rows, found, scores = (np.concatenate([x, *y]) for x, y in zip((rows, found, scores), zip(*new)))
        order = np.lexsort((found, -scores, rows))
        rows, found, scores = rows[order], found[order], scores[order]
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        full = rank == k - 1
        least[rows[full]] = np.maximum(least[rows[full]], scores[full])
        rows, found, scores = (x[rank < k] for x in (rows, found, scores))
    return rows, found, scores


def top_products(table: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding",
                 scale: int = 64) -> DataFrame:
    """``(query_id, rank, key, score)``: the ``k`` best candidates of every query, best first.

    Components become ``floor(scale * x)``. Queries are the rows for which ``is_query`` holds;
    candidates are all rows but those with the query's own key; ties go to the smaller key. Rows
    with a null, empty or non-finite vector take no part, and vectors of different lengths
    do not meet. Rows that repeat a key count as one. Scores are exact up to 2**53.
    """
    rows = usable_vectors(table, key, vector)
    rows = materialize(rows.select("key", F.transform("vector", lambda x: F.floor(x * scale).cast("double")).alias("vector"))
                       .dropDuplicates(["key"]), "integer-vectors")
    queries = rows.join(table.where(is_query).select(F.col(key).cast("bigint").alias("key")).distinct(), "key", "left_semi")
    groups = lambda n, size: max(1, -(-n // size))
    over, across = groups(rows.count(), CANDIDATE_BLOCK), groups(queries.count(), QUERY_BLOCK)
    dealt = lambda salt, parts: F.pmod(F.xxhash64("key", F.lit(salt)), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    size = F.size("vector").alias("size")
    left = queries.select(F.col("key").alias("key"), F.col("vector").alias("vector"), size, dealt(1, across).alias("q"), every(over).alias("c"))
    right = rows.toDF("key", "vector").select("key", "vector", size, every(across).alias("q"), dealt(2, over).alias("c"))

    def search(block: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(block) or not len(candidates):
            return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "key", "score")})
        query_ids = block.column("key").to_numpy()
        at, ids, scores = best_products(query_ids, as_matrix(block.column("vector")), candidates.column("key").to_numpy(),
                                        as_matrix(candidates.column("vector")), k)
        return pa.table({"query_id": query_ids[at], "key": ids, "score": scores.astype(np.int64)})

    meet = ["q", "c", "size"]
    found = left.groupBy(*meet).cogroup(right.groupBy(*meet)).applyInArrow(search, "query_id bigint, key bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "key"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("key").alias(key), "score"))


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 best matches of every twentieth vector id among all vectors."""
    return top_products(spark.read.parquet(f"{tables}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
