"""The tree of shared conversation openings: which turns need to be processed once only.

Every sequence of first turns is a node; conversations that begin alike share nodes. A node is known by a digest of
its turns. Most turns belong to one conversation alone, and count-min counters tell which: a digest whose
smaller counter is one occurs once. Such tails are complete where they stand. Only digests that may be
shared are shuffled and grouped exactly.

A node is named after its smallest conversation, its *owner*. A conversation owns the end of its path, from some depth
on, so what lies below a node is what its conversations own there: one sum per node replaces a walk through the tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triangulum.session import materialize

COUNTER_BITS = 23  # two rows of 2**23 counters, kept as 2 MB of bits
BUSIEST = 1024     # parents joined by broadcast, those with most children
ENDS_PER_CHUNK = 1 << 16
NODE = ["x", "y"]  # the two halves of a node's digest; both 0 for the root


def openings(turns: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """One row per turn for the sequence that it ends: ``(conv, depth, x, y, up_x, up_y, chars, last)``.

    Each turn has a hash of its place and content; a sequence's digest combines those of its turns. The texts stay
    where they are: only their hashes and lengths are sorted.
    """
    role, words = F.coalesce(F.col(role).cast("string"), F.lit("")), F.coalesce(text, F.lit(""))
    rows = turns.select(F.col(key).cast("bigint").alias("conv"), F.col(turn).alias("turn"), F.length(words).cast("bigint").alias("chars"),
                        F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, words)).alias("content"))
    order = Window.partitionBy("conv").orderBy(F.col("turn").asc_nulls_first(), "content")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.select("*", F.row_number().over(order).alias("depth"))
    rows = rows.withColumn("h", F.xxhash64("depth", "content")).withColumn("g", F.xxhash64("content", "depth"))
    rows = rows.select("conv", "depth", "chars", F.bit_xor("h").over(so_far).alias("x"), F.bit_xor("g").over(so_far).alias("y"),
                       F.lead("depth").over(order).isNull().alias("last"), "h", "g")
    return rows.select("conv", "depth", "x", "y", F.col("x").bitwiseXOR(F.col("h")).alias("up_x"),
                       F.col("y").bitwiseXOR(F.col("g")).alias("up_y"), "chars", "last")


def repeated_counters(paths: DataFrame, bits: int) -> np.ndarray:
    """One bit per counter: whether more than one conversation added to it. Two rows of ``2**bits`` counters."""
    mask = F.lit((1 << bits) - 1)
    # Spark numbers the places of its bitmaps from 1 on.
    places = F.array(F.col("x").bitwiseAND(mask) + 1, F.col("y").bitwiseAND(mask) + F.lit((1 << bits) + 1))
    repeated = paths.select(F.explode(places).alias("place")).groupBy("place").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    chunks = repeated.groupBy(F.bitmap_bucket_number("place").alias("chunk")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    flags = np.zeros((max(1, (2 << bits) >> 15), 4096), np.uint8)
    for chunk, data in chunks.collect():  # at most these flags, whatever the number of conversations
        flags[chunk - 1] = np.frombuffer(data, np.uint8)
    return flags.reshape(-1)


def mark_singles(paths: DataFrame, bits: int) -> DataFrame:
    """Add ``single`` and ``up_single``: whether the counters prove that a node and its parent have one conversation."""
    flags = repeated_counters(paths, bits)

    def single(x: pa.Array, y: pa.Array) -> np.ndarray:
        seen = [half.to_numpy() & ((1 << bits) - 1) for half in (x, y)]
        seen[1] += 1 << bits
        return np.logical_or(*((flags[at >> 3] >> (at & 7) & 1) == 0 for at in seen))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            depth, x, y, up_x, up_y = (batch.column(c) for c in ("depth", "x", "y", "up_x", "up_y"))
            above = single(up_x, up_y) & (depth.to_numpy() > 1)  # the root is always shared
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(single(x, y)), pa.array(above)],
                                             [*batch.schema.names, "single", "up_single"])

    return paths.mapInArrow(mark, ", ".join(f"{n} {t}" for n, t in paths.dtypes) + ", single boolean, up_single boolean")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's chunks, in order; no chunk but the current one is held."""
    node, digest = None, None
    for batch in batches:
        done = []
        for x, y, ids in zip(*(batch.column(c).to_pylist() for c in ("x", "y", "ids"))):
            if (x, y) != node:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (x, y), hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield pa.RecordBatch.from_pylist([dict(zip(("x", "y", "ends"), d)) for d in done],
                                         pa.schema([("x", pa.int64()), ("y", pa.int64()), ("ends", pa.string())]))
    if node:
        yield pa.RecordBatch.from_pydict({"x": [node[0]], "y": [node[1]], "ends": [digest.hexdigest()]})


def ends_of(members: DataFrame) -> DataFrame:
    """``(x, y, ends)``: the SHA-256 of the comma-joined, ascending ids ``conv`` of each node, however many there are."""
    chunks = members.groupBy(*NODE, F.floor(F.col("conv") / ENDS_PER_CHUNK).alias("chunk")).agg(
        F.array_join(F.array_sort(F.collect_list("conv")).cast("array<string>"), ",").alias("ids"))
    return chunks.repartition(*NODE).sortWithinPartitions(*NODE, "chunk").mapInArrow(_digests, "x bigint, y bigint, ends string")


def opening_tree(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", turn: str = "turn",
                 role: str = "role", text: str = "text", counter_bits: int = COUNTER_BITS) -> DataFrame:
    """One row per distinct sequence of first turns, from the root (no turn) on.

    ``(key, depth, parent_<key>, n_convs, n_children, n_leaves, saved_tokens, ends_sha256)``: the smallest conversation that
    begins so, the number of turns, the parent's ``key``, how many conversations begin so, how many ways they go on, and
    where they end up. ``saved_tokens`` are the characters in the subtree that need no second pass once shared turns are
    kept. ``ends_sha256`` tells which conversations end here, to compare trees: the hash of their ids, comma-joined.

    Turns are ordered by ``turn``, null first, and those with the same number by a hash of their content; a null role or text is
    empty. ``conversations`` may hold the ``key`` of all conversations, to count those without turns; keys may repeat there.
    Rows without a key take no part. An empty table gives no row.
    """
    paths = materialize(openings(turns.where(F.col(key).isNotNull()), key, turn, role, text), "conversation-openings")
    ids = paths.select("conv").distinct()
    if conversations is not None:
        ids = ids.union(conversations.select(F.col(key).cast("bigint").alias("conv")).where("conv is not null")).distinct()
    roots = ids.join(paths.where("depth = 1").select("conv", F.lit(False).alias("last")), "conv", "left").select(
        "conv", F.lit(False).alias("up_single"), F.lit(0).alias("depth"), *[F.lit(0).cast("bigint").alias(c) for c in NODE],
        *[F.lit(None).cast("bigint").alias(c) for c in ("up_x", "up_y")], F.lit(0).cast("bigint").alias("chars"),
        F.coalesce("last", F.lit(True)).alias("last"))
    marked = materialize(mark_singles(paths, counter_bits), "marked-openings")
    tails = marked.where("single")
    shared = materialize(marked.where("not single").drop("single").unionByName(roots), "shared-openings")

    above = [F.any_value(c).alias(c) for c in ("depth", "up_x", "up_y", "up_single", "chars")]
    nodes = materialize(shared.groupBy(*NODE).agg(F.min("conv").alias("owner"), F.count(F.lit(1)).alias("n_convs"), *above), "shared-nodes")
    first_tails = tails.where("not up_single").select("conv", "depth", "up_x", "up_y")
    children = (nodes.select("up_x", "up_y").unionAll(first_tails.select("up_x", "up_y")).where("up_x is not null")
                .groupBy(F.col("up_x").alias("x"), F.col("up_y").alias("y")).agg(F.count(F.lit(1)).alias("n_children")))
    nodes = materialize(nodes.join(children, NODE, "left").na.fill(0, ["n_children"])
                        .withColumn("saved", (F.col("n_convs") - 1) * F.col("chars")), "shared-nodes")

    # What each conversation owns, then what the conversations of a node own; the owner's part above the node is too much.
    owned = (nodes.select(F.col("owner").alias("conv"), "saved", (F.col("n_children") == 0).cast("bigint").alias("leaves"))
             .unionAll(tails.where("last").select("conv", F.lit(0).cast("bigint"), F.lit(1).cast("bigint")))
             .groupBy("conv").agg(F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves")))
    below = (shared.select("conv", *NODE).join(owned, "conv").groupBy(*NODE)
             .agg(F.sum("saved").alias("saved_below"), F.sum("leaves").alias("n_leaves")))
    higher = Window.partitionBy("owner").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    nodes = (nodes.withColumn("saved_above", F.coalesce(F.sum("saved").over(higher), F.lit(0))).join(below, NODE)
             .join(ends_of(shared.where("last").select(*NODE, "conv")), NODE, "left")
             .select("owner", "depth", *NODE, "up_x", "up_y", "up_single", "n_convs", "n_children", "n_leaves",
                     (F.col("saved_below") - F.col("saved_above")).alias("saved"), F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends")))
    nodes = materialize(nodes, "tree-nodes")

    # A tail has one way on until its end. Its nodes, and those below it that only look shared, belong to its conversation.
    tail_nodes = tails.select(
        F.col("conv").alias("owner"), "depth", *NODE, "up_x", "up_y", F.lit(1).cast("bigint").alias("n_convs"),
        (~F.col("last")).cast("bigint").alias("n_children"), F.lit(1).cast("bigint").alias("n_leaves"), F.lit(0).cast("bigint").alias("saved"),
        F.sha2(F.when(F.col("last"), F.col("conv").cast("string")).otherwise(""), 256).alias("ends"), "up_single")
    every = nodes.unionByName(tail_nodes)
    inner = every.where("up_single").withColumn("parent", F.col("owner"))
    hanging = with_parents(every.where("not up_single"), nodes)
    return inner.unionByName(hanging).select(
        F.col("owner").alias(key), F.col("depth").cast("bigint").alias("depth"), F.col("parent").alias(f"parent_{key}"), "n_convs", "n_children",
        "n_leaves", F.col("saved").alias("saved_tokens"), F.col("ends").alias("ends_sha256"))


def with_parents(children: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add the owner of each parent as ``parent``, null for the root. The busiest parents come by broadcast."""
    up = nodes.select(F.col("x").alias("up_x"), F.col("y").alias("up_y"), F.col("owner").alias("parent"), "n_children")
    busiest = up.orderBy(F.desc("n_children"), "up_x", "up_y").limit(BUSIEST).drop("n_children")
    near = children.join(F.broadcast(busiest), ["up_x", "up_y"], "left")
    known = F.col("parent").isNotNull() | F.col("up_x").isNull()
    rest = near.where(~known).drop("parent").join(up.drop("n_children"), ["up_x", "up_y"])
    return near.where(known).unionByName(rest)
