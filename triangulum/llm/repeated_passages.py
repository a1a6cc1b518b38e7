"""Removing passages that occurred before, by a depth-limited radix sort of all suffixes.

A byte is removed when a window of ``WINDOW`` bytes that covers it also starts earlier: in a
document of smaller key, or further ahead in the same one. Suffixes are ordered only as deep as the
window, most significant digit first, and whatever is alone after a digit is never looked at again:

1. The first digit of a window is its anchor, the ``ANCHOR`` bytes of smallest hash inside it.
   Equal windows have equal anchors. Neighboring windows share their anchor, so a whole
   run of them is one row; most runs are alone and end here.
2. The second digit is the run's whole stretch of text. All but the first of equal
   stretches are repeats.
3. The first ones of different stretches around one anchor may still share some windows. Only
   their windows are ordered one by one, to the full depth.

Groups that are equal at full depth are exactly the repeated windows. Each task settles repeats
among its own rows before the shuffle, so a passage that a third of all documents hold
sends one row per task, not one per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triangulum.llm.hashing import byte_codes, mix, powers, running_sum, utf8_slices
from triangulum.llm.row_keys import with_row_keys
from triangulum.llm.text_encoder import binary_rows, ragged
from triangulum.session import materialize

WINDOW, ANCHOR = 100, 36
PLACE_BITS = 21
CHUNK = 1 << 20

# Rows of the sort: digits, the document, and in ``place`` the first of ``n`` neighboring windows
# (upper 32 bits), ``n`` (31 bits) and ``again``, which marks windows that are known to repeat earlier
# ones. One number for the three keeps the rows small on disk.
ROW = "next bigint, digit bigint, doc bigint, place bigint"
NAMES = ["next", "digit", "doc", "place"]


def window_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: ``(anchor hash, stretch hash, first window, windows)``."""
    n = len(data)
    if n < WINDOW:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64))
    sums, inverse = running_sum(byte_codes(False)[data]), powers(n + 1)[1]
    hashes = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * inverse[:n - ANCHOR + 1])
    shift = np.uint64(PLACE_BITS)
    least = (hashes >> shift << shift) | np.arange(len(hashes), dtype=np.uint64)
    span, width = 1, WINDOW - ANCHOR + 1
    while span < width:  # doubling: after each step the minimum covers ``span`` places
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    windows = n - WINDOW + 1
    ends = np.repeat(offsets[1:], np.diff(offsets))[:windows]
    inside = np.arange(WINDOW, n + 1) <= ends
    cut = np.ones(windows, bool)
    cut[1:] = (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])
    cut[offsets[offsets < windows]] = True
    first = np.flatnonzero(cut)
    last = np.append(first[1:], windows) - 1
    first, last = first[inside[first]], last[inside[first]]
    anchor = (least[first] & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    stretch = mix((sums[last + WINDOW] - sums[first]) * inverse[first])
    shape = ((anchor - first) << 8 | (last - first)).astype(np.uint64)
    # Equal hashes count as equal text, and one anchor can have millions of stretches: all 64 bits are needed.
    return hashes[anchor], mix(stretch + shape), first, last - first + 1


def merged(doc: np.ndarray, start: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join runs of windows that follow each other in one document."""
    order = np.lexsort((start, doc))
    doc, start, n = doc[order], start[order], n[order]
    if not len(doc):
        return doc, start, n
    new = np.concatenate([[True], (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + n[:-1])])
    return doc[new], start[new], np.add.reduceat(n, np.flatnonzero(new))


def batch_of(digit, following, doc, start, n, again) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([
        pa.array(np.ascontiguousarray(following).view(np.int64)), pa.array(np.ascontiguousarray(digit).view(np.int64)),
        pa.array(doc), pa.array(start << 32 | n.astype(np.int64) << 1 | again)], NAMES)


def settle(digit: np.ndarray, following: np.ndarray, doc: np.ndarray, start: np.ndarray,
           n: np.ndarray) -> pa.RecordBatch:
    """Within one task: mark repeats among these rows, keep one row of each equal group."""
    order = np.lexsort((start, doc, following, digit))
    digit, following, doc, start, n = (x[order] for x in (digit, following, doc, start, n))
    lead = np.concatenate([[True], (digit[1:] != digit[:-1]) | (following[1:] != following[:-1])])[:len(digit)]
    first = np.flatnonzero(lead)[np.cumsum(lead) - 1]
    again = (doc != doc[first]) | (start != start[first])
    known = merged(doc[again], start[again], n[again])
    once = np.flatnonzero(lead)[np.argsort(order[lead])]  # as they came: rows of one document compress well together
    spread = mix(known[0].view(np.uint64) + known[1].view(np.uint64))  # settled rows follow no digit
    return batch_of(*(np.concatenate(x) for x in zip(
        (digit[once], following[once], doc[once], start[once], n[once], np.zeros(len(once), bool)),
        (spread, spread, *known, np.ones(len(spread), bool)))))


def split_by_digit(rows: DataFrame) -> DataFrame:
    """One pass of the sort: repeats (``again``), and rows whose digit others have too.

    Returns ``(doc, start, n, again)``. Rows that are alone under their digit are dropped.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the first row of the last group, and whether it has been passed on
        for batch in batches:
            following, digit, doc, place = (c.to_numpy() for c in batch.columns)
            known = (place & 1).astype(bool)
            columns = [digit, following, doc, place >> 32, place >> 1 & 0x7FFFFFFF, known]
            if known.any():
                yield batch_of(*(c[known] for c in columns))
            columns = [c[~known] for c in columns[:5]]
            if not len(columns[0]):
                continue
            if held:
                columns = [np.concatenate([[h], c]) for h, c in zip(held[0], columns)]
            digit, following, doc, start, n = columns
            lead = np.concatenate([[True], (digit[1:] != digit[:-1]) | (following[1:] != following[:-1])])
            firsts = np.flatnonzero(lead)
            first = firsts[np.cumsum(lead) - 1]
            again = (doc != doc[first]) | (start != start[first])
            same = digit[firsts[1:]] == digit[firsts[:-1]]
            shared = np.concatenate([[False], same]) | np.concatenate([same, [False]])
            passed = bool(held and held[1])
            final = shared[-1] or (passed and len(firsts) == 1)
            if passed:
                shared[0] = False
            out = np.concatenate([firsts[shared], np.flatnonzero(again)])
            yield batch_of(*(c[out] for c in columns), np.arange(len(out)) >= shared.sum())
            held = [c[firsts[-1]] for c in columns], final

    found = rows.repartition("digit").sortWithinPartitions("digit", "next", "doc", "place").mapInArrow(run, ROW)
    return found.select("doc", F.shiftright("place", 32).alias("start"),
                        F.shiftright("place", 1).bitwiseAND(0x7FFFFFFF).cast("int").alias("n"),
                        (F.col("place").bitwiseAND(1) == 1).alias("again"))


def repeated_windows(docs: DataFrame) -> DataFrame:
    """``(doc, start, n)``: the windows of ``docs(doc, text)`` that also start earlier."""
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for i, j, data, offsets in utf8_slices(batch.column(1)):
                for low in range(0, max(1, len(data) - WINDOW + 1), CHUNK):
                    part = data[low:low + CHUNK + WINDOW - 1]
                    inside = np.clip(offsets - low, 0, len(part))
                    digit, following, first, n = window_runs(part, inside)
                    row = np.searchsorted(offsets, first + low, "right") - 1
                    yield settle(digit, following, keys[i:j][row], first + low - offsets[row], n)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, places = batch.column(0).to_numpy(), batch.column(2)
            for i, j, data, offsets in utf8_slices(batch.column(1)):
                own = places.slice(i, j - i)
                count = np.diff(own.offsets.to_numpy())
                runs_of = own.flatten()
                n = runs_of.field("n").to_numpy().astype(np.int64)
                row = np.repeat(np.repeat(np.arange(j - i), count), n)
                start = ragged(runs_of.field("start").to_numpy(), n)
                sums, at = running_sum(byte_codes(False)[data]), start + offsets[row]
                digit = mix((sums[at + WINDOW] - sums[at]) * powers(len(sums))[1][at])
                for low in range(0, len(digit), CHUNK):
                    x = slice(low, low + CHUNK)
                    yield settle(digit[x], np.zeros_like(digit[x]), keys[i:j][row[x]], start[x], np.ones(len(digit[x]), np.int64))

    coarse = materialize(split_by_digit(docs.mapInArrow(runs, ROW)), "passage-runs")
    mixed = coarse.where("not again").groupBy("doc").agg(F.collect_list(F.struct("start", "n")).alias("runs"))
    fine = split_by_digit(docs.join(mixed, "doc").select("doc", "text", "runs").mapInArrow(windows, ROW))
    return coarse.where("again").select("doc", "start", "n").union(fine.where("again").select("doc", "start", "n"))


def whole_characters(stays: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """``stays`` without the bytes of UTF-8 characters that do not stay whole."""
    lead = (data & 0xC0) != 0x80
    lead[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(lead)
    if not len(starts):
        return stays
    return np.repeat(np.logical_and.reduceat(stays, starts), np.diff(np.append(starts, len(data))))


def drop_repeated_passages(docs: DataFrame, text: str = "text", key: str = "doc_id", split_characters: bool = True) -> DataFrame:
    """``docs`` with each text's repeated bytes removed.

    Adds ``kept`` (the remaining bytes; without ``split_characters``, what is left of a character that
    a cut splits goes too), ``n_bytes`` (before), ``n_removed`` (bytes of repeated windows) and ``n_spans`` (maximal removed runs); columns of these names are
    replaced. Windows are compared as they stand in the input. Null counts as empty; texts shorter than
    a window lose nothing. ``key`` must be an integer; rows without one come after all others, each a
    document of its own. Rows that repeat a key must repeat the text, and lose the same bytes.
    """
    docs = with_row_keys(docs, key)
    rows = docs.select(F.col("_row").alias("doc"), F.coalesce(text, F.lit("")).alias("text"))
    spans = repeated_windows(rows).groupBy("doc").agg(F.collect_list(F.struct("start", "n")).alias("_runs"))
    new = ["kept", "n_bytes", "n_removed", "n_spans"]
    kept = docs.drop("_row", *new)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in utf8_slices(batch.column(at)):
                own = batch.column(len(names) - 1).slice(i, j - i)
                row = np.repeat(np.arange(j - i), np.diff(own.offsets.to_numpy()))
                # +1 where a removed stretch begins, -1 after its end. Rows do not touch: each has a place more.
                depth = np.zeros(len(data) + j - i, np.int64)
                begin = own.flatten().field("start").to_numpy() + offsets[row] + row
                np.add.at(depth, begin, 1)
                np.add.at(depth, begin + own.flatten().field("n").to_numpy() + WINDOW - 1, -1)
                gone = np.cumsum(depth) > 0
                edges = offsets + np.arange(len(offsets))
                before = np.concatenate([[0], np.cumsum(gone)])
                begins = np.concatenate([[0], np.cumsum(gone & ~np.concatenate([[False], gone[:-1]]))])
                removed, spans_of = np.diff(before[edges]), np.diff(begins[edges])
                stays = np.delete(~gone, edges[1:] - 1)
                sizes = np.diff(offsets)
                if not split_characters:
                    stays = whole_characters(stays, data, offsets)
                left = np.diff(np.concatenate([[0], np.cumsum(stays)])[offsets])
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(i, j - i).columns[:-1], binary_rows(data[stays], left).cast(pa.binary()),
                     pa.array(sizes), pa.array(removed), pa.array(spans_of)], [*names[:-1], *new])

    at = kept.columns.index(text)
    names = [f"c{i}" for i in range(len(kept.columns) + 1)]
    joined = docs.select(*kept.columns, "_row").toDF(*names[:-1], "_row").join(spans, F.col("_row") == F.col("doc"), "left")
    runs = F.coalesce("_runs", F.array().cast("array<struct<start:bigint,n:int>>")).alias(names[-1])
    kinds = ", ".join(f"{n} {f.dataType.simpleString()}" for n, f in zip(names, kept.schema.fields))
    return (joined.select(*names[:-1], runs)
            .mapInArrow(cut, f"{kinds}, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")
            .toDF(*kept.columns, *new))


def document_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without the 100-byte passages that occurred before."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return drop_repeated_passages(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
