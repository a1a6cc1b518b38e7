"""Phrases: neighboring words that stand together about as often as they stand at all, per language.

Every phrase of two to four words is counted in full. Texts are cut into blocks, and each block becomes a list of
word numbers. Only words that are frequent enough to be part of a result keep a number. A block's phrases go
into counting quotient filters (:mod:`triangulum.llm.counting_filter`), cut into parts by the hash of the phrase;
tasks then merge the filters of one part after the other. So no task holds more than a block or the
different phrases of a part, and a phrase that is everywhere arrives once per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triangulum.functions import fail_if
from triangulum.llm.counting_filter import SCHEMA, Packing, add_up, read_filter, write_filters
from triangulum.llm.hashing import byte_codes, spans_hash, utf8_slices, word_bounds
from triangulum.llm.text_encoder import binary_rows, ragged
from triangulum.operators.numbering import number_keys
from triangulum.session import materialize

LONGEST = 4
BLOCK_BYTES = 1 << 22
HASHED_BYTES = 1 << 18  # text whose words are hashed at a time; this takes about 80 bytes for each of its bytes
BLOCKS_PER_TASK = 4
PART_ENTRIES = 1 << 20  # phrases that a merging task holds at a time, about
PIECE_END = np.zeros(256, bool)
PIECE_END[list(b".,;:!?\n\x0b\x0c\r")] = True
WORD_END = PIECE_END.copy()
WORD_END[list(b" \t")] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
UNKNOWN = "und"


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each word ``[start, end)``, of the lower-cased word; words that start in the same stretch are hashed together."""
    cuts = np.searchsorted(starts, np.arange(0, len(data) + HASHED_BYTES, HASHED_BYTES))
    hashes = np.zeros(len(starts), np.uint64)
    for i, j in zip(cuts[:-1], cuts[1:]):
        if i < j:
            a, b = starts[i], ends[j - 1]
            hashes[i:j] = spans_hash(byte_codes(True)[data[a:b]], starts[i:j] - a, ends[i:j] - a)
    return hashes


def number_words(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of some texts, how often each occurs, and the texts as places in that list.

    Places count from 1; a 0 stands before every piece.
    """
    starts, ends, first = word_bounds(data, offsets, WORD_END)
    _, where, number, counts = np.unique(hash_words(data, starts, ends), return_index=True, return_inverse=True, return_counts=True)
    lengths = (ends - starts)[where]
    words = binary_rows(LOWER[data[ragged(starts[where], lengths)]], lengths).cast(pa.large_string())
    pieces = np.searchsorted(np.flatnonzero(PIECE_END[data]), starts)
    new = np.ones(len(starts), bool)
    new[1:] = pieces[1:] != pieces[:-1]
    new[first[first < len(starts)]] = True
    return words, counts, np.insert(number.reshape(-1) + 1, np.flatnonzero(new), 0).astype("<u4")


def cut_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``(lang, text)`` as blocks of one language each."""
    block = TaskContext.get().partitionId() << 33
    for batch in batches:
        langs = batch.column(0)
        for lang in pc.unique(langs).to_pylist():
            for _, _, data, offsets in utf8_slices(batch.column(1).filter(pc.equal(langs, lang)), BLOCK_BYTES):
                words, counts, places = number_words(data, offsets)
                if len(words):
                    yield pa.RecordBatch.from_pylist([{
                        "block": block, "lang": lang, "words": words.to_pylist(), "counts": counts.tolist(), "places": places.tobytes()}],
                        pa.schema([("block", pa.int64()), ("lang", pa.string()), ("words", pa.list_(pa.string())),
                                   ("counts", pa.list_(pa.int64())), ("places", pa.binary())]))
                    block += 1
    pa.default_memory_pool().release_unused()  # the worker process stays while later steps need the memory


def number_blocks(blocks: DataFrame, vocabulary: DataFrame, n_blocks: int) -> DataFrame:
    """``(n, known, places)``: the blocks with the ids of their words that are in ``vocabulary``.

    ``n`` counts a block's distinct words. ``known`` has a number for each word with an id: its place in the upper 32 bits, the
    id in the lower ones. A task's lists are all in memory, so the number of tasks grows with that of the blocks.
    """
    tasks = -(-n_blocks // BLOCKS_PER_TASK) or 1
    known = F.shiftleft(F.col("at").cast("bigint"), 32).bitwiseOR(F.col("id"))
    numbers = (blocks.select("block", "lang", F.posexplode("words").alias("at", "word")).join(vocabulary, ["lang", "word"])
               .select("block", known.alias("known")).repartition(tasks, "block").groupBy("block").agg(F.collect_list("known").alias("known")))
    texts = blocks.select("block", F.size("words").alias("n"), "places").repartition(tasks, "block")
    return texts.join(numbers, "block").select("n", "known", "places")


def phrase_counts(blocks: DataFrame, vocabulary: DataFrame, min_count: int) -> DataFrame:
    """``(words, a)``: every phrase of two to four words of ``vocabulary``, as ids, with at least ``min_count`` places.

    ``blocks`` come from :func:`cut_into_blocks`; ``vocabulary`` has ``(lang, word, id)`` with ids from 1 on.
    """
    n_words, n_blocks = blocks.agg(F.coalesce(F.sum(F.octet_length("places") / 4), F.lit(0)), F.count(F.lit(1))).first()
    n_ids = vocabulary.count()
    id_bits = max(2, n_ids.bit_length())
    part_bits = min(id_bits, max(0, int(n_words) // PART_ENTRIES).bit_length())
    packings = {n: Packing(n, id_bits) for n in range(2, LONGEST + 1)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n_distinct, known, places in zip(*batch.columns):
                ids, known = np.zeros(n_distinct.as_py() + 1, np.int64), known.values.to_numpy()
                ids[(known >> 32) + 1] = known & 0xFFFFFFFF
                ids = ids[np.frombuffer(places.as_buffer(), "<u4")]
                whole = ids > 0
                for n, packing in packings.items():
                    whole = whole[:-1] & (ids[n - 1:] > 0)
                    at = np.flatnonzero(whole)
                    entries = add_up(*packing.pack([ids[at + k] for k in range(n)]), np.ones(len(at), np.int64))
                    yield from write_filters(packing, entries, part_bits).to_batches()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, waiting, size = None, [], 0, 0

        def result():
            left, right, counts = add_up(*(np.concatenate(x) for x in zip(*held)))
            often = counts >= min_count
            ids = packings[key[0]].unpack(left[often], right[often])
            return pa.RecordBatch.from_arrays([pa.array(ids.tolist(), pa.list_(pa.int64())), pa.array(counts[often])], ["words", "a"])

        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                if (row["length"], row["part"]) != key:
                    if held:
                        yield result()
                    key, held, waiting, size = (row["length"], row["part"]), [], 0, 0
                held.append(read_filter(packings[key[0]], row, part_bits))
                waiting += len(held[-1][0])
                if waiting > size + PART_ENTRIES:
                    held, waiting = [add_up(*(np.concatenate(x) for x in zip(*held)))], 0
                    size = len(held[0][0])
        if held:
            yield result()

    filters = number_blocks(blocks, vocabulary, n_blocks).mapInArrow(count, SCHEMA)
    order = ["length", "part"]
    return filters.repartition(*order).sortWithinPartitions(*order).mapInArrow(merge, "words array<bigint>, a bigint")


def score_phrases(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """``(words, a, l, r, score)``: each phrase at its weakest cut, without those that mostly belong to a longer one.

    ``phrases`` and ``words`` are ``(words, a)``; ``words`` holds the single words.
    """
    known = phrases.unionByName(words)
    k, size = F.col("k"), F.size("words")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))).select(
        "words", "a", "k", F.slice("words", F.lit(1), k).alias("head"), F.slice("words", k + 1, size - k).alias("tail"))
    cuts = (cuts.join(known.toDF("head", "l"), "head").join(known.toDF("tail", "r"), "tail")
            .withColumn("score", F.expr("(cast(a AS decimal(27, 0)) * 2000000BD) div (l + r)")))
    weakest = cuts.groupBy("words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = F.expr("""flatten(transform(sequence(2, size(words) - 1), n ->
                      transform(sequence(1, size(words) - n + 1), p -> slice(words, p, n))))""")
    longer = phrases.where(size > 2).select(F.explode(inner).alias("words"), "a").groupBy("words").agg(F.max("a").alias("longer"))
    return (weakest.join(longer, "words", "left").where("longer is null or 100 * longer < 80 * a")
            .select("words", "a", "cut.l", "cut.r", "cut.score"))


def find_phrases(docs: DataFrame, min_count: int = 30, top: int = 2000, text: str = "text", lang: str = "lang") -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``top`` phrases of every language, best first.

    A-Z are lower-cased; phrases don't cross ``.,;:!?`` or line ends. ``a`` counts the phrase, ``l`` and ``r`` its two parts
    at the cut with the lowest score, ``n`` all words of the language; the score is ``2,000,000 a / (l + r)``, rounded down.
    Phrases found fewer than ``min_count`` times, and those of which at least 80% lie in one longer phrase, are left out.
    A null language is ``und``; null and empty texts have no words, and repeated rows count each time.
    """
    texts = docs.select(F.coalesce(lang, F.lit(UNKNOWN)).alias("lang"), F.col(text).alias("text"))
    blocks = materialize(texts.mapInArrow(cut_into_blocks, "block bigint, lang string, words array<string>, counts array<bigint>, places binary"),
                         "word-blocks")
    counts = blocks.select("lang", F.inline(F.arrays_zip(F.col("words").alias("word"), F.col("counts").alias("a"))))
    often = materialize(counts.groupBy("lang", "word").agg(F.sum("a").alias("a")).where(F.col("a") >= min_count), "frequent-words")
    number = F.col("number") + 1
    numbers = number_keys(often, "lang", "word").select(
        "lang", "word", fail_if(number >= 1 << 32, "more than 2**32 frequent words", number).alias("id"))
    vocabulary = materialize(often.join(numbers, ["lang", "word"]), "vocabulary")
    phrases = materialize(phrase_counts(blocks, vocabulary.select("lang", "word", "id"), min_count), "phrase-counts")
    scored = score_phrases(phrases, vocabulary.select(F.array("id").alias("words"), "a"))

    # Only what can be among the first needs its words; ties are settled by them.
    by_count = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    first = (scored.join(vocabulary.select("lang", "id"), F.col("words")[0] == F.col("id")).drop("id")
             .withColumn("rank", F.rank().over(by_count)).where(F.col("rank") <= top).drop("rank"))
    first = materialize(first, "first-phrases")
    spelled = (first.select("words", F.posexplode("words").alias("at", "id")).join(vocabulary.select("id", "word"), "id")
               .groupBy("words").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("parts"))
               .select("words", F.concat_ws(" ", "parts.word").alias("phrase")))
    totals = blocks.groupBy("lang").agg(F.sum(F.expr("aggregate(counts, 0L, (x, y) -> x + y)")).alias("n"))
    rank = F.row_number().over(by_count.orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (first.join(spelled, "words").withColumn("rank", rank).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The 2000 strongest phrases of every language in the documents."""
    return find_phrases(spark.read.parquet(f"{tables}/documents.parquet"))
