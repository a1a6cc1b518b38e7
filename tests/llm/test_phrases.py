"""Phrase mining against a plain recount, and the counting filters against a dictionary."""

import re
import tracemalloc
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from triangulum.llm.counting_filter import Packing, add_up, read_filter, write_filters
from triangulum.llm.phrases import BLOCKS_PER_TASK, find_phrases, number_blocks, number_words

SCHEMA = "doc_id bigint, text string, lang string, words int, a int"


def recount(rows, least, top):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    found, total = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(lower)):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            found.update((lang, *words[i:i + n]) for n in (1, 2, 3, 4) for i in range(len(words) - n + 1))
    out = []
    for phrase, a in found.items():
        lang, *words = phrase
        if a < least or len(words) == 1:
            continue
        pad = f" {' '.join(words)} "
        if any(k[0] == lang and len(k) > len(phrase) and 100 * c >= 80 * a and pad in f" {' '.join(k[1:])} " for k, c in found.items()):
            continue
        cuts = [(found[lang, *words[:k]], found[lang, *words[k:]]) for k in range(1, len(words))]
        score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
        out.append((lang, -score, -a, " ".join(words).encode(), l, r))
    ranked, rank = [], Counter()
    for lang, score, a, phrase, l, r in sorted(out):
        rank[lang] += 1
        if rank[lang] <= top:
            ranked.append((lang, rank[lang], phrase.decode(), -a, l, r, total[lang], -score))
    return ranked


def test_phrases_equal_a_recount(spark):
    rng = np.random.default_rng(1)
    words = ["New", "york", "the", "city", "of", "é x", "漢字", "o'clock", "a-b"]
    line = lambda: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ", ", ".\n", "\r"]) for _ in range(60))
    texts = [line() + "in New York City hall " * int(rng.integers(0, 3)) for _ in range(60)] + [None, "", " .,\n"]
    rows = [(i, t, [None, "und", "en", "de"][i % 4], 0, 1) for i, t in enumerate(texts)] * 2
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for least, top in ((5, 1000), (8, 7)):
        got = sorted(tuple(r) for r in find_phrases(docs, min_count=least, top=top).collect())
        assert got == sorted(recount(rows, least, top))
    assert find_phrases(docs.limit(0)).count() == 0


def test_numbering_words_takes_little_memory_and_finds_each_word():
    rng = np.random.default_rng(3)
    texts = [" ".join(x) for x in rng.choice(["New", "york", "é", "a,b", "Of"], (150_000, 6)).tolist()]
    texts.insert(70_000, "Y" * 600_000 + " end")
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    tracemalloc.start()
    words, counts, places = number_words(data, np.cumsum([0] + [len(t.encode()) for t in texts]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30 * len(data)
    expected = [w for t in texts for w in re.findall(r"[^ ,]+", t.lower())]
    assert dict(zip(words.to_pylist(), counts.tolist())) == Counter(expected)
    assert np.array(words.to_pylist(), object)[places[places > 0] - 1].tolist() == expected


def test_counting_filter_keeps_every_sequence_and_count():
    rng = np.random.default_rng(2)
    for length, id_bits, part_bits in ((2, 2, 2), (2, 14, 3), (3, 17, 0), (4, 32, 5)):
        packing = Packing(length, id_bits)
        ids = np.minimum(rng.zipf(1.3, (5000, length)), (1 << id_bits) - 1)
        entries = add_up(*packing.pack(list(ids.T)), np.ones(5000, np.int64))
        got = Counter()
        for row in write_filters(packing, entries, part_bits).to_pylist():
            left, right, counts = read_filter(packing, row, part_bits)
            got.update(dict(zip(map(tuple, packing.unpack(left, right).tolist()), counts.tolist())))
        assert got == Counter(map(tuple, ids.tolist()))


def test_a_task_numbers_few_blocks_whatever_their_number(spark):
    n = 400
    blocks = spark.range(n).selectExpr("id AS block", "'en' AS lang", "array('a', 'b') AS words", "X'0000000001000000' AS places")
    vocabulary = spark.createDataFrame([("en", "b", 7)], "lang string, word string, id bigint")
    rows = number_blocks(blocks, vocabulary, n).withColumn("task", F.spark_partition_id()).collect()
    assert [(r.n, r.known) for r in rows] == [(2, [(1 << 32) + 7])] * n
    assert max(Counter(r.task for r in rows).values()) <= 4 * BLOCKS_PER_TASK
