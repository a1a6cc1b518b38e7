"""Operators on texts against brute force or the tokenizer library, odd rows included."""

import hashlib
import os
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from triangulum.llm.bpe import decode_texts, encode_texts
from triangulum.llm.mixing import mix_sources
from triangulum.llm.near_duplicates import near_duplicates
from triangulum.llm.quality import fit_quality, score_quality
from triangulum.llm.repeated_passages import WINDOW, drop_repeated_passages
from triangulum.llm.token_counts import count_tokens
from triangulum.llm.token_files import read_sequences, write_sequences

SCHEMA = "doc_id bigint, text string, source string, key string, part int, n_tokens int"
# Two long words with equal polynomial hashes: their letters follow the parity of the bits of each place.
SELF_SIMILAR = ["".join("ab"[(i.bit_count() + swap) % 2] for i in range(1024)) for swap in (0, 1)]
# Made-up texts: no words, one word, special strings, contractions, other scripts, repeated spaces.
ODD = [None, "", "   \n", "word", "It's 'stuff' they've said\n\n  to  us.  ", "a<|endoftext|>b <|startoftext|>",
       *SELF_SIMILAR, "ÀÉ é 漢字 १२३ 🙂🙂 x\u0085y", "A a A a", "a" * 500, " ".join(f"w{i}" for i in range(30000))]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def table(spark, texts, first=1, source="s"):
    return spark.createDataFrame([(first + i, t, source, "x", 0, 1) for i, t in enumerate(texts)], SCHEMA)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])  # drops white space, keeps it
def test_token_counts_equal_the_library(spark, folder, name):
    file = f"{folder}/{name}"
    want = [len(e.ids) for e in Tokenizer.from_file(file).encode_batch([t or "" for t in ODD], add_special_tokens=False)]
    rows = count_tokens(table(spark, ODD), file).orderBy("doc_id").collect()
    assert [r.n_tokens for r in rows] == want
    assert [r.n_bytes for r in rows] == [len((t or "").encode()) for t in ODD]
    assert count_tokens(table(spark, []), file).count() == 0


def test_bpe_ids_and_round_trip_equal_the_library(spark, folder):
    file = f"{folder}/byte_bpe_50k.json"
    library = Tokenizer.from_file(file)
    rows = decode_texts(encode_texts(table(spark, ODD), file), file).orderBy("doc_id").collect()
    for row, text in zip(rows, ODD):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
        assert row.part == 0 and row.key == "x"
    assert encode_texts(table(spark, []), file).count() == 0


def test_sequence_files_hold_all_ids_in_key_order(spark, folder, tmp_path):
    file = f"{folder}/byte_bpe_50k.json"
    library = Tokenizer.from_file(file)
    index = write_sequences(table(spark, ODD).repartition(3), str(tmp_path / "files"), file, end_id=2, length=16)
    start = 0
    for row, text in zip(read_sequences(index).orderBy("doc_id").collect(), ODD):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        start += len(ids)
    assert read_sequences(write_sequences(table(spark, []), str(tmp_path / "none"), file, end_id=2)).count() == 0


def test_near_duplicates_link_copies_and_nothing_else(spark):
    rng = np.random.default_rng(3)
    base = [f"t{i}" for i in rng.integers(0, 900, 200)]
    near = [*base[:100], "changed", *base[101:]]
    texts = [" ".join(base), None, " ".join(base).upper(), " ".join(near), "", "one two", "One  two", "two one",
             *(" ".join(f"u{i}" for i in rng.integers(0, 9000, 150)) for _ in range(20))]
    rows = near_duplicates(table(spark, texts), words=3, percent=85).orderBy("doc_id").collect()
    assert [r.component_id for r in rows[:8]] == [1, 2, 1, 1, 5, 6, 6, 8]
    assert all(r.kept for r in rows[8:]) and rows[1].n_shingles == rows[4].n_shingles == 0
    assert near_duplicates(table(spark, [])).count() == 0


def test_long_self_similar_words_are_told_apart(spark):
    rows = near_duplicates(table(spark, [*SELF_SIMILAR, SELF_SIMILAR[0]])).orderBy("doc_id").collect()
    assert [r.component_id for r in rows] == [1, 2, 1]


def test_large_group_of_near_copies_is_one_component(spark):
    rng = np.random.default_rng(4)
    base = [f"t{i}" for i in range(120)]
    texts = []
    for _ in range(1500):  # more than one block
        words = list(base)
        words[rng.integers(0, 120)] = f"x{rng.integers(0, 10**9)}"
        texts.append(" ".join(words))
    rows = near_duplicates(table(spark, texts), words=3, percent=85).collect()
    assert {r.component_id for r in rows} == {1}


def repeated(texts):
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - WINDOW + 1):
            part = data[p:p + WINDOW]
            if part in seen:
                gone[p:p + WINDOW] = b"\1" * WINDOW
            seen.add(part)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out.append((len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest()))
    return out


def test_repeated_passages_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    random = lambda n: "".join(rng.choice(list("abcdé "), n))
    passage = random(180)
    texts = [random(300) + passage + random(50), passage, random(90), passage[:99], passage[:100], None, "", "z" * 700,
             random(20) + passage[30:] + random(400) + passage, "z" * 150, *[random(5) + passage for _ in range(30)]]
    rows = drop_repeated_passages(table(spark, texts).repartition(4)).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in rows] == repeated(texts)
    assert drop_repeated_passages(table(spark, [])).count() == 0


def test_rows_without_key_lose_repeated_passages_too(spark):
    passage = " ".join(f"p{i}" for i in range(60))  # made up, as are the texts
    rows = [(None, "one:" + passage), (7, passage), (None, "two;" + passage), (None, None), (8, "short"), (8, "short")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = sorted((r.doc_id or 0, r.kept.decode()) for r in drop_repeated_passages(docs).collect())
    assert got == [(0, ""), (0, "one:"), (0, "two;"), (7, passage), (8, "short"), (8, "short")]


def test_different_texts_around_a_shared_passage_stay(spark):
    # Made-up letters: both hold the same 36 bytes at the end, and 40 bits of their hashes agree.
    texts = ["eoolzivuhtlwulantitlxpvselxywgvaqygxckwypktrksedlqkgwnipvfbzuazzivcipaqafcshnetvxukmlkvzwfkqdggjofov",
             "acdbkjhybvllqrchhwqqokbqrrfsrcmsxjidnzaahjrdjrobqgodajgfuuaawadxivcipaqafcshnetvxukmlkvzwfkqdggjofov"]
    rows = drop_repeated_passages(table(spark, texts)).orderBy("doc_id").collect()
    assert [r.kept.decode() for r in rows] == texts


def test_mix_meets_targets_within_the_repeat_bound(spark):
    small = table(spark, ["a b c"] * 10 + [None], first=10_000, source=None)
    docs = table(spark, ["w " * (1 + i % 7) for i in range(3000)], source="a").union(
        table(spark, ["w " * 5] * 1000, first=5000, source="b")).union(small)
    rows = mix_sources(docs).collect()
    total = sum(r["size"] for r in rows)
    targets = {r.source: r.target for r in rows}
    taken = {s: sum(r["size"] * r.copies for r in rows if r.source == s) for s in targets}
    assert targets[None] == 90 and max(r.copies for r in rows) <= 3
    assert targets["b"] == pytest.approx(2 * targets["a"]) and sum(targets.values()) == pytest.approx(total)
    assert all(abs(taken[s] - targets[s]) <= 7 for s in targets)
    again = mix_sources(docs.repartition(5)).collect()
    assert {r.doc_id: r.copies for r in rows} == {r.doc_id: r.copies for r in again}
    assert mix_sources(table(spark, [])).count() == 0


def test_mix_is_near_its_targets_with_few_large_documents(spark):
    rng = np.random.default_rng(9)
    docs = None
    for i, source in enumerate("abcdef"):  # b, c and f reach three times their size; the others share what these leave
        texts = ["w " * int(n) for n in np.minimum(rng.pareto(1.1, 80 if source in "ade" else 15) * 20 + 1, 500)]
        rows = table(spark, texts, first=1000 * i, source=source)
        docs = rows if docs is None else docs.union(rows)
    rows = mix_sources(docs).collect()
    size = {s: sum(r["size"] for r in rows if r.source == s) for s in "abcdef"}
    weight, full, targets = dict(zip("abcdef", [1, 2, 3] * 2)), set(), {}
    while True:
        level = (sum(size.values()) - sum(3 * size[s] for s in full)) / sum(weight[s] for s in size if s not in full)
        over = {s for s in size if s not in full and level * weight[s] > 3 * size[s]}
        if not over:
            break
        full |= over
    assert len(full) > 1
    for s in size:
        want = 3 * size[s] if s in full else level * weight[s]
        assert all(r.target == pytest.approx(want) for r in rows if r.source == s)
        assert sum(r["size"] * r.copies for r in rows if r.source == s) == pytest.approx(want, rel=0.02)


def test_quality_scores_separate_held_out_texts(spark):
    rng = np.random.default_rng(6)
    words = lambda: " ".join(rng.choice(["river", "stone", "light", "garden", "winter"], 40))
    texts = [words() + "." if i % 3 else words().upper() + "!!" for i in range(300)] + [None, ""]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i + 1, int(i % 3 > 0), 0) for i in range(200)] + [(5, None, 0)], "doc_id bigint, quality int, toxic int")
    rows = score_quality(docs, fit_quality(docs, labels)).orderBy("doc_id").collect()
    assert all((r.score >= 0.5) == (i % 3 > 0) for i, r in enumerate(rows[200:300], 200))
    assert all(0 <= r.score <= 1 for r in rows)
    assert {r.score for r in score_quality(docs, fit_quality(docs, labels.limit(0))).collect()} == {0.5}
