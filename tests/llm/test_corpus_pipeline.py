"""Stages of the corpus pipeline on rows that are easily lost."""

from collections import Counter

import corpus_pipeline as cp

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], SCHEMA)


def test_documents_without_id_stay_unless_they_are_copies(spark):
    words = lambda name: " ".join(f"{name}{i}" for i in range(30))  # made-up texts
    docs = documents(spark, [(None, words("a")), (5, words("a")), (None, words("b")), (None, words("b")), (None, None), (6, words("c"))])
    kept = cp.keep_one_of_near_copies(spark, docs, "").collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter([(5, words("a")), (None, words("b")), (None, None), (6, words("c"))])


def test_mix_takes_documents_without_id(spark):
    docs = documents(spark, [(None, "one two"), (None, "three four"), (3, "five six")])
    assert sorted(r.text for r in cp.mix_to_weights(spark, docs, "").collect()) == ["five six", "one two", "three four"]


def test_cut_texts_keep_replacement_characters_of_the_input(spark):
    # Made-up texts: the repeat begins and ends inside a character. The letters before it share their last
    # byte, those after it their first.
    passage = " ".join(f"p{i}" for i in range(60))
    docs = documents(spark, [(1, "\u00e9" + passage + "\u00e9"), (2, "bad \ufffd byte \u0129" + passage + "\u00e8 end \ufffd")])
    texts = {r.doc_id: r.text for r in cp.remove_repeated_passages(spark, docs, "").collect()}
    assert texts == {1: "\u00e9" + passage + "\u00e9", 2: "bad \ufffd byte  end \ufffd"}
