"""URL rules on worked cases; splitting and learning on made-up names."""

import os

import pytest

from triangulum.llm.url_filter import HostWords, judge_urls

SCHEMA = "page_id bigint, url string, host string, score int"


@pytest.fixture(scope="module")
def file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def judged(spark, urls, file, **options):
    pages = spark.createDataFrame([(i, u, "x", 1) for i, u in enumerate(urls)], SCHEMA)
    return sorted(judge_urls(pages, file, **options).collect(), key=lambda r: r.page_id)


def test_names_are_split_into_their_words(file):
    words = HostWords(file, ("viagra",))
    assert words.split("onlinecasino") == ["online", "casino"]
    assert words.split("cheapviagrastore") == ["cheap", "viagra", "store"]
    assert words.split("weatherreport") == ["weather", "report"]
    assert words.split("adstrack") == ["ads", "track"]
    assert words.split("") == []


def test_longest_rule_decides(spark, file):
    cases = [("http://a.net/", "net/", "block"), ("http://A.NET", None, "allow"), ("http://xnet/", None, "allow"),
             ("https://www.example.net/en/1?x=/de/", "example.net/en/", "allow"), ("https://example.net/EN/1", "net/", "block"),
             ("x://example.com/de/", "example.com/de/", "block"), ("x://myexample.com/de/", None, "allow"),
             ("http://b.org/fr/#top", "org/fr/", "allow"), ("http://b.org?/fr/", None, "allow"), (None, None, "allow"), ("net/", None, "allow")]
    rows = judged(spark, [c[0] for c in cases], file)
    assert [(r.rule, r.verdict) for r in rows] == [c[1:] for c in cases]
    assert [(r.host, r.path) for r in rows[1:4]] == [("a.net", ""), ("xnet", "/"), ("www.example.net", "/en/1")]
    assert (rows[8].host, rows[8].path, rows[9].host, rows[10].path) == ("b.org", "", "", "")
    assert judged(spark, [], file) == []


def test_unwanted_words_and_their_company_are_learned(spark, file):
    clean = [f"https://{a}{b}.com/{c}/{i}" for i in range(5) for a in ("garden", "river", "music", "weather")
             for b in ("report", "school", "market") for c in ("news", "about")]
    bad = [f"http://{a}{b}.com/{i}" for i in range(2) for a in ("casino", "poker") for b in ("bonus", "jackpot", "royal")]
    new = ["http://royalbonus.com/news/1", "http://riverschoolmusic.com/", "http://www.example.com/" + "long" * 20000]
    rows = judged(spark, [*clean, *bad, *new], file, rules=())
    assert [r.verdict for r in rows] == ["allow"] * len(clean) + ["block"] * len(bad) + ["block", "allow", "allow"]
