"""Deciding by their address which web pages to keep.

Given rules come first. All other pages are judged by the words of their URL. Host names are mostly several words
written as one, so each is split into its likeliest words: the words of a tokenizer's vocabulary, which lists
them by falling frequency. A multinomial naive Bayes model then weighs the words of host and path. It
learns from the pages themselves: those whose URL has a word from a short list count as unwanted, and words that
keep company with these become suspicious, too.
"""

from __future__ import annotations

import json
import math
import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# (verdict, host, start of the path)
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
# Words that mark a page as advertising, gambling, pornography, fraud or spam.
UNWANTED = ("ads", "adult", "bet", "bets", "betting", "casino", "escort", "gambling", "jackpot", "malware", "phishing",
            "pills", "poker", "porn", "sex", "slots", "spam", "torrent", "viagra", "warez", "xxx")
LETTERS = re.compile("[a-z]+")
SHARED, SEEN = 0.1, 1.0  # smoothing: a share of each word's own count, and a fixed count


class HostWords:
    """Splits names into the words of a vocabulary file; words are known by their number, unknown letters by none."""

    def __init__(self, file: str, extra: Sequence[str] = ()):
        with open(file, encoding="utf-8") as f:
            model = json.load(f)["model"]
        end = model.get("end_of_word_suffix") or ""
        ranked = sorted((rank, word.removesuffix(end)) for word, rank in model["vocab"].items() if word.endswith(end))
        words = dict.fromkeys(w for _, w in ranked if LETTERS.fullmatch(w))
        middle = len(words) // 2
        self.numbers = {w: n for n, w in enumerate(dict.fromkeys([*words, *extra]))}
        # A word's frequency falls with its rank. Words from elsewhere count as medium rare, and so do single letters: the
        # vocabulary begins with them because it is built from them.
        total = math.log(sum(1 / n for n in range(1, len(self.numbers) + 1)))
        self._cost = {w: math.log(1 + (n if w in words and len(w) > 1 else middle)) + total for w, n in self.numbers.items()}
        self._longest = max(map(len, self._cost), default=0)
        self._unknown = 2 * math.log(2 + len(self._cost))  # dearer than any word
        self.of_host = lru_cache(1 << 16)(self._of_host)

    def split(self, name: str) -> list[str]:
        """The likeliest words of a run of letters; letters that fit no word stand alone."""
        best, last = [0.0], [0]
        for end in range(1, len(name) + 1):
            cost, start = best[end - 1] + self._unknown, end - 1
            for begin in range(max(0, end - self._longest), end):
                word = self._cost.get(name[begin:end])
                if word is not None and best[begin] + word < cost:
                    cost, start = best[begin] + word, begin
            best.append(cost)
            last.append(start)
        words, end = [], len(name)
        while end:
            words.append(name[last[end]:end])
            end = last[end]
        return words[::-1]

    def _numbers(self, words: Iterator[str]) -> list[int]:
        return [self.numbers[w] for w in words if w in self.numbers]

    def _of_host(self, host: str) -> list[int]:
        return self._numbers(w for run in LETTERS.findall(host) for w in self.split(run))

    def of_urls(self, hosts: pa.Array, paths: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All words of all URLs, and the URL each belongs to."""
        found = [self.of_host(h) + self._numbers(LETTERS.findall(p.lower())) for h, p in zip(hosts.to_pylist(), paths.to_pylist())]
        return (np.array([w for words in found for w in words], np.int64), np.repeat(np.arange(len(found)), list(map(len, found))))


@lru_cache(2)
def host_words(file: str, extra: tuple[str, ...]) -> HostWords:
    """One vocabulary per worker process, kept for its next tasks."""
    return HostWords(file, extra)


def url_parts(url: str) -> tuple[Column, Column]:
    """Host (between the first ``://`` and the path, A-Z lower-cased) and path (up to ``?`` or ``#``); else both empty."""
    at = F.locate("://", F.col(url))
    rest = F.when(at > 0, F.col(url).substr(at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def matching_rule(rules: Sequence[tuple[str, str, str]], answer) -> Column:
    """``answer(rule)`` of the longest rule that fits ``host``, or a domain above it, and ``path``; null if none does."""
    fitting = [F.when((F.concat(F.lit("."), F.col("host")).endswith(f".{host}")) & F.col("path").startswith(path), answer(verdict, host, path))
               for verdict, host, path in sorted(rules, key=lambda r: (-len(r[1] + r[2]), r))]
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def word_weights(urls: DataFrame, file: str, unwanted: tuple[str, ...]) -> np.ndarray:
    """How much each word speaks for an unwanted page (as a log-ratio), and at the end how rare such pages are.

    Counts cover all ``urls(host, path)``. Each task sums them up by word, so at most two numbers per word of the
    vocabulary reach the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = host_words(file, unwanted)
        n = len(words.numbers)
        bad_words = np.isin(np.arange(n), [words.numbers[w] for w in unwanted])
        totals = np.zeros((2, n + 1), np.int64)
        for batch in batches:
            found, url = words.of_urls(batch.column(0), batch.column(1))
            bad = np.zeros(len(batch), np.int64)
            bad[url[bad_words[found]]] = 1
            np.add.at(totals, (bad[url], found), 1)
            totals[:, n] += np.bincount(bad, minlength=2)
        bad, word = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(bad), pa.array(word), pa.array(totals[bad, word])], ["bad", "word", "n"])

    counted = urls.mapInArrow(count, "bad bigint, word bigint, n bigint").groupBy("bad", "word").agg(F.sum("n").alias("n"))
    n = len(host_words(file, unwanted).numbers)
    totals = np.zeros((2, n + 1))
    for bad, word, times in counted.collect():
        totals[bad, word] = times
    words, pages = totals[:, :n], totals[:, n]
    share = np.maximum(words.sum(1, keepdims=True), 1) / max(words.sum(), 1)
    good, bad = words / share + SHARED * words.sum(0) + SEEN
    return np.append(np.log(bad / good), np.log((pages[1] + 1) / (pages[0] + 1)))


def judge_urls(pages: DataFrame, vocabulary_file: str, rules: Sequence[tuple[str, str, str]] = RULES,
               unwanted: Sequence[str] = UNWANTED, url: str = "url", key: str = "page_id") -> DataFrame:
    """``(key, host, path, rule, verdict, score)``, one row per row of ``pages``; the verdict is ``allow`` or ``block``.

    A rule ``(verdict, host, path)`` fits its host and all subdomains where the URL's path starts with the rule's; the
    longest one decides. Other pages are blocked if ``score``, the log-odds of an unwanted page, is above 0. A null URL, or
    one without ``://``, has an empty host and path and so, like a URL without known words, is allowed unless
    most pages are unwanted. ``vocabulary_file`` must be readable on every executor.
    """
    unwanted = tuple(unwanted)
    host, path = url_parts(url)
    rows = pages.select(F.col(key).alias("key"), host.alias("host"), path.alias("path"))
    weights = word_weights(rows.select("host", "path"), vocabulary_file, unwanted)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = host_words(vocabulary_file, unwanted)
        for batch in batches:
            found, url = words.of_urls(batch.column(1), batch.column(2))
            scores = weights[-1] + np.bincount(url, weights[found], len(batch))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], ["key", "host", "path", "score"])

    kind = rows.schema["key"].dataType.simpleString()
    scored = rows.mapInArrow(score, f"key {kind}, host string, path string, score double")
    judged = F.when(F.col("score") > 0, "block").otherwise("allow")
    return scored.select(F.col("key").alias(key), "host", "path", matching_rule(rules, lambda v, h, p: F.lit(h + p)).alias("rule"),
                         F.coalesce(matching_rule(rules, lambda v, h, p: F.lit(v)), judged).alias("verdict"), "score")


def page_url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Which pages to keep, judged by their URLs."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return judge_urls(spark.read.parquet(f"{tables}/pages.parquet"), file)
