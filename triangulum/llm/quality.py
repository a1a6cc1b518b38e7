"""Quality scores from a naive Bayes support-vector classifier over byte n-grams.

A text becomes the set of its byte n-grams, hashed to ``2**BITS`` places. Each present n-gram
counts with the log ratio of its frequency in good and in bad texts, and every text is scaled to
unit length. On these features a linear hinge-loss model is fitted by dual coordinate descent: one
multiplier per text is moved to its optimum at a time, and the weights follow. A logistic curve
fitted on texts that the descent did not see turns the margin into a probability.

Fitting uses a sample of at most ``MAX_SAMPLE`` labeled texts, chosen by a hash of the key, so one
task can hold it at any size of the corpus. Scoring reads every text once, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triangulum.llm.hashing import utf8_slices

BITS, GRAM = 18, 4
MAX_SAMPLE = 8000
CUT_OFF = 0.3
EPOCHS, COST = 12, 1.0


def gram_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The hashed distinct n-grams of each row; texts shorter than an n-gram have none."""
    for _, _, data, offsets in utf8_slices(column):
        wide = np.zeros(max(0, len(data) - GRAM + 1), np.uint32)
        for k in range(GRAM):
            wide = wide << np.uint32(8) | data[k:k + len(wide)]
        places = (wide * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            own = np.sort(places[a:max(a, b - GRAM + 1)])
            yield own[np.concatenate([[True], own[1:] != own[:-1]])[:len(own)]]


def log_count_ratios(texts: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Per n-gram place, how much more often good texts have it than bad ones (smoothed, log)."""
    held = [np.bincount(np.concatenate([t for t, g in zip(texts, good) if g == side] or [np.zeros(0, int)]),
                        minlength=1 << BITS) + 1.0 for side in (True, False)]
    return np.log(held[0] / (good.sum() + 2)) - np.log(held[1] / ((~good).sum() + 2))


def margins(weights: np.ndarray, ratios: np.ndarray, texts: Iterator[np.ndarray]) -> np.ndarray:
    """Margin per text from its n-grams; ``weights`` ends with the bias."""
    scaled, squares, bias = weights[:-1] * ratios, ratios ** 2, weights[-1]
    return np.array([scaled[t].sum() / np.sqrt(squares[t].sum() + 1e-9) + bias for t in texts])


def descend(texts: list[np.ndarray], good: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Weights of the hinge-loss model by dual coordinate descent; the last one is the bias.

    Classes weigh alike in total, however rare one of them is.
    """
    sign = np.where(good, 1.0, -1.0)
    most = COST * np.where(good, len(good) / (2 * max(1, good.sum())), len(good) / (2 * max(1, (~good).sum())))
    values = [ratios[t] / np.sqrt((ratios[t] ** 2).sum() + 1e-9) for t in texts]
    square = np.array([(v ** 2).sum() + 1.0 for v in values])
    weights, bias, alpha = np.zeros(1 << BITS), 0.0, np.zeros(len(texts))
    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in order.permutation(len(texts)).tolist():
            gradient = sign[i] * (weights[texts[i]] @ values[i] + bias) - 1.0
            new = min(max(alpha[i] - gradient / square[i], 0.0), most[i])
            step = (new - alpha[i]) * sign[i]
            if step:
                weights[texts[i]] += step * values[i]
                bias += step
                alpha[i] = new
    return np.append(weights, bias)


def logistic(margin: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of the curve that gives the chance of a good text, by Newton's steps."""
    x = np.stack([margin, np.ones(len(margin))], 1)
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    at = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        at = at - np.linalg.solve(curve, x.T @ (p - target) + 1e-3 * (at - [1.0, 0.0]))
    return max(float(at[0]), 1e-3), float(at[1])


def fit_quality(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality",
                max_sample: int = MAX_SAMPLE) -> np.ndarray:
    """The fitted model: one folded weight per n-gram place, ratios, then bias, slope and intercept.

    ``labels`` has ``key`` and ``label`` (1 good, 0 bad; other values are ignored); at most
    ``max_sample`` of its rows are used. Without ten labeled texts of both kinds the model gives 0.5 throughout.
    """
    rows = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(label).cast("int").alias("good"))
    sample = F.broadcast(rows.orderBy(F.xxhash64("key"), "key", "good").limit(max_sample))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, marks = [], []
        for batch in batches:
            texts += gram_sets(batch.column(0))
            marks += batch.column(1).to_pylist()
        good = np.array(marks, bool)
        if len(texts) < 10 or good.all() or not good.any():
            return
        seen = np.arange(len(texts)) % 5 > 0
        chosen = [t for t, s in zip(texts, seen) if s]
        ratios = log_count_ratios(chosen, good[seen])
        weights = descend(chosen, good[seen], ratios)
        unseen = margins(weights, ratios, (t for t, s in zip(texts, seen) if not s))
        model = np.concatenate([weights[:-1], ratios, [weights[-1]], logistic(unseen, good[~seen])])
        yield pa.RecordBatch.from_arrays([pa.array([model.astype("<f8").tobytes()], pa.binary())], ["model"])

    chosen = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(sample, "key")
    # The order of the texts decides the order of the descent, so it is fixed.
    ordered = chosen.repartition(1).sortWithinPartitions(F.xxhash64("key"), "key", "good").select("text", "good")
    found = ordered.mapInArrow(fit, "model binary").first()
    return np.frombuffer(found["model"], "<f8") if found else np.zeros(2 * (1 << BITS) + 3)


def score_quality(docs: DataFrame, model: np.ndarray, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the column ``score``: the chance, 0 to 1, that a text is good.

    Null and empty texts get the score of a text without n-grams. A column that already has
    the name ``score`` is replaced.
    """
    places = 1 << BITS
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        weights, ratios, (bias, slope, level) = model[:places], model[places:2 * places], model[2 * places:]
        for batch in batches:
            margin = margins(np.append(weights, bias), ratios, gram_sets(batch.column(at)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(slope * margin + level, -30, 30))), pa.float64())], names)

    kept = docs.drop(score)
    at = kept.columns.index(text)
    names = [*(f"c{i}" for i in range(len(kept.columns))), "score"]
    kinds = ", ".join(f"{n} {f.dataType.simpleString()}" for n, f in zip(names, kept.schema.fields))
    return kept.toDF(*names[:-1]).mapInArrow(run, f"{kinds}, score double").toDF(*kept.columns, score)


def held_out(key: str = "doc_id"):
    """One fifth of all documents, by their id, whose labels are never learned from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, learned from the labels of four fifths of them."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    model = fit_quality(docs, spark.read.parquet(f"{tables}/labels.parquet").where(~held_out()))
    scored = score_quality(docs, model).select("doc_id", held_out().alias("held_out"), "score")
    return scored.withColumn("predicted", (F.col("score") >= CUT_OFF).cast("int"))
