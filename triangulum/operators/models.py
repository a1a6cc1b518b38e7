"""Out-of-fold scoring with gradient-boosted trees from Spark ML.

Labeled rows are split into k folds by a hash of their key; each fold is scored by a model
trained on the other folds, so every labeled row's score comes from a model that never saw
its label and the area under the ROC curve over those scores is a held-out estimate. Rows
without a label are scored by a model trained on all labels.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pipeline(features: list[str], seed: int) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep"),
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=25, maxDepth=4, seed=seed)])


def out_of_fold_scores(data: DataFrame, features: list[str], keys: list[str], folds: int = 5,
                       seed: int = 17) -> tuple[DataFrame, float]:
    """``(keys + label + score, held_out_auc)`` for every row of ``data``.

    ``data`` has the ``keys``, a double ``label`` (null when unknown) and the ``features``.
    """
    fold = F.pmod(F.xxhash64(*[F.col(k) for k in keys], F.lit(seed)), F.lit(folds))
    data = data.withColumn("_fold", fold)
    labeled = data.where(F.col("label").isNotNull()).cache()

    def score(model, df):
        return model.transform(df).select(*keys, "label", vector_to_array("probability")[1].alias("score"))

    held_out = None
    for k in range(folds):
        model = _pipeline(features, seed).fit(labeled.where(F.col("_fold") != k))
        part = score(model, labeled.where(F.col("_fold") == k))
        held_out = part if held_out is None else held_out.unionByName(part)
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                        metricName="areaUnderROC").evaluate(held_out)
    unlabeled = data.where(F.col("label").isNull())
    if unlabeled.isEmpty():
        result = held_out
    else:
        result = held_out.unionByName(score(_pipeline(features, seed).fit(labeled), unlabeled))
    labeled.unpersist()
    return result, auc
