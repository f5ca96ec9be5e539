"""Turning scores into probabilities that agree with what happened."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.sources.sinks import materialize


def calibrated(scores: DataFrame, labels: DataFrame, *, key: str, score: str, label: str, out: str, digits: int = 9) -> DataFrame:
    """Add ``out``, the never-falling curve through the 0/1 labels with the least squared error, at each row's score.

    ``labels`` holds at most one label per ``key``. Scores count as equal when they agree in ``digits`` decimals, and are
    summed up before the fit. Between labelled scores the curve is straight, outside them constant. Null scores, and all
    scores when nothing is labelled, get null.
    """
    scores = scores.withColumn("_at", F.round(score, digits))
    known = scores.where("_at is not null").join(labels, key).groupBy("_at").agg(
        F.avg(label).alias("_mean"), F.count("*").cast("double").alias("_weight"))
    known = materialize(known)
    if known.isEmpty():
        return scores.drop("_at").withColumn(out, F.lit(None).cast("double"))
    curve = IsotonicRegression(featuresCol="_at", labelCol="_mean", weightCol="_weight", predictionCol=out).fit(known)
    placed = curve.transform(scores.fillna(0.0, "_at"))
    return placed.withColumn(out, F.when(F.col(score).isNotNull(), F.col(out))).drop("_at")
